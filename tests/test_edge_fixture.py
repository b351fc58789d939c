"""A hand-written feed that exercises every rule, bound and silent drop, read
through the CSV readers, validated, stored and reported."""

import datetime as dt
import os
import tempfile

import pytest

from reelbase.operators import relational as rel
from reelbase.operators import store
from reelbase.operators import validation as v
from reelbase.plans import reports
from reelbase.plans.day_batch import DayBatch
from reelbase.sources.feeds import read_status_csv, read_titles_csv

# Made-up titles and statuses for this test.
TITLES_CSV = '''show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description
1,Movie,Alpha,"Dir A, Dir B","Act A, Act B","India, France","March 05,2019",2018,PG,90 min,"Dramas, Comedies","Says ""hi"", then leaves"
2,Movie,Bravo,Dir A,Act A,India,"March 9, 2020",1800,R,60 min,Stand-Up Comedy,Lower year bound
3,TV Show,Charlie,,"Act A, Act C",Japan," July 14, 2020",9999,TV-14,3 Seasons,"Stand-Up Comedy & Talk Shows, Dramas",Upper year bound
4,TV Show,Delta,Dir C,"Act C,Act D",,,2001,,1 Season,Dramas,No date; comma without space
005,TV Show,Delta,,"",Brazil,"March 05,2019",2002,TV-G,2 Seasons,Kids,Leading zeros; repeated title
6,movie,Echo,,,,,2000,,,,Wrong case
7,,Foxtrot,,,,,2000,,,,Null type
8,Movie,Golf,,,,,1799,,,,Year too low
8,Movie,Golf,,,,,1799,,,,Year too low
9,Movie,Hotel,,,,,20x1,,,,Year not a number
s10,Movie,Indigo,,,,,2000,,,,Id not numeric
,Movie,Juliet,,,,,2000,,,,Null id
12,Movie,Kilo,,,,,2000,,,,Inactive
13,Movie,Lima,,,,,2000,,,,No status row
14,Movie,Mike,,,,,2000,,,,Unknown status
x15,Short,November,,,,,10000,,,,Fails three rules
'''
STATUS_CSV = "show_id,status\n1,A\n2,A\n3,A\n4,A\n005,A\n6,A\n7,A\n8,A\n9,A\n12,I\n14,X\n99,A\n"
DAY = "2021-01-19"


@pytest.fixture(scope="module")
def feeds(spark):
    folder = tempfile.mkdtemp(prefix="edge-feed-")
    with open(os.path.join(folder, "titles.csv"), "w") as f:
        f.write(TITLES_CSV)
    with open(os.path.join(folder, "status.csv"), "w") as f:
        f.write(STATUS_CSV)
    titles = read_titles_csv(spark, os.path.join(folder, "titles.csv"))
    status = read_status_csv(spark, os.path.join(folder, "status.csv"))
    return titles, status


def ids(df):
    return sorted((r.show_id for r in df.select("show_id").collect()), key=lambda x: (x is None, x or ""))


def test_csv_reader_keeps_quotes_and_bad_years(feeds):
    titles, status = feeds
    rows = {(r.show_id, r.title): r for r in titles.collect()}
    assert titles.count() == 16 and status.count() == 12
    assert rows[("1", "Alpha")].description == 'Says "hi", then leaves'
    assert rows[("9", "Hotel")].release_year is None


def test_cascade_outcomes(feeds):
    titles, status = feeds
    out = v.validate_feed(titles, status)
    assert ids(v.accepted_rows(out)) == ["005", "1", "2", "3", "4"]
    by_reason = {}
    for r in v.rejected_rows(out).collect():
        by_reason.setdefault(r.rejected_data, []).append(r.show_id)
    assert sorted(by_reason[v.INVALID_TYPE]) == ["6", "x15"]
    assert sorted(by_reason[v.INVALID_YEAR]) == ["8", "9"]
    assert sorted(by_reason[v.NON_NUMERIC_ID], key=lambda x: x or "") == [None, "s10"]
    assert by_reason[v.INACTIVE] == ["12"]
    causes = {(r.show_id, r.cause) for r in v.unaccounted_rows(titles, status).collect()}
    assert causes == {("7", v.NULL_TYPE), ("13", v.NO_STATUS), ("14", v.UNKNOWN_STATUS)}


def test_single_rules_match_the_cascade(feeds):
    titles, status = feeds
    f2 = v.filter_valid_type(titles)
    f4 = v.filter_valid_year(f2)
    f6 = v.filter_numeric_id(f4)
    f5 = v.reject_invalid_year(f2)
    u4 = rel.symmetric_difference(f2.select(*titles.columns), f4.select(*titles.columns))
    assert sorted(ids(f5), key=str) == sorted(ids(u4), key=str)
    f7 = v.reject_non_numeric_id(f4)
    u3 = rel.except_rows(f4, f6)
    assert sorted(ids(f7), key=str) == sorted(ids(u3), key=str)
    joined = v.join_status(f6, status)
    assert ids(v.filter_active(joined)) == ["005", "1", "2", "3", "4"]
    assert ids(v.reject_inactive(joined)) == ["12"]
    assert ids(rel.intersect_rows(f2, f4)) == ids(f4.distinct())


def test_reports_over_the_loaded_rows(spark, feeds):
    titles, status = feeds
    accepted = store.to_stored_layout(v.accepted_rows(v.validate_feed(titles, status)), DAY)
    active = reports.scan_active_table(accepted)
    assert sorted(r.type for r in reports.content_types(active).collect()) == ["Movie", "TV Show"]
    assert sorted(reports.content_growth_by_year(active).collect(), key=lambda r: r.year or 0) == [
        (None, 1), (2019, 2), (2020, 2)]
    assert [tuple(r) for r in reports.peak_month(active).collect()] == [(3, 3)]
    assert [r.title for r in reports.peak_month_titles(active).collect()] == ["Alpha", "Delta", "Bravo"]
    assert [r.title for r in reports.oldest_content(active).collect()] == ["Delta", "Alpha", "Delta", "Bravo", "Charlie"]
    assert [tuple(r) for r in reports.top_categories(active).collect()] == [
        ("Dramas", 3), ("Comedies", 1), ("Kids", 1), ("Stand-Up Comedy", 1), ("Stand-Up Comedy & Talk Shows", 1)]
    assert [tuple(r) for r in reports.standup_by_country(active).collect()] == [("Bravo", "India", 1800), ("Charlie", "Japan", 9999)]
    assert [tuple(r) for r in reports.top_movie_actors(active).collect()] == [("Act A", 2), ("Act B", 1)]
    assert [tuple(r) for r in reports.top_tv_actors(active).collect()] == [("Act A", 1), ("Act C", 1), ("Act C,Act D", 1)]
    assert [tuple(r) for r in reports.top_movie_directors(active).collect()] == [("Dir A", 2), ("Dir B", 1)]
    assert [tuple(r) for r in reports.top_directors_in_country(active).collect()] == [("Dir A", 2), ("Dir B", 1)]
    assert [tuple(r) for r in reports.tv_season_rows(active).collect()] == [("Delta", 2), ("Charlie", 1)]
    assert [tuple(r) for r in reports.tv_season_counts(active).collect()] == [("Charlie", 3), ("Delta", 2)]
    listing = [r.country for r in reports.content_by_country(active).collect()]
    assert listing == ["Brazil", "India", "India, France", "Japan"]


def test_report_lines_hold_whole_cells(spark, feeds):
    titles, status = feeds
    accepted = store.to_stored_layout(v.accepted_rows(v.validate_feed(titles, status)), DAY)
    lines = reports.report_lines(reports.scan_active_table(accepted)).where("report = 'content_by_country'").collect()
    assert any(r.line.startswith("India, France|") for r in lines)


def test_sql_over_view_reads_the_named_rows(spark, feeds):
    titles, _ = feeds
    out = rel.sql_over_view(spark, titles, "edge_titles", "SELECT count(*) AS n FROM edge_titles WHERE type = 'Movie'")
    assert out.first().n == 10

"""The catalog reports against their reference SQL, on the test tables and the odd tables."""

import pytest

from reelbase.plans import queries, reports
from tests.conftest import as_bag, duck_for, spark_rows

# (report, reference SQL, whether the SQL's row order is total and must match)
CASES = [
    ("content_types", reports.CONTENT_TYPES_SQL, False),
    ("content_growth_by_year", reports.CONTENT_GROWTH_BY_YEAR_SQL, False),
    ("peak_month", reports.PEAK_MONTH_SQL, True),
    ("peak_month_titles", reports.PEAK_MONTH_TITLES_SQL, True),
    ("oldest_content", reports.OLDEST_CONTENT_SQL, True),
    ("content_by_country", reports.CONTENT_BY_COUNTRY_SQL, False),
    ("content_by_country_and_title", reports.CONTENT_BY_COUNTRY_AND_TITLE_SQL, True),
    ("content_ratings", reports.CONTENT_RATINGS_SQL, False),
    ("top_categories", reports.TOP_CATEGORIES_SQL, True),
    ("standup_by_country", reports.STANDUP_BY_COUNTRY_SQL, False),
    ("top_movie_actors", reports.TOP_MOVIE_ACTORS_SQL, True),
    ("top_tv_actors", reports.TOP_TV_ACTORS_SQL, True),
    ("top_movie_directors", reports.TOP_MOVIE_DIRECTORS_SQL, True),
    ("top_directors_in_country", reports.TOP_DIRECTORS_IN_COUNTRY_SQL, True),
    ("tv_season_rows", reports.TV_SEASON_ROWS_SQL, True),
    ("tv_season_counts", reports.TV_SEASON_COUNTS_SQL, True),
    ("scan_active_table", reports.SCAN_ACTIVE_TABLE_SQL, False),
    ("latest_active_snapshot", reports.LATEST_ACTIVE_SNAPSHOT_SQL, False),
    ("run_all_reports", reports.RUN_ALL_REPORTS_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, folder_name, name, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duck_for(folder).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)
    if ordered:
        assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_country_listing_is_sorted_by_country(spark, sf001):
    rows = queries.content_by_country(spark, sf001).collect()
    countries = [r.country for r in rows]
    assert countries == sorted(countries)


def test_standup_listing_is_sorted_by_country(spark, sf001):
    rows = queries.standup_by_country(spark, sf001).collect()
    countries = [r.country for r in rows]
    assert countries == sorted(countries)


def test_limits_plan_as_bounded_top_k(spark, sf001):
    plan = queries.top_movie_actors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan

"""Distinct titles of date ranges against exact counts, on the feeds and on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelbase.operators import store
from reelbase.plans import queries, title_counts
from reelbase.sources import feeds
from reelbase.sources.tables import read_table


def test_weekly_titles(spark, sf001):
    got = {r.last_date: r for r in queries.weekly_distinct_titles(spark, sf001).collect()}
    titles = feeds.with_feed_date(read_table(spark, sf001, "title_feed"), read_table(spark, sf001, "feed_files"))
    daily = {r.feed_date: set(r.ids) for r in titles.groupBy("feed_date").agg(F.collect_set("show_id").alias("ids")).collect()}
    assert set(got) == {date for date in daily if date}
    for last, row in got.items():
        exact = len(set().union(*(daily.get(last - dt.timedelta(n), ()) for n in range(7))))
        assert row.first_date == last - dt.timedelta(6)
        assert abs(row.est - exact) <= 0.025 * exact + 1


def test_corrected_dates_and_odd_ranges(spark):
    day = [dt.date(2024, 1, n) for n in range(1, 8)]
    table = store.create_database(spark, "title_counts") + ".sketches"
    title_counts.create_sketch_table(spark, table)
    schema = "show_id string, feed_date date"
    rows = [("a", day[0]), ("b", day[0]), ("b", day[1]), ("c", day[1]), (None, day[2]), ("z", None), ("d", day[3])]
    for _ in range(2):
        title_counts.store_sketches(spark, table, spark.createDataFrame(rows, schema))
    title_counts.store_sketches(spark, table, spark.createDataFrame([("a", day[3]), ("a", day[3])], schema))
    ranges = [(day[0], day[1]), (day[0], day[1]), (day[0], day[6]), (day[2], day[2]), (day[5], day[6]), (day[1], day[0]), (None, day[0])]
    got = title_counts.distinct_titles(spark.table(table), spark.createDataFrame(ranges, "first_date date, last_date date"))
    assert sorted(map(tuple, got.collect())) == [
        (day[0], day[1], 3), (day[0], day[6], 3), (day[2], day[2], 0), (day[5], day[6], 0),
    ]
    assert all("sketches" in file for file in spark.table(table).inputFiles())

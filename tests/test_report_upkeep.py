"""Reports kept up to date load by load against the same reports over whole tables. The feeds are made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from reelbase.plans import report_upkeep, reports
from tests.conftest import data_dir
from tests.test_replays import feeds


def whole(active):
    """Lines of all reports with their copies, each report over all rows."""
    lines = reports.report_lines(reports.scan_active_table(active)).groupBy("report", "line").agg(F.count(F.lit(1)).alias("n"))
    return Counter({(r.report, r.line): r.n for r in lines.collect()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_add_up_to_the_reports(spark, folder):
    active = spark.read.parquet(f"{data_dir(folder)}/catalog_active.parquet")
    parts = report_upkeep.report_parts(reports.scan_active_table(active))
    assert {(r.report, r.line): r.copies for r in report_upkeep.report_lines(parts).collect()} == whole(active)
    some = F.col("created_date") >= "2020-12-30"
    assert {(r.report, r.line): r.copies for r in report_upkeep.report_lines(parts.where(some)).collect()} == whole(active.where(some))


def test_reports_without_rows(spark):
    active = spark.read.parquet(f"{data_dir('odd')}/catalog_active.parquet").limit(0)
    assert [(r.seq, r.n) for r in report_upkeep.report_sizes(active).orderBy("seq").collect()] == [(i, 0) for i in range(1, 17)]

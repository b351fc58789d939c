"""Physical plans: pruned scans, partition filters, no Python rows or cartesian products."""

from pyspark.sql import functions as F

from reelbase.operators import store
from reelbase.plans import queries, reports
from reelbase.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(queries.top_movie_actors(spark, sf001))
    assert "ReadSchema: struct<type:string,star_cast:string,status:string>" in plan
    assert "EqualTo(status,A)" in plan and "StringContains(type,Movie)" in plan


def test_validation_has_no_cartesian_product_or_python(spark, sf001):
    for df in (queries.validate_feed(spark, sf001), queries.reject_summary_by_date(spark, sf001),
               queries.latest_active_snapshot(spark, sf001), queries.actor_pairs(spark, sf001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_recent_loads_prune_partitions(spark, sf001):
    database = store.create_database(spark, "plans")
    tables = store.CatalogTables.in_database(database)
    store.create_tables(spark, tables)
    store.load_prior_state(
        spark, tables, read_table(spark, sf001, "catalog_active"), read_table(spark, sf001, "catalog_history")
    )
    recent = store.filter_recent_loads(spark.table(tables.active), "2021-01-04", 7)
    plan = plan_of(recent)
    assert "PartitionFilters: [isnotnull(created_date" in plan
    assert recent.where(F.col("created_date") < F.lit("2020-12-28").cast("date")).count() == 0


def test_top_k_reports_plan_as_bounded_sorts(spark, sf001):
    active = queries.scan_active_table(spark, sf001)
    for report in (reports.top_movie_actors, reports.oldest_content, reports.tv_season_counts):
        assert "TakeOrderedAndProject" in plan_of(report(active))

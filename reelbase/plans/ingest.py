"""Landing newly delivered feed files exactly once.

The landing table is append-only in effect: each file's rows form their own
partition (by feed date and file name), written with dynamic partition overwrite,
so landing a file twice replaces its partition instead of duplicating it. A
landed-files log records each file after its rows are written; a restart lands
every delivered file missing from the log, which includes a file whose rows were
written just before a stop but never logged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.store import dynamic_partition_overwrite

LANDING_COLUMNS = ["kind", "show_id", "status", "title", "feed_date", "file_name"]


def create_landing_tables(spark: SparkSession, landing: str, landed_log: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {landing} (kind STRING, show_id STRING, status STRING, title STRING, "
        "feed_date DATE, file_name STRING) USING parquet PARTITIONED BY (feed_date, file_name)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {landed_log} (file_name STRING, delivered_at TIMESTAMP, landed_at TIMESTAMP) "
        "USING parquet"
    )


def files_to_land(spark: SparkSession, feed_files: DataFrame, landed_log: str, delivered_by: str) -> DataFrame:
    """Manifest rows delivered by ``delivered_by`` that the log does not list as landed."""
    landed = spark.table(landed_log).select("file_name")
    due = feed_files.where(F.col("delivered_at") <= F.lit(delivered_by).cast("timestamp"))
    return due.join(landed, "file_name", "left_anti")


def land_rows(
    spark: SparkSession, title_feed: DataFrame, status_feed: DataFrame, files: DataFrame, landing: str
) -> None:
    """Write the rows of ``files`` into the landing table, one partition per file."""
    names = files.select("file_name", "kind", "feed_date")
    titles = title_feed.join(names.where(F.col("kind") == "titles"), title_feed["feed_file"] == names["file_name"]).select(
        "kind", "show_id", F.lit(None).cast("string").alias("status"), "title", "feed_date", "file_name"
    )
    status = status_feed.join(names.where(F.col("kind") == "status"), status_feed["feed_file"] == names["file_name"]).select(
        "kind", "show_id", "status", F.lit(None).cast("string").alias("title"), "feed_date", "file_name"
    )
    rows = titles.unionByName(status)
    with dynamic_partition_overwrite(spark):
        rows.select(*LANDING_COLUMNS).write.insertInto(landing, overwrite=True)


def record_landed(spark: SparkSession, files: DataFrame, landed_log: str) -> None:
    files.select(
        "file_name", "delivered_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("landed_at")
    ).write.insertInto(landed_log)


def ingest_new_files(
    spark: SparkSession,
    title_feed: DataFrame,
    status_feed: DataFrame,
    feed_files: DataFrame,
    landing: str,
    landed_log: str,
    delivered_by: str,
) -> DataFrame:
    """Land every file delivered by ``delivered_by`` and not landed yet; returns those files.

    The file list is checkpointed first, so the rows written and the files logged
    are the same set even if the log changes meanwhile.
    """
    new = files_to_land(spark, feed_files, landed_log, delivered_by).checkpoint()
    if not new.isEmpty():
        land_rows(spark, title_feed, status_feed, new, landing)
        record_landed(spark, new, landed_log)
    return new


def catalog_sql_view(spark: SparkSession, active: DataFrame, sql: str, view: str = "catalog") -> DataFrame:
    """Run an analyst's SQL text over the active catalog registered as temporary view ``view``."""
    active.createOrReplaceTempView(view)
    return spark.sql(sql)


# An example of analyst SQL over the view: titles per type and rating.
EXAMPLE_CATALOG_SQL = (
    "SELECT type, rating, count(DISTINCT show_id) AS titles FROM catalog GROUP BY type, rating"
)
CATALOG_SQL_VIEW_SQL = (
    "SELECT type, rating, count(DISTINCT show_id) AS titles FROM catalog_active WHERE status = 'A' "
    "GROUP BY type, rating"
)
INGEST_NEW_FILES_SQL = """
WITH files AS (SELECT * FROM feed_files
               WHERE delivered_at > TIMESTAMPTZ '2021-01-31 00:00:00+00'
                 AND delivered_at <= TIMESTAMPTZ '2021-02-15 00:00:00+00')
SELECT 'titles' AS kind, f.file_name, f.feed_date, t.show_id, CAST(NULL AS VARCHAR) AS status, t.title
FROM title_feed t JOIN files f ON t.feed_file = f.file_name WHERE f.kind = 'titles'
UNION ALL
SELECT 'status', f.file_name, f.feed_date, s.show_id, s.status, CAST(NULL AS VARCHAR)
FROM status_feed s JOIN files f ON s.feed_file = f.file_name WHERE f.kind = 'status'
"""

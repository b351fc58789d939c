"""Taking titles out of the active table between loads.

Rows move from the active to the history table. A stop at any point neither loses nor
doubles rows: the new contents of the partitions concerned are first written aside and
noted in a journal table; then both tables take them over, which may be repeated at will;
last, the journal notes the move as done. A later run first finishes what the journal holds open.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators import store
from reelbase.sources.feeds import with_feed_date
from reelbase.sources.schemas import STORED_COLUMNS


def last_reported_inactive(status_feed: DataFrame, feed_files: DataFrame, until: str) -> DataFrame:
    """Ids of titles whose statuses on their last feed date up to ``until`` are all ``I``."""
    known = with_feed_date(status_feed.where(F.col("status").isin("A", "I")), feed_files)
    dated = known.where((F.col("feed_date") <= F.lit(until).cast("date")) & F.col("show_id").isNotNull())
    last = F.max(F.struct("feed_date", (F.col("status") == "A").alias("active"))).alias("last")
    return dated.groupBy("show_id").agg(last).where("NOT last.active").select("show_id")


def _journal(tables: store.CatalogTables) -> str:
    return f"{tables.active}_withdrawals"


def stage_withdrawal(spark: SparkSession, tables: store.CatalogTables, ids: DataFrame) -> str | None:
    """Writes aside what the partitions of the titles ``ids`` shall hold; returns the new table, or None if no row moves."""
    moved = spark.table(tables.active).join(ids, "show_id", "left_semi")
    dates = [row.created_date for row in moved.select("created_date").distinct().collect()]
    if not dates:
        return None
    active, history = (spark.table(t).where(F.col("created_date").isin(dates)) for t in (tables.active, tables.history))
    archived = history.unionByName(active.join(ids, "show_id", "left_semi").withColumn("status", F.lit("I")))
    staged = f"{tables.active}_moving_{uuid.uuid4().hex}"
    kept = active.join(ids, "show_id", "left_anti").select(*STORED_COLUMNS, F.lit("active").alias("table_name"))
    kept.unionByName(archived.select(*STORED_COLUMNS, F.lit("history").alias("table_name"))).write.partitionBy("table_name").saveAsTable(staged)
    spark.createDataFrame([(staged, False)], "staged string, done boolean").write.insertInto(_journal(tables))
    return staged


def finish_withdrawals(spark: SparkSession, tables: store.CatalogTables) -> None:
    """Lets both tables take over what the journal holds open."""
    journal = spark.table(_journal(tables)).groupBy("staged").agg(F.bool_or("done").alias("done"))
    for row in journal.where("NOT done").collect():
        staged = spark.table(row.staged)
        dates = {str(r.created_date) for r in staged.select("created_date").distinct().collect()}
        for name, table in (("history", tables.history), ("active", tables.active)):
            rows = staged.where(F.col("table_name") == name).select(*STORED_COLUMNS)
            held = {str(r.created_date) for r in rows.select("created_date").distinct().collect()}
            with store.dynamic_partition_overwrite(spark):
                rows.write.insertInto(table, overwrite=True)
            store.drop_partitions(spark, table, sorted(dates - held))
        spark.createDataFrame([(row.staged, True)], "staged string, done boolean").write.insertInto(_journal(tables))


def withdraw_titles(spark: SparkSession, tables: store.CatalogTables, ids: DataFrame) -> None:
    """Moves every active row of the titles ``ids`` to history with status ``I``; other rows stay as they are.

    ``ids`` must not derive from the stored tables. No other load may run between a stop and the next withdrawal.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_journal(tables)} (staged STRING, done BOOLEAN) USING parquet")
    finish_withdrawals(spark, tables)
    staged = stage_withdrawal(spark, tables, ids)
    if staged:
        finish_withdrawals(spark, tables)
        spark.sql(f"DROP TABLE {staged}")


WITHDRAW_INACTIVE_TITLES_SQL = """
WITH s AS (SELECT s.show_id, s.status, f.feed_date FROM status_feed s JOIN feed_files f ON s.feed_file = f.file_name
           WHERE s.status IN ('A', 'I') AND f.feed_date <= DATE '2021-02-28'),
w AS (SELECT show_id FROM s WHERE feed_date = (SELECT max(feed_date) FROM s o WHERE o.show_id = s.show_id)
      GROUP BY 1 HAVING bool_and(status = 'I'))
SELECT 'active' AS table_name, * FROM catalog_active WHERE show_id NOT IN (SELECT show_id FROM w)
UNION ALL SELECT 'history', * REPLACE ('I' AS status) FROM catalog_active WHERE show_id IN (SELECT show_id FROM w)
UNION ALL SELECT 'history', * FROM catalog_history
"""

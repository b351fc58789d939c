"""The stored catalog tables and the merges that maintain them.

Tables live in the session catalog, are stored as Parquet and are partitioned by
load date (``created_date``; ``feed_date`` for rejects), so a day's merge reads
and rewrites only that day's partition and expiry drops whole partitions.

Every write is safe to rerun: a merge recomputes the day's partition from the
stored rows and the batch and replaces that partition only (dynamic partition
overwrite). Before overwriting, the merged rows are checkpointed to the session's
checkpoint folder, which cuts the lineage to the partition being replaced, so a
lost executor recomputes from the checkpoint rather than from files the overwrite
has already removed.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.functions.columns import year_from_text
from reelbase.sources.schemas import FEED_COLUMNS, STORED_COLUMNS

#: Files that a merge of several dates writes for each.
FILES_PER_DATE = 4
_TYPES = {"release_year": "INT", "created_date": "DATE", "feed_date": "DATE"}
REJECT_COLUMNS = FEED_COLUMNS + ["rejected_data", "feed_date"]
#: Columns and partition of the tables that keep the reports up to date.
REPORT_TABLES = {
    "report_parts": ("report STRING, section INT, label STRING, key ARRAY<STRING>, n BIGINT, value INT", "created_date"),
    "report_lines": ("report STRING, line STRING, copies BIGINT", "feed_date"),
    "report_changes": ("report STRING, line STRING, change BIGINT", "feed_date"),
}


@dataclass(frozen=True)
class CatalogTables:
    """Names of the loader's tables in the session catalog."""

    active: str
    history: str
    rejects: str
    load_log: str
    active_expired: str = ""
    active_preload: str = ""
    history_preload: str = ""
    report_parts: str = ""
    report_lines: str = ""
    report_changes: str = ""

    @classmethod
    def in_database(cls, database: str) -> "CatalogTables":
        return cls(
            active=f"{database}.catalog_active",
            history=f"{database}.catalog_history",
            rejects=f"{database}.feed_rejects",
            load_log=f"{database}.load_log",
            active_expired=f"{database}.catalog_active_expired",
            active_preload=f"{database}.catalog_active_preload",
            history_preload=f"{database}.catalog_history_preload",
            report_parts=f"{database}.report_parts",
            report_lines=f"{database}.report_lines",
            report_changes=f"{database}.report_changes",
        )

    def stored_tables(self) -> list[str]:
        return [t for t in (self.active, self.history, self.active_expired, self.active_preload, self.history_preload) if t]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; the loader keeps its state there."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def create_database(spark: SparkSession, label: str) -> str:
    """Create a new, empty database under the checkpoint folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{checkpoint_root(spark)}/reelbase_tables/{name}'")
    return name


def _ddl(columns: list[str]) -> str:
    return ", ".join(f"`{c}` {_TYPES.get(c, 'STRING')}" for c in columns)


def create_tables(
    spark: SparkSession, tables: CatalogTables, prior: tuple[DataFrame, DataFrame] | None = None
) -> None:
    """Create the active, history, rejects and load-log tables if they do not exist.

    New tables are filled from ``prior``, the active and history rows of an earlier state. The load log
    comes last, so a run that stopped before it existed is filled anew by the next.
    """
    for name in tables.stored_tables():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(STORED_COLUMNS)}) USING parquet PARTITIONED BY (created_date)"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {tables.rejects} ({_ddl(REJECT_COLUMNS)}) USING parquet PARTITIONED BY (feed_date)"
    )
    for name, (columns, date) in REPORT_TABLES.items():
        if getattr(tables, name):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {getattr(tables, name)} ({columns}, {date} DATE) USING parquet PARTITIONED BY ({date})")
    if prior is not None and not spark.catalog.tableExists(tables.load_log):
        load_prior_state(spark, tables, *prior)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {tables.load_log} (feed_date DATE, finished_at TIMESTAMP, run_id STRING) USING parquet"
    )


def load_prior_state(spark: SparkSession, tables: CatalogTables, active: DataFrame, history: DataFrame) -> None:
    """Fill freshly created tables with a prior stored state (stored layout)."""
    active.select(*STORED_COLUMNS).write.insertInto(tables.active, overwrite=True)
    history.select(*STORED_COLUMNS).write.insertInto(tables.history, overwrite=True)


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite only the partitions a write touches; restores the caller's setting."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def to_stored_layout(rows: DataFrame, load_date: str, status: str | Column | None = None) -> DataFrame:
    """Feed rows in the stored layout: ``cast`` as ``star_cast``, the load date stamped.

    ``release_year`` is read as an int if it is still text. ``status`` is a
    constant, a column, or taken from the rows.
    """
    year = F.col("release_year")
    if dict(rows.dtypes)["release_year"] == "string":
        year = year_from_text(year)
    if status is None:
        status_col = F.col("status")
    elif isinstance(status, str):
        status_col = F.lit(status)
    else:
        status_col = status
    out = rows.select(
        *[
            year.alias(c) if c == "release_year" else F.col("cast").alias("star_cast") if c == "star_cast" else F.col(c)
            for c in STORED_COLUMNS[:-2]
        ],
        status_col.cast("string").alias("status"),
        _date(load_date).alias("created_date"),
    )
    return out


def filter_recent_loads(stored: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Stored rows loaded on or after ``as_of - days`` (no upper bound).

    On a table partitioned by ``created_date`` this is a partition filter.
    """
    return stored.where(F.col("created_date") >= F.date_sub(_date(as_of), days))


def anti_join_history(raw_titles: DataFrame, stored_active: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Raw feed rows whose id equals no id loaded into the active table recently.

    No validation: invalid rows qualify, and so do NULL ids, which never equal.
    """
    recent = filter_recent_loads(stored_active, as_of, days).select("show_id").distinct()
    return raw_titles.join(recent, "show_id", "left_anti")


def archive_rows(
    raw_titles: DataFrame, status: DataFrame, stored_active: DataFrame, as_of: str, days: int = 7
) -> DataFrame:
    """Rows to archive for ``as_of``: the anti-join, left-joined to the day's status rows."""
    candidates = anti_join_history(raw_titles, stored_active, as_of, days)
    with_status = candidates.join(status.select("show_id", "status"), "show_id", "left")
    return to_stored_layout(with_status, as_of)


def replace_all(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make the table hold exactly ``rows``, which name its columns."""
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def replace_date(spark: SparkSession, table: str, rows: DataFrame, date: str) -> None:
    """Make one date's partition of the table hold exactly ``rows``, which come without the date; no rows, no partition.

    The rows are dealt into files of a useful size: a day's few rows would otherwise take a file for every task.
    """
    *columns, part = spark.table(table).columns
    rows.select(*columns).hint("rebalance").createOrReplaceTempView(view := f"rows_{uuid.uuid4().hex}")
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({part} = DATE '{date}') SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def replace_dates(spark: SparkSession, table: str, rows: DataFrame, dates: list[str]) -> None:
    """``replace_date`` for several dates in one write. ``rows`` name their date and don't derive from the table's rows of these dates.

    Stored rows of the dates are dropped first, so other writers of the session need no overwrite mode.
    """
    *_, part = spark.table(table).columns
    for date in sorted(set(dates) & set(partition_dates(spark, table))):
        drop_partition(spark, table, date)
    rows.select(*spark.table(table).columns).hint("rebalance", part).write.insertInto(table)


def drop_partition(spark: SparkSession, table: str, date: str) -> None:
    *_, part = spark.table(table).columns
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({part} = DATE '{date}')")


def merge_day(
    spark: SparkSession, table: str, batch: DataFrame, load_date: str, null_safe_ids: bool = False
) -> None:
    """Replace the stored rows sharing ``(show_id, created_date)`` with a batch row; add the batch.

    All batch rows carry ``created_date = load_date``, so only that partition is read
    and rewritten; rows of other dates are never touched. With ``null_safe_ids`` a
    NULL id in the batch replaces stored NULL ids of that date. The first load of a date has
    nothing to merge with and is written as it is.
    """
    if load_date not in partition_dates(spark, table):
        replace_date(spark, table, batch, load_date)
        return
    stored = spark.table(table).where(F.col("created_date") == _date(load_date))
    ids = batch.select(F.col("show_id").alias("batch_id")).distinct()
    cond = stored["show_id"].eqNullSafe(ids["batch_id"]) if null_safe_ids else stored["show_id"] == ids["batch_id"]
    kept = stored.join(ids, cond, "left_anti")
    merged = kept.unionByName(batch.select(*STORED_COLUMNS)).checkpoint(eager=True)
    replace_date(spark, table, merged, load_date)


def merge_dates(spark: SparkSession, table: str, batch: DataFrame, null_safe_ids: bool = False) -> None:
    """``merge_day`` for a batch spanning several load dates, in one overwrite.

    Only the partitions of the load dates present in the batch are read and
    rewritten. The dates are collected first (one small row per date).
    """
    dates = [r.created_date for r in batch.select("created_date").distinct().collect()]
    if not dates:
        return
    stored = spark.table(table).where(F.col("created_date").isin(dates))
    keys = batch.select(F.col("show_id").alias("batch_id"), F.col("created_date").alias("batch_date")).distinct()
    same_id = stored["show_id"].eqNullSafe(keys["batch_id"]) if null_safe_ids else stored["show_id"] == keys["batch_id"]
    kept = stored.join(keys, same_id & (stored["created_date"] == keys["batch_date"]), "left_anti")
    merged = kept.unionByName(batch.select(*STORED_COLUMNS)).checkpoint(eager=True)
    # A date's rows are brought together, else every task would write a file of every date.
    dealt = merged.select(*STORED_COLUMNS).repartition("created_date", F.pmod(F.xxhash64("show_id"), F.lit(FILES_PER_DATE)))
    with dynamic_partition_overwrite(spark):
        dealt.write.insertInto(table, overwrite=True)


def replace_rejects(spark: SparkSession, table: str, rejects: DataFrame, feed_date: str) -> None:
    """Make the rejects table hold exactly ``rejects`` for ``feed_date``; other dates untouched.

    The rejects never derive from the rejects table itself, so no checkpoint is
    needed before the overwrite.
    """
    replace_date(spark, table, rejects, feed_date)


def partition_dates(spark: SparkSession, table: str) -> list[str]:
    """Load dates present as partitions (partition names only, never rows)."""
    values = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted(v for v in values if v != "__HIVE_DEFAULT_PARTITION__")


def copy_partitions(spark: SparkSession, source: str, target: str, dates: list[str]) -> None:
    """Make the ``dates`` partitions of ``target`` hold the rows ``source`` has for them."""
    if not dates:
        return
    rows = spark.table(source).where(F.col("created_date").isin([dt.date.fromisoformat(d) for d in dates]))
    if rows.isEmpty():
        return
    with dynamic_partition_overwrite(spark):
        rows.select(*STORED_COLUMNS).write.insertInto(target, overwrite=True)


def drop_partitions(spark: SparkSession, table: str, dates: list[str]) -> None:
    for value in dates:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (created_date = DATE '{value}')")


def expire_loads(
    spark: SparkSession, table: str, as_of: str, days: int = 7, keep_in: str | None = None
) -> list[str]:
    """Drop the load-date partitions older than ``as_of - days``; returns the dropped dates.

    With ``keep_in``, the expiring partitions are first copied into that table, so
    a later reload of an earlier date can put them back.
    """
    cutoff = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    expiring = [d for d in partition_dates(spark, table) if dt.date.fromisoformat(d) < cutoff]
    if keep_in:
        copy_partitions(spark, table, keep_in, expiring)
    drop_partitions(spark, table, expiring)
    return expiring


def stacked_tables(spark: SparkSession, tables: CatalogTables) -> DataFrame:
    """Active and history rows in one DataFrame, labelled by ``table_name``."""
    return (
        spark.table(tables.active).select(F.lit("active").alias("table_name"), *STORED_COLUMNS)
        .unionByName(spark.table(tables.history).select(F.lit("history").alias("table_name"), *STORED_COLUMNS))
    )

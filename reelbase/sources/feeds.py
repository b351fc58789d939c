"""Readers for the titles and status feeds.

Feeds arrive as delimited text files. A landed feed row keeps every value as its
file held it, plus ``feed_file``, the name of the file it came from; the delivery
manifest (``feed_files``) maps each file to its business ``feed_date`` and its
arrival time ``delivered_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.functions.columns import year_from_text
from reelbase.sources.schemas import FEED_COLUMNS, STATUS_SCHEMA, TITLES_SCHEMA, TITLES_TEXT_SCHEMA


def read_titles_csv(spark: SparkSession, path: str, raw_text: bool = False) -> DataFrame:
    """Read titles CSV files with a header and the fixed titles schema.

    ``"`` is both the quote and its escape, so quoted commas and ``""`` survive.
    Parsing is permissive: an unparsable year becomes NULL and the row is kept.
    With ``raw_text=True`` every column, the year included, is kept as text.
    """
    return (
        spark.read.schema(TITLES_TEXT_SCHEMA if raw_text else TITLES_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_status_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read two-column status CSV files (``show_id``, ``status``)."""
    return (
        spark.read.schema(STATUS_SCHEMA)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_feed_date(rows: DataFrame, feed_files: DataFrame, *extra: str) -> DataFrame:
    """Attach ``feed_date`` (and any ``extra`` manifest columns) to landed feed rows.

    A left join on ``feed_file = file_name``: rows of files missing from the manifest
    keep a NULL feed date. The manifest has one row per delivered file, so the
    planner broadcasts it when its size statistics are small and shuffles otherwise.
    """
    manifest = feed_files.select(F.col("file_name").alias("feed_file"), "feed_date", *extra)
    return rows.join(manifest, "feed_file", "left")


def read_title_feed(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Landed titles rows with the fixed schema and their feed date.

    ``release_year`` becomes an int when its text is an optional ``-`` and ASCII
    digits, else NULL; every other value stays exactly as sent.
    """
    rows = title_feed.select(
        *[year_from_text("release_year").alias(c) if c == "release_year" else F.col(c) for c in FEED_COLUMNS],
        "feed_file",
    )
    return with_feed_date(rows, feed_files).select(*FEED_COLUMNS, "feed_file", "feed_date")


def is_header_line() -> F.Column:
    """A status row that is the file's header line carried as data."""
    return (F.col("show_id") == "show_id") & (F.col("status") == "status")


def read_status_feed(status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Landed status rows without header lines, with their feed date; values as sent."""
    rows = status_feed.where(~F.coalesce(is_header_line(), F.lit(False)))
    return with_feed_date(rows, feed_files).select("show_id", "status", "feed_file", "feed_date")


def feed_batch(rows: DataFrame, feed_files: DataFrame, feed_date: str, kind: str | None = None) -> DataFrame:
    """Rows of the files whose business date is ``feed_date`` .

    A date has a few files. Their names are looked up first, so that the filter reaches the scan.
    """
    files = feed_files.where(F.col("feed_date") == F.lit(feed_date).cast("date"))
    if kind is not None:
        files = files.where(F.col("kind") == kind)
    names = [row.file_name for row in files.select("file_name").distinct().collect()]
    return rows.where(F.col("feed_file").isin(names))

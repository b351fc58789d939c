"""How many different titles the feeds of any range of dates held, from one small stored sketch per date.

Daily counts can't be added up, since most titles come again every day. Sketches can: the union of the days'
sketches is the sketch of all their titles. A range so costs one sketch of at most 16 KB per date, however large
the feeds, and a date is read again only when it is corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.store import dynamic_partition_overwrite

#: Binary logarithm of a sketch's registers. With 14 the standard error is 0.8 %, so nearly all counts are within 2.5 %.
REGISTERS_LOG = 14


def create_sketch_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (titles BINARY, feed_date DATE) USING parquet PARTITIONED BY (feed_date)")


def store_sketches(spark: SparkSession, table: str, dated_titles: DataFrame) -> None:
    """Store the sketch of every feed date in the rows (``show_id``, ``feed_date``), in place of an earlier one.

    The rows must hold a date's whole feed. Rows without a date are left out, and titles without an id don't count.
    """
    daily = dated_titles.where(F.col("feed_date").isNotNull()).groupBy("feed_date").agg(
        F.hll_sketch_agg("show_id", REGISTERS_LOG).alias("titles")
    )
    # The few sketches go into one task, so that a date has one file.
    with dynamic_partition_overwrite(spark):
        daily.select("titles", "feed_date").coalesce(1).write.insertInto(table, overwrite=True)


def distinct_titles(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """first_date, last_date (both inclusive) and est, the estimated number of different titles, of every range.

    Ranges with no stored date have 0. Repeated ranges give one row, and ranges that lack a date or end before they
    start give none.
    """
    asked = ranges.select("first_date", "last_date").distinct().where(F.col("first_date") <= F.col("last_date"))
    days = asked.withColumn("feed_date", F.explode(F.sequence("first_date", "last_date")))
    united = days.join(sketches, "feed_date", "left").groupBy("first_date", "last_date").agg(F.hll_union_agg("titles").alias("titles"))
    return united.select("first_date", "last_date", F.coalesce(F.hll_sketch_estimate("titles"), F.lit(0)).alias("est"))


def trailing_ranges(sketches: DataFrame, days: int) -> DataFrame:
    """For every stored date, the range of so many days that ends with it."""
    return sketches.select(F.date_sub("feed_date", days - 1).alias("first_date"), F.col("feed_date").alias("last_date"))

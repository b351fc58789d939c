"""The sixteen catalog reports kept up to date load by load.

A report over the whole active table would read every retained load date after every load. Instead each load date has
its *parts*: what its rows add to each report, counted by key. A load counts only its own date, expiry drops a
date's parts, and the reports follow from adding up the parts of the dates that are left.

After each load the reports' lines are stored under the feed date, together with what changed in them. Both replace
what the date had stored before, and the lines to compare with are those of the date before it, so loading a date again
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbase.functions.columns import list_items, parse_date_added, person_items
from reelbase.operators import store
from reelbase.plans.reports import REPORTS, TOP_K, scan_active_table

#: Reports whose rows are a key and a number.
COUNTED = [
    "content_growth_by_year", "peak_month", "top_categories", "top_movie_actors", "top_tv_actors", "top_movie_directors",
    "top_directors_in_country", "tv_season_rows", "tv_season_counts",
]
#: Reports of single titles of which only the earliest appear.
EARLIEST = ["peak_month_titles", "oldest_content"]
#: Reports cut to their leading rows.
LIMITED = [*EARLIEST, "peak_month", "top_movie_actors", "top_tv_actors", "top_movie_directors", "tv_season_rows", "tv_season_counts"]


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("null"))


@lru_cache(1)
def _entries() -> Column:
    """What one active row adds to the reports: report, label (its line without a number), sort key, section and value.

    Putting together so large an expression takes as long as a small load, so it is kept.
    """
    day, month, year = F.col("added").cast("string"), F.month("added"), F.year("added")
    title, country, release = F.col("title"), F.col("country"), F.col("release_year")

    def entry(report: str, *cells: Column, key: list[Column] | None = None, section: Column | None = None, value: Column | None = None) -> Column:
        return F.struct(
            F.lit(report).alias("report"), F.concat_ws("|", *map(_text, cells)).alias("label"),
            (F.array(*key) if key else F.lit(None)).cast("array<string>").alias("key"),
            (F.lit(None) if section is None else section).cast("int").alias("section"),
            (F.lit(None) if value is None else value).cast("int").alias("value"),
        )

    def each(items: Column, report: str, when: Column) -> Column:
        found = F.transform(items, lambda item: entry(report, item, key=[item]))
        return F.when(when & items.isNotNull(), found).otherwise(F.array())

    placed, movie = country != "", F.col("type") == "Movie"
    seasons = (F.col("type") == "TV Show") & F.col("duration").contains("Season")
    stated = F.regexp_extract("duration", r"([0-9]+) Season", 1).try_cast("int")
    single = F.array_compact(F.array(
        entry("content_types", F.col("type")),
        entry("content_growth_by_year", year),
        F.when(month.isNotNull(), entry("peak_month", month, key=[F.lpad(month.cast("string"), 2, "0")])),
        F.when(month.isNotNull(), entry("peak_month_titles", title, day, month, key=[day, title], section=month)),
        entry("oldest_content", title, day, key=[day, title]),
        F.when(placed, entry("content_by_country", country, title)),
        F.when(placed, entry("content_by_country_and_title", country, title)),
        entry("content_ratings", title, F.col("rating")),
        F.when(seasons, entry("tv_season_rows", title, key=[title])),
        F.when(seasons, entry("tv_season_counts", title, key=[title], value=stated)),
    ))
    standup = F.transform(
        F.filter(list_items("listed_in"), lambda item: item.contains("Stand-Up Comedy")),
        lambda item: entry("standup_by_country", title, country, release),
    )
    cast, directors = person_items("star_cast"), person_items("director")
    return F.concat(
        single, each(list_items("listed_in"), "top_categories", F.lit(True)), F.when(placed & standup.isNotNull(), standup).otherwise(F.array()),
        each(cast, "top_movie_actors", F.col("type").contains("Movie")), each(cast, "top_tv_actors", F.col("type").contains("TV Show")),
        each(directors, "top_movie_directors", movie), each(directors, "top_directors_in_country", movie & country.contains("India")),
    )


def report_parts(active: DataFrame) -> DataFrame:
    """What the active rows of each load date add to every report, in one scan: n rows and the greatest value per key."""
    dated = active.withColumn("added", parse_date_added("date_added"))
    rows = dated.select("created_date", F.explode(_entries()).alias("entry")).select("created_date", "entry.*")
    return rows.groupBy("report", "section", "label", "key", "created_date").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))


def report_lines(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The lines of all reports with the number of their copies, from the parts of any load dates.

    With ``keys``, such as a feed date, each of their values has reports of its own.
    """
    merged = parts.groupBy(*keys, "report", "section", "label", "key").agg(F.sum("n").alias("n"), F.max("value").alias("value"))
    number = F.when(F.col("report") == "tv_season_counts", F.col("value")).otherwise(F.col("n"))
    counted, earliest = F.col("report").isin(COUNTED), F.col("report").isin(EARLIEST)
    lines = merged.select(
        *keys, "report", "section", "label", "key", F.when(~earliest, number).alias("number"),
        F.when(counted, F.concat_ws("|", "label", _text(number))).otherwise(F.col("label")).alias("line"),
        F.when(counted | (F.col("report") == "content_types"), 1).otherwise(F.col("n")).alias("copies"),
    )
    limited = F.col("report").isin(LIMITED)
    order = Window.partitionBy(*keys, "report", "section").orderBy(F.desc_nulls_last("number"), "key")
    leading = lines.where(limited).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_K)
    # At most TOP_K keys of each report and month are left, so they can be compared in one place.
    peak = F.max(F.when((F.col("report") == "peak_month") & (F.col("rank") == 1), F.col("label").cast("int"))).over(Window.partitionBy(F.lit(0), *keys))
    earlier = F.coalesce(F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    leading = leading.withColumns({"peak": peak, "copies": F.least("copies", TOP_K - earlier)}).where(
        (F.col("copies") > 0) & (F.col("section").isNull() | (F.col("section") == F.col("peak"))) & ((F.col("report") != "peak_month") | (F.col("rank") == 1))
    )
    columns = [*keys, "report", "line", "copies"]
    return lines.where(~limited).select(*columns).union(leading.select(*columns)).groupBy(*keys, "report", "line").agg(F.sum("copies").alias("copies"))


def report_sizes(active: DataFrame) -> DataFrame:
    """seq, report and n: how many rows each report has, empty ones included, from one scan of the active rows."""
    sizes = report_lines(report_parts(active)).groupBy("report").agg(F.sum("copies").alias("n"))
    names = active.sparkSession.createDataFrame([(seq, name) for seq, (name, _) in enumerate(REPORTS, 1)], "seq int, report string")
    return names.join(sizes, "report", "left").select("seq", "report", F.coalesce("n", F.lit(0)).alias("n"))


def _date(text: str | None) -> Column:
    return F.lit(text).cast("date")


def _stored_before(spark: SparkSession, table: str, feed_date: str) -> str | None:
    return max((d for d in store.partition_dates(spark, table) if d < feed_date), default=None)


def prepare_reports(spark: SparkSession, tables: store.CatalogTables, feed_date: str) -> None:
    """Before the first load: the parts of all load dates in the active table, and the reports as they stand."""
    if _stored_before(spark, tables.report_lines, feed_date) is None:
        active = scan_active_table(spark.table(tables.active))
        store.replace_all(spark, tables.report_parts, report_parts(active))
        held = F.col("created_date").isin([dt.date.fromisoformat(d) for d in store.partition_dates(spark, tables.active)])
        lines = report_lines(spark.table(tables.report_parts).where(held))
        store.replace_date(spark, tables.report_lines, lines, str(dt.date.fromisoformat(feed_date) - dt.timedelta(days=1)))


def update_reports(spark: SparkSession, tables: store.CatalogTables, loads: dict[str, list[str]], keep_lines: bool = False) -> None:
    """After loads and their expiry: the dates' own parts, the reports' lines after each load and what changed in them.

    ``loads`` names, for each feed date loaded since the last update, the load dates that the active table held after it.
    Lines older than those compared with and parts of expired dates are dropped, unless ``keep_lines`` says that earlier dates may be loaded again.
    """
    days = sorted(loads)
    loaded = spark.table(tables.active).where(F.col("created_date").isin([dt.date.fromisoformat(d) for d in days]))
    store.replace_dates(spark, tables.report_parts, report_parts(scan_active_table(loaded)), days)
    before = _stored_before(spark, tables.report_lines, days[0])
    # Each load's reports add up the parts of the load dates held then.
    after = F.array_compact(F.array(*(F.when(F.col("created_date").isin([dt.date.fromisoformat(d) for d in loads[day]]), _date(day)) for day in days)))
    parts = spark.table(tables.report_parts).withColumn("feed_date", F.explode(after))
    lines = report_lines(parts, ["feed_date"]).persist()
    # A load's lines are compared with those of the load before it.
    earlier = spark.table(tables.report_lines).where(F.col("feed_date") == _date(before)).unionByName(lines)
    following = F.coalesce(*(F.when(F.col("feed_date") == _date(one), _date(other)) for one, other in zip([before, *days], days)))
    changes = lines.select("feed_date", "report", "line", F.col("copies").alias("change")).union(
        earlier.select(following.alias("feed_date"), "report", "line", -F.col("copies")).where(F.col("feed_date").isNotNull())
    ).groupBy("feed_date", "report", "line").agg(F.sum("change").alias("change"))
    # The lines come last: they say that the dates' reports are complete.
    store.replace_dates(spark, tables.report_changes, changes.where(F.col("change") != 0), days)
    store.replace_dates(spark, tables.report_lines, lines, days)
    lines.unpersist()
    if not keep_lines:
        last, held = [before, *days][-2], loads[days[-1]]
        for table, old in ((tables.report_lines, lambda date: date < last), (tables.report_parts, lambda date: date not in held)):
            for date in filter(old, store.partition_dates(spark, table)):
                store.drop_partition(spark, table, date)

"""Watching the feeds from day to day: column profiles, titles that stay active, rows worth mending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.functions.columns import year_from_text
from reelbase.functions.sql_text import year_from_text_sql
from reelbase.operators import validation as v
from reelbase.sources.schemas import FEED_COLUMNS

#: ASCII white space.
SPACES = " \t\n\r\f\v"


def _dated(rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rows of files that the manifest lists, with their feed date."""
    return rows.join(feed_files.select(F.col("file_name").alias("feed_file"), "feed_date"), "feed_file")


def feed_profile(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per feed date and column: rows, gaps, distinct and new values, and the commonest value.

    Equal values are counted first, so later steps handle a row per distinct value and date.
    A value is new on the first date that has it in that column.
    """
    cells = _dated(title_feed, feed_files).select(
        "feed_date", F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_COLUMNS))).alias("cell")
    )
    counted = cells.groupBy("feed_date", "cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("feed_date").over(Window.partitionBy("column_name", "value"))
    known = F.col("value").isNotNull()
    blank = F.btrim("value", F.lit(SPACES)) == ""
    commonest = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "value")))
    return counted.withColumn("new", known & (F.col("feed_date") == first)).groupBy("feed_date", "column_name").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.count_if("new").alias("new_values"),
        commonest.alias("top"),
    ).select(
        "feed_date", "column_name", "n", "nulls", "blanks", "distinct_values", "new_values",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_n"),
    )


def title_survival(status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """For titles that became active in a week, how many are active in each later week.

    A title's weeks are gathered in one set, which has at most one entry per week of the feed.
    """
    def week(date: str) -> Column:
        return F.date_trunc("week", date).cast("date")

    active = _dated(status_feed.where((F.col("status") == "A") & F.col("show_id").isNotNull()), feed_files)
    weeks = active.where("feed_date IS NOT NULL").groupBy("show_id").agg(F.collect_set(week("feed_date")).alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = seen.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n"))
    last = feed_files.select(F.max(week("feed_date"))).scalar()
    grid = counts.where("weeks_later = 0").select(
        "cohort_week", F.explode(F.sequence(F.lit(0), (F.datediff(last, "cohort_week") / 7).cast("int"))).alias("weeks_later"),
        F.col("n").alias("size"),
    )
    n = F.coalesce("n", F.lit(0))
    return grid.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "size", n.alias("n"), (n / F.col("size")).alias("share")
    )


def _trimmed(column: str) -> Column:
    return F.btrim(column, F.lit(SPACES))


def _respelled(column: str, *labels: str) -> Column:
    """The trimmed text, in a label's own spelling if it differs from it in letter case only."""
    text = _trimmed(column)
    return F.coalesce(*(F.when(F.lower(text) == label.lower(), label) for label in labels), text)


def mended_titles(titles: DataFrame) -> DataFrame:
    """Title rows without stray spaces, odd letter case of the type or a year's ``.0``; other columns as sent."""
    return titles.withColumns({
        "show_id": _trimmed("show_id"),
        "type": _respelled("type", *v.VALID_TYPES),
        "release_year": F.regexp_replace(_trimmed("release_year"), r"\.0\z", ""),
    })


def recover_rejected_rows(title_feed: DataFrame, status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Feed rows that validation accepts only once both feeds are mended, as mended, for every feed date.

    A row whose id needs mending can't pass as sent, so one join on the mended id tells both outcomes.
    """
    def passes() -> Column:
        return v.field_outcome().isNull()

    status = _dated(status_feed, feed_files)
    sent = F.struct(F.col("show_id"), (F.col("status") == "A").alias("as_sent"), F.lit(False).alias("as_mended"))
    mended = F.struct(
        _trimmed("show_id").alias("show_id"), F.lit(False).alias("as_sent"), (_respelled("status", "A", "I") == "A").alias("as_mended")
    )
    active = (
        status.select("feed_date", F.explode(F.array(sent, mended)).alias("s")).select("feed_date", "s.*")
        .where("as_sent OR as_mended").groupBy("feed_date", "show_id")
        .agg(F.bool_or("as_sent").alias("as_sent"), F.bool_or("as_mended").alias("as_mended"))
    )
    titles = _dated(title_feed, feed_files)
    judged = titles.withColumn("sent_year", F.col("release_year")).withColumn("release_year", year_from_text("release_year"))
    judged = judged.withColumn("passed", passes()).withColumn("release_year", F.col("sent_year"))
    judged = mended_titles(judged).withColumn("release_year", year_from_text("release_year")).where(passes())
    return judged.join(active, ["feed_date", "show_id"]).where("as_mended AND NOT (passed AND as_sent)").select("feed_date", *FEED_COLUMNS)


# Reference SQL over the landed tables.
FEED_PROFILE_SQL = f"""
WITH c AS (
  {" UNION ALL ".join(
      f'''SELECT f.feed_date, '{c}' AS column_name, t."{c}" AS value FROM title_feed t JOIN feed_files f ON t.feed_file = f.file_name'''
      for c in FEED_COLUMNS)}),
g AS (SELECT feed_date, column_name, value, count(*) AS n FROM c GROUP BY ALL),
r AS (SELECT *, feed_date = min(feed_date) OVER (PARTITION BY column_name, value) AS fresh,
             row_number() OVER (PARTITION BY feed_date, column_name ORDER BY value IS NULL, n DESC, value) AS place FROM g)
SELECT feed_date, column_name, CAST(sum(n) AS BIGINT) AS n, CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (trim(value, ' \t\n\r\f\v') = ''), 0) AS BIGINT) AS blanks, count(value) AS distinct_values,
       count(value) FILTER (fresh) AS new_values, max(value) FILTER (place = 1) AS top_value,
       coalesce(max(n) FILTER (place = 1 AND value IS NOT NULL), 0) AS top_n
FROM r GROUP BY 1, 2
"""
TITLE_SURVIVAL_SQL = """
WITH a AS (SELECT DISTINCT s.show_id, CAST(date_trunc('week', f.feed_date) AS DATE) AS week
           FROM status_feed s JOIN feed_files f ON s.feed_file = f.file_name WHERE s.status = 'A' AND s.show_id IS NOT NULL),
c AS (SELECT show_id, min(week) AS cohort_week FROM a GROUP BY 1),
z AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY 1),
g AS (SELECT cohort_week, size, CAST(unnest(range(0, 1 + date_diff('day', cohort_week,
        (SELECT CAST(date_trunc('week', max(feed_date)) AS DATE) FROM feed_files)) // 7)) AS INTEGER) AS weeks_later FROM z),
k AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, count(*) AS n FROM a JOIN c USING (show_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_later, size, coalesce(n, 0) AS n, coalesce(n, 0) / size AS share
FROM g LEFT JOIN k USING (cohort_week, weeks_later)
"""


def _accepted_sql(name: str, year: str) -> str:
    return f"""{name}.type IN ('Movie', 'TV Show') AND {year_from_text_sql(year)} BETWEEN 1800 AND 9999
      AND regexp_full_match({name}.show_id, '[0-9]+')
      AND EXISTS (SELECT 1 FROM {name}_status s WHERE s.show_id = {name}.show_id AND s.feed_date = {name}.feed_date AND s.status = 'A')"""


def _respelled_sql(column: str, *labels: str) -> str:
    text = f"trim({column}, ' \t\n\r\f\v')"
    return f"CASE lower({text}) {' '.join(f'''WHEN '{label.lower()}' THEN '{label}' ''' for label in labels)} ELSE {text} END"


RECOVER_REJECTED_ROWS_SQL = f"""
WITH sent AS (SELECT row_number() OVER () AS place, t.*, f.feed_date FROM title_feed t JOIN feed_files f ON t.feed_file = f.file_name),
sent_status AS (SELECT s.show_id, s.status, f.feed_date FROM status_feed s JOIN feed_files f ON s.feed_file = f.file_name),
mended AS (SELECT * REPLACE (trim(show_id, ' \t\n\r\f\v') AS show_id, {_respelled_sql("type", *v.VALID_TYPES)} AS type,
                             regexp_replace(trim(release_year, ' \t\n\r\f\v'), '\\.0$', '') AS release_year) FROM sent),
mended_status AS (SELECT * REPLACE (trim(show_id, ' \t\n\r\f\v') AS show_id, {_respelled_sql("status", "A", "I")} AS status) FROM sent_status)
SELECT feed_date, {", ".join(f'CAST("{c}" AS INTEGER) AS release_year' if c == "release_year" else f'"{c}"' for c in FEED_COLUMNS)}
FROM mended WHERE {_accepted_sql("mended", "mended.release_year")}
  AND place NOT IN (SELECT place FROM sent WHERE {_accepted_sql("sent", "sent.release_year")})
"""

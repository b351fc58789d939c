"""Audits of the delivered feeds: manifest checks, late files, orphans, conflicts,
duplicates, date spellings and the validation outcome of whole feeds.

All of them read the landed feed tables (``title_feed``, ``status_feed``) and the
delivery manifest (``feed_files``). Grouped results are computed with partial
aggregation, so a title re-sent in every file (a hot id) never gathers its rows
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import parse_date_added, year_from_text
from reelbase.functions.sql_text import parsed_date_sql, year_from_text_sql
from reelbase.operators import validation as v
from reelbase.operators.relational import count_by_key
from reelbase.sources.feeds import read_status_feed, read_title_feed, with_feed_date
from reelbase.sources.schemas import FEED_COLUMNS

RAW_TITLE_COLUMNS = FEED_COLUMNS + ["feed_file"]


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def check_feed_manifest(feed_files: DataFrame, title_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Declared against received rows for every file named in the manifest or the feeds.

    ``actual_rows`` counts the rows of the table of the file's kind (both tables for a
    file missing from the manifest), header lines included; ``ok`` flags a match.
    """
    titles = title_feed.groupBy(F.col("feed_file").alias("file_name")).agg(F.count(F.lit(1)).alias("t_rows"))
    status = status_feed.groupBy(F.col("feed_file").alias("file_name")).agg(F.count(F.lit(1)).alias("s_rows"))
    joined = (
        feed_files.select("file_name", "kind", "declared_rows")
        .join(titles, "file_name", "full")
        .join(status, "file_name", "full")
    )
    t = F.coalesce(F.col("t_rows"), F.lit(0))
    s = F.coalesce(F.col("s_rows"), F.lit(0))
    actual = F.when(F.col("kind") == "titles", t).when(F.col("kind") == "status", s).otherwise(t + s)
    return joined.select(
        "file_name",
        "declared_rows",
        actual.cast("bigint").alias("actual_rows"),
        F.coalesce(F.col("declared_rows") == actual, F.lit(False)).alias("ok"),
    )


def late_files(feed_files: DataFrame) -> DataFrame:
    """Files delivered (as a UTC date) after their feed date, with days late."""
    days = F.datediff(utc_date("delivered_at"), F.col("feed_date"))
    return feed_files.where(days > 0).select(
        "file_name", "kind", "feed_date", "delivered_at", days.cast("int").alias("days_late")
    )


def orphan_status_ids(status_feed: DataFrame, title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Distinct (feed_date, show_id) of status rows with no titles row of that id and date."""
    status = read_status_feed(status_feed, feed_files).where(F.col("show_id").isNotNull())
    titles = with_feed_date(title_feed.select("show_id", "feed_file"), feed_files)
    return (
        status.select("feed_date", "show_id")
        .distinct()
        .join(titles.select("feed_date", "show_id"), ["feed_date", "show_id"], "left_anti")
    )


def conflicting_status_rows(status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Ids given two or more different status texts on one feed date."""
    rows = read_status_feed(status_feed, feed_files).where(
        F.col("show_id").isNotNull() & F.col("status").isNotNull()
    )
    distinct = rows.select("feed_date", "show_id", "status").distinct()
    return (
        distinct.groupBy("feed_date", "show_id")
        .agg(F.sort_array(F.collect_list("status")).alias("statuses"))
        .where(F.size("statuses") >= 2)
    )


def duplicate_feed_rows(title_feed: DataFrame) -> DataFrame:
    """Groups of identical titles rows (all 13 columns, NULL equal to NULL) with two or more copies."""
    return (
        title_feed.groupBy(*RAW_TITLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def new_titles_per_date(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Ids seen for the first time on each feed date."""
    rows = with_feed_date(title_feed.select("show_id", "feed_file"), feed_files).where(F.col("show_id").isNotNull())
    first = rows.groupBy("show_id").agg(F.min("feed_date").alias("feed_date"))
    return count_by_key(first.where(F.col("feed_date").isNotNull()), "feed_date")


def departed_titles(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Ids whose last feed date is before the manifest's last feed date."""
    rows = with_feed_date(title_feed.select("show_id", "feed_file"), feed_files).where(F.col("show_id").isNotNull())
    per_id = rows.select("show_id", "feed_date").distinct().groupBy("show_id").agg(
        F.min("feed_date").alias("first_date"),
        F.max("feed_date").alias("last_date"),
        F.count("feed_date").alias("days_seen"),
    )
    final_date = feed_files.select(F.max("feed_date")).scalar()
    return per_id.where(F.col("last_date") < final_date)


def days_active_per_title(status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per id, the number of distinct feed dates it was reported ``A``, and the first and last."""
    rows = with_feed_date(status_feed, feed_files).where(
        (F.col("status") == "A") & F.col("show_id").isNotNull()
    )
    return (
        rows.select("show_id", "feed_date").distinct()
        .groupBy("show_id")
        .agg(
            F.count("feed_date").alias("active_days"),
            F.min("feed_date").alias("first_active"),
            F.max("feed_date").alias("last_active"),
        )
    )


def title_name_collisions(title_feed: DataFrame) -> DataFrame:
    """Display titles carried by two or more distinct ids, with the ids in order."""
    pairs = title_feed.where(F.col("show_id").isNotNull() & F.col("title").isNotNull()).select(
        "title", "show_id"
    ).distinct()
    return (
        pairs.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("show_id")).alias("show_ids"))
        .where(F.col("n_ids") >= 2)
    )


def parse_date_spellings(title_feed: DataFrame) -> DataFrame:
    """Every distinct non-NULL ``date_added`` text with its parsed date."""
    texts = title_feed.where(F.col("date_added").isNotNull()).select("date_added").distinct()
    return texts.select("date_added", parse_date_added("date_added").alias("parsed"))


def invalid_date_values(title_feed: DataFrame) -> DataFrame:
    """Non-NULL ``date_added`` texts that do not parse, with their row counts."""
    bad = title_feed.where(F.col("date_added").isNotNull() & parse_date_added("date_added").isNull())
    return count_by_key(bad.select("date_added"), "date_added")


def validate_all_dates(title_feed: DataFrame, status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Validation of every feed date's batch in one job, keyed by ``feed_date``."""
    titles = read_title_feed(title_feed, feed_files).where(F.col("feed_date").isNotNull())
    status = with_feed_date(status_feed, feed_files).where(F.col("feed_date").isNotNull())
    return v.validate_feed(titles, status, keys=["feed_date"])


def reject_summary_by_date(title_feed: DataFrame, status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rejected rows per feed date and reason over the whole feed."""
    rejected = v.rejected_rows(validate_all_dates(title_feed, status_feed, feed_files))
    return count_by_key(rejected, "feed_date", "rejected_data")


def file_quality(title_feed: DataFrame) -> DataFrame:
    """Per titles file, rows by field-rule outcome (a reason, ``null type`` or ``passed``)."""
    titles = title_feed.select(
        "feed_file", *[year_from_text("release_year").alias(c) if c == "release_year" else F.col(c) for c in FEED_COLUMNS]
    )
    return count_by_key(v.field_rule_outcomes(titles, keys=["feed_file"]), "feed_file", "outcome")


# Reference SQL over the landed tables.
_FD = "(SELECT t.*, f.feed_date FROM {table} t LEFT JOIN feed_files f ON t.feed_file = f.file_name)"
TITLES_WITH_DATE_SQL = _FD.format(table="title_feed")
STATUS_WITH_DATE_SQL = _FD.format(table="status_feed")
_NOT_HEADER = "NOT coalesce(show_id = 'show_id' AND status = 'status', false)"

CHECK_FEED_MANIFEST_SQL = """
WITH t AS (SELECT feed_file AS file_name, count(*) AS t_rows FROM title_feed GROUP BY 1),
     s AS (SELECT feed_file AS file_name, count(*) AS s_rows FROM status_feed GROUP BY 1),
     names AS (SELECT file_name FROM feed_files UNION SELECT file_name FROM t UNION SELECT file_name FROM s),
     j AS (
       SELECT n.file_name, f.kind, f.declared_rows,
              CASE WHEN f.kind = 'titles' THEN coalesce(t.t_rows, 0)
                   WHEN f.kind = 'status' THEN coalesce(s.s_rows, 0)
                   ELSE coalesce(t.t_rows, 0) + coalesce(s.s_rows, 0) END AS actual_rows
       FROM names n LEFT JOIN feed_files f USING (file_name)
       LEFT JOIN t USING (file_name) LEFT JOIN s USING (file_name))
SELECT file_name, declared_rows, CAST(actual_rows AS BIGINT) AS actual_rows,
       coalesce(declared_rows = actual_rows, false) AS ok
FROM j
"""
LATE_FILES_SQL = """
SELECT file_name, kind, feed_date, delivered_at,
       CAST(CAST(timezone('UTC', delivered_at) AS DATE) - feed_date AS INTEGER) AS days_late
FROM feed_files WHERE CAST(timezone('UTC', delivered_at) AS DATE) > feed_date
"""
ORPHAN_STATUS_IDS_SQL = f"""
SELECT DISTINCT s.feed_date, s.show_id FROM {STATUS_WITH_DATE_SQL} s
WHERE s.show_id IS NOT NULL AND {_NOT_HEADER}
  AND NOT EXISTS (SELECT 1 FROM {TITLES_WITH_DATE_SQL} t
                  WHERE t.show_id = s.show_id AND t.feed_date IS NOT DISTINCT FROM s.feed_date)
"""
CONFLICTING_STATUS_ROWS_SQL = f"""
SELECT feed_date, show_id, list_sort(list(DISTINCT status)) AS statuses FROM {STATUS_WITH_DATE_SQL} s
WHERE show_id IS NOT NULL AND status IS NOT NULL AND {_NOT_HEADER}
GROUP BY feed_date, show_id HAVING count(DISTINCT status) >= 2
"""
DUPLICATE_FEED_ROWS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in RAW_TITLE_COLUMNS)}, count(*) AS copies FROM title_feed
GROUP BY ALL HAVING count(*) >= 2
"""
NEW_TITLES_PER_DATE_SQL = f"""
SELECT feed_date, count(*) AS n FROM (
  SELECT show_id, min(feed_date) AS feed_date FROM {TITLES_WITH_DATE_SQL} t WHERE show_id IS NOT NULL GROUP BY 1)
WHERE feed_date IS NOT NULL GROUP BY 1
"""
DEPARTED_TITLES_SQL = f"""
SELECT show_id, min(feed_date) AS first_date, max(feed_date) AS last_date,
       count(DISTINCT feed_date) AS days_seen
FROM {TITLES_WITH_DATE_SQL} t WHERE show_id IS NOT NULL GROUP BY 1
HAVING max(feed_date) < (SELECT max(feed_date) FROM feed_files)
"""
DAYS_ACTIVE_PER_TITLE_SQL = f"""
SELECT show_id, count(DISTINCT feed_date) AS active_days, min(feed_date) AS first_active,
       max(feed_date) AS last_active
FROM {STATUS_WITH_DATE_SQL} s WHERE status = 'A' AND show_id IS NOT NULL GROUP BY 1
"""
TITLE_NAME_COLLISIONS_SQL = """
SELECT title, count(DISTINCT show_id) AS n_ids, list_sort(list(DISTINCT show_id)) AS show_ids
FROM title_feed WHERE show_id IS NOT NULL AND title IS NOT NULL
GROUP BY title HAVING count(DISTINCT show_id) >= 2
"""
PARSE_DATE_ADDED_SQL = f"""
SELECT date_added, {parsed_date_sql("date_added")} AS parsed
FROM (SELECT DISTINCT date_added FROM title_feed WHERE date_added IS NOT NULL)
"""
INVALID_DATE_VALUES_SQL = f"""
SELECT date_added, count(*) AS n FROM title_feed
WHERE date_added IS NOT NULL AND {parsed_date_sql("date_added")} IS NULL GROUP BY 1
"""
READ_TITLE_FEED_SQL = f"""
SELECT show_id, type, title, director, "cast", country, date_added, {year_from_text_sql("release_year")} AS release_year,
       rating, duration, listed_in, description, feed_file, feed_date
FROM {TITLES_WITH_DATE_SQL} t
"""
READ_STATUS_FEED_SQL = f"SELECT show_id, status, feed_file, feed_date FROM {STATUS_WITH_DATE_SQL} s WHERE {_NOT_HEADER}"
FILE_QUALITY_SQL = f"""
SELECT feed_file, outcome, count(*) AS n FROM (
  SELECT feed_file,
    CASE WHEN type IS NULL THEN 'null type'
         WHEN type NOT IN ('Movie', 'TV Show') THEN 'Invalid Type !'
         WHEN coalesce({year_from_text_sql("release_year")} NOT BETWEEN 1800 AND 9999, true) THEN 'Invalid Release year !'
         WHEN show_id IS NULL OR NOT regexp_full_match(show_id, '[0-9]+') THEN 'Non-numeric Show ID !'
         ELSE 'passed' END AS outcome
  FROM title_feed) GROUP BY 1, 2
"""

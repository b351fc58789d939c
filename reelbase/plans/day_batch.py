"""One feed date's batch: its titles and status rows, and the validation outcome.

A feed date's batch is every row of the files whose manifest ``feed_date`` is that
date, correction files included, whatever their delivery time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import year_from_text
from reelbase.functions.sql_text import year_from_text_sql
from reelbase.operators import relational as rel
from reelbase.operators import validation as v
from reelbase.sources.feeds import feed_batch
from reelbase.sources.schemas import FEED_COLUMNS


@dataclass(frozen=True)
class DayBatch:
    """The raw titles rows (year as text) and the status rows of one feed date."""

    feed_date: str
    titles_raw: DataFrame
    status: DataFrame

    @property
    def titles(self) -> DataFrame:
        """Titles rows with the fixed schema: ``release_year`` read as an int."""
        return self.titles_raw.select(
            *[year_from_text("release_year").alias(c) if c == "release_year" else F.col(c) for c in FEED_COLUMNS]
        )


def day_batch(
    title_feed: DataFrame,
    status_feed: DataFrame,
    feed_files: DataFrame,
    feed_date: str,
    delivered_by: str | None = None,
) -> DayBatch:
    """Rows of the files of ``feed_date``; with ``delivered_by``, only files delivered by then."""
    files = feed_files
    if delivered_by is not None:
        files = files.where(F.col("delivered_at") <= F.lit(delivered_by).cast("timestamp"))
    titles = feed_batch(title_feed, files, feed_date).select(*FEED_COLUMNS)
    status = feed_batch(status_feed, files, feed_date).select("show_id", "status")
    return DayBatch(feed_date, titles, status)


def validate_day(batch: DayBatch) -> DataFrame:
    """Accepted and rejected rows of the day (see ``operators.validation``)."""
    return v.validate_feed(batch.titles, batch.status)


def join_status_day(batch: DayBatch) -> DataFrame:
    """Field-rule survivors of the day joined to the day's status rows."""
    survivors, _, _ = v.apply_field_rules(batch.titles)
    return v.join_status(survivors, batch.status)


def unaccounted_day(batch: DayBatch) -> DataFrame:
    """Rows of the day that are neither accepted nor rejected, with the cause."""
    return v.unaccounted_rows(batch.titles, batch.status)


def _batch_sql(feed_date: str) -> str:
    year = year_from_text_sql("release_year")
    cols = ", ".join(f"{year} AS release_year" if c == "release_year" else f't."{c}"' for c in FEED_COLUMNS)
    return f"""
b AS (SELECT {cols} FROM title_feed t JOIN feed_files f ON t.feed_file = f.file_name
      WHERE f.feed_date = DATE '{feed_date}'),
st AS (SELECT s.show_id, s.status FROM status_feed s JOIN feed_files f ON s.feed_file = f.file_name
       WHERE f.feed_date = DATE '{feed_date}'),
tagged AS (SELECT b.*, CASE WHEN type IS NULL THEN 'null type'
                   WHEN type NOT IN ('Movie', 'TV Show') THEN 'Invalid Type !'
                   WHEN coalesce(release_year NOT BETWEEN 1800 AND 9999, true) THEN 'Invalid Release year !'
                   WHEN show_id IS NULL OR NOT regexp_full_match(show_id, '[0-9]+') THEN 'Non-numeric Show ID !'
                   END AS r FROM b)"""


_T_COLS = ", ".join(f'tagged."{c}"' for c in FEED_COLUMNS)
_COLS = ", ".join(f'"{c}"' for c in FEED_COLUMNS)


def validate_feed_sql(feed_date: str = "2021-01-04") -> str:
    """Reference SQL for the validated rows of one feed date."""
    return f"""WITH {_batch_sql(feed_date)}
SELECT {_COLS}, CAST(NULL AS VARCHAR) AS status, r AS rejected_data FROM tagged WHERE r = 'Invalid Type !'
UNION ALL
SELECT DISTINCT {_COLS}, CAST(NULL AS VARCHAR) AS status, r AS rejected_data FROM tagged
WHERE r IN ('Invalid Release year !', 'Non-numeric Show ID !')
UNION ALL
SELECT {_T_COLS}, st.status, CASE WHEN st.status = 'I' THEN ' Show ID is inactive !' END AS rejected_data
FROM tagged JOIN st ON tagged.show_id = st.show_id WHERE r IS NULL AND st.status IN ('A', 'I')
"""


def join_status_sql(feed_date: str = "2021-01-04") -> str:
    """Reference SQL for the field-rule survivors of a date joined to its status rows."""
    return f"""WITH {_batch_sql(feed_date)}
SELECT {_T_COLS}, st.status FROM tagged JOIN st ON tagged.show_id = st.show_id WHERE r IS NULL
"""


def unaccounted_rows_sql(feed_date: str = "2021-01-04") -> str:
    """Reference SQL for the rows of a date that are neither accepted nor rejected."""
    return f"""WITH {_batch_sql(feed_date)}
SELECT {_COLS}, 'null type' AS cause FROM tagged WHERE r = 'null type'
UNION ALL
SELECT {_COLS}, 'no status' AS cause FROM tagged
WHERE r IS NULL AND NOT EXISTS (SELECT 1 FROM st WHERE st.show_id = tagged.show_id)
UNION ALL
SELECT {_T_COLS}, 'unknown status' AS cause FROM tagged JOIN st ON tagged.show_id = st.show_id
WHERE r IS NULL AND coalesce(st.status NOT IN ('A', 'I'), true)
"""


def quarantine_rejects_sql(feed_date: str = "2021-01-04") -> str:
    """Reference SQL for the rejects of a date stamped with the date."""
    return f"""SELECT {_COLS}, rejected_data, DATE '{feed_date}' AS feed_date
FROM ({validate_feed_sql(feed_date)}) WHERE rejected_data IS NOT NULL"""


VALIDATE_FEED_SQL = validate_feed_sql()
JOIN_STATUS_SQL = join_status_sql()
UNACCOUNTED_ROWS_SQL = unaccounted_rows_sql()
QUARANTINE_REJECTS_SQL = quarantine_rejects_sql()
REJECT_SUMMARY_BY_DATE_SQL = """
WITH b AS (SELECT t.*, f.feed_date,
                  CASE WHEN regexp_full_match(t.release_year, '-?[0-9]+') THEN TRY_CAST(t.release_year AS INTEGER) END AS year
           FROM title_feed t JOIN feed_files f ON t.feed_file = f.file_name),
st AS (SELECT s.show_id, s.status, f.feed_date FROM status_feed s JOIN feed_files f ON s.feed_file = f.file_name),
tagged AS (SELECT b.*, CASE WHEN type IS NULL THEN 'null type'
                   WHEN type NOT IN ('Movie', 'TV Show') THEN 'Invalid Type !'
                   WHEN coalesce(year NOT BETWEEN 1800 AND 9999, true) THEN 'Invalid Release year !'
                   WHEN show_id IS NULL OR NOT regexp_full_match(show_id, '[0-9]+') THEN 'Non-numeric Show ID !'
                   END AS r FROM b),
rej AS (
  SELECT feed_date, r FROM tagged WHERE r = 'Invalid Type !'
  UNION ALL
  SELECT feed_date, r FROM (SELECT DISTINCT feed_date, show_id, type, title, director, "cast", country, date_added,
                                   year, rating, duration, listed_in, description, r
                            FROM tagged WHERE r IN ('Invalid Release year !', 'Non-numeric Show ID !'))
  UNION ALL
  SELECT tagged.feed_date, ' Show ID is inactive !' FROM tagged
  JOIN st ON tagged.show_id = st.show_id AND tagged.feed_date = st.feed_date
  WHERE r IS NULL AND st.status = 'I')
SELECT feed_date, r AS rejected_data, count(*) AS n FROM rej GROUP BY 1, 2
"""


# The cascade's single steps over one date's batch, each as its own result.

def rule_steps(batch: DayBatch) -> dict[str, DataFrame]:
    """Every intermediate of the validation cascade for one date, by name.

    ``filter_*`` are the survivors of each rule in turn, ``reject_*`` the rows each
    rule tags, ``union_rejects`` all tagged rows, and the set operations compare
    the survivors of consecutive rules (NULL equal to NULL, duplicates removed).
    """
    titles = batch.titles
    f2 = v.filter_valid_type(titles)
    f4 = v.filter_valid_year(f2)
    f6 = v.filter_numeric_id(f4)
    joined = v.join_status(f6, batch.status)
    return {
        "filter_valid_type": f2,
        "reject_invalid_type": v.reject_invalid_type(titles.where(F.col("type").isNotNull())),
        "filter_valid_year": f4,
        "reject_invalid_year": v.reject_invalid_year(f2),
        "filter_numeric_id": f6,
        "reject_non_numeric_id": v.reject_non_numeric_id(f4),
        "filter_active": v.filter_active(joined),
        "reject_inactive": v.reject_inactive(joined),
        "union_rejects": v.rejected_rows(v.validate_feed(titles, batch.status)).drop("status"),
        "intersect_rows": rel.intersect_rows(f2, f4),
        "except_rows": rel.except_rows(f4, f6),
        "symmetric_difference": rel.symmetric_difference(f2, f4),
    }


def _step_sql(body: str, feed_date: str = "2021-01-04") -> str:
    return f"WITH {_batch_sql(feed_date)}\n{body}"


_VALID_TYPE = "type IN ('Movie', 'TV Show')"
_VALID_YEAR = "release_year BETWEEN 1800 AND 9999"
_DIGITS = "regexp_full_match(show_id, '[0-9]+')"
_F2 = f"SELECT {_COLS} FROM b WHERE {_VALID_TYPE}"
_F4 = f"SELECT {_COLS} FROM b WHERE {_VALID_TYPE} AND {_VALID_YEAR}"
_F6 = f"SELECT {_COLS} FROM b WHERE {_VALID_TYPE} AND {_VALID_YEAR} AND {_DIGITS}"

RULE_STEP_SQL = {
    "filter_valid_type": _step_sql(_F2),
    "reject_invalid_type": _step_sql(f"SELECT {_COLS}, 'Invalid Type !' AS rejected_data FROM b WHERE NOT {_VALID_TYPE}"),
    "filter_valid_year": _step_sql(_F4),
    "reject_invalid_year": _step_sql(
        f"SELECT DISTINCT {_COLS}, 'Invalid Release year !' AS rejected_data FROM b "
        f"WHERE {_VALID_TYPE} AND coalesce(NOT ({_VALID_YEAR}), true)"
    ),
    "filter_numeric_id": _step_sql(_F6),
    "reject_non_numeric_id": _step_sql(
        f"SELECT DISTINCT {_COLS}, 'Non-numeric Show ID !' AS rejected_data FROM b "
        f"WHERE {_VALID_TYPE} AND {_VALID_YEAR} AND coalesce(NOT {_DIGITS}, true)"
    ),
    "filter_active": _step_sql(
        f"SELECT {_T_COLS}, st.status FROM tagged JOIN st ON tagged.show_id = st.show_id "
        "WHERE r IS NULL AND st.status = 'A'"
    ),
    "reject_inactive": _step_sql(
        f"SELECT {_T_COLS}, ' Show ID is inactive !' AS rejected_data FROM tagged "
        "JOIN st ON tagged.show_id = st.show_id WHERE r IS NULL AND st.status = 'I'"
    ),
    "union_rejects": f"SELECT {_COLS}, rejected_data FROM ({validate_feed_sql()}) WHERE rejected_data IS NOT NULL",
    "intersect_rows": _step_sql(f"({_F2}) INTERSECT ({_F4})"),
    "except_rows": _step_sql(f"({_F4}) EXCEPT ({_F6})"),
    "symmetric_difference": _step_sql(f"(({_F2}) EXCEPT ({_F4})) UNION ALL (({_F4}) EXCEPT ({_F2}))"),
}

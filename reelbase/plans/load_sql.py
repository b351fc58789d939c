"""Reference SQL for the stored tables after loads, written without any loop.

A daily load rewrites only the partition of its own date, so the tables after a
run of loads have a closed form: partition ``d`` of the active table holds the
rows accepted on ``d``; the rows archived on ``d`` are the raw rows of ``d`` whose
id was not loaded into the active table in ``[d - 7, d]``. The SQL states that form
for DuckDB; the tests check the loader's sequential runs against it.
"""

from reelbase.functions.sql_text import year_from_text_sql
from reelbase.sources.schemas import FEED_COLUMNS

FIRST_DATE = "2021-01-04"
LAST_DATE = "2021-02-28"

_YEAR = year_from_text_sql("t.release_year")
_RAW_COLS = ", ".join(_YEAR + " AS release_year" if c == "release_year" else f't."{c}"' for c in FEED_COLUMNS)


def _stored(prefix: str, status: str, created: str) -> str:
    cols = []
    for c in FEED_COLUMNS:
        cols.append(f'{prefix}."cast" AS star_cast' if c == "cast" else f'{prefix}."{c}"')
    return ", ".join(cols) + f", {status} AS status, {created} AS created_date"


def _feeds_sql(first: str, last: str) -> str:
    return f"""
raw AS (SELECT {_RAW_COLS}, f.feed_date FROM title_feed t JOIN feed_files f ON t.feed_file = f.file_name
        WHERE f.feed_date BETWEEN DATE '{first}' AND DATE '{last}'),
st AS (SELECT s.show_id, s.status, f.feed_date FROM status_feed s JOIN feed_files f ON s.feed_file = f.file_name
       WHERE f.feed_date BETWEEN DATE '{first}' AND DATE '{last}'),
tagged AS (SELECT raw.*, CASE WHEN type IS NULL THEN 'null type'
                   WHEN type NOT IN ('Movie', 'TV Show') THEN 'Invalid Type !'
                   WHEN coalesce(release_year NOT BETWEEN 1800 AND 9999, true) THEN 'Invalid Release year !'
                   WHEN show_id IS NULL OR NOT regexp_full_match(show_id, '[0-9]+') THEN 'Non-numeric Show ID !'
                   END AS r FROM raw),
accepted AS (SELECT {_stored("tagged", "'A'", "tagged.feed_date")} FROM tagged
             JOIN st ON tagged.show_id = st.show_id AND tagged.feed_date = st.feed_date
             WHERE r IS NULL AND st.status = 'A'),
active_all AS (SELECT * FROM catalog_active WHERE NOT EXISTS (
                 SELECT 1 FROM accepted b WHERE b.show_id = catalog_active.show_id
                 AND b.created_date = catalog_active.created_date)
               UNION ALL SELECT * FROM accepted),
archive AS (SELECT {_stored("raw", "st.status", "raw.feed_date")} FROM raw
            LEFT JOIN st ON raw.show_id = st.show_id AND raw.feed_date = st.feed_date
            WHERE NOT EXISTS (SELECT 1 FROM active_all a WHERE a.show_id = raw.show_id
                              AND a.created_date BETWEEN raw.feed_date - 7 AND raw.feed_date)),
history_all AS (SELECT * FROM catalog_history h WHERE NOT EXISTS (
                  SELECT 1 FROM archive x WHERE x.show_id IS NOT DISTINCT FROM h.show_id
                  AND x.created_date = h.created_date)
                UNION ALL SELECT * FROM archive)"""


def loads_sql(first: str, last: str, output: str) -> str:
    """Tables after loading every date in ``[first, last]``.

    ``output`` is ``active`` (before expiry), ``history``, ``stacked`` (both after
    expiry, labelled by ``table_name``) or ``expired_active``.
    """
    head = f"WITH {_feeds_sql(first, last)}\n"
    keep = f"created_date >= DATE '{last}' - 7"
    if output == "active":
        return head + "SELECT * FROM active_all"
    if output == "expired_active":
        return head + f"SELECT * FROM active_all WHERE {keep}"
    if output == "history":
        return head + "SELECT * FROM history_all"
    return head + (
        f"SELECT 'active' AS table_name, * FROM active_all WHERE {keep} "
        "UNION ALL SELECT 'history' AS table_name, * FROM history_all"
    )


WRITE_ACTIVE_TABLE_SQL = loads_sql(FIRST_DATE, FIRST_DATE, "active")
WRITE_HISTORY_TABLE_SQL = loads_sql(FIRST_DATE, FIRST_DATE, "history")
ROTATE_RETENTION_SQL = loads_sql(FIRST_DATE, FIRST_DATE, "stacked")
DAILY_LOAD_SQL = loads_sql(FIRST_DATE, FIRST_DATE, "expired_active")
BACKFILL_DAILY_LOADS_SQL = loads_sql(FIRST_DATE, LAST_DATE, "stacked")
FILTER_RECENT_LOADS_SQL = f"SELECT * FROM catalog_active WHERE created_date >= DATE '{FIRST_DATE}' - 7"
ANTI_JOIN_HISTORY_SQL = f"""
SELECT {_RAW_COLS} FROM title_feed t JOIN feed_files f ON t.feed_file = f.file_name
WHERE f.feed_date = DATE '{FIRST_DATE}' AND NOT EXISTS (
  SELECT 1 FROM catalog_active a WHERE a.created_date >= DATE '{FIRST_DATE}' - 7 AND a.show_id = t.show_id)
"""

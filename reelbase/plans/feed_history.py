"""How titles and statuses evolve across feed dates: current rows, versions,
status changes, point-in-time catalogs and name spellings.

Per-title histories are computed from one row per (title, feed date), produced
by grouped aggregation first; windows over a title therefore see at most one row
per feed date, however many times a hot title was re-sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbase.functions.columns import is_all_digits, person_items
from reelbase.functions.text import name_key
from reelbase.sources.feeds import with_feed_date
from reelbase.sources.schemas import FEED_COLUMNS

OTHER_COLUMNS = [c for c in FEED_COLUMNS if c != "show_id"]


def _dated_titles(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    return with_feed_date(title_feed, feed_files, "delivered_at").where(F.col("show_id").isNotNull())


def latest_title_per_id(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One current row per id: its largest feed date, then its latest-delivered file.

    A grouped ``max`` over a struct led by (feed_date, delivered_at) keeps all values
    from one row and aggregates partially, so a hot id never gathers in one task.
    Remaining ties break on the other columns, which makes the choice repeatable.
    """
    rows = _dated_titles(title_feed, feed_files)
    latest = rows.groupBy("show_id").agg(
        F.max(F.struct("feed_date", "delivered_at", "feed_file", *OTHER_COLUMNS)).alias("r")
    )
    return latest.select("show_id", "r.feed_date", "r.feed_file", *[f"r.{c}" for c in OTHER_COLUMNS])


def _status_states(status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    rows = with_feed_date(status_feed, feed_files).where(
        F.col("show_id").isNotNull() & F.col("status").isin("A", "I") & F.col("feed_date").isNotNull()
    )
    return rows.groupBy("show_id", "feed_date").agg(
        F.array_join(F.sort_array(F.collect_set("status")), "/").alias("state")
    )


def status_transitions(status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each change of a title's status state (``A``, ``I`` or ``A/I``) between its feed dates."""
    states = _status_states(status_feed, feed_files)
    w = Window.partitionBy("show_id").orderBy("feed_date")
    return (
        states.withColumn("from_status", F.lag("state").over(w))
        .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("state")))
        .select("show_id", "feed_date", "from_status", F.col("state").alias("to_status"))
    )


def catalog_as_of(title_feed: DataFrame, status_feed: DataFrame, feed_files: DataFrame, as_of: str) -> DataFrame:
    """Titles active as of ``as_of`` with their latest attributes at that date.

    A title's status date is its last feed date (up to ``as_of``) with an ``A`` or
    ``I`` row; it is included when every such row on that date is ``A``. Its
    attributes come from its last feed date up to ``as_of``, latest-delivered file.
    """
    cutoff = F.lit(as_of).cast("date")
    titles = _dated_titles(title_feed, feed_files).where((F.col("feed_date") <= cutoff) & is_all_digits("show_id"))
    status = with_feed_date(status_feed, feed_files).where(
        (F.col("feed_date") <= cutoff) & is_all_digits("show_id") & F.col("status").isin("A", "I")
    )
    per_date = status.groupBy("show_id", "feed_date").agg(F.min(F.col("status") == "A").alias("all_active"))
    last_status = per_date.groupBy("show_id").agg(F.max(F.struct("feed_date", "all_active")).alias("s"))
    attrs = titles.groupBy("show_id").agg(
        F.max(F.struct("feed_date", "delivered_at", "type", "title", "rating")).alias("t")
    )
    return (
        attrs.join(last_status, "show_id")
        .where(F.col("s.all_active"))
        .select(
            "show_id",
            F.col("t.feed_date").alias("title_date"),
            F.col("s.feed_date").alias("status_date"),
            "t.type",
            "t.title",
            "t.rating",
        )
    )


def title_versions(title_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Validity intervals of each title's attribute sets across its feed dates.

    A title's state on a date is the set of distinct tuples of its 11 other columns.
    A version starts on the first date and on each date whose state differs from the
    previous date's; its rows are the tuples of that state, valid until the next
    version starts (``valid_to`` NULL and ``is_current`` for the last one).
    """
    rows = _dated_titles(title_feed, feed_files).where(F.col("feed_date").isNotNull())
    tuples = rows.select("show_id", "feed_date", *OTHER_COLUMNS).distinct()
    encoded = F.to_json(F.struct(*OTHER_COLUMNS), {"ignoreNullFields": "false"})
    states = tuples.groupBy("show_id", "feed_date").agg(F.sort_array(F.collect_list(encoded)).alias("state"))
    w = Window.partitionBy("show_id").orderBy("feed_date")
    starts = states.withColumn("prev", F.lag("state").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("state"))
    )
    versions = starts.select(
        "show_id",
        F.col("feed_date").alias("valid_from"),
        F.lead("feed_date").over(w).alias("valid_to"),
    )
    out = tuples.withColumnRenamed("feed_date", "valid_from").join(versions, ["show_id", "valid_from"])
    return out.select(
        "show_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *OTHER_COLUMNS,
    )


def name_variants(title_feed: DataFrame) -> DataFrame:
    """Person names spelled several ways that differ only in case, spacing or Unicode form.

    Items are counted per raw spelling first (a grouped count), so the Unicode
    normalisation runs once per distinct spelling.
    """
    items = title_feed.select(F.explode(person_items("director")).alias("name")).unionByName(
        title_feed.select(F.explode(person_items("cast")).alias("name"))
    )
    spellings = items.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("name_key", name_key("name"))
    return (
        keyed.groupBy("name_key")
        .agg(F.sort_array(F.collect_list("name")).alias("spellings"), F.sum("n").alias("n"))
        .where(F.size("spellings") >= 2)
        .select("name_key", "spellings", F.col("n").cast("bigint").alias("n"))
    )


# Reference SQL over the landed tables.
_T = "(SELECT t.*, f.feed_date, f.delivered_at FROM title_feed t LEFT JOIN feed_files f ON t.feed_file = f.file_name)"
_S = "(SELECT s.*, f.feed_date, f.delivered_at FROM status_feed s LEFT JOIN feed_files f ON s.feed_file = f.file_name)"
_OTHER = ", ".join(f'"{c}"' for c in OTHER_COLUMNS)
_OTHER_DESC = ", ".join(f'"{c}" DESC NULLS LAST' for c in OTHER_COLUMNS)

LATEST_TITLE_PER_ID_SQL = f"""
SELECT show_id, feed_date, feed_file, {_OTHER} FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY feed_date DESC NULLS LAST,
         delivered_at DESC NULLS LAST, feed_file DESC NULLS LAST, {_OTHER_DESC}) AS rn
  FROM {_T} t WHERE show_id IS NOT NULL) WHERE rn = 1
"""
STATUS_TRANSITIONS_SQL = f"""
WITH s AS (SELECT show_id, feed_date, array_to_string(list_sort(list(DISTINCT status)), '/') AS state
           FROM {_S} s WHERE show_id IS NOT NULL AND status IN ('A', 'I') AND feed_date IS NOT NULL GROUP BY 1, 2)
SELECT show_id, feed_date, prev AS from_status, state AS to_status FROM (
  SELECT *, lag(state) OVER (PARTITION BY show_id ORDER BY feed_date) AS prev FROM s)
WHERE prev IS NOT NULL AND prev <> state
"""


def catalog_as_of_sql(as_of: str = "2021-02-14") -> str:
    return f"""
WITH t AS (SELECT * FROM {_T} t WHERE feed_date <= DATE '{as_of}' AND regexp_full_match(show_id, '[0-9]+')),
s AS (SELECT * FROM {_S} s WHERE feed_date <= DATE '{as_of}' AND regexp_full_match(show_id, '[0-9]+')
      AND status IN ('A', 'I')),
sd AS (SELECT show_id, feed_date, bool_and(status = 'A') AS all_a FROM s GROUP BY 1, 2),
ls AS (SELECT show_id, feed_date AS status_date, all_a FROM (
         SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY feed_date DESC) AS rn FROM sd) WHERE rn = 1),
lt AS (SELECT show_id, feed_date AS title_date, type, title, rating FROM (
         SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY feed_date DESC, delivered_at DESC NULLS LAST,
                type DESC NULLS LAST, title DESC NULLS LAST, rating DESC NULLS LAST) AS rn FROM t) WHERE rn = 1)
SELECT lt.show_id, title_date, status_date, type, title, rating FROM lt JOIN ls ON lt.show_id = ls.show_id WHERE all_a
"""


CATALOG_AS_OF_SQL = catalog_as_of_sql()
TITLE_VERSIONS_SQL = f"""
WITH tu AS (SELECT DISTINCT show_id, feed_date, {_OTHER} FROM {_T} t WHERE show_id IS NOT NULL AND feed_date IS NOT NULL),
st AS (SELECT show_id, feed_date, list_sort(list(to_json(struct_pack({", ".join(f'"{c}" := "{c}"' for c in OTHER_COLUMNS)})))) AS state
       FROM tu GROUP BY 1, 2),
starts AS (SELECT show_id, feed_date FROM (
             SELECT *, lag(state) OVER (PARTITION BY show_id ORDER BY feed_date) AS prev FROM st)
           WHERE prev IS NULL OR prev IS DISTINCT FROM state),
v AS (SELECT show_id, feed_date AS valid_from,
             lead(feed_date) OVER (PARTITION BY show_id ORDER BY feed_date) AS valid_to FROM starts)
SELECT tu.show_id, valid_from, valid_to, valid_to IS NULL AS is_current, {", ".join(f'tu."{c}"' for c in OTHER_COLUMNS)}
FROM tu JOIN v ON tu.show_id = v.show_id AND tu.feed_date = v.valid_from
"""
NAME_VARIANTS_SQL = """
WITH items AS (
  SELECT unnest(list_filter(string_split(director, ', '), lambda x: x <> '')) AS name FROM title_feed
  UNION ALL
  SELECT unnest(list_filter(string_split("cast", ', '), lambda x: x <> '')) AS name FROM title_feed),
k AS (SELECT name, lower(trim(regexp_replace(nfc_normalize(name), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ')) AS name_key
      FROM items)
SELECT name_key, list_sort(list(DISTINCT name)) AS spellings, count(*) AS n FROM k
GROUP BY 1 HAVING count(DISTINCT name) >= 2
"""


# Stored forms: a keyed current table and a versions table that later dates extend.

CURRENT_BUCKETS = 64
CURRENT_COLUMNS = ["show_id", "feed_date", "delivered_at", "feed_file", *OTHER_COLUMNS]
VERSION_COLUMNS = ["show_id", "valid_from", "valid_to", "is_current", *OTHER_COLUMNS]


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("show_id"), F.lit(CURRENT_BUCKETS)).cast("int")


def create_current_table(spark, table: str) -> None:
    """Keyed current-row table, partitioned by a hash bucket of the id so a merge
    rewrites only the buckets its updates touch."""
    cols = ", ".join(
        f"`{c}` {'DATE' if c == 'feed_date' else 'TIMESTAMP' if c == 'delivered_at' else 'STRING'}"
        for c in CURRENT_COLUMNS
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, bucket INT) USING parquet PARTITIONED BY (bucket)")


def merge_current(spark, table: str, title_feed: DataFrame, feed_files: DataFrame) -> None:
    """Upsert landed titles rows into the keyed current table: per id, the row of the
    largest (feed_date, delivered_at) wins (see ``latest_title_per_id``)."""
    from reelbase.operators.store import dynamic_partition_overwrite

    updates = _dated_titles(title_feed, feed_files).select(*CURRENT_COLUMNS).withColumn("bucket", _bucket())
    touched = updates.select("bucket").distinct()
    stored = spark.table(table).join(touched, "bucket", "left_semi")
    merged = stored.unionByName(updates).groupBy("bucket", "show_id").agg(
        F.max(F.struct("feed_date", "delivered_at", "feed_file", *OTHER_COLUMNS)).alias("r")
    ).select(*[F.col(f"r.{c}") if c != "show_id" else F.col("show_id") for c in CURRENT_COLUMNS], "bucket")
    merged = merged.checkpoint(eager=True)
    with dynamic_partition_overwrite(spark):
        merged.write.insertInto(table, overwrite=True)


def read_current(spark, table: str) -> DataFrame:
    """The current table in the ``latest_title_per_id`` layout."""
    return spark.table(table).select("show_id", "feed_date", "feed_file", *OTHER_COLUMNS)


def _states(tuples: DataFrame) -> DataFrame:
    encoded = F.to_json(F.struct(*OTHER_COLUMNS), {"ignoreNullFields": "false"})
    return tuples.groupBy("show_id", "feed_date").agg(F.sort_array(F.collect_list(encoded)).alias("state"))


def create_versions_table(spark, table: str) -> None:
    cols = ", ".join(
        f"`{c}` {'DATE' if c in ('valid_from', 'valid_to') else 'BOOLEAN' if c == 'is_current' else 'STRING'}"
        for c in VERSION_COLUMNS
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def extend_versions(spark, table: str, title_feed: DataFrame, feed_files: DataFrame) -> None:
    """Extend the stored versions with feed rows of later dates.

    Each title's open version (``is_current``) stands for its state so far; a new
    version starts on every later date whose state differs from the previous one.
    The open version is closed at the first new start; titles seen for the first
    time start their first version. Rows of other titles are kept as stored. Dates up to the start of a
    title's open version are part of its history already, so the same dates again change nothing.
    """
    stored = spark.table(table)
    open_rows = stored.where(F.col("is_current"))
    since = open_rows.groupBy("show_id").agg(F.max("valid_from").alias("since"))
    rows = _dated_titles(title_feed, feed_files).where(F.col("feed_date").isNotNull())
    tuples = rows.select("show_id", "feed_date", *OTHER_COLUMNS).distinct().join(since, "show_id", "left")
    tuples = tuples.where(F.col("since").isNull() | (F.col("feed_date") > F.col("since"))).drop("since")
    new_states = _states(tuples)
    open_states = _states(open_rows.select("show_id", F.col("valid_from").alias("feed_date"), *OTHER_COLUMNS))
    sequence = new_states.withColumn("is_new", F.lit(True)).unionByName(open_states.withColumn("is_new", F.lit(False)))
    w = Window.partitionBy("show_id").orderBy("feed_date")
    starts = sequence.withColumn("prev", F.lag("state").over(w)).where(
        F.col("is_new") & (F.col("prev").isNull() | (F.col("prev") != F.col("state")))
    )
    new_versions = starts.select(
        "show_id", F.col("feed_date").alias("valid_from"), F.lead("feed_date").over(w).alias("valid_to")
    )
    added = (
        tuples.withColumnRenamed("feed_date", "valid_from")
        .join(new_versions, ["show_id", "valid_from"])
        .select("show_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *OTHER_COLUMNS)
    )
    first_new = new_versions.groupBy("show_id").agg(F.min("valid_from").alias("closed_at"))
    closed = open_rows.join(first_new, "show_id").select(
        "show_id", "valid_from", F.col("closed_at").alias("valid_to"), F.lit(False).alias("is_current"), *OTHER_COLUMNS
    )
    untouched = stored.join(first_new, "show_id", "left_anti").unionByName(
        stored.where(~F.col("is_current")).join(first_new, "show_id", "left_semi")
    )
    result = untouched.unionByName(closed).unionByName(added).select(*VERSION_COLUMNS).checkpoint(eager=True)
    result.write.insertInto(table, overwrite=True)

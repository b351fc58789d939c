"""The sixteen catalog reports over the stored active table.

Every report takes the active rows (stored rows with status ``A``, see
``scan_active_table``) and returns a DataFrame. Reports that end in a top-k keep a
total order before the limit, so their result is deterministic. Counting reports
count rows, so a title stored on several load dates counts once per load, as the
stored table holds it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbase.functions.columns import list_items, parse_date_added, person_items
from reelbase.functions.sql_text import ACTIVE_ROWS_SQL, parsed_date_sql
from reelbase.operators.relational import count_by_key, filter_non_empty, top_k

TOP_K = 20


def scan_active_table(stored: DataFrame) -> DataFrame:
    """Stored rows with status exactly ``A``, every load date, copies kept."""
    return stored.where(F.col("status") == "A")


def latest_active_snapshot(stored: DataFrame) -> DataFrame:
    """Active rows from each title's newest load date only; copies on that date stay.

    The newest date per id is a grouped max (partial aggregation absorbs a hot id)
    joined back on ``(show_id, created_date)``, rather than a window that would put
    every row of a hot id into one task.
    """
    active = scan_active_table(stored)
    newest = active.groupBy("show_id").agg(F.max("created_date").alias("created_date"))
    return active.join(newest, ["show_id", "created_date"], "left_semi").select(*active.columns)


def with_parsed_date(active: DataFrame) -> DataFrame:
    """Add ``added``, the parsed ``date_added``."""
    return active.withColumn("added", parse_date_added("date_added"))


def content_types(active: DataFrame) -> DataFrame:
    """Distinct content types, NULL included; case and spaces matter."""
    return active.select("type").distinct()


def content_growth_by_year(active: DataFrame) -> DataFrame:
    """Rows added per calendar year, ascending; undated rows form a NULL year."""
    dated = with_parsed_date(active).select(F.year("added").alias("year"))
    return count_by_key(dated, "year").orderBy(F.asc_nulls_first("year"))


def peak_month(active: DataFrame) -> DataFrame:
    """Calendar month pooled over all years with the most rows; ties to the smaller month."""
    months = with_parsed_date(active).select(F.month("added").alias("month")).where(F.col("month").isNotNull())
    return top_k(count_by_key(months, "month"), 1, F.desc("n"), F.asc("month"))


def peak_month_titles(active: DataFrame) -> DataFrame:
    """Earliest twenty rows added in the peak month of any year.

    The peak month is a one-row result, so joining it is a broadcast of one row;
    no value travels through the driver.
    """
    dated = with_parsed_date(active).select(
        "title", F.col("added").alias("date_added"), F.month("added").alias("month")
    )
    peak = F.broadcast(peak_month(active).select("month"))
    rows = dated.join(peak, "month", "left_semi")
    return top_k(rows, TOP_K, F.asc("date_added"), F.asc_nulls_first("title")).select(
        "title", "date_added", "month"
    )


def oldest_content(active: DataFrame) -> DataFrame:
    """Twenty rows with the earliest parsed date added (undated first), then by title."""
    dated = with_parsed_date(active).select("title", F.col("added").alias("date_added"))
    return top_k(dated, TOP_K, F.asc_nulls_first("date_added"), F.asc_nulls_first("title"))


def content_by_country(active: DataFrame) -> DataFrame:
    """Rows with a country text (whole, never split), sorted by country."""
    return filter_non_empty(active, "country").select("country", "title").orderBy("country", "title")


def content_by_country_and_title(active: DataFrame) -> DataFrame:
    """The country listing ordered by country, then title (NULL first)."""
    return (
        filter_non_empty(active, "country")
        .select("country", "title")
        .orderBy(F.asc("country"), F.asc_nulls_first("title"))
    )


def content_ratings(active: DataFrame) -> DataFrame:
    """Every row's title and rating; NULLs and copies kept, no order."""
    return active.select("title", "rating")


def top_categories(active: DataFrame) -> DataFrame:
    """Category items (the empty item included) by number of occurrences, most first."""
    items = active.select(F.explode(list_items("listed_in")).alias("listed_in"))
    return count_by_key(items, "listed_in").orderBy(F.desc("n"), F.asc("listed_in"))


def standup_by_country(active: DataFrame, category: str = "Stand-Up Comedy") -> DataFrame:
    """One row per category item containing ``category`` for rows with a country."""
    items = filter_non_empty(active, "country").select(
        "title", "country", "release_year", F.explode(list_items("listed_in")).alias("item")
    )
    return items.where(F.col("item").contains(category)).select("title", "country", "release_year").orderBy(
        "country", "title", "release_year"
    )


def _top_people(rows: DataFrame, column: str, name: str, k: int | None) -> DataFrame:
    items = rows.select(F.explode(person_items(column)).alias(name))
    counted = count_by_key(items, name)
    order = [F.desc("n"), F.asc(name)]
    return top_k(counted, k, *order) if k else counted.orderBy(*order)


def top_movie_actors(active: DataFrame) -> DataFrame:
    """Twenty actors with the most credits on rows whose type contains ``Movie``."""
    return _top_people(active.where(F.col("type").contains("Movie")), "star_cast", "actor", TOP_K)


def top_tv_actors(active: DataFrame) -> DataFrame:
    """Twenty actors with the most credits on rows whose type contains ``TV Show``."""
    return _top_people(active.where(F.col("type").contains("TV Show")), "star_cast", "actor", TOP_K)


def top_movie_directors(active: DataFrame) -> DataFrame:
    """Twenty directors with the most credits on rows whose type is exactly ``Movie``."""
    return _top_people(active.where(F.col("type") == "Movie"), "director", "director", TOP_K)


def top_directors_in_country(active: DataFrame, country: str = "India") -> DataFrame:
    """Movie directors by credits where the country text contains ``country``; no limit."""
    rows = active.where((F.col("type") == "Movie") & F.col("country").contains(country))
    return _top_people(rows, "director", "director", None)


def _season_rows(active: DataFrame) -> DataFrame:
    return active.where((F.col("type") == "TV Show") & F.col("duration").contains("Season"))


def tv_season_rows(active: DataFrame) -> DataFrame:
    """Twenty season-length TV titles with the most rows (a row count, not seasons)."""
    counted = count_by_key(_season_rows(active), "title", name="seasons")
    return top_k(counted, TOP_K, F.desc("seasons"), F.asc_nulls_first("title"))


def tv_season_counts(active: DataFrame) -> DataFrame:
    """Twenty TV titles with the highest season count stated in ``duration``."""
    stated = F.regexp_extract("duration", r"([0-9]+) Season", 1).try_cast("int")
    counted = _season_rows(active).groupBy("title").agg(F.max(stated).alias("seasons"))
    return top_k(counted, TOP_K, F.desc_nulls_last("seasons"), F.asc_nulls_first("title"))


# The reports in the order the daily job runs them.
REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("content_types", content_types),
    ("content_growth_by_year", content_growth_by_year),
    ("peak_month", peak_month),
    ("peak_month_titles", peak_month_titles),
    ("oldest_content", oldest_content),
    ("content_by_country", content_by_country),
    ("content_by_country_and_title", content_by_country_and_title),
    ("content_ratings", content_ratings),
    ("top_categories", top_categories),
    ("standup_by_country", standup_by_country),
    ("top_movie_actors", top_movie_actors),
    ("top_tv_actors", top_tv_actors),
    ("top_movie_directors", top_movie_directors),
    ("top_directors_in_country", top_directors_in_country),
    ("tv_season_rows", tv_season_rows),
    ("tv_season_counts", tv_season_counts),
]


# How a report's rows are numbered: by a number, then by texts, nulls first. Other ties go by the whole line.
REPORT_ORDER: dict[str, tuple[str, list[str]]] = {
    "content_growth_by_year": ("year", []),
    "peak_month_titles": ("unix_date(date_added)", ["title"]),
    "oldest_content": ("unix_date(date_added)", ["title"]),
    "content_by_country": ("0", ["country"]),
    "content_by_country_and_title": ("0", ["country", "title"]),
    "top_categories": ("-n", ["listed_in"]),
    "standup_by_country": ("0", ["country"]),
    "top_movie_actors": ("-n", ["actor"]),
    "top_tv_actors": ("-n", ["actor"]),
    "top_movie_directors": ("-n", ["director"]),
    "top_directors_in_country": ("-n", []),
    "tv_season_rows": ("-seasons", ["title"]),
    "tv_season_counts": ("coalesce(-seasons, 1)", ["title"]),
}


def report_lines(active: DataFrame) -> DataFrame:
    """Every row of every report as a line of text, numbered from 1 within its report.

    One sort orders the lines of all reports. A line's number is its place in its sorted part plus the
    lines of its report in earlier parts, so no report has to fit in one task.
    """
    def lines(seq: int, name: str, rows: DataFrame) -> DataFrame:
        number, texts = REPORT_ORDER.get(name, ("0", []))
        first, second = (*map(F.col, texts), F.lit(""), F.lit(""))[:2]
        cells = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in rows.columns]
        return rows.select(
            F.lit(seq).alias("seq"), F.lit(name).alias("report"), F.expr(number).cast("long").alias("number"),
            first.alias("first"), second.alias("second"), F.concat_ws("|", *cells).alias("line"),
        )

    everything = reduce(DataFrame.unionByName, (lines(seq, name, report(active)) for seq, (name, report) in enumerate(REPORTS, 1)))
    ordered = everything.orderBy("seq", "number", "first", "second", "line").select("seq", "report", "line").checkpoint()
    placed = ordered.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    parts = placed.groupBy("seq", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("seq").orderBy("part")) - F.col("n")
    starts = parts.select("seq", "part", (before - F.col("first") + 1).alias("shift"))
    return placed.join(starts, ["seq", "part"]).select("seq", "report", (F.col("place") + F.col("shift")).alias("pos"), "line")


def print_reports(lines: DataFrame, rows: int = 20) -> None:
    """Print every report's heading and its first rows, from ``report_lines``."""
    first: dict[str, list[str]] = {name: [] for name, _ in REPORTS}
    for row in lines.where(F.col("pos") <= rows).orderBy("seq", "pos").collect():
        first[row.report].append(row.line)
    for name, texts in first.items():
        print(name.replace("_", " ").capitalize(), *texts, "", sep="\n")


# Reference SQL: what each report returns, over the stored table catalog_active.
_A = ACTIVE_ROWS_SQL
_D = parsed_date_sql("date_added")

CONTENT_TYPES_SQL = f"SELECT DISTINCT type FROM {_A} a"
CONTENT_GROWTH_BY_YEAR_SQL = f"SELECT CAST(year({_D}) AS INTEGER) AS year, count(*) AS n FROM {_A} a GROUP BY 1"
PEAK_MONTH_SQL = (
    f"SELECT CAST(month({_D}) AS INTEGER) AS month, count(*) AS n FROM {_A} a "
    f"WHERE {_D} IS NOT NULL GROUP BY 1 ORDER BY n DESC, month LIMIT 1"
)
PEAK_MONTH_TITLES_SQL = (
    f"WITH d AS (SELECT title, {_D} AS date_added FROM {_A} a), "
    "p AS (SELECT month(date_added) AS m, count(*) AS n FROM d WHERE date_added IS NOT NULL "
    "GROUP BY 1 ORDER BY n DESC, m LIMIT 1) "
    "SELECT title, date_added, CAST(month(date_added) AS INTEGER) AS month FROM d, p "
    "WHERE month(date_added) = p.m ORDER BY date_added, title NULLS FIRST LIMIT 20"
)
OLDEST_CONTENT_SQL = (
    f"SELECT title, {_D} AS date_added FROM {_A} a ORDER BY date_added NULLS FIRST, title NULLS FIRST LIMIT 20"
)
CONTENT_BY_COUNTRY_SQL = f"SELECT country, title FROM {_A} a WHERE country <> '' ORDER BY country NULLS FIRST"
CONTENT_BY_COUNTRY_AND_TITLE_SQL = (
    f"SELECT country, title FROM {_A} a WHERE country <> '' ORDER BY country NULLS FIRST, title NULLS FIRST"
)
CONTENT_RATINGS_SQL = f"SELECT title, rating FROM {_A} a"
TOP_CATEGORIES_SQL = (
    f"SELECT listed_in, count(*) AS n FROM (SELECT unnest(string_split(listed_in, ', ')) AS listed_in FROM {_A} a) "
    "GROUP BY 1 ORDER BY n DESC, listed_in"
)
STANDUP_BY_COUNTRY_SQL = (
    f"SELECT title, country, release_year FROM (SELECT title, country, release_year, "
    f"unnest(string_split(listed_in, ', ')) AS item FROM {_A} a WHERE country <> '') "
    "WHERE contains(item, 'Stand-Up Comedy') ORDER BY country"
)


def _people_sql(where: str, column: str, name: str, limit: str) -> str:
    return (
        f"SELECT {name}, count(*) AS n FROM (SELECT unnest(string_split({column}, ', ')) AS {name} "
        f"FROM {_A} a WHERE {where}) WHERE {name} <> '' GROUP BY 1 ORDER BY n DESC, {name} {limit}"
    )


TOP_MOVIE_ACTORS_SQL = _people_sql("contains(type, 'Movie')", "star_cast", "actor", "LIMIT 20")
TOP_TV_ACTORS_SQL = _people_sql("contains(type, 'TV Show')", "star_cast", "actor", "LIMIT 20")
TOP_MOVIE_DIRECTORS_SQL = _people_sql("type = 'Movie'", "director", "director", "LIMIT 20")
TOP_DIRECTORS_IN_COUNTRY_SQL = _people_sql("type = 'Movie' AND contains(country, 'India')", "director", "director", "")
TV_SEASON_ROWS_SQL = (
    f"SELECT title, count(*) AS seasons FROM {_A} a WHERE type = 'TV Show' AND contains(duration, 'Season') "
    "GROUP BY title ORDER BY seasons DESC, title NULLS FIRST LIMIT 20"
)
TV_SEASON_COUNTS_SQL = (
    "SELECT title, max(TRY_CAST(regexp_extract(duration, '([0-9]+) Season', 1) AS INTEGER)) AS seasons "
    f"FROM {_A} a WHERE type = 'TV Show' AND contains(duration, 'Season') "
    "GROUP BY title ORDER BY seasons DESC NULLS LAST, title NULLS FIRST LIMIT 20"
)
SCAN_ACTIVE_TABLE_SQL = f"SELECT * FROM {_A} a"
LATEST_ACTIVE_SNAPSHOT_SQL = (
    f"SELECT * FROM {_A} a WHERE created_date = "
    "(SELECT max(created_date) FROM catalog_active b WHERE b.status = 'A' AND b.show_id = a.show_id)"
)
RUN_ALL_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT {seq} AS seq, '{name}' AS report, (SELECT count(*) FROM ({sql})) AS n"
    for seq, (name, sql) in enumerate(
        [
            ("content_types", CONTENT_TYPES_SQL),
            ("content_growth_by_year", CONTENT_GROWTH_BY_YEAR_SQL),
            ("peak_month", PEAK_MONTH_SQL),
            ("peak_month_titles", PEAK_MONTH_TITLES_SQL),
            ("oldest_content", OLDEST_CONTENT_SQL),
            ("content_by_country", CONTENT_BY_COUNTRY_SQL),
            ("content_by_country_and_title", CONTENT_BY_COUNTRY_AND_TITLE_SQL),
            ("content_ratings", CONTENT_RATINGS_SQL),
            ("top_categories", TOP_CATEGORIES_SQL),
            ("standup_by_country", STANDUP_BY_COUNTRY_SQL),
            ("top_movie_actors", TOP_MOVIE_ACTORS_SQL),
            ("top_tv_actors", TOP_TV_ACTORS_SQL),
            ("top_movie_directors", TOP_MOVIE_DIRECTORS_SQL),
            ("top_directors_in_country", TOP_DIRECTORS_IN_COUNTRY_SQL),
            ("tv_season_rows", TV_SEASON_ROWS_SQL),
            ("tv_season_counts", TV_SEASON_COUNTS_SQL),
        ],
        start=1,
    )
)

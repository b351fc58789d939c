"""Catalog analytics over the active rows: countries, categories, time series,
people and their pairings.

Unless stated otherwise a count here is of distinct titles (``show_id``), so a
title stored on several load dates counts once. Each count first reduces its
rows to distinct ``(key, show_id)`` pairs, which both gives the distinct count
and shrinks a hot title (one re-sent on every load) to one row per key before
any shuffle of the grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbase.functions.columns import country_items, list_items, parse_date_added, person_items
from reelbase.functions.sql_text import ACTIVE_ROWS_SQL, parsed_date_sql


def _titles_per(rows: DataFrame, *keys: str) -> DataFrame:
    """Distinct titles per key combination, as ``n``."""
    return rows.select(*keys, "show_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _ranked(counted: DataFrame, part: str, order: list, k: int) -> DataFrame:
    """Top ``k`` rows per ``part`` by ``order``, numbered 1..k without ties.

    Applied to already aggregated rows, so a window partition holds one row per
    item of its group rather than raw rows.
    """
    w = Window.partitionBy(part).orderBy(*order)
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_countries(active: DataFrame) -> DataFrame:
    """Titles per individual country (co-productions split), most first."""
    items = active.select("show_id", F.explode(country_items("country")).alias("country"))
    return _titles_per(items, "country").orderBy(F.desc("n"), F.asc("country"))


def country_share(active: DataFrame) -> DataFrame:
    """Each country's titles and its share of the titles that name any country."""
    items = active.select("show_id", F.explode(country_items("country")).alias("country"))
    total = items.select(F.count_distinct("show_id")).scalar()
    return _titles_per(items, "country").select("country", "n", (F.col("n") / total).alias("share"))


def category_by_year(active: DataFrame) -> DataFrame:
    """Titles per (year added, category item); undated rows are left out."""
    rows = active.select(
        "show_id",
        F.year(parse_date_added("date_added")).alias("year"),
        F.explode(list_items("listed_in")).alias("listed_in"),
    ).where(F.col("year").isNotNull())
    return _titles_per(rows, "year", "listed_in")


def cumulative_content_growth(active: DataFrame) -> DataFrame:
    """Rows added per year and the running total up to each year.

    The running sum is a window over the yearly counts (one row per year), so the
    single-partition window sees only those few rows.
    """
    years = active.select(F.year(parse_date_added("date_added")).alias("year")).where(F.col("year").isNotNull())
    counted = years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("cumulative", F.sum("n").over(w))


def monthly_additions(active: DataFrame) -> DataFrame:
    """Titles added per (year, month); months without titles are absent."""
    added = parse_date_added("date_added")
    rows = active.select("show_id", F.year(added).alias("year"), F.month(added).alias("month")).where(
        F.col("year").isNotNull()
    )
    return _titles_per(rows, "year", "month")


def release_lag_by_type(active: DataFrame) -> DataFrame:
    """Per type, years between release and being added: count, min, max and mean."""
    lag = F.year(parse_date_added("date_added")) - F.col("release_year")
    rows = active.select("type", lag.alias("lag")).where(F.col("lag").isNotNull())
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )


def _decade(year: str = "release_year") -> F.Column:
    return (F.col(year) - F.col(year) % 10).cast("int")


def movie_duration_by_decade(active: DataFrame) -> DataFrame:
    """Per release decade, running-time statistics of movies with a ``<digits> min`` duration."""
    minutes = F.when(
        F.col("duration").rlike(r"^[0-9]+ min\z"), F.regexp_extract("duration", r"^([0-9]+)", 1).try_cast("int")
    )
    rows = active.where(F.col("type") == "Movie").select(_decade().alias("decade"), minutes.alias("minutes"))
    return (
        rows.where(F.col("minutes").isNotNull())
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("minutes").alias("min_minutes"),
            F.max("minutes").alias("max_minutes"),
            F.avg("minutes").alias("avg_minutes"),
        )
    )


def rating_mix_by_type(active: DataFrame) -> DataFrame:
    """Share of each rating label (NULL a label of its own) among the titles of a type."""
    per_pair = _titles_per(active, "type", "rating")
    per_type = _titles_per(active, "type").withColumnRenamed("n", "type_titles")
    return per_pair.join(per_type, "type").select(
        "type", "rating", "n", (F.col("n") / F.col("type_titles")).alias("share")
    )


def top_category_per_country(active: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common categories of each country, ranked without ties."""
    rows = active.select(
        "show_id",
        F.explode(country_items("country")).alias("country"),
        "listed_in",
    ).select("show_id", "country", F.explode(list_items("listed_in")).alias("listed_in"))
    counted = _titles_per(rows, "country", "listed_in")
    return _ranked(counted, "country", [F.desc("n"), F.asc("listed_in")], k).select(
        "country", "rank", "listed_in", "n"
    )


def title_credits(active: DataFrame) -> DataFrame:
    """One row per distinct (title, role, person) for directors and cast."""
    directors = active.select("show_id", F.lit("director").alias("role"), F.explode(person_items("director")).alias("name"))
    cast = active.select("show_id", F.lit("cast").alias("role"), F.explode(person_items("star_cast")).alias("name"))
    return directors.unionByName(cast).distinct()


def actor_director_pairs(active: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` (director, actor) pairs credited together on the most titles."""
    rows = active.select(
        "show_id",
        F.explode(person_items("director")).alias("director"),
        "star_cast",
    ).select("show_id", "director", F.explode(person_items("star_cast")).alias("actor"))
    counted = _titles_per(rows, "director", "actor")
    return counted.orderBy(F.desc("n"), F.asc("director"), F.asc("actor")).limit(k)


def row_actor_pairs(active: DataFrame) -> DataFrame:
    """Per row, every unordered pair of different actors, ``actor_a < actor_b`` (binary order)."""
    names = F.array_distinct(person_items("star_cast"))
    pairs = F.flatten(
        F.transform(names, lambda a: F.transform(F.filter(names, lambda b: b > a), lambda b: F.struct(a.alias("actor_a"), b.alias("actor_b"))))
    )
    return active.select("show_id", F.explode(pairs).alias("p")).select("show_id", "p.actor_a", "p.actor_b")


def actor_pairs(active: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` actor pairs appearing together on the most titles."""
    counted = _titles_per(row_actor_pairs(active), "actor_a", "actor_b")
    return counted.orderBy(F.desc("n"), F.asc("actor_a"), F.asc("actor_b")).limit(k)


def prolific_actors_by_decade(active: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` actors with the most titles in each release decade."""
    rows = active.select("show_id", _decade().alias("decade"), F.explode(person_items("star_cast")).alias("actor"))
    counted = _titles_per(rows, "decade", "actor")
    return _ranked(counted, "decade", [F.desc("n"), F.asc("actor")], k).select("decade", "rank", "actor", "n")


def stratified_sample_titles(active: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct (title, type) pairs, each kept with probability ``fraction``.

    Membership is decided by a hash of the seed and the pair, so the sample does not
    depend on partitioning or on the order rows arrive in, and every type is sampled
    at the same rate.
    """
    pairs = active.select("show_id", "type").distinct()
    u = (F.abs(F.xxhash64(F.lit(seed), "show_id", "type")) % 1_000_000) / 1_000_000.0
    return pairs.where(u < fraction)


# Reference SQL over catalog_active.
_A = ACTIVE_ROWS_SQL
_D = parsed_date_sql("date_added")
_COUNTRIES = "list_filter(list_transform(string_split(country, ','), lambda x: trim(x)), lambda x: x <> '')"
_PEOPLE = "list_filter(string_split({c}, ', '), lambda x: x <> '')"

TOP_COUNTRIES_SQL = f"""
SELECT country, count(DISTINCT show_id) AS n FROM (SELECT show_id, unnest({_COUNTRIES}) AS country FROM {_A} a)
GROUP BY 1 ORDER BY n DESC, country
"""
COUNTRY_SHARE_SQL = f"""
WITH c AS (SELECT show_id, unnest({_COUNTRIES}) AS country FROM {_A} a)
SELECT country, count(DISTINCT show_id) AS n,
       count(DISTINCT show_id) / (SELECT count(DISTINCT show_id) FROM c) AS share FROM c GROUP BY 1
"""
CATEGORY_BY_YEAR_SQL = f"""
SELECT year, listed_in, count(DISTINCT show_id) AS n FROM (
  SELECT show_id, CAST(year({_D}) AS INTEGER) AS year, unnest(string_split(listed_in, ', ')) AS listed_in FROM {_A} a)
WHERE year IS NOT NULL GROUP BY 1, 2
"""
CUMULATIVE_CONTENT_GROWTH_SQL = f"""
SELECT year, n, CAST(sum(n) OVER (ORDER BY year) AS BIGINT) AS cumulative FROM (
  SELECT CAST(year({_D}) AS INTEGER) AS year, count(*) AS n FROM {_A} a WHERE {_D} IS NOT NULL GROUP BY 1)
"""
MONTHLY_ADDITIONS_SQL = f"""
SELECT CAST(year({_D}) AS INTEGER) AS year, CAST(month({_D}) AS INTEGER) AS month, count(DISTINCT show_id) AS n
FROM {_A} a WHERE {_D} IS NOT NULL GROUP BY 1, 2
"""
RELEASE_LAG_BY_TYPE_SQL = f"""
SELECT type, count(*) AS n, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       avg(lag) AS avg_lag
FROM (SELECT type, year({_D}) - release_year AS lag FROM {_A} a WHERE {_D} IS NOT NULL) GROUP BY 1
"""
MOVIE_DURATION_BY_DECADE_SQL = f"""
SELECT decade, count(*) AS n, min(m) AS min_minutes, max(m) AS max_minutes, avg(m) AS avg_minutes FROM (
  SELECT CAST(release_year - release_year % 10 AS INTEGER) AS decade,
         TRY_CAST(regexp_extract(duration, '^([0-9]+)', 1) AS INTEGER) AS m
  FROM {_A} a WHERE type = 'Movie' AND regexp_full_match(duration, '[0-9]+ min'))
WHERE m IS NOT NULL GROUP BY 1
"""
RATING_MIX_BY_TYPE_SQL = f"""
WITH a AS {_A},
t AS (SELECT type, count(DISTINCT show_id) AS tn FROM a GROUP BY 1)
SELECT a.type, a.rating, count(DISTINCT a.show_id) AS n, count(DISTINCT a.show_id) / any_value(t.tn) AS share
FROM a JOIN t ON a.type = t.type GROUP BY a.type, a.rating
"""
TOP_CATEGORY_PER_COUNTRY_SQL = f"""
WITH r AS (SELECT show_id, unnest({_COUNTRIES}) AS country, listed_in FROM {_A} a),
c AS (SELECT country, listed_in, count(DISTINCT show_id) AS n FROM (
        SELECT show_id, country, unnest(string_split(listed_in, ', ')) AS listed_in FROM r) GROUP BY 1, 2)
SELECT country, CAST(rk AS INTEGER) AS rank, listed_in, n FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, listed_in) AS rk FROM c) WHERE rk <= 3
"""
TITLE_CREDITS_SQL = f"""
SELECT DISTINCT show_id, 'director' AS role, unnest({_PEOPLE.format(c="director")}) AS name FROM {_A} a
UNION
SELECT DISTINCT show_id, 'cast' AS role, unnest({_PEOPLE.format(c="star_cast")}) AS name FROM {_A} a
"""
ACTOR_DIRECTOR_PAIRS_SQL = f"""
WITH d AS (SELECT show_id, unnest({_PEOPLE.format(c="director")}) AS director, star_cast FROM {_A} a),
p AS (SELECT show_id, director, unnest({_PEOPLE.format(c="star_cast")}) AS actor FROM d)
SELECT director, actor, count(DISTINCT show_id) AS n FROM p GROUP BY 1, 2
ORDER BY n DESC, director, actor LIMIT 50
"""
ACTOR_PAIRS_SQL = f"""
WITH x AS (SELECT row_number() OVER () AS rid, show_id, unnest({_PEOPLE.format(c="star_cast")}) AS actor FROM {_A} a),
p AS (SELECT DISTINCT x.show_id, x.actor AS actor_a, y.actor AS actor_b FROM x JOIN x y
      ON x.rid = y.rid AND x.actor < y.actor)
SELECT actor_a, actor_b, count(DISTINCT show_id) AS n FROM p GROUP BY 1, 2
ORDER BY n DESC, actor_a, actor_b LIMIT 100
"""
PROLIFIC_ACTORS_BY_DECADE_SQL = f"""
WITH c AS (SELECT decade, actor, count(DISTINCT show_id) AS n FROM (
  SELECT show_id, CAST(release_year - release_year % 10 AS INTEGER) AS decade,
         unnest({_PEOPLE.format(c="star_cast")}) AS actor FROM {_A} a) GROUP BY 1, 2)
SELECT decade, CAST(rk AS INTEGER) AS rank, actor, n FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY n DESC, actor) AS rk FROM c) WHERE rk <= 5
"""


def _people(active: DataFrame) -> DataFrame:
    """Distinct (title, person) over directors and cast of all of a title's rows."""
    directors = active.select("show_id", F.explode(person_items("director")).alias("person"))
    cast = active.select("show_id", F.explode(person_items("star_cast")).alias("person"))
    return directors.unionByName(cast).distinct()


def _first_per_group(rows: DataFrame, group: str, order: list[str], k: int, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, in two stages: first within
    salted sub-groups, then over the at most ``salts * k`` survivors, so a huge
    group is never ranked by one task."""
    salted = rows.withColumn("salt", F.abs(F.xxhash64(*order)) % salts)
    w1 = Window.partitionBy(group, "salt").orderBy(*order)
    stage = salted.withColumn("r", F.row_number().over(w1)).where(F.col("r") <= k).drop("r", "salt")
    w2 = Window.partitionBy(group).orderBy(*order)
    return stage.withColumn("r", F.row_number().over(w2)).where(F.col("r") <= k).drop("r")


def similar_titles_by_people(active: DataFrame, k: int = 5, heavy_threshold: int = 1000) -> DataFrame:
    """For each title, the ``k`` titles sharing the largest fraction of its people.

    ``jaccard = shared / |union|`` over the distinct directors and cast of each
    title; ties go to the smaller other id. Exact, without pairing every two titles
    of a person credited on very many titles:

    * people on at most ``heavy_threshold`` titles ("light") pair their titles
      directly, giving every pair that shares a light person, scored exactly;
    * titles that share only heavily credited people are compared by their sets of such people.
      Among titles that share equally many of a set, those with the fewest people, then the
      smallest id, rank first. So for each set and number shared, the first ``k + 1`` titles do.
    """
    people = _people(active).checkpoint()
    credits = people.groupBy("person").agg(F.count(F.lit(1)).alias("titles"))
    heavy = credits.where(F.col("titles") > heavy_threshold).select("person")
    sizes = people.groupBy("show_id").agg(F.count(F.lit(1)).alias("size"))
    heavy_sets = (
        people.join(heavy, "person")
        .groupBy("show_id")
        .agg(F.array_sort(F.collect_list("person")).alias("heavy"))
    )
    titles = sizes.join(heavy_sets, "show_id", "left").select(
        "show_id", "size", F.coalesce("heavy", F.array().cast("array<string>")).alias("heavy")
    ).checkpoint()

    light = people.join(heavy, "person", "left_anti")
    a, b = light.alias("a"), light.alias("b")
    light_pairs = (
        a.join(b, (F.col("a.person") == F.col("b.person")) & (F.col("a.show_id") != F.col("b.show_id")))
        .groupBy(F.col("a.show_id").alias("show_id"), F.col("b.show_id").alias("other_id"))
        .agg(F.count(F.lit(1)).alias("light_shared"))
    )

    known = titles.where(F.size("heavy") > 0)
    leaders = _first_per_group(known, "heavy", ["size", "show_id"], k + 1)
    members = leaders.select("heavy").distinct().select("heavy", F.explode("heavy").alias("person")).checkpoint()
    overlaps = (
        members.join(members.toDF("other_heavy", "person"), "person")
        .groupBy("heavy", "other_heavy").agg(F.count(F.lit(1)).alias("shared"))
    )
    partners = overlaps.join(leaders.toDF("show_id", "size", "other_heavy"), "other_heavy").select(
        F.struct("heavy", "shared").alias("overlap"), "size", "show_id"
    )
    best = _first_per_group(partners, "overlap", ["size", "show_id"], k + 1).select(
        "overlap.heavy", F.col("show_id").alias("other_id")
    )
    heavy_pairs = (
        known.join(best, "heavy")
        .where(F.col("show_id") != F.col("other_id"))
        .select("show_id", "other_id", F.lit(0).cast("bigint").alias("light_shared"))
    )
    candidates = light_pairs.unionByName(heavy_pairs).groupBy("show_id", "other_id").agg(
        F.max("light_shared").alias("light_shared")
    )
    x = titles.select("show_id", F.col("size").alias("size_x"), F.col("heavy").alias("heavy_x"))
    y = titles.select(F.col("show_id").alias("other_id"), F.col("size").alias("size_y"), F.col("heavy").alias("heavy_y"))
    shared = F.col("light_shared") + F.size(F.array_intersect("heavy_x", "heavy_y"))
    scored = (
        candidates.join(x, "show_id").join(y, "other_id")
        .withColumn("shared", shared.cast("bigint"))
        .withColumn("jaccard", F.col("shared") / (F.col("size_x") + F.col("size_y") - F.col("shared")))
        .where(F.col("shared") > 0)
    )
    w = Window.partitionBy("show_id").orderBy(F.desc("jaccard"), F.asc("other_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("show_id", F.col("rank").cast("int").alias("rank"), "other_id", "shared", "jaccard")


SIMILAR_TITLES_BY_PEOPLE_SQL = f"""
WITH a AS {_A},
p AS (SELECT DISTINCT show_id, person FROM (
        SELECT show_id, unnest({_PEOPLE.format(c="director")}) AS person FROM a
        UNION ALL
        SELECT show_id, unnest({_PEOPLE.format(c="star_cast")}) AS person FROM a)),
sz AS (SELECT show_id, count(*) AS n FROM p GROUP BY 1),
pairs AS (SELECT x.show_id, y.show_id AS other_id, count(*) AS shared FROM p x JOIN p y
          ON x.person = y.person AND x.show_id <> y.show_id GROUP BY 1, 2),
sc AS (SELECT pairs.*, shared / (sx.n + sy.n - shared) AS jaccard FROM pairs
       JOIN sz sx ON sx.show_id = pairs.show_id JOIN sz sy ON sy.show_id = pairs.other_id)
SELECT show_id, CAST(rk AS INTEGER) AS rank, other_id, shared, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY jaccard DESC, other_id) AS rk FROM sc) WHERE rk <= 5
"""

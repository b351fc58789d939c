"""Approximate aggregates and near-duplicate search.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna-style ``percentile_approx``; both merge per-task partial
sketches, so a hot group costs no more than any other. Near-duplicate synopses
use MinHash signatures with locality-sensitive banding to find candidate pairs,
whose Jaccard similarity is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.columns import country_items, person_items


def approx_distinct_actors_by_country(active: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country item, an HLL++ estimate of the distinct actors credited in its rows."""
    rows = active.select(
        F.explode(country_items("country")).alias("country"), "star_cast"
    ).select("country", F.explode_outer(person_items("star_cast")).alias("actor"))
    return rows.groupBy("country").agg(F.approx_count_distinct("actor", rsd).alias("est"))


QUARTILES = [0.25, 0.5, 0.75, 0.9]


def approx_release_year_quantiles(active: DataFrame, qs: list[float] = QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """Per type, approximate release-year quantiles (rank error about ``1/accuracy``)."""
    per_type = active.groupBy("type").agg(
        F.percentile_approx("release_year", list(qs), accuracy).alias("values")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per_type.select(
        "type", F.explode(F.arrays_zip(qarr.alias("q"), F.col("values").alias("value"))).alias("z")
    ).select("type", F.col("z.q").alias("q"), F.col("z.value").cast("int").alias("value"))


def approx_top_actors(title_feed: DataFrame, support: float = 1 / 1000) -> DataFrame:
    """Heavy-hitter actors over every credit of the raw feed, with their counts.

    Counts are exact grouped counts (partial aggregation keeps a hot actor cheap);
    actors whose count reaches ``support`` of all credits are returned, which lies
    between the must-report and must-not-report thresholds of a heavy-hitter summary.
    """
    items = title_feed.select(F.explode(person_items("cast")).alias("actor"))
    total = items.select(F.count(F.lit(1))).scalar()
    counted = items.groupBy("actor").agg(F.count(F.lit(1)).alias("est"))
    return counted.where(F.col("est") >= total * support)


def approx_daily_distinct_ids(dated_titles: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per feed date, an HLL++ estimate of the distinct non-NULL ids received."""
    return (
        dated_titles.where(F.col("feed_date").isNotNull())
        .groupBy("feed_date")
        .agg(F.approx_count_distinct("show_id", rsd).alias("est"))
    )


def word_sets(active: DataFrame) -> DataFrame:
    """Per title, the distinct lower-cased runs of letters and digits of its synopses."""
    words = active.where(F.col("description").isNotNull()).select(
        "show_id", F.explode(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+"), 0)).alias("w")
    )
    return words.distinct().groupBy("show_id").agg(F.collect_list("w").alias("words"))


def minhash_signature(words: F.Column, num_hashes: int) -> F.Column:
    """MinHash signature: for each of ``num_hashes`` seeded hashes, the minimum over the words."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(w, i))),
    )


def near_duplicate_pairs(
    active: DataFrame, bands: int = 20, rows_per_band: int = 5, min_similarity: float = 0.75
) -> DataFrame:
    """Pairs of different titles whose synopsis word sets are nearly the same.

    Titles sharing any band of their MinHash signatures become candidates; with 20
    bands of 5 hashes a pair with Jaccard 0.8 is a candidate with probability above
    0.999. Candidates keep the pair only if its exact Jaccard reaches
    ``min_similarity``; the reported similarity is that exact value.
    """
    sets = word_sets(active).where(F.size("words") > 0)
    signed = sets.select("show_id", "words", minhash_signature(F.col("words"), bands * rows_per_band).alias("mh"))
    keys = signed.select(
        "show_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda j: F.xxhash64(j, F.slice("mh", j * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "key"),
    )
    a = keys.alias("a").hint("merge")
    b = keys.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
               & (F.col("a.show_id") < F.col("b.show_id")))
        .select(F.col("a.show_id").alias("show_id_a"), F.col("b.show_id").alias("show_id_b"))
        .distinct()
    )
    wa = sets.select(F.col("show_id").alias("show_id_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("show_id").alias("show_id_b"), F.col("words").alias("wb"))
    # Word sets are much larger than the stored files suggest, so they are merged rather than held whole by every task.
    scored = candidates.join(wa.hint("merge"), "show_id_a").join(wb.hint("merge"), "show_id_b").select(
        "show_id_a",
        "show_id_b",
        (F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))).alias("similarity"),
    )
    return scored.where(F.col("similarity") >= min_similarity)

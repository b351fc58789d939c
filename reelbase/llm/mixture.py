"""Mixing sources to target weights by repeating or dropping whole documents.

Sources share a wished total of words by weight. No source gives more than
``MAX_REPEATS`` times its own words; what it can't give goes to the others. Each document
of a source then starts with the same fractional number of copies. Pivotal rounding makes
these whole: two documents trade words, in a random direction that keeps the expected
copies, until one of them is whole. So a source's total moves by less than one document.

Trades run in groups of about ``GROUP`` documents. Each group leaves at most one fractional
document, which enters the next level, like a reduction tree. Random numbers are hashes of
the ids, so a rerun agrees. Documents without words are never copied; rows that repeat an id
within a source share their number of copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
GROUP = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target of each source, from rows of source and size.

    Sources in code-point order, null last, take ``WEIGHTS`` in turn. With sources sorted by
    limit over weight, each position gives the words per weight if all before it were at their
    limit; the largest of these is the level at which nothing exceeds a limit. The windows
    see one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = each.select(
        "source", "source_size", (F.col("source_size") * MAX_REPEATS).alias("most"),
        F.get(F.array(*map(F.lit, WEIGHTS)), turn % len(WEIGHTS)).alias("weight"),
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    wished = F.sum("source_size").over(Window.partitionBy()) * F.lit(TOTAL_SHARE)
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (wished - before) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select(
        "source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target")
    )


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def _trade(done: Column, unit: Column) -> Column:
    """Trades words between the fractional unit held back and the next one; the whole one is settled."""
    held = done["held"]
    up = F.least((1 - held["part"]) * held["size"], unit["part"] * unit["size"])
    down = F.least(held["part"] * held["size"], (1 - unit["part"]) * unit["size"])
    rises = unit["chance"] * (up + down) < down

    def with_part(one: Column, part: Column) -> Column:
        return one.withField("part", F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part))

    moved = F.when(rises, up).otherwise(-down)
    first = with_part(held, held["part"] + moved / held["size"])
    second = with_part(unit, unit["part"] - moved / unit["size"])
    first_whole = (first["part"] == 0) | (first["part"] == 1)
    traded = F.struct(
        F.when(first_whole, second).otherwise(first).alias("held"),
        F.concat(done["settled"], F.array(F.when(first_whole, first).otherwise(second))).alias("settled"),
    )
    held_whole = (held["part"] == 0) | (held["part"] == 1)
    passed = F.struct(unit.alias("held"), F.concat(done["settled"], F.array(held)).alias("settled"))
    return F.when(held_whole, passed).otherwise(traded)


def whole_copies(units: DataFrame) -> DataFrame:
    """Rounds ``part`` in [0, 1] of each unit to 0 or 1, keeping each source's sum of part * size.

    ``units`` has source, id, size (above 0) and part, one row per source and id. Each level
    is checkpointed, so a lost executor costs one level at most.
    """
    level = 0
    settled = None
    while True:
        whole = units.where("part in (0, 1)")
        settled = whole if settled is None else settled.unionByName(whole)
        open_units = units.where("part not in (0, 1)")
        largest = open_units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if largest <= 1:
            last = open_units.withColumn("part", F.when(_uniform("source", "id", F.lit("last")) < F.col("part"), 1.0).otherwise(0.0))
            return settled.unionByName(last)
        groups = math.ceil(largest / GROUP)
        keyed = open_units.select(
            "source", F.pmod(F.xxhash64("id", F.lit(level)), F.lit(groups)).alias("bucket"),
            F.struct(_uniform("source", "id", F.lit(f"trade {level}")).alias("chance"), "id", "size", "part").alias("unit"),
        )
        grouped = keyed.groupBy("source", "bucket").agg(F.array_sort(F.collect_list("unit")).alias("units"))
        first = F.struct(F.get("units", F.lit(0)).alias("held"), F.slice("units", 1, 0).alias("settled"))
        traded = F.aggregate(
            F.slice("units", F.lit(2), F.size("units")), first, _trade,
            lambda done: F.concat(done["settled"], F.array(done["held"])),
        )
        units = grouped.select("source", F.explode(traded).alias("u")).select("source", "u.id", "u.size", "u.part").checkpoint()
        level += 1


def document_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target (its source's) and copies."""
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).checkpoint()
    targets = source_targets(sizes).checkpoint().alias("t")
    rated = sizes.alias("d").join(targets, F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.id", "d.source", "d.size", "t.source_size", "t.target"
    )
    share = F.col("target") / F.col("source_size")
    units = (
        rated.where("size > 0").groupBy("source", "id").agg(F.sum("size").alias("size"), F.first(share).alias("share"))
        .select("source", "id", F.col("size").cast("double").alias("size"), (F.col("share") - F.floor("share")).alias("part"))
    )
    extra = whole_copies(units.checkpoint()).select("source", "id", "part").alias("r")
    same = F.col("d.id").eqNullSafe(F.col("r.id")) & F.col("d.source").eqNullSafe(F.col("r.source"))
    copies = F.when(F.col("size") > 0, F.floor(share) + F.coalesce("r.part", F.lit(0.0))).otherwise(0).cast("int")
    return rated.alias("d").join(extra, same, "left").select(
        F.col("d.id").alias(id_col), F.col("d.source").alias(source_col), "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as its copies say, with its own columns."""
    decided = document_copies(docs, id_col, text_col, source_col).where("copies > 0")
    taken = decided.groupBy(F.col(id_col).alias("id"), F.col(source_col).alias("source")).agg(F.max("copies").alias("copies")).alias("c")
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("c.id")) & F.col(f"d.{source_col}").eqNullSafe(F.col("c.source"))
    wordy = word_count(F.col(f"d.{text_col}")) > 0
    joined = docs.alias("d").join(taken, same & wordy)
    repeated = joined.select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("c.copies"))).alias("_copy_" + "_".join(docs.columns)))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))

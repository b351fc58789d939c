"""Merkle manifests: one digest that vouches for every record of a dataset, and a short proof for each record.

Records become the leaves of one tree per group, in the order of their ids. A leaf's place follows from bitmaps, so
no group is ever sorted or gathered: the ids of a group are cut into ranges of ``BITMAP_BITS``, each range becomes a
bitmap, and a directory holds how many ids lie before each range. An id's rank is its directory entry plus the bits set
before its own. Ranks deal the leaves into slots, ``FANOUT`` to a node, and every level of the trees is one grouping by
node. On the way back each node hands its siblings down, so all proofs come out without a walk from every leaf.

Digests are SHA-256 in lower-case hex; a node is the digest of its children's digests, joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8
BITMAP_BITS = 32768
#: Ranges of ids whose counts one task adds up; beyond them a second directory adds up whole sections.
SECTION = 32768


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """The digest of a record: each field as ``-`` if null, else as its UTF-8 length, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def sorted_group(group: Column) -> Column:
    """A text that sorts as the group does, null first, and is never null."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def ranked(leaves: DataFrame) -> DataFrame:
    """The rows (of group, id and more; ids unique in a group) with their place in the group, from 0, and the group's size."""
    placed = leaves.withColumns({"range": F.shiftright("id", 15), "bit": F.col("id").bitwiseAND(F.lit(BITMAP_BITS - 1))})
    placed = placed.repartition("group", "range")
    maps = placed.groupBy("group", "range").agg(F.bitmap_construct_agg("bit").alias("bits"))
    maps = maps.withColumns({"held": F.bitmap_count("bits"), "section": F.shiftright("range", 15)})
    sections = maps.groupBy("group", "section").agg(F.sum("held").alias("held"))

    def earlier(*keys: str, order: str) -> Column:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("held").over(before), F.lit(0))

    sections = sections.select(
        "group", "section", earlier("group", order="section").alias("start"), F.sum("held").over(Window.partitionBy("group")).alias("size")
    )
    directory = maps.withColumn("within", earlier("group", "section", order="range")).join(sections, ["group", "section"])
    found = placed.join(directory.select("group", "range", "bits", "size", (F.col("start") + F.col("within")).alias("start")), ["group", "range"])
    last_byte = F.expr("CAST(conv(hex(substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    before_own = F.expr("bitmap_count(substring(bits, 1, CAST(bit DIV 8 AS INT))) + bit_count(last_byte & (shiftleft(1, CAST(bit % 8 AS INT)) - 1))")
    return found.withColumn("last_byte", last_byte).select(*leaves.columns, (F.col("start") + before_own).alias("place"), "size")


def climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above nodes of group, place, size and node, and each group's root.

    A level gathers its children in slot arrays, ``nodes``; ``size`` counts the children in the group. An only child stays as it is.
    Levels shrink, and so do their partitions.
    """
    levels, parts = [], nodes.rdd.getNumPartitions()
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        slot = F.struct(F.col("place").alias("slot"), "node")
        runs = nodes.groupBy("group", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.max("size").alias("size"), F.array_sort(F.collect_list(slot)).alias("slots")
        )
        runs = runs.select("group", "place", "size", F.col("slots.node").alias("nodes"))
        node = F.when(F.col("size") > 1, digest(F.array_join("nodes", ""))).otherwise(F.element_at("nodes", 1))
        levels.append(runs.withColumn("node", node).coalesce(parts).checkpoint())
        parts = max(1, parts // FANOUT)
        nodes = levels[-1].select("group", "place", F.ceil(F.col("size") / FANOUT).alias("size"), "node")
        most = -(-most // FANOUT)
    return levels, nodes.select("group", F.col("node").alias("subroot"))


def handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The rows of the first level with their path, given those of the groups' roots (group, path and more).

    A path has a step for each node above: the digests that stand left and right of the own one.
    """
    more = [c for c in tops.columns if c not in ("group", "path")]
    known = levels[-1].join(tops, "group")
    for level in reversed(levels[:-1]):
        above = known.select("group", F.col("place").alias("above"), F.col("size").alias("siblings"), "nodes", "path", *more)
        own = level.withColumnRenamed("nodes", "own_nodes") if "nodes" in level.columns else level
        joined = own.withColumns({"above": F.floor(F.col("place") / FANOUT), "slot": (F.col("place") % FANOUT).cast("int")}).join(above, ["group", "above"])
        left, right = F.slice("nodes", F.lit(1), F.col("slot")), F.slice("nodes", F.col("slot") + 2, F.lit(FANOUT))
        step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        path = F.when(F.col("siblings") > 1, F.concat(F.array(step), "path")).otherwise(F.col("path"))
        known = joined.select(*(F.col("own_nodes").alias(c) if c == "nodes" else F.col(c) for c in level.columns), path.alias("path"), *more)
    return known


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def manifest(records: DataFrame, id_col: str, group_col: str, digest_col: str, received_col: str | None = None) -> DataFrame:
    """One row per record: id and group, leaf, subroot (its group's root), root, path, proof_sha256, folded_root and verified.

    ``digest_col`` holds the records' digests (see ``record_digest``), ``received_col`` those of the records as received
    later, by default the same. A received record is verified if its digest and the path of the original fold to the root.

    The groups' roots, in order of their groups with null first, are the leaves of a last tree, whose root is ``root``.
    proof_sha256 is the digest of all digests on the path, from the leaf up. Ids are whole numbers. Records that repeat an id
    in their group share one leaf, the digest of their different digests in order, and give one row; so do records
    without id, which come last in their group. Without records the result is empty.
    """
    last = (1 << 63) - 1
    rows = records.select(
        F.col(group_col).alias("own_group"), sorted_group(F.col(group_col)).alias("group"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(digest_col).alias("leaf"), F.col(received_col or digest_col).alias("received"),
    )

    def joint(name: str) -> Column:
        digests = F.sort_array(F.collect_set(name))
        return F.when(F.size(digests) > 1, digest(F.array_join(digests, ""))).otherwise(F.element_at(digests, 1)).alias(name)

    unique = rows.groupBy("group", "id").agg(F.first("own_group").alias("own_group"), joint("leaf"), joint("received"))
    leaves = ranked(unique).checkpoint()
    levels, subroots = climbed(leaves.withColumnRenamed("leaf", "node"))
    by_group = Window.partitionBy(F.lit(0))
    groups = subroots.select(
        F.lit("").alias("group"), F.col("group").alias("name"), "subroot", F.col("subroot").alias("node"),
        (F.row_number().over(by_group.orderBy("group")) - 1).cast("long").alias("place"), F.count(F.lit(1)).over(by_group).alias("size"),
    ).checkpoint()
    group_levels, root = climbed(groups)
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    tops = handed_down([groups, *group_levels], root.select("group", F.col("subroot").alias("root"), no_path.alias("path")))
    known = handed_down([leaves, *levels], tops.select(F.col("name").alias("group"), "subroot", "root", "path"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    proved = known.withColumns({"proof_sha256": digest(siblings), "folded_root": folded(F.col("received"), F.col("path"))})
    return proved.select(
        F.when(F.col("id") < last, F.col("id")).alias(id_col), F.col("own_group").alias(group_col), "leaf", "subroot", "root", "path",
        "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )

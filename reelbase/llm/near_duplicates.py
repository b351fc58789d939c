"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity over a threshold.

Equal texts count once. Every text gets banded MinHash signatures, one band per tree, and texts with
an equal band are compared. All bands have one length, the longest with which a pair at the threshold
shares a band with the target recall; it follows from the threshold before any text is read.
Every pair that meets is then verified exactly on the shingles.

A prefix that many texts share is dealt into blocks, and each pair of blocks compared
by itself. Tasks return a row per text, not one per pair: how many links it has, and
a spanning tree of the links, from which the classes follow as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.plain_names import plainly_named
from reelbase.llm.words import mixed, runs, slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
SIGNATURE = 6
RECALL = 0.999
#: Texts per block of a crowded prefix.
BLOCK = 512

SIGNED = "n_shingles long, prefixes array<long>"
LINKED = "text_key binary, root binary, links long"
LINKED_ARROW = pa.schema([("text_key", pa.binary()), ("root", pa.binary()), ("links", pa.int64())])


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix with which a pair at the threshold meets in some tree with the wished chance."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def prefix_hashes(shingles: np.ndarray, starts: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text with shingles the hash of its signature's prefix in every tree."""
    prefixes = np.zeros((len(starts), trees), np.uint64)
    seeds = mixed(np.arange(1, trees * length + 1, dtype=np.uint64))
    for i, seed in enumerate(seeds):
        least = np.minimum.reduceat(shingles * (seed | np.uint64(1)) + mixed(seeds[i:i + 1]), starts)
        tree = i // length
        prefixes[:, tree] = mixed(prefixes[:, tree] ^ least) + np.uint64(tree)
    return prefixes.view(np.int64)


def long_lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def signed_texts(rows: DataFrame, words: int, trees: int, length: int) -> DataFrame:
    """id, text_key, n_shingles and a prefix hash per tree for rows of id, text_key and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                shingles, starts = window_hashes(*word_hashes(part.column(2)), words)
                counts = np.diff(starts)
                some = counts > 0
                found = np.zeros((len(part), trees), np.int64)
                if some.any():
                    found[some] = prefix_hashes(shingles, starts[:-1][some], trees, length)
                lists = long_lists(found.ravel(), np.arange(len(part) + 1) * trees)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts, pa.int64()), lists], names=["id", "text_key", "n_shingles", "prefixes"]
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text_key binary, {SIGNED}")


def shingle_sets(rows: DataFrame, words: int) -> DataFrame:
    """text_key and the sorted distinct shingle hashes of rows of text_key and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                shingles, starts = window_hashes(*word_hashes(part.column(1)), words)
                sets = [np.unique(shingles[a:b]) for a, b in zip(starts, starts[1:])]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), long_lists(np.concatenate(sets), ends)], names=["text_key", "shingles"]
                )

    return rows.mapInArrow(run, "text_key binary, shingles array<long>")


def verified_links(group: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    """Links among texts that share a prefix in a tree, counted in the first tree where a pair meets.

    The group's rows hold part, tree, block, text_key, copies, prefixes and shingles. If they
    come from two blocks, only pairs across them are compared, as each block is a part of its own.
    """
    if len(group) < 2:
        return None
    tree = group.column("tree")[0].as_py()
    blocks, copies = np.asarray(group.column("block")), np.asarray(group.column("copies"))
    prefixes = np.asarray(group.column("prefixes").flatten()).reshape(len(group), -1)[:, :tree]
    lists = group.column("shingles")
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    names, codes = np.unique(np.asarray(lists.flatten()), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    across = blocks.min() != blocks.max()
    labels, links = np.arange(len(group)), np.zeros(len(group), np.int64)
    held = np.zeros(len(names), np.int64)
    for row in range(len(group)):
        own = codes[starts[row]:starts[row] + sizes[row]]
        held[own] = 1
        shared = np.add.reduceat(held[codes], starts)
        held[own] = 0
        linked = shared >= threshold * (sizes + sizes[row] - shared)
        linked[row] = False
        if across:
            linked &= blocks != blocks[row]
        linked &= ~(prefixes == prefixes[row]).any(axis=1)
        if linked.any():
            links[row] = copies[linked].sum()
            joined = np.unique(labels[linked])
            labels[np.isin(labels, [*joined, labels[row]])] = min(joined[0], labels[row])
    some = np.flatnonzero(links)
    keys = group.column("text_key")
    return pa.RecordBatch.from_arrays([keys.take(some), keys.take(labels[some]), pa.array(links[some])], schema=LINKED_ARROW)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of an undirected graph (a, b) with the smallest node of its component, as node and root.

    Every round a node takes the smallest root among its neighbours' and then its root's root; the loop
    ends when no root changes, after about the logarithm of the longest path. Rounds are checkpointed.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint()
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        met = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = met.join(above, "root").select("node", "old", F.least("root", "above").alias("root")).checkpoint()
        roots = new.select("node", "root")
        if new.where("old != root").isEmpty():
            return roots


def classed_texts(
    docs: DataFrame, id_col: str, text_col: str, threshold: float, words: int, trees: int, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Every document's id, text_key and n_shingles, and for each text with words its class.

    A class has class_id, and in ``keeper`` the id and text_key of the document that stands for it; texts have n_links.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"), text.alias("text"))
    length = prefix_length(threshold, trees, SIGNATURE, recall)
    signed = signed_texts(rows, words, trees, length).checkpoint()
    texts = signed.where("n_shingles > 0").groupBy("text_key").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("prefixes").alias("prefixes")
    )
    placed = texts.select("text_key", F.posexplode("prefixes").alias("tree", "prefix"))
    crowded = placed.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    meetings = placed.join(crowded, ["tree", "prefix"]).checkpoint()

    meeting = meetings.select("text_key").distinct().join(texts, "text_key")
    same = (F.col("r.text_key") == F.col("m.text_key")) & F.col("r.id").eqNullSafe(F.col("m.first_id"))
    wanted = rows.alias("r").join(meeting.select("text_key", "first_id").alias("m"), same).select("r.text_key", "r.text")
    sets = shingle_sets(wanted, words).dropDuplicates(["text_key"])
    known = sets.join(meeting.select("text_key", "copies", "prefixes"), "text_key")

    n_blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("text_key"), n_blocks).cast("int")
    dealt = meetings.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    part = F.xxhash64("tree", "prefix", F.least("block", "other"), F.greatest("block", "other"))
    grouped = (
        dealt.select("text_key", "tree", "block", part.alias("part")).join(known, "text_key")
        .select("part", "tree", "block", "text_key", "copies", "prefixes", "shingles")
        .repartition("part").sortWithinPartitions("part")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches):
            found = verified_links(group, threshold)
            if found is not None and len(found):
                yield found

    linked = grouped.mapInArrow(verify, LINKED).checkpoint()
    classes = connected_components(linked.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("text_key").agg(F.sum("links").alias("links"))
    member = texts.select("text_key", "first_id", "copies").join(links, "text_key", "left").join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left"
    ).select("text_key", "first_id", "copies", "links", F.coalesce("root", "text_key").alias("root"))
    keeper = F.struct(F.col("first_id").isNull().alias("nameless"), F.col("first_id").alias("id"), "text_key")
    least = member.groupBy("root").agg(F.min(keeper).alias("keeper"))
    resolved = member.join(least, "root").select(
        "text_key", F.col("keeper.id").alias("class_id"), "keeper",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return signed, resolved


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS, trees: int = TREES, recall: float = RECALL,
) -> DataFrame:
    """One row per document: its id, class_id (the smallest id of its class) and n_links.

    n_links counts the other documents with at least the threshold's similarity, equal ones included.
    Shingles are runs of ``words`` words; a shorter text is one shingle. Documents without words
    are alone in their class, whose id is their own.
    """
    signed, resolved = classed_texts(docs, id_col, text_col, threshold, words, trees, recall)
    return signed.join(resolved, "text_key", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def row_key(id_: Column, text_key: Column) -> Column:
    """A digest of a document's id, which may be null, and its text's digest."""
    return F.md5(F.concat(text_key, F.coalesce(F.concat(F.lit("="), id_.cast("string")), F.lit("")).cast("binary")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, and all documents without words.

    Texts decide, not ids: ids may repeat or be missing. Of equal rows under one id, or without any, one stays.
    """
    plain, (own_id, text) = plainly_named(docs, id_col, text_col)
    signed, resolved = classed_texts(plain, own_id, text, THRESHOLD, SHINGLE_WORDS, TREES, RECALL)
    stays = (F.col("text_key") == F.col("keeper.text_key")) & F.col("id").eqNullSafe(F.col("keeper.id"))
    gone = signed.join(resolved, "text_key").where(~stays).select(row_key(F.col("id"), F.col("text_key")).alias("row_key")).distinct()
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keyed = plain.withColumn("row_key", row_key(F.col(own_id), F.unhex(F.md5(whole.cast("binary")))))
    left = keyed.join(gone, "row_key", "left_anti")
    number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    kept = left.withColumn("number", number).where((F.col("number") == 1) | ~whole.rlike(r"[^ \t-\r]"))
    return kept.select(*plain.columns).toDF(*docs.columns)

"""Collocations: phrases whose words stand together far more often than their parts apart.

Frequent phrases are found by dynamic itemset counting. The texts are dealt into shards, which are
scanned in turn, over and over. Phrases of all lengths are counted in the same scans: a longer
phrase joins in as soon as its first words and its last words, one fewer each, are known as
possibly frequent, and leaves when it is known itself, or after one full cycle, when every shard has been
counted. So the longer phrases don't wait until all shorter ones are done.

A phrase becomes known when one shard holds its share of the threshold, which is the threshold
divided by the number of shards. Whatever reaches the threshold has its share in at least one shard, so no
frequent phrase is missed, and the counts of the many rare ones end with their shard.

Which phrases are known is kept in a table of ``FILTER_BITS`` bits, one for each
value of a hash. Its size is fixed, so every task can have it. Two phrases with one bit, or a phrase that has its
share but misses the threshold, only cause needless counting: a last scan counts the phrases found by their text.

Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line breaks; words are what spaces
and tabs separate. Phrases lie within a piece.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.words import BYTE_VALUES, INVERSE, ODD, mixed, powers, slices
from reelbase.operators.store import checkpoint_root

LONGEST = 4
MIN_COUNT = 30
SHARDS = 2
#: Bytes of text hashed at a time; the arrays of a task take about 70 times as much.
PART_BYTES = 1 << 20
#: A power of two. With more frequent phrases than an eighth of this, a larger table saves counting.
FILTER_BITS = 1 << 26
#: Bits that Spark's bitmap functions keep in one value.
BITMAP_BITS = 32768
#: A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"

BREAKS = bytes(byte in b".,;:!?\n\v\f\r" for byte in range(256))
GAPS = bytes(byte in b".,;:!?\n\v\f\r \t" for byte in range(256))


@lru_cache(2)
def known_powers(base: int, size: int) -> np.ndarray:
    return powers(base, size)


def joined_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``data`` one after the other, and where each starts; one more entry ends the last."""
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)], edges


class Words:
    """The words of a batch of texts with their languages, pieces and hashes.

    ``phrases[k]`` has the hashes of the phrases of k words that begin at each word; ``whole[k]`` tells which lie within a piece.
    """

    def __init__(self, texts: pa.Array, languages: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        lowered = held[offsets[0]:offsets[-1]].to_pybytes().lower() if held else b""
        offsets = offsets - offsets[0]
        data = np.frombuffer(lowered + b" ", np.uint8)
        letter = ~np.frombuffer(lowered.translate(GAPS) + b"\1", bool)
        first = np.zeros(len(letter), bool)
        first[offsets] = True
        starts = np.flatnonzero(letter & (first | np.concatenate([[True], ~letter[:-1]])))
        ends = np.flatnonzero(letter[:-1] & (first[1:] | ~letter[1:])) + 1
        text = np.searchsorted(offsets, starts, "right") - 1
        breaks = np.cumsum(np.frombuffer(b"\0" + lowered.translate(BREAKS), np.uint8), dtype=np.int32)
        pieces = breaks[starts] + text
        values = np.where(letter, BYTE_VALUES[data], np.uint64(0))
        size = max(PART_BYTES * 5 // 4, len(data))
        values *= known_powers(ODD, size)[:len(data)]
        sums = np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.uint64)
        languages = languages.dictionary_encode()
        self.names, self.language = languages.dictionary, np.asarray(languages.indices)[text]
        salts = np.array([int.from_bytes(name.encode(), "little") % (1 << 64) for name in self.names.to_pylist()], np.uint64)
        word = mixed(sums * known_powers(INVERSE, size)[starts] + mixed(salts)[self.language])
        self.phrases, self.whole = {1: word}, {1: np.ones(len(word), bool)}
        for k in range(2, LONGEST + 1):
            n = max(0, len(word) - k + 1)
            self.phrases[k] = mixed(self.phrases[k - 1][:n] * np.uint64(ODD) + word[k - 1:k - 1 + n])
            self.whole[k] = pieces[:n] == pieces[k - 1:k - 1 + n]
        self.data, self.starts, self.ends = data, starts, ends

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, each followed by one space, and where each starts."""
        words, edges = joined_bytes(self.data, self.starts, self.ends - self.starts + 1)
        words[edges[1:] - 1] = ord(" ")
        return words, edges

    def texts(self, at: np.ndarray, k: int) -> pa.Array:
        """The phrases of k words from the given words on, joined by single spaces."""
        words, starts = self.spaced
        data, edges = joined_bytes(words, starts[at], starts[at + k] - starts[at] - 1)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    bit = hashes & np.uint64(8 * len(table) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def with_bits(table: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The table with the bits of further phrases set; what reaches the driver is never larger than the table."""
    bit = F.pmod(F.col("phrase"), F.lit(8 * len(table)))
    maps = phrases.groupBy(F.floor(bit / BITMAP_BITS).alias("at")).agg(F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bits"))
    table = table.copy()
    for row in maps.collect():
        part = np.frombuffer(row.bits, np.uint8)
        start = row.at * BITMAP_BITS // 8
        table[start:start + len(part)] |= part[:len(table) - start]
    return table


def shard_counts(texts: DataFrame, step: int, shards: int, known: dict[int, Broadcast]) -> DataFrame:
    """phrase (its hash), k and n for the phrases that take part in a step, in the shard of that step.

    ``known`` has the bit tables after the ``shards`` + 1 steps before; the one before the first step is empty.
    """

    def taking_part(words: Words, k: int) -> np.ndarray:
        """Where phrases start that are not known yet, though both parts are, and were not yet a full cycle ago."""
        at = np.flatnonzero(words.whole[k])
        if k == 1:
            at = at if step <= shards else at[:0]
        else:
            parts = words.phrases[k - 1]

            def both(s: int) -> np.ndarray:
                return holds(known[s].value, parts[at]) & holds(known[s].value, parts[at + 1])

            at = at[both(step - 1)]
            at = at[~both(step - shards - 1)] if step > shards else at
        return at[~holds(known[step - 1].value, words.phrases[k][at])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, PART_BYTES):
                words = Words(part.column(0), part.column(1))
                for k in range(1, LONGEST + 1):
                    phrase, n = np.unique(words.phrases[k][taking_part(words, k)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(np.full(len(n), k, np.int32)), pa.array(n)], names=["phrase", "k", "n"])

    shard = texts.where(F.col("shard") == (step - 1) % shards).select("text", "lang")
    return shard.mapInArrow(run, "phrase long, k int, n long")


def known_phrases(texts: DataFrame, min_count: int, shards: int, filter_bits: int) -> np.ndarray:
    """The bit table of all phrases that may occur often enough, after as many scans as it takes."""
    spark = texts.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    share = -(-min_count // shards)
    table, found = np.zeros(filter_bits // 8, np.uint8), []
    known, sizes, step = {0: spark.sparkContext.broadcast(table)}, [0], 0
    while step < shards or sizes[-1] > sizes[-1 - shards]:
        step += 1
        counts = shard_counts(texts, step, shards, known).groupBy("phrase", "k").agg(F.sum("n").alias("n"))
        counts.where(F.col("n") >= share).select("phrase", "k").write.parquet(f"{folder}/step-{step}")
        found.append(spark.read.parquet(f"{folder}/step-{step}"))
        table = with_bits(table, found[-1].where(F.col("k") < LONGEST))
        known[step] = spark.sparkContext.broadcast(table)
        sizes.append(int(np.bitwise_count(table).sum()))
        if step > shards:
            known.pop(step - shards - 1).destroy()
    return with_bits(table, reduce(DataFrame.union, found).where(F.col("k") == LONGEST))


def phrase_counts(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """lang, phrase, k (words in it) and n for the phrases of the table, counted by text; the phrase without words counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, PART_BYTES):
                words = Words(part.column(0), part.column(1))
                total = np.bincount(words.language, minlength=len(words.names))
                found = [(words.names, pa.array([""] * len(total)), 0, total)]
                for k in range(1, LONGEST + 1):
                    at = np.flatnonzero(words.whole[k] & holds(shared.value, words.phrases[k]))
                    at = at[np.argsort(words.phrases[k][at])]
                    new = np.flatnonzero(np.diff(words.phrases[k][at], prepend=~words.phrases[k][at[:1]]))
                    found.append((words.names.take(pa.array(words.language[at[new]])), words.texts(at[new], k), k, np.diff(new, append=len(at))))
                for names, phrase, k, n in found:
                    yield pa.RecordBatch.from_arrays([names, phrase, pa.array(np.full(len(n), k, np.int32)), pa.array(n)], names=["lang", "phrase", "k", "n"])

    rows = texts.select("text", "lang").mapInArrow(run, "lang string, phrase string, k int, n long")
    return rows.groupBy("lang", "phrase", "k").agg(F.sum("n").alias("n"))


def words_of(phrase: str, start: Column | int, size: Column | int) -> Column:
    """Some words of a phrase, joined again; ``start`` counts from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def big(count: str) -> Column:
    """A count as a decimal, whose products can't overflow."""
    return F.col(count).cast("decimal(20,0)")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words with a, l, r and score, which come from the cut where the score is least.

    ``counts`` holds the phrases that occur often enough, shorter ones included. A phrase cut in two has l occurrences
    of its first part and r of the rest. Phrases that a longer one mostly covers are left out.
    """
    phrases = counts.where("k >= 2").select("lang", "phrase", "k", F.col("n").alias("a"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("k") - 1)))
    cuts = cuts.withColumns({"left": words_of("phrase", F.lit(1), F.col("cut")), "right": words_of("phrase", F.col("cut") + 1, F.col("k"))})
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "k", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = F.expr("flatten(transform(sequence(2, k - 1), size -> transform(sequence(1, k - size + 1), at -> struct(at, size))))")
    inside = phrases.where("k >= 3").select("lang", "phrase", "a", F.explode(inner).alias("part"))
    covered = inside.groupBy("lang", words_of("phrase", F.col("part.at"), F.col("part.size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left_out = 100 * big("longer") >= COVERED_PERCENT * big("a")
    kept = best.join(covered, ["lang", "phrase"], "left").where(~F.coalesce(left_out, F.lit(False)))
    return kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 2000, min_count: int = MIN_COUNT,
    shards: int = SHARDS, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The leading phrases of two to four words of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase occurs a times, at least ``min_count``, among the n words of its language, overlaps included. Its score is
    2,000,000 a / (l + r), rounded down, for the cut into l and r that makes it least, the earliest of equal ones.
    Ties in score go to the more frequent phrase, then to the first in byte order. Null texts are empty, null languages
    count as ``und``, equal rows count each; without frequent phrases the result is empty.
    """
    text, lang = F.col(text_col).cast("string"), F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(text.alias("text"), lang.alias("lang")).where("text IS NOT NULL")
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    counts = phrase_counts(texts, known_phrases(texts, min_count, shards, filter_bits)).where((F.col("n") >= min_count) | (F.col("k") == 0))
    counts = counts.checkpoint()
    best = [F.desc("score"), F.desc("a"), "phrase"]
    dealt = scored_phrases(counts.where("k > 0")).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(32)))
    leading = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("k = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

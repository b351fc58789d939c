"""Fuzzy passages that documents share, by collinear chaining of common word sequences.

Each text is cut into overlapping sequences of ``SEED_WORDS`` words, of which the one with the
smallest hash among ``WINDOW`` neighbours is a seed. So any run of ``SEED_WORDS + WINDOW - 1``
equal words gives two documents a seed in common, wherever the run stands.

A seed that several documents hold is matched with the first of them and with the one just
before, so a passage in thousands of documents gives thousands of matches, not millions. The sequences of
a passage may also stand, piece by piece, in unrelated documents, which would then take all its matches. So some runs of
``RUN_SEEDS`` successive seeds are matched in the same way: they span more of the passage than such pieces do.
The matches of a pair of documents are chained in order; a chain gains by every seed and pays for
the gaps, and a Fenwick tree finds its best predecessor. Last, the words around both ends are
aligned as far as the documents agree, with changed, inserted and missing words. So one
common seed is enough to find a whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.words import slices, window_hashes, word_hashes

SEED_WORDS = 6
WINDOW = 5
#: Shortest passage reported, in words.
MIN_WORDS = 50
#: What a word of a gap costs a chain; a seed gains ``SEED_WORDS``, so a gap of 30 words ends a chain.
GAP_COST = 0.2
#: Successive seeds that make up a run, which is matched like a seed. Unrelated documents seldom hold a whole run.
RUN_SEEDS = 6
#: Words on each side of a chain that are aligned at first; ``WIDER`` times as many follow while both documents still agree.
MARGIN = 16
WIDER = 4
#: Up to so many documents with chains, their ids go to all tasks, and only their texts are moved.
FEW_DOCUMENTS = 1_000_000
#: The alignment gains 1 for an equal word, pays this for a changed, inserted or missing one, and stops after such a loss.
EDIT_COST = 3
MAX_LOSS = 8

CHAINS = "doc_id long, start int, end int, first_id long, first_start int, first_end int"
CHAIN_COLUMNS = ["doc_id", "start", "end", "first_id", "first_start", "first_end"]


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours, starting at each place, by doubling."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def seed_places(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of seeds among the sequence hashes of several texts; a short text has its least hash."""
    counts = np.diff(starts)
    text = np.repeat(np.arange(len(counts)), counts)
    padded = np.concatenate([hashes, np.full(WINDOW - 1, np.iinfo(np.uint64).max, np.uint64)])
    least = sliding(padded, WINDOW, np.minimum)
    place = np.arange(len(hashes))
    whole = place + WINDOW <= starts[1:][text] if len(hashes) else np.zeros(0, bool)
    least = np.where(whole, least, np.uint64(0))
    around = sliding(np.concatenate([np.zeros(WINDOW - 1, np.uint64), least]), WINDOW, np.maximum)
    chosen = around == hashes
    short = np.flatnonzero((counts > 0) & (counts < WINDOW))
    if len(short):
        lows = np.minimum.reduceat(hashes, starts[:-1][counts > 0])
        low_of = np.zeros(len(counts), np.uint64)
        low_of[counts > 0] = lows
        chosen |= (counts[text] < WINDOW) & (hashes == low_of[text])
    return np.flatnonzero(chosen)


def document_seeds(docs: DataFrame) -> DataFrame:
    """seed, doc_id and place (in words) of every seed and chosen run of seeds of rows of doc_id and text.

    Of a seed that recurs within ``MIN_WORDS`` words only the first place stays: no second copy of a passage starts so near.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                hashes, starts = window_hashes(*word_hashes(part.column(1)), SEED_WORDS)
                at = seed_places(hashes, starts)
                bounds = np.searchsorted(at, starts)
                runs, run_starts = window_hashes(hashes[at], bounds, RUN_SEEDS)
                chosen = seed_places(runs, run_starts)
                run_text = np.searchsorted(run_starts, chosen, "right") - 1
                seed = np.concatenate([hashes[at], runs[chosen]])
                at = np.concatenate([at, at[chosen - run_starts[run_text] + bounds[run_text]]])
                text = np.searchsorted(starts, at, "right") - 1
                order = np.lexsort((at, seed, text))
                seed, at, text = seed[order], at[order], text[order]
                new = np.ones(len(at), bool)
                new[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1]) | (np.diff(at) >= MIN_WORDS)
                seed, at, text = seed[new], at[new], text[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), part.column(0).take(pa.array(text)), pa.array((at - starts[text]).astype(np.int32))],
                    names=["seed", "doc_id", "place"],
                )

    return docs.mapInArrow(run, "seed long, doc_id long, place int")


def seed_matches(seeds: DataFrame) -> DataFrame:
    """Every place of a seed with its first place in the first document that holds it, and in the last one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            if not len(batch):
                continue
            carried = len(known[0])
            seed, doc, place = (np.concatenate([k, np.asarray(c)]) for k, c in zip(known, batch.columns))
            row = np.arange(len(seed))
            new_seed = np.concatenate([[True], seed[1:] != seed[:-1]])
            new_doc = new_seed | np.concatenate([[True], doc[1:] != doc[:-1]])
            first = np.maximum.accumulate(np.where(new_seed, row, 0))
            own = np.maximum.accumulate(np.where(new_doc, row, 0))
            before = np.where(own > first, own[own - 1], first)
            known = [values[np.unique([first[-1], before[-1], own[-1]])] for values in (seed, doc, place)]
            later = (own > first) & (row >= carried)
            a, b = np.flatnonzero(later), np.flatnonzero(later & (before > first))
            at, other = np.concatenate([a, b]), np.concatenate([first[a], before[b]])
            values = [doc[at], place[at].astype(np.int32), doc[other], place[other].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["doc_id", "place", "first_id", "first_place"])

    ordered = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "place")
    return ordered.mapInArrow(run, "doc_id long, place int, first_id long, first_place int")


def best_chains(places: np.ndarray, first_places: np.ndarray) -> list[tuple[int, int]]:
    """First and last match of each chain, best chains first; matches are sorted by ``places``.

    A chain's score is its seeds' words less the cost of its gaps. The tree holds, for a prefix of
    the places in the first document, the best score with the gap costs up to there added back.
    """
    firsts = first_places.tolist()
    rank_of = {first: rank for rank, first in enumerate(sorted(set(firsts)), 1)}
    size = len(rank_of)
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    scores, parents = [], []
    for i, (place, first) in enumerate(zip(places.tolist(), firsts)):
        rank = rank_of[first]
        travelled = GAP_COST * (place + first) / 2
        best, at = (travelled, -1), rank - 1
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        scores.append(SEED_WORDS + best[0] - travelled)
        parents.append(best[1])
        entry, at = (scores[-1] + travelled, i), rank
        while at <= size:
            tree[at] = max(tree[at], entry)
            at += at & -at
    chains, used = [], [False] * len(scores)
    for last in sorted(range(len(scores)), key=lambda i: -scores[i]):
        first = at = last
        while at >= 0 and not used[at]:
            used[at] = True
            first, at = at, parents[at]
        if first != last or at < 0 and parents[last] < 0:
            chains.append((first, last))
    return chains


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A stream sorted by its first column, cut only where that column's value changes."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.asarray(batch.column(0))
        cut = int(np.searchsorted(keys, keys[-1]))
        if kept and (cut or kept[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.concat_batches([*kept, batch.slice(0, cut)])
            kept = []
        elif cut:
            yield batch.slice(0, cut)
        kept.append(batch.slice(cut))
    if kept:
        yield pa.concat_batches(kept)


def chained_matches(matches: DataFrame) -> DataFrame:
    """Chains of the matches (doc_id, place, first_id, first_place) of each pair of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches):
            pair, doc, place, first_doc, first_place = map(np.asarray, batch.columns)
            new = np.ones(len(pair), bool)
            new[1:] = (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])
            pair, doc, place, first_doc, first_place = (v[new] for v in (pair, doc, place, first_doc, first_place))
            edges = np.concatenate([[0], np.flatnonzero(pair[1:] != pair[:-1]) + 1, [len(pair)]])
            single = np.diff(edges) == 1
            spans = [np.repeat(edges[:-1][single], 2).reshape(-1, 2)]
            for start, end in zip(edges[:-1][~single].tolist(), edges[1:][~single].tolist()):
                spans.append(np.array(best_chains(place[start:end], first_place[start:end])) + start)
            a, b = np.concatenate(spans).T
            values = [doc[a], place[a], place[b] + SEED_WORDS, first_doc[a], first_place[a], first_place[b] + SEED_WORDS]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=CHAIN_COLUMNS)

    pairs = matches.select(F.xxhash64("doc_id", "first_id").alias("pair"), "doc_id", "place", "first_id", "first_place")
    return pairs.repartition("pair").sortWithinPartitions("pair", "place").mapInArrow(run, CHAINS)


def reach(own: list[int], other: list[int]) -> tuple[int, int]:
    """How many words of each sequence belong to the stretch in which they agree, counted from their starts.

    For each number of edits, ``ends`` has the furthest place that every diagonal reaches.
    """
    best, agreed, edits, ends = 0.0, (0, 0), 0, {0: 0}
    while ends:
        scores = {}
        for shift, i in ends.items():
            j = i - shift
            while i < len(own) and j < len(other) and own[i] == other[j]:
                i, j = i + 1, j + 1
            scores[shift] = score = (i + j) / 2 - EDIT_COST * edits
            ends[shift] = i
            if score > best:
                best, agreed = score, (i, j)
        edits, last, ends = edits + 1, ends, {}
        for shift, i in last.items():
            if best - scores[shift] < MAX_LOSS and i < len(own) and i - shift < len(other):
                for to, at in ((shift, i + 1), (shift + 1, i + 1), (shift - 1, i)):
                    ends[to] = max(at, ends.get(to, 0))
    return agreed


def extended(chains: DataFrame, docs: DataFrame, margin: int) -> DataFrame:
    """The chains with their ends moved by up to ``margin`` words, and whether the documents may agree ``further``."""

    def side(document: str, start: str, end: str, first: bool) -> Column:
        return F.struct(F.col(document).alias("at"), F.col(start).alias("from"), F.col(end).alias("to"), F.lit(first).alias("first"))

    sides = chains.select(*CHAIN_COLUMNS, F.explode(F.array(
        side("doc_id", "start", "end", False), side("first_id", "first_start", "first_end", True)
    )).alias("side")).select(*CHAIN_COLUMNS, "side.*")
    needed = sides.select(F.col("at").alias("doc_id")).distinct()
    if needed.count() <= FEW_DOCUMENTS:
        docs = docs.join(F.broadcast(needed), "doc_id", "left_semi")
    texts = docs.groupBy(F.col("doc_id").alias("at")).agg(F.max("text").alias("text"))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 10):
                at, start, end = (np.asarray(part.column(i)) for i in (6, 7, 8))
                new = np.concatenate([[True], at[1:] != at[:-1]])
                words, bounds = word_hashes(part.column(10).take(pa.array(np.flatnonzero(new))))
                words, text = words.astype(np.uint32).view(np.int32), np.cumsum(new) - 1
                low, high = bounds[text], bounds[text + 1]
                before = [words[max(a, b - margin):b][::-1] for a, b in zip(low, np.minimum(low + start, high))]
                after = [words[a:min(a + margin, b)] for a, b in zip(low + end, high)]
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate(x)))
                    for x in (before, after)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:6], part.column(9), *lists], names=[*CHAIN_COLUMNS, "first", "before", "after"])

    known = sides.join(texts, "at").select(*CHAIN_COLUMNS, "at", "from", "to", "first", "text")
    ends = known.mapInArrow(around, f"{CHAINS}, first boolean, before array<int>, after array<int>")
    words = F.struct("before", "after")
    both = ends.groupBy(*CHAIN_COLUMNS).agg(
        F.max(F.when(~F.col("first"), words)).alias("own"), F.max(F.when(F.col("first"), words)).alias("other")
    ).select(*CHAIN_COLUMNS, "own.before", "other.before", "own.after", "other.after")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, other_before, after, other_after = (batch.column(i).to_pylist() for i in range(6, 10))
            back = np.array([reach(a, b) for a, b in zip(before, other_before)], np.int32).reshape(-1, 2)
            on = np.array([reach(a, b) for a, b in zip(after, other_after)], np.int32).reshape(-1, 2)
            further = (np.maximum(back, on) > margin // 2).any(axis=1)
            doc, start, end, first, first_start, first_end = map(np.asarray, batch.columns[:6])
            values = [doc, start - back[:, 0], end + on[:, 0], first, first_start - back[:, 1], first_end + on[:, 1], further]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=[*CHAIN_COLUMNS, "further"])

    named = both.toDF(*CHAIN_COLUMNS, "before", "other_before", "after", "other_after")
    return named.mapInArrow(align, f"{CHAINS}, further boolean")


def aligned_ends(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """The chains with their ends moved as far as the documents agree around them."""
    margin, done = MARGIN, chains.limit(0)
    while True:
        moved = extended(chains, docs, margin).checkpoint()
        done = done.union(moved.where("NOT further").drop("further"))
        chains = moved.where("further").drop("further").distinct()
        if chains.isEmpty():
            return done
        margin *= WIDER


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage that a document shares with an earlier one, earlier meaning a smaller id.

    Columns: doc_id, start, end, first_id, first_start, first_end; places count words, the end
    is exclusive. ``id_col`` holds whole numbers. Documents without id or text take no part, and rows that repeat an
    id count as one document. A passage repeated inside one document only is not reported, nor is one
    that lies within another passage of its document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    )
    chains = chained_matches(seed_matches(document_seeds(texts))).checkpoint()
    found = aligned_ends(chains, texts).where(F.col("end") - F.col("start") >= MIN_WORDS)
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_id", "first_start")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("covered", covered).where("covered IS NULL OR end > covered").drop("covered")

"""Byte-level BPE: texts to token ids by ranked merges, and back.

A split pattern cuts a text into words. Within a word, the neighbouring pair whose joined
bytes have the lowest rank merges first, until no pair has a rank; a word that is a token
itself stays whole. Decoding concatenates the tokens' bytes.

A word's ids depend on the word alone. So the corpus's most frequent words are encoded once,
by a fold over their bytes with a literal rank map, and sent to all tasks; ``FREQUENT_WORDS``
bounds what is sent. The many rare words are merged in the task that meets them.

Ranks come from a file with a base64 token and its rank per line.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import json
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files, and the same for Java, whose classes need a flag to cover Unicode.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMN_PATTERN = "(?U)" + PATTERN

FREQUENT_WORDS = 100_000
#: Frequent words have at most this many bytes: a fold takes a step per byte.
FOLDED_BYTES = 32
#: Words that a task keeps encoded besides.
KEPT_WORDS = 300_000
#: The rank map is dealt into this many small maps, as a map's entries are searched one by one.
MAPS = 1 << 16
NO_RANK = 1 << 30
#: Documents per batch of ids.
ENCODED_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def rank_maps(ranks: dict[bytes, int]) -> Column:
    """A literal array of maps from a token's hexadecimal bytes to its rank, dealt by checksum."""
    maps: list[dict[str, int]] = [{} for _ in range(MAPS)]
    for token, rank in ranks.items():
        name = token.hex().upper()
        maps[zlib.crc32(name.encode()) % MAPS][name] = rank
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def folded_ids(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a non-empty word, by a fold of ranked merges over its bytes in column functions.

    The state holds the pieces, as hexadecimal strings, and the rank of each neighbouring
    pair; a step merges the first pair of lowest rank and looks up its two new neighbours.
    """

    def encode(maps: Column) -> Column:
        def rank(piece: Column) -> Column:
            return F.try_element_at(F.get(maps, (F.crc32(piece) % MAPS).cast("int")), piece)

        def pair_rank(left: Column, right: Column) -> Column:
            return F.coalesce(rank(F.concat(left, right)), F.lit(NO_RANK))

        def start(pieces: Column) -> Column:
            ranks_of_pairs = F.zip_with(
                F.slice(pieces, F.lit(1), F.size(pieces) - 1), F.slice(pieces, F.lit(2), F.size(pieces)), pair_rank
            )
            return F.struct(pieces.alias("pieces"), ranks_of_pairs.alias("ranks"))

        def merge(state: Column) -> Column:
            pieces, pairs = state["pieces"], state["ranks"]
            at = F.array_position(pairs, F.array_min(pairs)).cast("int")

            def merged(m: Column) -> Column:
                before = F.when(m["at"] > 1, F.concat(
                    F.slice(pairs, F.lit(1), m["at"] - 2), F.array(pair_rank(F.get(pieces, m["at"] - 2), m["new"]))
                ))
                after = F.when(m["at"] < F.size(pairs), F.concat(
                    F.array(pair_rank(m["new"], F.get(pieces, m["at"] + 1))), F.slice(pairs, m["at"] + 2, F.size(pairs))
                ))
                none = F.array().cast("array<int>")
                return F.struct(
                    F.concat(
                        F.slice(pieces, F.lit(1), m["at"] - 1), F.array(m["new"]), F.slice(pieces, m["at"] + 2, F.size(pieces))
                    ).alias("pieces"),
                    F.concat(F.coalesce(before, none), F.coalesce(after, none)).alias("ranks"),
                )

            return _with(F.struct(at.alias("at"), F.concat(F.get(pieces, at - 1), F.get(pieces, at)).alias("new")), merged)

        def step(state: Column, _: Column) -> Column:
            return F.when(F.coalesce(F.array_min(state["ranks"]), F.lit(NO_RANK)) < NO_RANK, merge(state)).otherwise(state)

        digits = F.hex(word)
        each_byte = F.transform(
            F.sequence(F.lit(0), F.octet_length(word) - 1), lambda i: F.substring(digits, i * 2 + 1, F.lit(2))
        )
        fold = _with(each_byte, lambda b: F.aggregate(
            F.slice(b, F.lit(2), F.size(b)), start(b), step, lambda done: F.transform(done["pieces"], rank)
        ))
        return _with(rank(digits), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(fold))

    return _with(rank_maps(ranks), encode)


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word; pairs wait in a heap, so a very long word takes little more than linear time."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends, before, gone = list(range(1, size + 1)), list(range(-1, size - 1)), bytearray(size + 1)
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        right = ends[left]
        if gone[left] or right == size or ends[right] != end:
            continue
        ends[left] = end
        gone[right] = True
        if end < size:
            before[end] = left
            if (rank := ranks.get(word[left:ends[end]])) is not None:
                heapq.heappush(heap, (rank, left, ends[end]))
        if left and (rank := ranks.get(word[before[left]:end])) is not None:
            heapq.heappush(heap, (rank, before[left], end))
    return [ranks[word[i:ends[i]]] for i in range(size) if not gone[i]]


def frequent_word_ids(docs: DataFrame, text_col: str, ranks: dict[bytes, int]) -> dict[str, list[int]]:
    """The ids of the ``FREQUENT_WORDS`` commonest words of a corpus, ties to the smaller word."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(COLUMN_PATTERN), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().where(F.octet_length("word").between(1, FOLDED_BYTES))
    common = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).select("word").checkpoint()
    found = common.select("word", folded_ids(F.col("word"), ranks).alias("ids")).toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, an empty array for an empty or null text.

    Special tokens are ordinary text. ``ranks`` must hold all 256 single bytes.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast((frequent_word_ids(docs, text_col, ranks), ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, all_ranks = known.value
        split, kept = regex.compile(PATTERN).findall, {}

        def ids_of(word: str) -> list[int]:
            ids = frequent.get(word) or kept.get(word)
            if ids is None:
                if len(kept) >= KEPT_WORDS:
                    kept.clear()
                ids = kept[word] = merged_ids(word.encode(), all_ranks)
            return ids

        for batch in batches:
            for start in range(0, len(batch), ENCODED_ROWS):
                part = batch.slice(start, ENCODED_ROWS)
                ids = [
                    pa.array([i for word in split(text.as_py() or "") for i in ids_of(word)], pa.int32())
                    for text in part.column(1)
                ]
                ends = pa.array([0, *itertools.accumulate(map(len, ids))], pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.concat_arrays(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decoded_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for, joined from a literal list of the tokens' bytes."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex().upper()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.unhex(_with(table, lambda names: F.array_join(F.transform(ids, lambda i: F.get(names, i)), "")))

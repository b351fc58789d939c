"""Hashes of words and word sequences for whole batches of texts, in NumPy.

A word is a run of bytes other than space and the control characters 9 to 13. Its hash is a
sum of its bytes' random values times powers of an odd number, modulo 2**64, so the
hashes of all words of a batch come from a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20
ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all their bits depend on each other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_VALUES = np.where(SPACE, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD)))


def powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and for each text where its words start; one more entry ends the last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letter = ~SPACE[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = letter[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.add.reduceat(BYTE_VALUES[data] * powers(ODD, len(data)), at)
    return mixed(sums * powers(INVERSE, len(data))[at]), np.searchsorted(at, offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of ``size`` words within a text, and where each text's windows start.

    A text with fewer words, but any, has one window that holds them all.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    ends = np.repeat(bounds[1:], counts)
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        inside = at + step < ends
        word = np.where(inside, words[np.minimum(at + step, len(words) - 1)], np.uint64(0)) if len(words) else total
        total = total * np.uint64(ODD) + word
    return mixed(total), starts


def slices(batch: pa.RecordBatch, column: int, part_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``part_bytes`` of text, so that the arrays above stay small."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0)).astype(np.int64)
    parts = np.cumsum(sizes) // part_bytes
    edges = np.flatnonzero(np.diff(parts)) + 1
    for start, end in zip([0, *edges], [*edges, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def runs(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows with equal values in a column of a sorted stream, run by run, across batches."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.asarray(batch.column(column))
        if kept and kept[-1].column(column)[-1].as_py() != keys[0]:
            yield pa.concat_batches(kept)
            kept = []
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end < len(batch):
                yield pa.concat_batches([*kept, batch.slice(start, end - start)]) if kept else batch.slice(start, end - start)
                kept = []
            else:
                kept.append(batch.slice(start, end - start))
    if kept:
        yield pa.concat_batches(kept)

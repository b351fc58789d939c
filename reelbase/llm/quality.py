"""Quality rules for documents: length, repetition and zstandard compression bands.

Repetitive text compresses far better than prose and encoded or random text far
worse, so a document is kept only while its compression ratio stays inside a band.
Longer texts compress better, hence one band per length. The ratio is taken over the
whole document and over fixed chunks, which shows junk inside an otherwise ordinary text.

Words are runs of characters other than space and the control characters 9 to 13.
A null text counts as empty; documents under ``MIN_WORDS`` words are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.llm.plain_names import plainly_named
from reelbase.llm.words import mixed

SPACES = " \t\n\v\f\r"
WORD = re.compile(rb"[^ \t-\r]+")
LINE = re.compile(r"[^\n]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Lowest ratio of plain to compressed bytes at a length in bytes, with straight lines between. It lies between random
#: base64 in words (at most 1.16, 1.31 and 1.45 at 200, 512 and 2048 bytes) and English, French, German and Spanish prose
#: (at least 1.22, 1.46 and 1.92 at 256, 512 and 2048 bytes).
LOWEST = ((200, 1.16), (256, 1.2), (300, 1.22), (400, 1.32), (512, 1.38), (1024, 1.5), (2048, 1.6))
#: Highest ratio, by length in bytes up to the first value.
HIGHEST = ((512, 4.0), (2048, 4.5), (16384, 5.0), (float("inf"), 6.0))
CHUNK_BYTES = 2048
#: A document goes when more than this share of its chunks lies outside their band.
MAX_ODD_CHUNKS = 0.5
ZSTD_LEVEL = 3

MEASURES = pa.schema([
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("ratio", pa.float64()),
    ("odd_chunks", pa.float64()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
])
MEASURES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " ratio double, odd_chunks double, base_failed boolean, kept boolean"
)


def hashes(parts: Iterator[str] | Iterator[bytes]) -> np.ndarray:
    """Eight bytes for each part of a text, so that the parts of a long one need little memory."""
    return np.fromiter(map(hash, parts), np.int64).view(np.uint64)


def repeated_words(words: np.ndarray) -> int:
    """How many words, given by their hashes, lie in a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    windows = mixed(mixed(words[:-2]) + words[1:-1]) + words[2:]
    _, number, times = np.unique(windows, return_inverse=True, return_counts=True)
    if len(times) == len(windows):
        return 0
    repeated = times[number] > 1
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[step:len(windows) + step] |= repeated
    return int(covered.sum())


def chunks_of(data: bytes) -> Iterator[bytes]:
    """Chunks that cover all the data; the last one reaches back so that it is as long as the others."""
    last = max(len(data) - CHUNK_BYTES, 0)
    return (data[min(i, last):min(i, last) + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES))


def in_band(size: int, ratio: float) -> bool:
    high = next(high for limit, high in HIGHEST if size <= limit)
    return np.interp(size, *zip(*LOWEST)) <= ratio <= high


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> dict:
    """The measures and the verdict of one document."""
    text = text or ""
    data = text.encode()
    words = hashes(word[0] for word in WORD.finditer(data))
    lines = hashes(line[0] for line in LINE.finditer(text) if line[0].strip(SPACES))
    ratio = len(data) / len(compressor.compress(data)) if data else 0.0
    odd = [not in_band(len(c), len(c) / len(compressor.compress(c))) for c in chunks_of(data)]
    odd_share = sum(odd) / len(odd) if odd else 0.0
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(np.unique(lines)),
        "n_repeat_words": repeated,
        "ratio": ratio,
        "odd_chunks": odd_share,
        "base_failed": failed,
        "kept": bool(not failed and in_band(len(data), ratio) and odd_share <= MAX_ODD_CHUNKS),
    }


def measure_batch(texts: pa.Array) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
    return pa.RecordBatch.from_pylist([measure(t.as_py(), compressor) for t in texts], schema=MEASURES)


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measures and whether it is ``kept``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure_batch(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], names=[id_col, *MEASURES.names])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {MEASURES_DDL}")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    plain, _ = plainly_named(docs)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(measure_batch(batch.column(at)).column("kept"))

    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)

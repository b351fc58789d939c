"""Collocations against counting every phrase of every text in one place."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelbase.llm import phrases
from reelbase.llm.words import slices


def every_phrase(rows):
    """Occurrences of all phrases of up to four words by language, and all words."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return found, total


def expected(rows, min_count, most):
    result = set()
    found, total = every_phrase(rows)
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * frequent[p[i:i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with every kind of separator, equal rows, and null and empty texts."""
    rng = random.Random(1)
    gaps = [" ", " ", " ", "  ", "\t", ". ", "\n", " , ", "\v"]
    texts = ["".join(rng.choice(["a", "B", "b", "c", "é", "dd", "A"]) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return [(rng.choice(["en", None, "de", "und"]), t) for t in texts] + [("en", texts[0])] * 9 + [(None, None), ("en", ""), ("fr", "x")]


@pytest.mark.parametrize("min_count,shards,most,bits", [(5, 2, 2000, 16), (12, 3, 5, 15), (4, 2, 2000, 6)])
def test_equal_to_counting_everything(spark, rows, min_count, shards, most, bits):
    """With 64 bits nearly every phrase seems known, which must not change the result."""
    frame = spark.createDataFrame(rows, "lang string, text string")
    got = phrases.collocations(frame, most=most, min_count=min_count, shards=shards, filter_bits=1 << bits)
    assert {tuple(r) for r in got.collect()} == expected(rows, min_count, most)


def test_without_frequent_phrases(spark):
    frame = spark.createDataFrame([(None, None, 1), ("en", "one two", 2)], "lang string, text string, n int")
    assert phrases.collocations(frame, filter_bits=1 << 15).count() == 0
    assert phrases.collocations(frame.limit(0), filter_bits=1 << 15).count() == 0


def test_long_batches_are_hashed_in_parts():
    """What a task holds follows the size of a part: 8 MB of made-up text must not take over 100 MB."""
    texts = pa.RecordBatch.from_arrays([pa.array(["some words " * 1000] * 750), pa.array(["en"] * 750)], names=["text", "lang"])
    phrases.known_powers.cache_clear()
    tracemalloc.start()
    for part in slices(texts, 0, phrases.PART_BYTES):
        phrases.Words(part.column(0), part.column(1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_phrases_spread_over_the_shards_need_no_further_cycle(spark, monkeypatch):
    """Every phrase has half of its occurrences in each shard, so one more word is known after each step."""
    steps = []
    counts = phrases.shard_counts
    monkeypatch.setattr(phrases, "shard_counts", lambda texts, step, *rest: steps.append(step) or counts(texts, step, *rest))
    texts = spark.createDataFrame([("one two three four", "en", i % 2) for i in range(10)], "text string, lang string, shard int")
    table = phrases.known_phrases(texts, 10, 2, 1 << 20)
    assert steps == [1, 2, 3, 4, 5]
    assert {(r.phrase, r.n) for r in phrases.phrase_counts(texts, table).where("k = 4").collect()} == {("one two three four", 10)}


def test_known_phrases_are_not_counted_again(spark):
    """Only the words that the first shard left open are counted in the second one."""
    rows = [("one two", "en", 0)] * 5 + [("one six", "en", 1)] * 5
    texts = spark.createDataFrame(rows, "text string, lang string, shard int")
    empty = np.zeros(1 << 17, np.uint8)
    known = {0: spark.sparkContext.broadcast(empty)}
    known[1] = spark.sparkContext.broadcast(phrases.with_bits(empty, phrases.shard_counts(texts, 1, 2, known)))
    counted = phrases.shard_counts(texts, 2, 2, known).where("k = 1")
    assert [r.n for r in counted.groupBy("phrase").agg(F.sum("n").alias("n")).collect()] == [5]

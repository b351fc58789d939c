"""Breaks in feed volumes against trying every segmentation, and planted ones."""

import math
import random
from fractions import Fraction
from itertools import combinations

from reelbase.plans import feed_checks, queries, volume_breaks
from tests.conftest import data_dir


def cheapest(values):
    size = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * (size - 1)) if size > 1 else 0
    price, found = Fraction(3 * noise * math.log(size)), []
    for n in range(size):
        for cuts in combinations(range(1, size), n):
            starts = [0, *cuts]
            runs = [values[a:b] for a, b in zip(starts, [*cuts, size])]
            cost = sum(sum((x - Fraction(sum(r), len(r))) ** 2 for x in r) + price for r in runs)
            found.append((cost, len(runs), starts))
    return min(found)[2]


def test_every_segmentation():
    rng = random.Random(2)
    for _ in range(150):
        level, values = 0, []
        for _ in range(rng.randint(1, 9)):
            level = rng.choice([level, level, level, rng.randint(0, 40)])
            values.append(level + rng.randint(0, 2))
        assert volume_breaks.best_runs(values) == cheapest(values)


def test_planted_breaks():
    rng = random.Random(3)
    steady = [100 + rng.randint(-5, 5) for _ in range(200)]
    assert volume_breaks.best_runs([7] * 300) == [0]
    assert volume_breaks.best_runs(steady) == [0]
    assert volume_breaks.best_runs([*steady, *(x + 40 for x in steady), *steady]) == [0, 200, 400]


def test_runs_cover_every_date(spark):
    folder = data_dir("odd")
    rows = queries.feed_volume_breaks(spark, folder).collect()
    files = spark.read.parquet(f"{folder}/feed_files.parquet")
    dates = files.select("feed_date").distinct().count()
    total = feed_checks.validate_all_dates(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("title_feed", "status_feed", "feed_files"))).count()
    assert {sum(r.days for r in rows if r.outcome == o) for o in {r.outcome for r in rows}} == {dates}
    assert abs(sum(r.days * r.mean_rows for r in rows) - total) < 1e-6

"""Lasting shifts in the daily number of accepted and rejected feed rows."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.operators import validation as v
from reelbase.operators.relational import count_by_key
from reelbase.plans.feed_checks import validate_all_dates

#: What a further run costs, in units of the series' day-to-day variance times the logarithm of its length.
RUN_COST = 3


def best_runs(values: list[int]) -> list[int]:
    """Where the runs of the cheapest segmentation start.

    A run costs the squared differences from its mean, and a fixed amount that grows with the noise of the series. Ties go to
    fewer runs, then to the shorter run where they first differ; fractions keep ties exact. The best segmentation from each
    day on follows from those of later days. An end that costs more than starting a new run today can't become
    the best for earlier days either, and is dropped, so a series with breaks takes about linear time.
    """
    size = len(values)
    steps = sum((a - b) ** 2 for a, b in zip(values, values[1:]))
    price = Fraction(RUN_COST * steps / (2 * (size - 1)) * math.log(size)) if size > 1 else Fraction(0)
    sums, squares = ([0, *accumulate(x)] for x in (values, [x * x for x in values]))

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    best = {size: (Fraction(0), 0, size)}
    ends = [size]
    for start in range(size - 1, -1, -1):
        costs = {end: best[end][0] + spread(start, end) for end in ends}
        best[start] = min((cost + price, best[end][1] + 1, end) for end, cost in costs.items())
        ends = [start, *(end for end in ends if costs[end] <= best[start][0])]
    starts = [0]
    while best[starts[-1]][2] < size:
        starts.append(best[starts[-1]][2])
    return starts


def feed_volume_breaks(title_feed: DataFrame, status_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """outcome, first_date, last_date, days and mean_rows of every run of feed dates with a steady number of rows.

    Outcomes are ``accepted`` and the reject reasons; a feed date without rows of an outcome counts 0. A series has one number
    per feed date, however large the feed.
    """
    dates = sorted(r.feed_date for r in feed_files.select("feed_date").distinct().collect())
    validated = validate_all_dates(title_feed, status_feed, feed_files)
    counts = count_by_key(validated.withColumn("outcome", F.coalesce("rejected_data", F.lit(v.ACCEPTED))), "outcome", "feed_date")

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        known: dict[dt.date, int] = dict(zip(series["feed_date"], series["n"].tolist()))
        values = [known.get(date, 0) for date in dates]
        starts = best_runs(values)
        found = [
            (series["outcome"].iloc[0], dates[a], dates[b - 1], b - a, sum(values[a:b]) / (b - a)) for a, b in zip(starts, [*starts[1:], len(dates)])
        ]
        return pd.DataFrame(found, columns=["outcome", "first_date", "last_date", "days", "mean_rows"])

    return counts.groupBy("outcome").applyInPandas(runs, "outcome string, first_date date, last_date date, days long, mean_rows double")

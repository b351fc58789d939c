"""Suggested spellings against comparing every name with every other."""

import random

from reelbase.plans import misspellings, queries
from tests.conftest import as_bag, spark_rows


def edits(a, b):
    """The fewest characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(people):
    found = []
    for name, titles in people:
        near = [
            (d, -n, other.encode(), other) for other, n in people
            if n > titles and abs(len(name) - len(other)) <= 2 and 0 < (d := edits(name, other)) <= 2 and 5 * d <= max(len(name), len(other))
        ]
        if near:
            distance, n, _, other = min(near)
            found.append((name, titles, other, -n, distance))
    return found


def test_names_of_all_lengths(spark):
    """Made-up names of 1 to 400 characters, each with copies of which up to three characters differ."""
    rng, people = random.Random(4), {}
    for size in [*range(1, 41), 60, 400] * 2:
        name = "".join(rng.choices("abcé𝒳 ", k=size))
        for _ in range(6):
            copy = list(name)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(copy) + 1)
                copy[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            people["".join(copy)] = rng.randint(1, 5)
    people.pop("", None)
    frame = spark.createDataFrame(list(people.items()), "name_key string, titles long")
    got = spark_rows(misspellings.misspelled_people(frame))
    assert as_bag(got) == as_bag(expected(list(people.items()))) and len(got) > 100
    assert misspellings.misspelled_people(frame.limit(0)).count() == 0

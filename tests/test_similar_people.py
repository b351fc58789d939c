"""Titles sharing people: the exact top five against a brute-force ranking, with
and without treating frequently credited people as heavy."""

from collections import defaultdict

import pytest

from reelbase.plans import analytics, queries
from tests.conftest import duck_for


def brute_force(folder, k=5):
    people = defaultdict(set)
    for show_id, director, cast in duck_for(folder).execute(
        "SELECT show_id, director, star_cast FROM catalog_active WHERE status = 'A'"
    ).fetchall():
        people[show_id]
        for text in (director, cast):
            if text is not None:
                people[show_id].update(x for x in text.split(", ") if x != "")
    by_person = defaultdict(set)
    for t, ps in people.items():
        for p in ps:
            by_person[p].add(t)
    out = set()
    for x, px in people.items():
        others = {y for p in px for y in by_person[p] if y != x}
        scored = []
        for y in others:
            s = len(px & people[y])
            scored.append((-s / len(px | people[y]), y, s))
        for rank, (neg, y, s) in enumerate(sorted(scored)[:k], start=1):
            out.add((x, rank, y, s, round(-neg, 9)))
    return out


@pytest.mark.parametrize("threshold", [1000, 3, 1])
def test_matches_brute_force(spark, odd, threshold):
    active = queries.scan_active_table(spark, odd)
    got = {
        (r.show_id, r.rank, r.other_id, r.shared, round(r.jaccard, 9))
        for r in analytics.similar_titles_by_people(active, heavy_threshold=threshold).collect()
    }
    assert got == brute_force(odd)


def test_matches_sql(spark, sf001):
    from tests.conftest import as_bag, spark_rows

    got = spark_rows(queries.similar_titles_by_people(spark, sf001))
    want = duck_for(sf001).execute(analytics.SIMILAR_TITLES_BY_PEOPLE_SQL).fetchall()
    assert as_bag(got) == as_bag(want)


def test_title_with_many_heavy_people(spark):
    cast = ", ".join(f"Person {i}" for i in range(40))
    rows = [("1", None, cast), ("2", None, cast), ("3", None, "Person 1")]
    active = spark.createDataFrame(rows, "show_id string, director string, star_cast string")
    got = {(r.show_id, r.rank, r.other_id, r.shared) for r in analytics.similar_titles_by_people(active, heavy_threshold=1).collect()}
    assert got == {("1", 1, "2", 40), ("1", 2, "3", 1), ("2", 1, "1", 40), ("2", 2, "3", 1), ("3", 1, "1", 1), ("3", 2, "2", 1)}

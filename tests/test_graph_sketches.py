"""Graph algorithms and sketches against brute-force computations in Python."""

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from reelbase.plans import queries
from tests.conftest import duck_for


def active_rows(folder):
    con = duck_for(folder)
    return con.execute(
        "SELECT show_id, type, star_cast, country, release_year, description FROM catalog_active WHERE status = 'A'"
    ).fetchall()


def casts(rows):
    out = []
    for _, _, cast, _, _, _ in rows:
        names = [x for x in cast.split(", ") if x != ""] if cast is not None else []
        out.append(names)
    return out


def adjacency(rows):
    adj = defaultdict(set)
    for names in casts(rows):
        for a in names:
            adj[a]
            for b in names:
                if a != b:
                    adj[a].add(b)
    return adj


@pytest.fixture(scope="module")
def small(odd):
    return odd


def test_components_match_union_find(spark, small):
    adj = adjacency(active_rows(small))
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            for nb in adj[stack.pop()]:
                if nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        label = min(seen)
        for a in seen:
            comp[a] = label
    got = dict(queries.actor_components(spark, small).collect())
    assert got == comp


def test_distance_matches_breadth_first_search(spark, small):
    rows = active_rows(small)
    adj = adjacency(rows)
    titles = defaultdict(set)
    for (show_id, *_), names in zip(rows, casts(rows)):
        for a in names:
            titles[a].add(show_id)
    source = sorted(titles, key=lambda a: (-len(titles[a]), a))[0]
    dist, ring = {source: 0}, [source]
    while ring:
        nxt = []
        for a in ring:
            for b in adj[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        ring = nxt
    got = dict(queries.collaboration_distance(spark, small).collect())
    assert got == dist


def test_rank_matches_power_iteration(spark, small):
    adj = adjacency(active_rows(small))
    names = sorted(adj)
    index = {a: i for i, a in enumerate(names)}
    n = len(names)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[index[a]] for a in names if not adj[a])
        new += 0.85 * dangling / n
        for a in names:
            if adj[a]:
                share = 0.85 * r[index[a]] / len(adj[a])
                for b in adj[a]:
                    new[index[b]] += share
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = dict(queries.person_rank(spark, small).collect())
    assert set(got) == set(names)
    for a in names:
        assert abs(got[a] - r[index[a]]) <= 1e-4 * r[index[a]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_distinct_actor_estimates_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for _, _, cast, country, _, _ in active_rows(sf001):
        if country is None:
            continue
        items = [c.strip(" ") for c in country.split(",")]
        names = [x for x in cast.split(", ") if x != ""] if cast is not None else []
        for c in items:
            if c:
                exact[c].update(names)
    got = dict(queries.approx_distinct_actors_by_country(spark, sf001).collect())
    assert set(got) == set(exact)
    for c, s in exact.items():
        assert abs(got[c] - len(s)) <= 0.05 * len(s)


def test_release_year_quantiles_within_rank_error(spark, sf001):
    years = defaultdict(list)
    for _, kind, _, _, year, _ in active_rows(sf001):
        years[kind].append(year)
    for kind, q, value in queries.approx_release_year_quantiles(spark, sf001).collect():
        ys = sorted(years[kind])
        n = len(ys)
        lo = sum(1 for y in ys if y < value)
        hi = sum(1 for y in ys if y <= value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    con = duck_for(sf001)
    items = Counter()
    for (cast,) in con.execute('SELECT "cast" FROM title_feed').fetchall():
        if cast is not None:
            items.update(x for x in cast.split(", ") if x != "")
    total = sum(items.values())
    got = dict(queries.approx_top_actors(spark, sf001).collect())
    for actor, count in items.items():
        if count >= total / 500:
            assert actor in got
        if count < total / 2000:
            assert actor not in got
    for actor, est in got.items():
        assert abs(est - items[actor]) <= total / 2000


def test_daily_distinct_ids_within_two_percent(spark, sf001):
    con = duck_for(sf001)
    exact = dict(con.execute(
        "SELECT f.feed_date, count(DISTINCT t.show_id) FROM title_feed t JOIN feed_files f "
        "ON t.feed_file = f.file_name GROUP BY 1").fetchall())
    got = dict(queries.approx_daily_distinct_ids(spark, sf001).collect())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.02 * n


def test_near_duplicates_find_close_pairs_only(spark, sf001):
    words = defaultdict(set)
    for show_id, _, _, _, _, desc in active_rows(sf001):
        if desc is not None:
            words[show_id].update(w.lower() for w in re.findall(r"[^\W_]+", desc.lower()))
    ids = sorted(i for i in words if words[i])
    got = {(a, b): s for a, b, s in queries.near_duplicate_descriptions(spark, sf001).collect()}
    for (a, b), s in got.items():
        exact = len(words[a] & words[b]) / len(words[a] | words[b])
        assert a < b and exact >= 0.6 and abs(s - exact) <= 0.1
    by_word = defaultdict(list)
    for i in ids:
        for w in words[i]:
            by_word[w].append(i)
    close = set()
    for i in ids:
        seen = Counter(j for w in words[i] for j in by_word[w] if j > i)
        for j, shared in seen.items():
            if shared / len(words[i] | words[j]) >= 0.8:
                close.add((i, j))
    missing = close - set(got)
    assert len(missing) <= 0.1 * max(1, len(close))

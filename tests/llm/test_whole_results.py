"""Near duplicates against all pairs of texts, a mixture against its targets, list entries one by one; on made-up rows."""

import datetime as dt
import random

from reelbase.llm import mixture, near_duplicates, url_lists


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_equal_all_pairs(spark):
    """Copies of copies with a few changed words, so that similarities lie on both sides of the threshold."""
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 300))]
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            words = [*words]
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    links = {
        i: [j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)
    }
    classes = {}
    for first in links:
        todo = [] if first in classes else [first]
        while todo:
            one = todo.pop()
            if one not in classes:
                classes[one] = first
                todo += links[one]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert got == {(i, classes[i], len(links[i])) for i in links}
    assert 12 < len(set(classes.values())) < len(texts)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(["word"] * rng.randint(1, 60)), rng.choices(["a", "b", "c", None], [6, 2, 1, 1])[0]) for i in range(2000)]
    source = {i: s for i, _, s in rows}
    sizes, taken, targets = {}, {}, {}
    for r in mixture.document_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        name = source[r.doc_id]
        assert 0 <= r.copies <= 2
        sizes[name] = sizes.get(name, 0) + r.size
        taken[name] = taken.get(name, 0) + r.copies * r.size
        targets[name] = r.target
    weights, total = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * sum(sizes.values())
    expected, free = {}, set(weights)
    while True:
        left = total - sum(expected.values())
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if shares[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        free -= full
    expected |= shares
    for name in weights:
        assert abs(targets[name] - expected[name]) < 1e-6 * total
        assert abs(taken[name] - targets[name]) <= 120


def test_list_entries_one_by_one(spark):
    """Every capture looks at every entry; addresses repeat, are released and listed again, also at one time."""
    rng = random.Random(13)
    hosts, paths = ["a.org", "b.a.org", "c.b.a.org", "ba.org", "org"], ["", "/x", "/x/y", "/xy"]
    day = lambda n: dt.datetime(2026, 1, n)
    entries = [(rng.choice(hosts) + rng.choice(paths), rng.choice(["spam", "adult", None]), day(rng.randint(1, 20))) for _ in range(90)]
    captures = [(i, f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '/z'])}", day(rng.randint(1, 25))) for i in range(300)]

    def covers(address, url):
        host, _, path = address.partition("/")
        own_host, _, own_path = url.removeprefix("http://").partition("/")
        if path:
            return host == own_host and (own_path + "/").startswith(path + "/")
        return ("." + own_host).endswith("." + host)

    def decided(url, fetched):
        found = []
        for address in {a for a, _, _ in entries if covers(a, url)}:
            known = [(listed, category or "") for a, category, listed in entries if a == address and listed <= fetched]
            if known and max(known)[1]:
                found.append((len(address), address, max(known)[1]))
        return max(found)[1:] if found else (None, None)

    got = url_lists.blocked_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "address string, category string, listed_at timestamp"),
    )
    assert {r.page_id: (r.address, r.category) for r in got.collect()} == {i: decided(url, at) for i, url, at in captures}

"""Merkle manifests against trees built in one place."""

import hashlib

from pyspark.sql import functions as F

from reelbase.llm import manifests


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root and each leaf's path, by gathering eight nodes at a time."""
    nodes, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i // 8 * 8
            paths[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        nodes, at = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def check(spark, rows):
    """``rows`` are (id, group, digest); every seventh record arrives changed."""
    frame = spark.createDataFrame(rows, "doc_id long, lang string, own string")
    frame = frame.withColumns({"arrived": F.when(F.col("doc_id") % 7 == 0, F.lit("changed")).otherwise(F.col("own")), "size": F.lit(1), "place": F.lit("x")})
    groups = {}
    for id_, lang, digest in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(lang, []).append((id_, digest))
    roots, paths = {}, {}
    for lang, held in groups.items():
        roots[lang], found = tree([digest for _, digest in held])
        paths |= {(lang, id_): path for (id_, _), path in zip(held, found)}
    root, tops = tree(list(roots.values()))
    for lang, top in zip(roots, tops):
        for id_, _ in groups[lang]:
            paths[lang, id_] += top
    got = manifests.manifest(frame, "doc_id", "lang", "own", "arrived").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.verified) == (roots[r.lang], root, r.doc_id % 7 != 0)
        assert [tuple(step) for step in r.path] == paths[r.lang, r.doc_id]
        assert r.proof_sha256 == sha("".join(a + b for a, b in r.path))


def test_groups_of_many_sizes(spark):
    """Ids are negative, far apart or side by side; there are more groups than children of a node."""
    sizes = {"en": 700, None: 9, "": 1, "é": 8, "z": 65, **{f"g{n}": 2 for n in range(9)}}
    check(spark, [(i * 997 - 5000 if i % 2 else i, lang, sha(f"{lang}{i}")) for lang, size in sizes.items() for i in range(size)])


def test_one_record(spark):
    check(spark, [(3, "en", sha("x"))])


def test_record_digest(spark):
    row = spark.createDataFrame([(1, None, "é")], "a long, b string, c string").select(manifests.record_digest(*map(F.col, "abc")).alias("d"))
    assert row.first().d == sha("1:1-2:é")


def test_repeated_and_missing_ids(spark):
    """Equal rows count once, different ones under an id share a leaf, and rows without id come last."""
    rows = [(1, "a"), (1, "a"), (2, "c"), (2, "b"), (None, "d"), (None, "d")]
    frame = spark.createDataFrame(rows, "id long, own string").withColumn("lang", F.lit(None).cast("string"))
    got = {r.id: r.leaf for r in manifests.manifest(frame, "id", "lang", "own").where("verified").collect()}
    assert got == {1: "a", 2: sha("bc"), None: "d"}
    assert manifests.manifest(frame, "id", "lang", "own").first().root == sha("a" + sha("bc") + "d")
    assert manifests.manifest(frame.limit(0), "id", "lang", "own").count() == 0

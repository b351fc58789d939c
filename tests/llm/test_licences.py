"""Licence scans against all passages of every text, and on notices that are wrapped, embedded or altered."""

import random
import re

import pytest

from reelbase.llm import licences
from reelbase.llm.licence_texts import WORDINGS

SCHEMA = "doc_id long, text string"


def found(spark, texts, **options):
    rows = licences.licence_matches(spark.createDataFrame(list(enumerate(texts)), SCHEMA), **options).collect()
    return {(r.doc_id, r.licence) for r in rows}


def test_notices_in_any_place(spark):
    texts = [
        "intro\nReleased under the MIT license!\nmore", "no licence here", None, "All rights reserved.",
        "some code\n" + WORDINGS["MIT"][1] + "\nmore code",
        "# Licensed under the Apache\n# License, Version 2.0.\nimport os",
        "This page, with all it shows, is released under the MIT License and was last changed in May.",
        "(c) A. Writer. All rights reserved.\n" + WORDINGS["BSD-2-Clause"][0].replace("COPYRIGHT HOLDER", "AUTHOR"),
        WORDINGS["BSD-3-Clause"][1], "", "all rights",
        WORDINGS["GPL-2.0"][0] + " Parts differ. " * 9 + WORDINGS["GPL-3.0"][0],
    ]
    assert found(spark, texts) == {
        (0, "MIT"), (3, "All-rights-reserved"), (4, "MIT"), (5, "Apache-2.0"), (6, "MIT"),
        (7, "All-rights-reserved"), (7, "BSD-2-Clause"), (8, "BSD-3-Clause"), (11, "GPL-2.0"), (11, "GPL-3.0"),
    }


def test_place_and_score(spark):
    text = "one two Released under\nthe MIT License. " * 3
    row, = licences.licence_matches(spark.createDataFrame([(1, text), (1, text)], SCHEMA)).collect()
    assert tuple(row) == (1, "MIT", 1.0, 2, 7)


def dice(a, b):
    a, b = set(zip(a, a[1:])), set(zip(b, b[1:]))
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0


@pytest.mark.parametrize("licence", ["MIT", "ISC", "Apache-2.0", "CC-BY-4.0"])
def test_every_similar_passage_is_found(spark, licence):
    """Words of the wording are changed, left out and added at random; every passage of its length is compared."""
    wording = WORDINGS[licence][-1]
    own = re.findall(r"[^\W_]+", wording.lower())
    rng = random.Random(licence)
    texts, expected = [], set()
    for n in range(40):
        rate = rng.random() / 6
        words = [w for w in own if rng.random() > rate / 3]
        words = [rng.choice(["other", "the", w]) if rng.random() < rate else w for w in words]
        words = [v for w in words for v in ([w, "new"] if rng.random() < rate / 3 else [w])]
        text = rng.choices(["a", "the", "software", "work"], k=rng.randrange(30)) + words + rng.choices(["of", "the"], k=20)
        texts.append(" ".join(text))
        if max(dice(text[i:i + len(own)], own) for i in range(len(text))) >= licences.THRESHOLD:
            expected.add((n, licence))
    assert found(spark, texts, templates={licence: [wording]}) == expected
    assert 5 < len(expected) < 40

"""Corpus operators against brute force, exact round trips and hand-written cases, on small rows."""

import base64
import datetime as dt
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelbase.llm import archives, byte_pairs, mixture, near_duplicates, passages, personal_data, quality, top_k, url_lists

SCHEMA = "doc_id long, text string, source string, id long"


def words(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, near-equal, equal, empty and null texts; ids repeat or are missing; a column has another's name."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    rows = [
        (1, " ".join(base), "a", 7), (2, " ".join(near), "a", 7), (3, " ".join(base), "b", 7), (4, "", None, 7),
        (5, None, "b", None), (6, " ".join(words(2, 400)), None, 1), (7, "one two", "c", 1), (7, "one two", "c", 1),
        (8, "x " * 20000, "c", 1), (None, " ".join(words(3, 90)), "a", 1), (9, " ".join(words(4, 200) + base[20:90]), "b", 2),
    ]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_near_duplicates(docs):
    got = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {
        (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 1), (8, 8, 0), (None, None, 0), (9, 9, 0),
    }
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, None, 9}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_document_stays_of_each_class_whatever_its_id(spark):
    """Ids are missing or repeat; every text but the copies is unique."""
    a, b, c, d, e = (" ".join(words(30 + n, 80)) for n in range(5))
    rows = [(1, a), (None, a), (None, b), (2, a), (2, c), (3, d), (3, d), (None, e), (None, e), (None, ""), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (None, b), (2, c), (3, d), (None, e), (None, ""), (None, None)]))


def test_shared_passages(docs):
    got = {tuple(r) for r in passages.shared_passages(docs).collect()}
    assert {(r[0], r[3]) for r in got} == {(2, 1), (3, 1), (9, 1)}
    assert (9, 200, 270, 1, 20, 90) in got


def test_passages_whose_pieces_stand_in_earlier_documents(spark):
    """Documents 1 and 2 hold a part each; 3 and 4 share the whole, 4 twice."""
    whole = words(20, 60)
    texts = [
        (1, words(21, 80) + whole[:34]), (2, whole[27:] + words(22, 80)), (3, words(23, 40) + whole + words(24, 40)),
        (4, words(25, 30) + whole + words(26, 90) + whole),
    ]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    assert {tuple(r) for r in passages.shared_passages(rows).collect()} == {(4, 30, 90, 3, 40, 100), (4, 180, 240, 3, 40, 100)}


def test_passages_whose_pieces_stand_all_around(spark):
    """Before each of the two documents that share a whole passage, two others hold its halves."""
    rows, pairs = [], set()
    for n in range(30):
        whole, filler = words(7000 + n, 60), lambda i: words(8000 + 10 * n + i, 60)
        halves = [filler(0) + whole[:34], whole[27:] + filler(1)]
        texts = [*halves, filler(2) + whole + filler(3), filler(4) + whole[:34], whole[27:] + filler(5), filler(6) + whole]
        rows += [(6 * n + i, " ".join(t)) for i, t in enumerate(texts)]
        pairs.add((6 * n + 5, 6 * n + 2))
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_id) for r in got if r.end - r.start == 60} == pairs


def test_passages_with_changed_inserted_and_missing_words(spark):
    """Every tenth word of a 60-word passage is changed, follows a new one, or is missing; one long passage has no common seed at its ends."""
    edits = {"changed": lambda w: ["new"], "inserted": lambda w: ["new", w], "missing": lambda w: []}
    rows, pairs = [], set()
    for n in range(90):
        edit, passage = list(edits.values())[n % 3], words(1000 + n, 60)
        copy = [x for i, w in enumerate(passage) for x in (edit(w) if i % 10 == 5 else [w])]
        rows += [(2 * n, " ".join(words(2000 + n, 50) + passage + words(3000 + n, 50))), (2 * n + 1, " ".join(words(4000 + n, 70) + copy + words(5000 + n, 30)))]
        pairs.add((2 * n + 1, 2 * n))
    got = {(r.doc_id, r.first_id) for r in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got <= pairs and len(got) >= 0.97 * len(pairs)


def test_personal_data_agrees_with_plain_patterns(spark):
    """The addresses and numbers are made up for the test."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 256.1.1.1", "é 𝒳 a@b.co +1 (2) 3456789", "", None, "7" * 20000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(frame).collect():
        text = texts[row.doc_id] or ""
        want = [
            (kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)
            if kind != "ip" or all(int(p) < 256 for p in m[0].split("."))
        ] if len(text) < 1000 else []
        assert [(s.kind, s.start, s.end) for s in row.spans] == want
    card = spark.createDataFrame([("pay 4111 1111 1111 1111 or 4111 1111 1111 1112",)], "text string")
    assert personal_data.mask_personal_data(card).first().text == "pay [CARD] or 4111 1111 1111 1112"


def test_context_words_reach_past_other_numbers(spark):
    """The numbers are made up or published for tests."""
    texts = ["card 378282246310005 / 371449635398431", "ssn 123-45-6789, 123-45-6788, 123-45-6787", "123-45-6789 123-45-6788 ssn", "ssn" + " ." * 20 + " 123-45-6789"]
    masked = personal_data.mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [
        "card [SHORT_CARD] / [SHORT_CARD]", "ssn " + ", ".join(["[SOCIAL_NUMBER]"] * 3), "[SOCIAL_NUMBER] [SOCIAL_NUMBER] ssn", texts[3],
    ]


def test_encoded_text_is_rejected_at_every_length():
    """The encoded texts are random bytes made for the test; the prose is written for it."""
    prose = (
        "The ferry left the harbour before dawn, and only a few people stood on the deck to watch the lights of the town grow small. "
        "Maria had brought bread, cheese and a flask of coffee, which she shared with an old man who was going to visit his daughter. "
        "He told her about the winter when the bay froze and everyone walked to the island instead of taking the boat."
    )
    german = (
        "Am Morgen ging der alte Gärtner durch den Park und sah nach den jungen Bäumen, die er im Herbst gepflanzt hatte. Einige waren "
        "vom Frost beschädigt, doch die meisten trugen schon kleine grüne Blätter. Er setzte sich auf eine Bank, trank seinen Tee und "
        "überlegte, welche Blumen in diesem Jahr am Brunnen wachsen sollten, damit die Kinder sich freuen."
    )
    compressor, rng = quality.zstandard.ZstdCompressor(level=quality.ZSTD_LEVEL), random.Random(5)
    assert all(quality.measure(text, compressor)["kept"] for text in (prose, german))
    for size in (300, 500, 900, 1800, 3000, 9000):
        code = base64.b64encode(rng.randbytes(size)).decode()
        encoded = " ".join(code[i:i + 5] for i in range(0, len(code), 5))
        assert not quality.measure(encoded, compressor)["kept"]
    mostly_code = prose + encoded
    assert quality.measure(mostly_code, compressor)["odd_chunks"] > quality.MAX_ODD_CHUNKS


def test_quality(docs):
    got = {r.doc_id: r for r in quality.quality_measures(docs).collect()}
    assert got[1].kept and got[6].kept
    assert not (got[4].kept or got[5].kept or got[7].kept or got[8].kept)
    assert got[8].n_repeat_words == 20000
    assert quality.repeated_words(quality.hashes(b"a b c d a b c".split())) == 6
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1, 2, 3, 6, 9, None}


def test_quality_counts_agree_with_plain_loops():
    """Made-up texts of few words, so that windows and lines repeat, overlap and hold odd spaces."""
    compressor, rng = quality.zstandard.ZstdCompressor(level=quality.ZSTD_LEVEL), random.Random(8)
    for n in range(200):
        text = "".join(rng.choice(["a", "b", "é#", "c|", "\u00a0"]) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\x1c"]) for _ in range(n))
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        got = quality.measure(text, compressor)
        assert [got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
        ]


def test_every_byte_lies_in_a_chunk():
    for size in (0, 1, 2047, 2048, 2049, 5000, 6144):
        data = random.Random(size).randbytes(size)
        chunks = list(quality.chunks_of(data))
        assert len(chunks) == -(-size // 2048) and {len(c) for c in chunks} <= {min(size, 2048)}
        assert b"".join(chunks[:-1]) + b"".join(chunks[-1:])[-(size - 2048 * (len(chunks) - 1)):] == data


def test_long_texts_are_masked_piece_by_piece(spark):
    """Made-up addresses, many in one text, with characters of two to four bytes between them."""
    text = " é𝒳 ".join(f"write to name{n}@example.org or call" for n in range(32000))
    overlapping = "a@1.2.3.4 and 1.2.3.4" + " x" * 700 + " b@c.de"
    frame = spark.createDataFrame([(1, text), (2, overlapping), (3, "x" * 1000 + " a@b.cd"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    assert got == {
        1: re.sub(r"name[0-9]+@example\.org", "[EMAIL]", text), 2: "[EMAIL] and [IP]" + " x" * 700 + " [EMAIL]",
        3: "x" * 1000 + " [EMAIL]", 4: None,
    }


def test_mixture(docs):
    rows = mixture.document_copies(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.copies <= 2 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixture.document_copies(docs).collect()))
    assert mixture.mix_documents(docs).count() == sum(r.copies for r in rows)


def test_byte_pairs_agree_with_the_library(docs):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(50, " \t\n日本 it's 𝒳١ " + "=" * 5000)], "i long, t string"))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    got = byte_pairs.encode_texts(odd, ranks)
    for row in got.select("doc_id", "ids", byte_pairs.decoded_bytes(F.col("ids"), ranks).alias("back")).collect():
        assert list(row.ids) == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.back).decode() == texts[row.doc_id]


def test_archives_read_back(spark, tmp_path):
    rows = [(1, "http://a.org/é", "same"), (2, None, "same"), (3, "x\r\ny", None), (4, "http://b.org", "ü" * 300000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = archives.archive_pages(pages, f"file://{tmp_path}/new", "2026-01-01T00:00:00Z")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to, r.payload) for r in archives.read_pages(manifest).collect()}
    assert got == {
        1: (4, "revisit", 2, None), 2: (4, "response", None, "same"), 3: (0, "response", None, ""), 4: (600000, "response", None, "ü" * 300000),
    }


def test_url_lists_apply_as_of_fetch(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = spark.createDataFrame(
        [("bad.org", "spam", day(5)), ("bad.org", None, day(10)), ("bad.org/x", "adult", day(8)), (None, "spam", day(1))],
        "address string, category string, listed_at timestamp",
    )
    captures = [(1, "http://www.bad.org/", day(4)), (2, "http://a.bad.org/q", day(5)), (3, "http://bad.org/x/1", day(12)), (4, "http://bad.org/", day(10)), (5, None, day(6)), (6, "http://bad.org", None)]
    got = url_lists.blocked_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), entries)
    assert {r.page_id: r.category for r in got.collect()} == {1: None, 2: "spam", 3: "adult", 4: None, 5: None, 6: None}


def test_url_lists_keep_whole_addresses(spark):
    day = dt.datetime(2026, 1, 1)
    entries = [("http://a.org/1/2/3/4/5", "spam", day), ("a.org/1/2/3/4/6", None, day), ("a.org/p?id=7", "adult", day)]
    urls = ["http://a.org/1/2/3/4/5/x", "http://a.org/1/2/3/4", "http://a.org/1/2/3/4/6", "http://a.org/p?id=7#top", "http://a.org/p?id=8", "http://a.org/p"]
    captures = spark.createDataFrame([(i, u, day) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    got = url_lists.blocked_captures(captures, spark.createDataFrame(entries, "address string, category string, listed_at timestamp"))
    assert {r.page_id: r.category for r in got.collect()} == {0: "spam", 1: None, 2: None, 3: "adult", 4: None, 5: None}


def test_top_k_agrees_with_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-2, 3, 6)]) for i in range(300)] + [(300, None), (0, [1, 1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k.exact_top_k(frame, F.col("vec_id") % 100 == 50, 10).collect()}
    known = [(i, v) for i, v in rows if v]
    want = set()
    for q, vector in known:
        if q % 100 == 50:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in known if i != q)[:10]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert got == want

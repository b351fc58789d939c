"""Every corpus operator on empty tables, rows of nulls and columns whose names clash with its own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelbase.llm import archives, licences, mixture, near_duplicates, passages, personal_data, quality, top_k, url_lists

PROSE = " ".join(f"word{i} and{i * 7 % 31} then{i * 13 % 57}" for i in range(80))
CLASHING = [
    "id", "gone", "d", "c", "t", "r", "m", "class_id", "text_key", "root", "links", "spans", "copies", "size", "part", "unit", "target",
    "n_words", "kept", "ids", "p", "line", "pairs", "licence", "score", "seed", "place", "first_id", "digest", "keeper", "a.b", "DOC",
]

OPERATORS = {
    "near duplicates": near_duplicates.near_duplicate_classes,
    "documents without near duplicates": near_duplicates.drop_near_duplicates,
    "passages": passages.shared_passages,
    "spans": personal_data.find_personal_data,
    "masked documents": personal_data.mask_personal_data,
    "quality": quality.quality_measures,
    "good documents": quality.keep_good,
    "copies": mixture.document_copies,
    "mixed documents": mixture.mix_documents,
    "licences": licences.licence_matches,
}
PER_ROW = {"near duplicates", "spans", "masked documents", "quality", "copies"}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: two equal texts, one row of nulls, one empty text, and a struct or text under every clashing name."""
    rows = [(1, PROSE, "a"), (2, PROSE, "a"), (None, None, None), (3, "", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra = [(F.struct(F.lit("x").alias("doc_id")) if c in "dcr" else F.lit("x")).alias(c) for c in CLASHING]
    return frame.select("*", *extra).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    found = OPERATORS[name](docs)
    rows = found.collect()
    if name in PER_ROW:
        assert len(rows) == docs.count()
    if name.endswith("documents") or name.startswith("documents"):
        assert found.schema.names == docs.schema.names
    nulls = OPERATORS[name](docs.where("doc_id IS NULL")).collect()
    assert len(nulls) <= 1


def test_other_tables(spark, tmp_path):
    vectors = spark.createDataFrame([(None, [1]), (1, None), (0, [])], "vec_id long, vector array<long>").withColumns({"id": F.lit(1), "copy": F.lit(2), "n": F.lit(3)})
    assert top_k.exact_top_k(vectors.limit(0), F.col("vec_id") >= 0, 3).count() == 0
    assert top_k.exact_top_k(vectors, F.col("vec_id") >= 0, 3).count() == 0

    captures = spark.createDataFrame([(1, None, None), (None, "http://a.org", None)], "page_id long, url string, fetched_at timestamp")
    captures = captures.withColumns({"address": F.lit("x"), "entry": F.lit("y")})
    entries = spark.createDataFrame([(None, None, None)], "address string, category string, listed_at timestamp")
    assert [r.blocked for r in url_lists.blocked_captures(captures, entries).collect()] == [False, False]
    assert url_lists.blocked_captures(captures.limit(0), entries.limit(0)).count() == 0

    pages = spark.createDataFrame([(None, None, None), (2, "http://a.org", "x")], "page_id long, url string, html string")
    pages = pages.withColumns({"digest": F.lit("x"), "keeper": F.lit(1), "refers_to": F.lit(1)})
    (tmp_path / "other.txt").write_text("stays")
    folder = f"file://{tmp_path}"
    got = archives.read_pages(archives.archive_pages(pages, folder, "2026-01-01T00:00:00Z"))
    assert {(r.page_id, r.payload_bytes, r.record_type) for r in got.collect()} == {(None, 0, "response"), (2, 1, "response")}
    assert archives.read_pages(archives.archive_pages(pages.limit(0), folder, "2026-01-01T00:00:00Z")).count() == 0
    assert (tmp_path / "other.txt").exists() and got.count() == 2


def test_pipeline(spark, tmp_path):
    """The copies of a text give way to one, a short text goes, and the address, made up, is masked."""
    texts = [(1, PROSE), (2, PROSE), (3, "too short"), (4, None), (5, "mail me@example.org " + PROSE[::-1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars")
    )
    for name, rows in (("full", docs), ("empty", docs.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert set(kept) == {1, 5} and kept[5].startswith("mail [EMAIL] ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()} <= {1, 5}
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0

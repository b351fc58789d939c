"""The corpus operators applied to the tables of a data folder, one function each.

Every function takes a Spark session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm import archives, byte_pairs, licences, mixture, near_duplicates, passages, personal_data, phrases, quality, top_k
from reelbase.operators.store import checkpoint_root
from reelbase.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings by integer inner product for every hundredth one."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", top_k.scaled_components(F.col("embedding"), 1024).alias("vector")
    )
    return top_k.exact_top_k(vectors, F.col("vec_id") % 100 == 0, 10)


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts and spans of each kind."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to and its number of links."""
    return near_duplicates.near_duplicate_classes(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality.quality_measures(read_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    copies = mixture.document_copies(read_table(spark, base_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents share with an earlier document, word for word or nearly so."""
    return passages.shared_passages(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to new WARC archives in the shared folder and reads the records back."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    manifest = archives.archive_pages(read_table(spark, base_dir, "pages"), folder, "1970-01-01T00:00:00Z")
    return archives.read_pages(manifest, with_payload=False).drop("payload")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoded_texts(read_table(spark, base_dir, "documents")).drop("ids")


def encoded_texts(docs: DataFrame) -> DataFrame:
    """Token ids of texts by the ranks in the folder TOKENIZER_DIR, with digests of ids and decoded bytes."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = byte_pairs.encode_texts(docs, ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"), "ids",
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in documents, with their similarity to the template."""
    return licences.licence_matches(read_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two thousand leading collocations of each language."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))

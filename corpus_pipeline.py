"""From raw documents to token ids: the stages that prepare a training corpus.

``STAGES`` lists each stage's name and function in order. A function takes the Spark session,
the documents that the stage before it left, and the data folder; ``run`` starts from the
folder's ``documents`` table and writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelbase.llm import mixture, near_duplicates, personal_data, quality, queries
from reelbase.operators.store import checkpoint_root
from reelbase.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass the length, repetition and compression rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces e-mail addresses, card numbers and the like by their kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until sources have their shares."""
    return mixture.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document, with their number and digests."""
    return queries.encoded_texts(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("byte pairs", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; results lie in a new folder of the shared one."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Thin relational building blocks used by the reports and the loader.

Most of them are one Spark call; they exist so that the jobs read as the steps
they perform and so that every step has one tested definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_non_empty(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or ``""``; whitespace-only values pass."""
    cond = reduce(lambda a, b: a & b, [F.col(c) != "" for c in cols])
    return df.where(cond)


def count_by_key(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key value; NULL is a group. Partial counts absorb hot keys before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, *order: str | Column) -> DataFrame:
    """First ``k`` rows of a total order; planned as a bounded per-task top-k."""
    return df.orderBy(*order).limit(k)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs; NULL equals NULL."""
    return a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (set difference, not ``exceptAll``)."""
    return a.subtract(b)


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows in exactly one of the inputs."""
    return a.subtract(b).unionByName(b.subtract(a))


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)

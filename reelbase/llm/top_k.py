"""Exact top-k search by inner product over sparse integer vectors.

Queries and candidates are dealt into a grid of bounded blocks. In a cell, the
candidates' components become posting lists, one per term. Every query then scatters
its weights times the postings into a dense score array, term after term, and a
partition selection takes the k best of the cell. A window merges the cells.

No candidate is skipped, so the result is exact. A cell holds about ``QUERY_BLOCK``
queries and ``ROW_BLOCK`` candidates whatever the table's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
ROW_BLOCK = 16384


def scaled_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for a null vector or one with a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def postings(vectors: pa.Array) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Rows and weights of each term, zero weights left out; a term of every row gets a slice."""
    offsets = np.asarray(vectors.offsets)
    weights = np.asarray(vectors.values)[offsets[0]:offsets[-1]]
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = np.arange(len(weights)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    used = weights != 0
    rows, terms, weights = rows[used], terms[used], weights[used]
    order = np.argsort(terms, kind="stable")
    rows, terms, weights = rows[order], terms[order], weights[order]
    found, starts = np.unique(terms, return_index=True)
    ends = [*starts[1:], len(terms)]
    return {
        int(t): (slice(None) if e - s == len(vectors) else rows[s:e], weights[s:e])
        for t, s, e in zip(found, starts, ends)
    }


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the earlier position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    limit = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > limit)
    return np.concatenate([above, np.flatnonzero(scores == limit)[:k - len(above)]])


def search_cell(queries: pa.Table, rows: pa.Table, k: int, schema: pa.Schema) -> pa.Table:
    """The k best candidates of one cell for each of its queries."""
    rows = rows.sort_by("id").combine_chunks()
    if not len(rows) or not len(queries):
        return schema.empty_table()
    ids, copies = np.asarray(rows["id"]), np.asarray(rows["copy"])
    vectors = rows["vector"].combine_chunks()
    terms = postings(vectors)
    scores, found = np.zeros(len(rows), np.int64), []
    for query in queries.to_batches():
        for qid, qcopy, weights in zip(*(query.column(c).to_pylist() for c in ("id", "copy", "vector"))):
            scores[:] = 0
            for term, weight in enumerate(weights):
                if weight and term in terms:
                    at, values = terms[term]
                    scores[at] += weight * values
            own = [
                i for i in range(np.searchsorted(ids, qid), np.searchsorted(ids, qid, "right"))
                if copies[i] == qcopy and vectors[i].as_py() == weights
            ]
            best = best_rows(scores, k + len(own))
            best = best[~np.isin(best, own)]
            found.append((np.full(len(best), qid), np.full(len(best), qcopy), ids[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """For each query row its k best other rows: query_id, rank, the id column and score.

    ``vectors`` has a long id and an array of long weights, the position being the term;
    vectors may differ in length and missing terms count as zero. Rows with a null id or vector take no
    part. Equal scores rank by smaller id. Repeated ids stay separate rows; a query never
    finds itself but does find other rows, equal ones included.
    """
    rows = (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        .agg(F.count(F.lit(1)).alias("n"), F.first(is_query).alias("asks"))
        .select("id", "vector", "asks", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
        .checkpoint()
    )
    size = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks = max(1, math.ceil(size[0] / ROW_BLOCK))
    query_blocks = max(1, math.ceil(size[1] / QUERY_BLOCK))

    def dealt(blocks: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", "copy", "vector", F.lit(seed)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = rows.where("asks").select("id", "copy", "vector", dealt(query_blocks, 1).alias("q"), every(row_blocks).alias("r"))
    given = rows.select("id", "copy", "vector", dealt(row_blocks, 2).alias("r"), every(query_blocks).alias("q"))
    schema = pa.schema([("query_id", pa.int64()), ("copy", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])
    cells = asked.groupBy("q", "r").cogroup(given.groupBy("q", "r")).applyInArrow(
        lambda queries, candidates: search_cell(queries, candidates, k, schema),
        "query_id long, copy int, found_id long, score long",
    )
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), F.asc("found_id"))
    merged = cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", F.col("found_id").alias(id_col), "score")

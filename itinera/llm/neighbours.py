"""Nearest neighbours of many query vectors by a block matrix join.

Queries and candidates are cut into blocks, and a task multiplies one block
of each.  Vectors are rounded to 8-bit integers first; the lengths of the
rounding errors bound how far a distance can be off, so only candidates
whose lower bound beats the k-th upper bound are computed again from the
original vectors, in double precision.  Each task keeps a heap for each
query, and heaps of the same query are merged.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.operators.attach import attach_row
from itinera.sources.raw import read_table

QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192
EXACT_DIMENSIONS = 1_000  # products of 8-bit integers that a 32-bit float adds up exactly


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, the step of each, and the length of its rounding error."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    small = np.rint(vectors / step).astype(np.int8)
    return small, step[:, 0], np.linalg.norm(vectors - small * step, axis=1)


def nearest_in_block(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                     k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """The ``k`` nearest rows of ``vectors`` of each query but itself: (distance, id), ties to the smaller id."""
    q8, q_step, q_error = rounded(queries)
    v8, v_step, v_error = rounded(vectors)
    product = np.zeros((len(q8), len(v8)))
    for a in range(0, q8.shape[1], EXACT_DIMENSIONS):
        part = slice(a, a + EXACT_DIMENSIONS)
        product += q8[:, part].astype(np.float32) @ v8[:, part].astype(np.float32).T
    q_length, v_length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    square = q_length[:, None] ** 2 + v_length ** 2 - 2 * product * q_step[:, None] * v_step
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= |x| + |x - x'|
    slack = 2 * (q_error[:, None] * v_length + (q_length + q_error)[:, None] * v_error) * (1 + 1e-9) + 1e-12 * (
        q_length[:, None] ** 2 + v_length ** 2)
    for i, own in enumerate(query_ids):
        others = np.flatnonzero(ids != own)
        low, high = (square[i] - slack[i])[others], (square[i] + slack[i])[others]
        if len(others) > k:
            others = others[low <= np.partition(high, k - 1)[k - 1]]
        distance = np.sqrt(((vectors[others] - queries[i]) ** 2).sum(axis=1))
        yield int(own), heapq.nsmallest(k, zip(distance.tolist(), ids[others].tolist()))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance, of each query's nearest vectors.

    Vectors that are null, zero or hold null or non-finite components take
    no part, nor do rows without an id; vectors of different lengths are
    never compared.  Rows that repeat an id are candidates one by one.  With
    fewer than ``k`` candidates all are returned.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           is_query.alias("asks"))
            .where(usable(F.col("v")) & F.col("id").isNotNull()))
    sizes = rows.agg(F.greatest(F.ceil(F.count_if("asks") / QUERY_BLOCK), F.lit(1)).cast("int").alias("query_blocks"),
                     F.greatest(F.ceil(F.count(F.lit(1)) / CANDIDATE_BLOCK), F.lit(1)).cast("int").alias("blocks"))
    rows = attach_row(rows, sizes)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = (rows.where("asks").withColumn("qb", F.pmod(F.hash("id"), F.col("query_blocks")))
               .withColumn("cb", every("blocks")).select(F.size("v").alias("d"), "qb", "cb", "id", "v"))
    candidates = (rows.withColumn("cb", F.pmod(F.hash("id"), F.col("blocks"))).withColumn("qb", every("query_blocks"))
                  .select(F.size("v").alias("d"), "qb", "cb", F.col("id").alias("other"), F.col("v").alias("w")))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t.column(t.num_columns - 1).combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        found = []
        if len(left) and len(right):
            found = [(q, d, i) for q, heap in nearest_in_block(
                matrix(left), matrix(right), left["id"].to_numpy(), right["other"].to_numpy(), k) for d, i in heap]
        query, distance, ids = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "score": pa.array(distance, pa.float64()),
                         "vec_id": pa.array(ids, pa.int64())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, score, other in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -other))
        rows = [(q, rank, -i, -s) for q, heap in heaps.items()
                for rank, (s, i) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            q, rank, other, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(rank, pa.int32()),
                                              pa.array(other, pa.int64()), pa.array(score, pa.float64())],
                                             names=["query_id", "rank", "vec_id", "score"])

    tile = ["d", "qb", "cb"]
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(
        compare, "query_id long, score double, vec_id long")
    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, by id, among all."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

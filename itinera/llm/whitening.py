"""Whitening of embeddings: uncorrelated components of variance one.

Collections repeat many vectors, so equal vectors are grouped first and every
later step works on the groups:

1. Their sizes are the weights of the fit, or each counts once.
2. Sums for each dimension give the mean as an exact fraction, and matrix
   products of the centred vectors, weighted and added up over all tasks, the
   covariance.  Only these d and d x d numbers reach the driver.
3. Each different vector is projected on the leading eigenvectors once, and
   the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.slices import join_results
from itinera.session import new_output_dir
from itinera.sources.sinks import write_table

NO_VARIANCE = 1e-12  # share of the whole variance below which a component is rounding error
SMALL = 2**24  # whole numbers up to this have squares that add up exactly in 64 bits

RESULT = ("component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column whose lists all have ``width`` entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def content_key(vector: Column) -> Column:
    """SHA-256 of a vector's entries, 32 bytes."""
    return F.unhex(F.sha2(F.array_join(vector, ","), 256))


def added_up(groups: DataFrame, column: str, width: int, product: Callable[[np.ndarray, np.ndarray], np.ndarray],
             kind: str) -> np.ndarray:
    """Sum over all groups of ``product(rows, weights)``, a matrix.

    Each task adds up its own rows and gives one row for each entry, so what
    is shuffled depends on the number of tasks and not on that of the rows.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = product(matrix(batch.column(0), width), batch.column(1).to_numpy())
                total = own if total is None else total + own
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())],
                                             names=["i", "j", "value"])

    entries = groups.select(column, "weight").mapInArrow(part, f"i int, j int, value {kind}") \
        .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((entries["i"].max() + 1, entries["j"].max() + 1), dtype=entries["value"].dtype)
    out[entries["i"], entries["j"]] = entries["value"]
    return out


def deviations(offset: np.ndarray, rest: np.ndarray, n: int) -> list[int]:
    """Exact sum over dimensions of (n * offset - rest)^2 for each row of whole numbers."""
    if np.abs(offset).max(initial=0) >= SMALL or n >= SMALL:
        offset, rest = offset.astype(object), rest.astype(object)
    squares, mixed, last = (offset * offset).sum(axis=1), (offset * rest).sum(axis=1), int((rest * rest).sum())
    return [n * n * int(a) - 2 * n * int(b) + last for a, b in zip(squares, mixed)]


def whiten(vectors: DataFrame, components: int = 32, counted: bool = True, id_col: str = "vec_id",
           vector_col: str = "vector") -> DataFrame:
    """Whitened components of every vector of whole numbers.

    Returns ``id_col``; ``component``, from 1 by falling variance; ``n``, the
    size of the fit list; ``deviation``, the exact squared distance of n times
    the vector from the sum of the list; ``whitened``; ``explained``, the
    component's share of the variance; and ``identity_error``, the largest
    entry of the whitened list's covariance minus the identity.

    With ``counted`` the fit list holds all vectors, otherwise each different
    one once.  Rows with a null vector or a null entry take no part, nor do
    vectors of another length than most have.  Rows that repeat an id or have
    none are rows like any other.  There are as many components as dimensions
    with variance, ``components`` at most, so equal vectors alone give no
    rows, like an empty table.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")) \
        .where(F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull()))
    groups = write_table(whole.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
                         .withColumn("key", content_key(F.col("x")))
                         .withColumn("weight", F.col("copies") if counted else F.lit(1).cast("long")),
                         new_output_dir(spark, "different-vectors"))
    length = F.size("x")
    usual = groups.groupBy(length.alias("width")).agg(F.sum("copies").alias("rows")) \
        .orderBy(F.desc("rows"), F.desc("width")).first()
    empty = spark.createDataFrame([], f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, {RESULT}")
    if usual is None or usual["width"] == 0:
        return empty
    width, groups = usual["width"], groups.where(length == usual["width"])

    sums = added_up(groups, "x", width, lambda x, w: w[None, :] @ np.column_stack([x, np.ones(len(x), np.int64)]), "long")
    *sums, n = (int(s) for s in sums[0])
    floor, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - floor) - rest / n

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        return (x * w[:, None]).T @ x

    covariance = added_up(groups, "x", width, lambda x, w: products(centred(x), w), "double") / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    whole_variance = np.trace(covariance)
    best = np.argsort(-values, kind="stable")[:components]
    best = best[values[best] > NO_VARIANCE * whole_variance]
    if not len(best):
        return empty
    turn = directions[:, best] / np.sqrt(values[best])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0), width)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), batch.column(3),
                 pa.array(deviations(x - floor, rest, n), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, (centred(x) @ turn).ravel())],
                names=["key", "copies", "weight", "deviation", "whitened"])

    done = write_table(groups.select("x", "key", "copies", "weight").mapInArrow(
        project, "key binary, copies long, weight long, deviation decimal(38,0), whitened array<double>"),
        new_output_dir(spark, "whitened"))
    error = np.abs(added_up(done, "whitened", len(best), products, "double") / n - np.eye(len(best))).max()

    rows = whole.where(length == width).select("id", content_key(F.col("x")).alias("key"))
    results = done.select("key", "copies", "deviation", "whitened")
    shares = F.array(*[F.lit(float(v / whole_variance)) for v in values[best]])
    return join_results(rows, results, "key", "copies", usual["rows"], "id").select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")) \
        .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                "deviation", "whitened", F.get(shares, "at").alias("explained"),
                F.lit(float(error)).alias("identity_error"))

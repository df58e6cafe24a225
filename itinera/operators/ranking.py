"""Row numbers within keys that may be very large (hot keys).

A plain ``row_number().over(partitionBy(key))`` sorts every row of a key
in one task.  For keys such as a tester account holding a large share of
all rows, the rows are split by a coarse bucket that follows the order
(e.g. the day of the ordering time): rows are numbered within
(key, bucket), and each bucket's offset is a running sum over the small
per-(key, bucket) count table.  The result equals the plain row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, key: str, order: Sequence[Column], bucket: Column,
                  out: str = "pos") -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``key`` by ``order``.

    ``bucket`` must be monotone in ``order`` (nulls last): every row of a
    lower bucket sorts before every row of a higher one.
    """
    b = "_bucket"
    # Rows may come dealt by key from a join; without this the window would keep them so.
    with_b = df.withColumn(b, bucket).repartition(key, b)
    counts = with_b.groupBy(key, b).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.col(b).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(key).alias("_k"), F.col(b).alias("_kb"),
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = with_b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, b).orderBy(*order)))
    joined = local.join(offsets, (local[key] == offsets["_k"]) & local[b].eqNullSafe(offsets["_kb"]), "inner")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("int")) \
        .drop("_k", "_kb", "_offset", "_local", b)


def running_totals(df: DataFrame, order: Sequence[Column], bucket: Column, cols: Sequence[str],
                   key: Sequence[str] = (), descending: bool = False, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``cols`` in ``order`` (within ``key``), exact.

    Rows are summed within (key, bucket) by a window, and each bucket's
    offset comes from a running sum over the per-bucket aggregate, so no
    single task sorts all rows of a key.  ``bucket`` must follow ``order``
    (ascending, or descending with ``descending``).
    """
    keys = list(key)
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(c) for c in cols])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    w_off = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_kb"),
                                *[F.coalesce(F.sum(c).over(w_off), F.lit(0)).alias(f"_off_{c}") for c in cols])
    w_loc = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", *[F.sum(c).over(w_loc).alias(f"_loc_{c}") for c in cols])
    cond = local["_bucket"].eqNullSafe(offsets["_kb"])
    for k in keys:
        cond = cond & (local[k] == offsets[f"_k_{k}"])
    joined = local.join(offsets, cond, "inner")
    out = joined.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in cols])
    return out

"""Joining one result to each of many rows, some of which share a very common key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1_024  # a key with more than one in so many rows is cut into slices: fewer than so many keys


def join_results(rows: DataFrame, results: DataFrame, key: str, count: str, total: int, spread: str) -> DataFrame:
    """``rows`` with the columns of ``results``, which has one row for each ``key`` and the ``count`` of its rows.

    Rows of a very common key are dealt by a hash of column ``spread`` to
    slices, each with a copy of the key's result, so no task gets them all.
    ``total`` is the number of rows.  The column ``count`` goes.
    """
    hot = F.broadcast(results.where(F.col(count) * HOT_SHARE > total).select(
        key, F.ceil(F.col(count) * HOT_SHARE / total).cast("int").alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_slice", F.pmod(F.xxhash64(spread), slices).cast("int"))
    copied = results.drop(count).join(hot, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    return dealt.drop("_slices").join(copied.drop("_slices"), [key, "_slice"]).drop("_slice")

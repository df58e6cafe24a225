"""Reproducible resampling: stratified split, stratified folds, class balancing.

Orders come from an MD5 hash of (seed, id), so every assignment is
deterministic, independent of partitioning and reproducible in SQL.
Positions within a class are computed with the hot-key-safe numbering:
a class holds about half of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.ranking import number_within


def hash_order(seed: str, id_col: str, salt: str = "") -> Column:
    return F.md5(F.concat(F.lit(str(seed)), F.lit(salt), F.col(id_col).cast("string")))


def _positions(df: DataFrame, label: str, id_col: str, seed: str, salt: str) -> DataFrame:
    h = hash_order(seed, id_col, salt)
    ordered = df.withColumn("_h", h)
    numbered = number_within(ordered, label, [F.col("_h"), F.col(id_col)], F.substring(F.col("_h"), 1, 3), out="_pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    return numbered.join(sizes, label).drop("_h")


def stratified_split(df: DataFrame, label: str, id_col: str, frac: float = 0.75, seed: str = "1234",
                     out: str = "set") -> DataFrame:
    """Within each class the first ceil(frac * n) rows by md5(seed || id)
    (ties by id) are 'train', the rest 'test'."""
    pos = _positions(df, label, id_col, seed, "")
    cut = F.ceil(F.lit(frac) * F.col("_size"))
    return pos.withColumn(out, F.when(F.col("_pos") <= cut, F.lit("train")).otherwise(F.lit("test"))) \
        .drop("_pos", "_size")


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 10, seed: str = "1234",
                     out: str = "fold") -> DataFrame:
    """fold = ntile(k) - 1 within each class, rows ordered by
    md5(seed || 'fold' || id); fold sizes per class differ by at most one."""
    pos = _positions(df, label, id_col, seed, "fold")
    n, p = F.col("_size"), F.col("_pos")
    base = F.floor(n / k)
    rem = n - base * k
    big = rem * (base + 1)
    fold = F.when(p <= big, F.floor((p - 1) / (base + 1))).otherwise(rem + F.floor((p - 1 - big) / base))
    return pos.withColumn(out, fold.cast("int")).drop("_pos", "_size")


def balance_classes(df: DataFrame, label: str, id_col: str, seed: str = "1234") -> DataFrame:
    """Up-sample every smaller class to the largest class size, then
    down-sample to the smallest resulting size (a no-op after full
    up-sampling).  Copies are exact: a class of m rows grown to M repeats
    each row floor(M/m) times and the first M mod m rows (by hash order)
    once more.  Adds ``copy`` (0 = original)."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    sizes = sizes.withColumn("_target", F.max("_m").over(Window.partitionBy()))
    pos = _positions(df, label, id_col, seed, "balance").drop("_size")
    joined = pos.join(sizes, label)
    copies = F.floor(F.col("_target") / F.col("_m")) + F.when(
        F.col("_pos") <= F.col("_target") - F.floor(F.col("_target") / F.col("_m")) * F.col("_m"), 1).otherwise(0)
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1))) \
        .drop("_pos", "_m", "_target")


def ceil_frac(n: int, frac: float) -> int:
    return int(math.ceil(frac * n))

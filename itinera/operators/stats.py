"""Descriptive statistics over grouped data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def binarize(c: Column | str, zero_levels: Sequence[str] = ("None", "none", "No")) -> Column:
    """0 for the 'nothing' levels, null for null, else 1."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(None).cast("int")).when(col.isin(list(zero_levels)), F.lit(0)).otherwise(F.lit(1))


def any_one(values: Sequence[Column]) -> Column:
    """True when any of the 0/1 values is 1 (nulls ignored)."""
    out = None
    for v in values:
        x = F.coalesce(v == 1, F.lit(False))
        out = x if out is None else (out | x)
    return out


def shares(counts: DataFrame, group: str, n: str = "n", within: str = "share_in_group",
           total: str = "share_total") -> DataFrame:
    """Share of each row's count within its group and of the grand total (in %).

    Runs on an aggregate (one row per level), so the whole-table window is small.
    """
    return counts.withColumn(within, 100.0 * F.col(n) / F.sum(n).over(Window.partitionBy(group))) \
        .withColumn(total, 100.0 * F.col(n) / F.sum(n).over(Window.partitionBy()))


def lump_min(df: DataFrame, col: str, min_count: int, other: str = "Other") -> DataFrame:
    """Levels with fewer than ``min_count`` rows become ``other``; null stays null.

    Level counts are an aggregate (one row per level) joined back.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col(col).isNotNull())
    joined = df.join(counts.withColumnRenamed(col, "_lvl"), F.col(col) == F.col("_lvl"), "left")
    lumped = F.when(F.col(col).isNull(), F.col(col)).when(F.col("_n") >= min_count, F.col(col)).otherwise(F.lit(other))
    return joined.withColumn(col, lumped).drop("_lvl", "_n")


def lump_prop(df: DataFrame, col: str, prop: float, other: str = "Other") -> DataFrame:
    """Levels holding at most ``prop`` of the rows become ``other``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_share", F.col("_n") / F.sum("_n").over(Window.partitionBy()))
    counts = counts.where(F.col(col).isNotNull()).withColumnRenamed(col, "_lvl")
    joined = df.join(counts, F.col(col) == F.col("_lvl"), "left")
    lumped = F.when(F.col(col).isNull(), F.col(col)).when(F.col("_share") > prop, F.col(col)).otherwise(F.lit(other))
    return joined.withColumn(col, lumped).drop("_lvl", "_n", "_share")


def rolling_mean(df: DataFrame, cols: Sequence[str], order: str, n: int = 7, suffix: str = "_mean7") -> DataFrame:
    """Mean over this and the previous n-1 rows in ``order``; null until n rows exist.

    For per-day aggregates (one row per day): the global window is small.
    """
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    out = df
    for c in cols:
        out = out.withColumn(c + suffix, F.when(F.count(F.col(c)).over(w) == n, F.avg(F.col(c)).over(w)))
    return out


def summary_table(df: DataFrame, strata: str, numeric: Sequence[str], categorical: Sequence[str],
                  overall: str = "Overall") -> DataFrame:
    """Long descriptive table per stratum plus an overall stratum.

    Numbers: one row (level '') with n, mean, sample sd, min, max, and a
    'missing' row counting nulls when there are any.  Categories: one row
    per level with n and percent of the non-missing rows of the stratum,
    plus a 'missing' row (no percent) when there are nulls.

    One pass: every row is exploded into (stratum, variable, level, value)
    cells and reduced by a single ``groupBy``; percentages come from a
    window over that small aggregate.
    """
    cells = []
    for c in numeric:
        v = F.col(c).cast("double")
        cells.append(F.struct(F.lit(c).alias("variable"),
                              F.when(v.isNull(), F.lit("missing")).otherwise(F.lit("")).alias("level"),
                              v.alias("num")))
    for c in categorical:
        cells.append(F.struct(F.lit(c).alias("variable"),
                              F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias("level"),
                              F.lit(None).cast("double").alias("num")))
    long = df.select(
        F.explode(F.array(F.col(strata).cast("string"), F.lit(overall))).alias("stratum"),
        F.explode(F.array(*cells)).alias("cell")).select("stratum", "cell.*")
    agg = long.groupBy("stratum", "variable", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("num").alias("mean"), F.stddev_samp("num").alias("sd"),
        F.min("num").alias("min"), F.max("num").alias("max"))
    is_cat = F.col("variable").isin(list(categorical))
    nonmissing = F.sum(F.when(F.col("level") != "missing", F.col("n"))).over(
        Window.partitionBy("stratum", "variable"))
    pct = F.when(is_cat & (F.col("level") != "missing"), 100.0 * F.col("n") / nonmissing)
    return agg.select("stratum", "variable", "level", "n", pct.alias("pct"), "mean", "sd", "min", "max")

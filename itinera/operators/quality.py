"""Data-quality checks: column profiles, sequence contracts, real-vs-synthetic scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.attach import attach_row


def profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, rows, non-null values and distinct non-null values.

    The table is unpivoted to (column, value) once and reduced by
    (column, value) with map-side combining; no per-column count-distinct
    (which Spark would expand into one copy of the table per column).
    """
    cols = df.columns
    types = dict(df.dtypes)
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cv")).select("cv.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("non_null"), F.count(F.lit(1)).alias("distinct"))
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column_name string, data_type string")
    return attach_row(names.join(per_col, "column_name", "left"), rows).select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "rows",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))


def sequence_violations(df: DataFrame, key: str, index: str, context: Sequence[str]) -> DataFrame:
    """Violations of a sequence table contract, one row each.

    (key, 'repeated_day') when an index value repeats within a key;
    (key, 'context_varies:<col>') when a context column takes more than one
    value within a key; (null, 'null_key') per row without a key.  All
    checks are ``groupBy`` aggregates (min/max instead of count-distinct).
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = keyed.groupBy(key, index).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select(key).distinct().select(F.col(key).cast("string").alias("seq_id"), F.lit("repeated_day").alias("violation"))
    varies_aggs = [(F.min(c) != F.max(c)).alias(c) for c in context]
    per_key = keyed.groupBy(key).agg(*varies_aggs)
    varies = per_key.select(key, F.explode(F.array(*[
        F.when(F.col(c), F.lit(f"context_varies:{c}")) for c in context])).alias("violation")) \
        .where(F.col("violation").isNotNull()).select(F.col(key).cast("string").alias("seq_id"), "violation")
    null_keys = df.where(F.col(key).isNull()).select(
        F.lit(None).cast("string").alias("seq_id"), F.lit("null_key").alias("violation"))
    return repeated.unionByName(varies).unionByName(null_keys)


def ks_complement(real: DataFrame, synthetic: DataFrame, col: str) -> DataFrame:
    """1 - Kolmogorov-Smirnov distance of a numeric column (one row).

    Counts per distinct value of both sides, cumulative shares by value, max
    gap.  The cumulative window runs on the per-value aggregate.
    """
    both = real.select(F.col(col).cast("double").alias("v"), F.lit(1).alias("r"), F.lit(0).alias("s")) \
        .unionByName(synthetic.select(F.col(col).cast("double").alias("v"), F.lit(0).alias("r"), F.lit(1).alias("s"))) \
        .where(F.col("v").isNotNull())
    per_v = both.groupBy("v").agg(F.sum("r").alias("r"), F.sum("s").alias("s"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy()
    cdf = per_v.select(
        (F.sum("r").over(w) / F.sum("r").over(tot)).alias("fr"),
        (F.sum("s").over(w) / F.sum("s").over(tot)).alias("fs"))
    return cdf.agg((1.0 - F.max(F.abs(F.col("fr") - F.col("fs")))).alias("score")) \
        .select(F.lit(col).alias("column_name"), F.lit("ks_complement").alias("metric"), "score")


def tv_complements(real: DataFrame, synthetic: DataFrame, cols: Sequence[str]) -> DataFrame:
    """1 - total variation distance per categorical column, all columns in one pass.

    Both tables are unpivoted to (column, level) cells, counted per side in
    one ``groupBy``, and compared per column.
    """
    def cells(df, side):
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
        return df.select(F.explode(arr).alias("cell")).select("cell.*", F.lit(side).alias("side"))
    counts = cells(real, "r").unionByName(cells(synthetic, "s")) \
        .groupBy("column_name", "level").agg(
            F.count_if(F.col("side") == "r").alias("nr"), F.count_if(F.col("side") == "s").alias("ns"))
    per_col = Window.partitionBy("column_name")
    shares = counts.select(
        "column_name",
        (F.col("nr") / F.sum("nr").over(per_col)).alias("pr"),
        (F.col("ns") / F.sum("ns").over(per_col)).alias("ps"))
    return shares.groupBy("column_name").agg((1.0 - 0.5 * F.sum(F.abs(F.col("pr") - F.col("ps")))).alias("score")) \
        .select("column_name", F.lit("tv_complement").alias("metric"), "score")


def quality_report(real: DataFrame, synthetic: DataFrame, numeric: Sequence[str],
                   categorical: Sequence[str]) -> DataFrame:
    """Column-by-column similarity of a synthetic table to a real one (0..1)."""
    out = tv_complements(real, synthetic, categorical)
    for c in numeric:
        out = out.unionByName(ks_complement(real, synthetic, c))
    return out

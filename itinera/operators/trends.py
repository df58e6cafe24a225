"""How well one table keeps the relations between the columns of another."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.operators.attach import attach_row

CLASSES = 10


def number(df: DataFrame, name: str) -> Column:
    """A numeric or date column as a double."""
    is_date = df.schema[name].dataType.typeName() == "date"
    return (F.unix_date(name) if is_date else F.col(name)).cast("double")


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows with both values; null if one of them is constant."""
    known = a.isNotNull() & b.isNotNull()
    spread = F.stddev_pop(F.when(known, a)) * F.stddev_pop(F.when(known, b))
    return F.covar_pop(a, b) / F.nullif(spread, F.lit(0.0))


def classed(value: Column, low: Column, high: Column) -> Column:
    """Class of a number among equal ones between ``low`` and ``high``; those below and above are classes too."""
    inside = F.floor(CLASSES * (value - low) / F.nullif(high - low, F.lit(0.0))).cast("string")
    return F.when(value < low, "below").when(value > high, "above").when(value == high, str(CLASSES - 1)).otherwise(inside)


def pair_trends(real: DataFrame, synthetic: DataFrame, columns: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """``column_a``, ``column_b`` and ``score`` (1 for equal tables) for every pair of ``columns``.

    Two numeric columns: how close their correlations are, null if one is
    undefined.  All others: the share of rows on which the two tables' counts
    of value combinations agree.  Null counts as a value, and numbers are cut
    into classes by the real column's range first.  The combinations of all
    pairs are counted in one aggregate.  Two empty tables give no rows.
    """
    columns = sorted(columns)
    pairs = list(combinations(columns, 2))
    limits = real.agg(*[f(number(real, c)).alias(f"{c}_{f.__name__}") for c in numeric for f in (F.min, F.max)]) \
        if numeric else None

    def counted(df: DataFrame, side: str) -> DataFrame:
        values = df.select(*[(number(df, c) if c in numeric else F.col(c).cast("string")).alias(c) for c in columns])
        if limits is not None:
            values = attach_row(values, limits).select(*[
                classed(F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")).alias(c) if c in numeric else F.col(c)
                for c in columns])
        cells = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
                          for i, (a, b) in enumerate(pairs)])
        return values.select(F.explode(cells).alias("cell"), F.lit(side).alias("side")).select("cell.*", "side")

    def correlations(df: DataFrame, side: str) -> DataFrame:
        both = [(a, b) for a, b in pairs if a in numeric and b in numeric]
        return df.agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.map_from_entries(F.array(
            F.struct(F.lit(-1), F.lit(None).cast("double")),
            *[F.struct(F.lit(pairs.index((a, b))), correlation(number(df, a), number(df, b)))
              for a, b in both])).alias(f"{side}_corr"))

    counts = counted(real, "real").unionByName(counted(synthetic, "synthetic")).groupBy("pair", "a", "b").agg(
        F.count_if(F.col("side") == "real").alias("real"), F.count_if(F.col("side") == "synthetic").alias("synthetic"))
    sizes = attach_row(correlations(real, "real"), correlations(synthetic, "synthetic"))
    apart = F.sum(F.abs(F.col("real") / F.nullif("real_rows", F.lit(0))
                        - F.col("synthetic") / F.nullif("synthetic_rows", F.lit(0))))
    scores = attach_row(attach_row(counts, sizes.select("real_rows", "synthetic_rows")).groupBy("pair").agg(
        (1 - apart / 2).alias("joint")), sizes)
    closeness = 1 - F.abs(F.element_at("real_corr", F.col("pair")) - F.element_at("synthetic_corr", F.col("pair"))) / 2
    name = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])[F.col("pair")]
    return scores.select(name["a"].alias("column_a"), name["b"].alias("column_b"),
                         F.when(F.map_contains_key("real_corr", F.col("pair")), closeness).otherwise(F.col("joint")).alias("score"))

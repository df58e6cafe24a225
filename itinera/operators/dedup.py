"""Keep one row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  tiebreak_all: bool = False) -> DataFrame:
    """One row per key: the smallest by ``order``.

    Written as a ``row_number() == 1`` filter over the key.  Spark plans it
    as a group limit applied inside every partition before the shuffle and
    again after it, so a key with millions of rows (a tester resubmitting,
    a file loaded many times) is cut to one row per partition map-side, as
    partial aggregation would; and columns that later steps do not use are
    pruned from the scan and the parse.

    Rows equal in ``order`` must be interchangeable (copies) unless
    ``tiebreak_all`` is set, which orders them by every column (nulls
    first) so the choice is deterministic.
    """
    extra = [F.col(c).asc_nulls_first() for c in df.columns] if tiebreak_all else []
    w = Window.partitionBy(*keys).orderBy(*order, *extra)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def nulls_last(c: Column) -> list[Column]:
    """Order terms putting nulls after every value."""
    return [c.isNull(), c]

"""Attaching global figures (one-row aggregates) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate (``df.agg(...)`` without
    grouping), so it holds exactly one row: it is broadcast to every task
    and each row of ``df`` meets that single row, never another table's
    rows.
    """
    return df.crossJoin(F.broadcast(one_row))

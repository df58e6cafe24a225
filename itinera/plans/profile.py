"""Profiles of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itinera.operators.quality import profile
from itinera.sources.raw import EXPORTS, read_export


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count, non-null and distinct counts of every raw export column."""
    out = None
    for name in EXPORTS:
        p = profile(read_export(spark, folder, name), name)
        out = p if out is None else out.unionByName(p)
    return out

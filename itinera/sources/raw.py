"""Raw export readers.

The questionnaire app exports every answer as text.  Each export file
carries two header rows in its data: the question text and an
``{"ImportId": ...}`` tag row.  They are recognised by content, not by
position, so files may be split, merged or reordered freely: a data row
always has an ISO-8601 ``started`` time, a header row never does.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.session import plan_for_wide_rows

# Tables read by the jobs, by name, from one folder of Parquet files.
EXPORTS = ("trip_registrations", "daily_surveys", "followup_surveys")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def is_header_row(probe: str = "started") -> Column:
    """True for export header rows: the probe column holds no timestamp text."""
    return ~F.coalesce(F.col(probe).rlike(r"^\s*[0-9]{4}-"), F.lit(False))


def drop_header_rows(df: DataFrame, probe: str = "started") -> DataFrame:
    """Remove the question-text and ImportId rows of a raw export."""
    return df.where(~is_header_row(probe))


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw export table without its header rows."""
    return drop_header_rows(read_table(plan_for_wide_rows(spark), folder, name))

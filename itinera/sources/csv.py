"""CSV exports of the questionnaire app, in and out of raw tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.session import new_output_dir
from itinera.sources.raw import EXPORTS, read_export
from itinera.sources.sinks import write_table

# Quotes are doubled inside quoted fields and backslashes are plain text; white space belongs to the answer.
DIALECT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# The free-text answer shown for each export.
FREE_TEXT = {"trip_registrations": "registration_travel_travel_purpose", "daily_surveys": "survey_body_other",
             "followup_surveys": "survey_self_treament"}


def snake_case(name: str) -> str:
    return "_".join(name.strip().lower().split(" "))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """An export with every field as text, snake_case column names and empty fields as null."""
    raw = spark.read.csv(path, multiLine=True, inferSchema=False, **DIALECT)
    raw = raw.toDF(*[snake_case(c) for c in raw.columns])
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def import_exports(spark: SparkSession, csv_folder: str, out: str | None = None) -> str:
    """Write the three exports of ``csv_folder`` as raw tables; returns the folder that holds them."""
    base = out or new_output_dir(spark, "raw-tables")
    for name in EXPORTS:
        write_table(read_csv_export(spark, os.path.join(csv_folder, f"{name}.csv")),
                    os.path.join(base, f"{name}.parquet"))
    return base


def filled_fields(df: DataFrame) -> Column:
    """Number of a row's columns that hold a value."""
    return reduce(Column.__add__, [F.col(c).isNotNull().cast("long") for c in df.columns])


def imported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of the raw tables in ``folder``: source, ids, time, free text and filled fields."""
    tables = []
    for name in EXPORTS:
        rows = read_export(spark, folder, name)
        tables.append(rows.select(F.lit(name).alias("source"), "id", "user_id", "finished",
                                  F.col(FREE_TEXT[name]).alias("free_text"), filled_fields(rows).alias("filled")))
    return reduce(DataFrame.unionByName, tables)

"""The filter ahead of a join loses no partner and keeps few other rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.llm.prefilter import likely_among


def test_keeps_all_partners_and_few_others(spark):
    rows = spark.range(-5_000, 20_000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"), F.lit("x").alias("bits"))
    ids = spark.range(0, 20_000, 20)
    kept = {r.id for r in likely_among(rows, ids, "id").collect()}
    assert kept >= set(range(0, 20_000, 20))
    assert len(kept) < 1_010
    assert None not in kept


def test_takes_text_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    assert [r.id for r in likely_among(rows, rows.where("id = 'b'"), "id").collect()] == ["b", "b"]
    assert likely_among(rows, rows.where("false"), "id").isEmpty()

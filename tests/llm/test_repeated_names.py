"""Texts that repeat a name very often; the names are made up."""

import pytest
from pyspark.sql import functions as F

from itinera.llm import surrogates


@pytest.mark.parametrize("start, name", [("", "Anna "), ("Mr Adam Smith ", "Smith ")])
def test_names_without_end_are_replaced(spark, start, name):
    docs = spark.createDataFrame([(1, start + name * 100_000)], "doc_id long, text string")
    row = docs.select(surrogates.detected(F.col("text"), surrogates.names(F.col("text"))).alias("found")).first()
    assert sum(value.count(name.strip()) for value in row["found"]) == 100_000 + start.count("Smith")

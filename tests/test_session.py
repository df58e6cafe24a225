"""How much of a wide table one task takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.sources.raw import read_export


def test_many_files_of_wide_rows_go_to_several_tasks(spark, tmp_path):
    days = spark.range(12).select(F.lit("2024-05-01T10:00:00Z").alias("started"), F.col("id").cast("string"))
    for _ in range(12):
        days.coalesce(1).write.mode("append").parquet(f"{tmp_path}/daily_surveys.parquet")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        # Opening a file counts as 4 MB, so twelve small ones are more than one task takes.
        assert read_export(spark, str(tmp_path), "daily_surveys").rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")

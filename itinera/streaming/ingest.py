"""Streaming ingestion of daily answer files with a per trip-day upsert.

Files of the daily export arrive in a landing folder in any order.  Each
micro-batch is cleaned exactly like the batch job (header rows, override
rules, one answer per trip and UTC day) and written to its own folder of an
answer log, partitioned by month.  The table view keeps, per (trip, day), the
earliest answer over the whole log (ties by response id), so an answer
arriving late replaces the kept one only when it is earlier, and the result
is the same for any arrival order.

Restart safety: the streaming checkpoint records which files each batch
read; a batch that is replayed after a failure overwrites its own log
folder with the same rows, so nothing is lost or counted twice.  No state
store grows with the data: the log is the state and ``compact`` folds it
into one snapshot when it gets long.

Day counts are recomputed per batch only for the days the batch touched,
reading only the month partitions of the log holding them (a list of
at most a few dozen months per batch), and appended as a new version;
the counts view takes the newest version per day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.functions.dates import utc_day
from itinera.operators.dedup import first_per_key
from itinera.plans.daily import FLAGS, clean_answers
from itinera.session import plan_for_wide_rows

ANSWER_COLUMNS = ["trip_id", "user_id", "finished", "response_id", *FLAGS]
COUNT_COLUMNS = ["day", "answers", *FLAGS]


def answer_log(table_dir: str) -> str:
    return os.path.join(table_dir, "answers")


def count_log(table_dir: str) -> str:
    return os.path.join(table_dir, "day_counts")


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", path).parquet(path)
    except Exception:
        return None


def answers_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current table: one answer per (trip, day), the earliest over all batches."""
    log = _read_log(spark, answer_log(table_dir))
    if log is None:
        raise FileNotFoundError(f"no answers ingested under {table_dir}")
    return _earliest(log)


def _earliest(log: DataFrame) -> DataFrame:
    keyed = log.select(*ANSWER_COLUMNS).withColumn("_day", utc_day("finished"))
    best = first_per_key(keyed, ["trip_id", "_day"], [F.col("finished"), F.col("response_id")])
    return best.select(*ANSWER_COLUMNS)


def day_counts(answers: DataFrame) -> DataFrame:
    """Answers per UTC day and, per symptom group, answers flagged 'Yes'."""
    return answers.groupBy(utc_day("finished").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"), *[F.count_if(F.col(f) == "Yes").alias(f) for f in FLAGS])


def counts_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current day counts: the newest version of each day."""
    log = _read_log(spark, count_log(table_dir))
    if log is None:
        raise FileNotFoundError(f"no counts written under {table_dir}")
    newest = first_per_key(log, ["day"], [-F.col("batch")], tiebreak_all=True)
    return newest.select(*COUNT_COLUMNS)


def upsert_batch(batch: DataFrame, batch_id: int, rules: DataFrame, table_dir: str) -> None:
    """Clean one micro-batch, append it to the answer log and refresh the
    counts of the days it touched.  Re-running a batch id rewrites the same
    folders with the same rows."""
    spark = batch.sparkSession
    cleaned = clean_answers(batch, rules).withColumn("month", F.date_format(utc_day("finished"), "yyyy-MM"))
    cleaned = cleaned.select(*ANSWER_COLUMNS, "month")
    batch_path = os.path.join(answer_log(table_dir), f"batch={batch_id}")
    cleaned.write.mode("overwrite").partitionBy("month").parquet(batch_path)
    written = spark.read.parquet(batch_path)
    months = [r[0] for r in written.select("month").distinct().collect()]
    touched_days = written.select(utc_day("finished").alias("day")).distinct()
    log = _read_log(spark, answer_log(table_dir)).where(F.col("month").isin(months))
    affected = _earliest(log).join(touched_days, utc_day("finished") == touched_days["day"], "left_semi")
    day_counts(affected).write.mode("overwrite").parquet(os.path.join(count_log(table_dir), f"batch={batch_id}"))


def ingest_daily_answers(spark: SparkSession, source: str, schema: StructType, rules: DataFrame,
                         table_dir: str, checkpoint: str, files_per_batch: int = 1,
                         available_now: bool = True):
    """Start the ingestion stream from ``source`` (Parquet files of the daily
    export, searched recursively).  With ``available_now`` it processes
    what is there in batches of ``files_per_batch`` files and stops."""
    stream = plan_for_wide_rows(spark).readStream.schema(schema) \
        .option("maxFilesPerTrigger", files_per_batch) \
        .option("recursiveFileLookup", "true") \
        .parquet(source)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: upsert_batch(df, batch_id, rules, table_dir)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Fold the answer log into one snapshot table (partitioned by month)."""
    view = answers_view(spark, table_dir).withColumn("month", F.date_format(utc_day("finished"), "yyyy-MM"))
    view.write.mode("overwrite").partitionBy("month").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir).select(*ANSWER_COLUMNS)

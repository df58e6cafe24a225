"""Exact duplicates: documents with the same text apart from white space.

Copies of one text may make up a third of all rows.  They are combined in
three steps, each comparing the full text beside its digest: within each
task (the partial aggregate before the first shuffle), within salted
digest groups, and over the few winners of the salts.  No step sees more
than one row for each text and task of the step before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.words import whole_rows, without_blanks
from itinera.sources.raw import read_table


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Texts are equal when they are identical without white space; a null
    text counts as empty.  The document with the longest original text
    stays, then the one with the smallest id.  Rows that repeat an id count
    one by one in ``group_size`` and carry the same decision.  A row without
    an id is compared like any other but stays only if no row with an id of
    the same length does; its ``keep_id`` is then null.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    body = without_blanks(F.col("text"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = rows.select(
        body.alias("body"),
        F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("order"), F.col("doc_id").isNull().alias("unnamed"),
                 F.col("doc_id").alias("id")).alias("best"),
    ).select(digest(F.col("body")).alias("digest"), (F.spark_partition_id() % salts).alias("salt"), "body", "best")
    salted = texts.groupBy("digest", "salt", "body").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n"))
    groups = (salted.groupBy("digest", "body").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
              .where("n > 1")
              .select("digest", F.xxhash64("body").alias("check"), F.col("best.id").alias("keep_id"),
                      F.col("n").alias("group_size")))
    # A row finds its group by two independent digests of its text, so texts need no further shuffle.
    keys = rows.select("doc_id", body.alias("body")).select(
        "doc_id", digest(F.col("body")).alias("digest"), F.xxhash64("body").alias("check"))
    found = keys.join(groups, ["digest", "check"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were.

    Different texts stay even if they share a ``doc_id`` or have none.
    """
    # One key that is never null, so the join and the choice after it need one shuffle.
    key = lambda digest: F.concat_ws(" ", digest, F.col("doc_id").cast("string")).alias("key")
    kept = copy_groups(docs).where("kept").select(key(F.col("digest")))
    one = Window.partitionBy("key").orderBy(F.length("row.text").desc())
    rows = whole_rows(docs).select(key(sha256_hex(without_blanks(F.col("row.text")))), "row")
    return (rows.join(kept, "key", "left_semi").withColumn("nth", F.row_number().over(one))
            .where("nth = 1").select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Decision for every document of the collection, dropped ones too."""
    return copy_groups(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")

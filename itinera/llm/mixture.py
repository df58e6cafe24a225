"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the
source's target size over its size.  The expected copies are summed up
along the source and one random offset is added; a document is taken once
for each whole number that its own share of the sum crosses.  Documents are
lined up by size, so large and small ones are taken in proportion and the
words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.words import whole_rows, word_count
from itinera.session import new_output_dir
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

MAX_REPEATS = 3
WEIGHT_CYCLE = 3


def source_targets(sizes: DataFrame, total_share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source``, ``source_size``): adds ``source_no``, ``target``.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in
    turn.  They share ``total_share`` of all sizes by weight; a target
    stops at ``max_repeats`` times its source's size and the excess goes to
    the others by weight.  That ends at target = min(cap, level * weight)
    for one common level: the largest of (total - caps of the sources
    filled before) / (weights left), taken in the order in which sources
    fill up.  The work is on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    numbered = (sizes.withColumn("source_no", F.row_number().over(by_name))
                .withColumn("weight", ((F.col("source_no") - 1) % WEIGHT_CYCLE + 1).cast("double"))
                .withColumn("cap", F.col("source_size").cast("double") * max_repeats))
    everything = Window.partitionBy()
    levels = (numbered
              .withColumn("total", F.sum("source_size").over(everything) * total_share)
              .withColumn("filled", F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("left", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.coalesce("filled", F.lit(0.0))) / F.col("left")))
    return (levels.withColumn("top", F.max("level").over(everything))
            .select("source", "source_size", "source_no",
                    F.least("cap", F.col("top") * F.col("weight")).alias("target")))


def sample_copies(docs: DataFrame, seed: int = 17, slices: int = 64) -> DataFrame:
    """Copies of each document in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size``; the result adds
    ``source_size``, ``target`` and ``copies``.  A source may hold most
    rows: it is cut into cells by size class (eighths of a doubling) and a
    hash of the id, rows are numbered within their cell, and a running sum
    over the cells, at most a few thousand per source, gives each cell its
    start.  Documents of size 0 are taken like others and add no words; a
    source of size 0 has target 0 and none of its documents is taken.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    lot = F.xxhash64("doc_id", F.lit(seed))
    rows = (docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "source_no", "target", lot.alias("lot"),
                    (F.floor(F.log2(F.col("size") + 1.0) * 8) * slices + F.pmod(lot, F.lit(slices))).alias("cell")))
    before = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source_no", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("source_no", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("source_no", "cell").orderBy("lot", "doc_id")
    placed = rows.withColumn("nth", F.row_number().over(within)).join(starts, ["source_no", "cell"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/1024 keeps the sums exact where the rate is a whole number.
    offset = (F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1023)) + 1) / F.lit(1024.0)
    end = F.col("start") + F.col("nth")
    copies = F.floor(end * F.col("rate") + offset) - F.floor((end - 1) * F.col("rate") + offset)
    return placed.withColumn("rate", rate).select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored so that texts are read once."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return write_table(sizes, new_output_dir(docs.sparkSession, "sizes"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a row for each copy, all columns as they were.

    Rows that repeat a ``doc_id`` are sampled one by one and each stands for
    their copies' share; a row without a ``doc_id`` is left out.
    """
    taken = (sample_copies(measured(docs.where("doc_id is not null"))).groupBy("doc_id")
             .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0"))
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.source"))
    share = F.floor(F.col("copies") * F.col("nth") / F.col("rows")) - F.floor(
        F.col("copies") * (F.col("nth") - 1) / F.col("rows"))
    return (whole_rows(docs).join(taken, "doc_id").withColumn("nth", nth).withColumn("share", share.cast("int"))
            .where("share > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("share"))))
            .select("row.*"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the collection, in words."""
    rows = sample_copies(measured(read_table(spark, folder, "documents")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

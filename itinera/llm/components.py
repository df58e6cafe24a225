"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.session import new_output_dir
from itinera.sources.sinks import write_table


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links every node's neighbours to the smallest of them and the node itself.

    A large star turns to its smallest neighbourhood id only the neighbours
    above the node, a small star only those below it and the node.  Both
    keep the components as they are.
    """
    if large:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    else:
        both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = both.join(low, "u")
    moved = joined.where("v > u") if large else joined
    links = moved.select(F.col("v").alias("a"), F.col("low").alias("b"))
    if not large:
        links = links.union(low.select(F.col("u"), F.col("low")))
    return links.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable id, for all nodes of ``edges`` (``a``, ``b``).

    Each round is an aggregate and a join and writes its links to shared
    storage, so a lost executor costs one round at most.  The rounds end
    when the links no longer change: then each node is linked to its
    component's smallest id.
    """
    spark = edges.sparkSession
    place = new_output_dir(spark, "links")
    links = write_table(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{place}/0")
    state, step = None, 0
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, step = now, step + 1
        links = write_table(_stars(_stars(links, large=True), large=False), f"{place}/{step}")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

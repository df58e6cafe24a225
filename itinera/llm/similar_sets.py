"""Jaccard join of documents by shingles of words, with grouped prefixes.

Shingles have one order for the whole collection, rare ones first.  Sets that
are similar enough then share a shingle among the first ones of both, their
prefixes, which are short and hardly ever hold a common passage.  The steps:

1. Every shingle of every text is counted in a table of fixed size.  It only
   sets the order, so a count that is too high costs time and no link.
2. Documents whose sets have the same size and prefix become one group.
3. Groups that hold the same shingle in their prefixes meet in a tile.  The
   number of shingles that two prefixes share bounds what their sets can
   share, which sorts out most groups.
4. The others are expanded to their members, and full sets decide.
5. Links are joined to components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from itinera.llm.batches import pieces
from itinera.llm.components import components
from itinera.llm.near_copies import overlaps, tile_links
from itinera.llm.prefilter import likely_among
from itinera.llm.shingles import column_sets
from itinera.llm.slices import join_results
from itinera.session import new_output_dir
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

SLOTS = 2**20  # counters of shingles
CHUNK = 2**16  # counters in a row
BLOCK = 512  # members in a block; a task compares two blocks at a time
GROUP = 64  # members of a group; larger ones are cut


def slot(hashes: np.ndarray) -> np.ndarray:
    return hashes & (SLOTS - 1)


def commonness(docs: DataFrame, words: int) -> np.ndarray:
    """For each counter the number of binary digits of its count, over the shingles of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                sets = list(column_sets(batch.column(0)[a:b], words))
                total += np.bincount(slot(np.concatenate(sets)), minlength=SLOTS)
        yield from rows({at: total[at * CHUNK:(at + 1) * CHUNK] for at in range(SLOTS // CHUNK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[at] = totals.get(at, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield from rows(totals)

    def rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for at, counts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                             names=["at", "counts"])

    kind = "at int, counts binary"
    parts = docs.select("text").mapInArrow(count, kind).repartition("at").mapInArrow(add, kind).collect()
    counts = np.zeros(SLOTS, dtype=np.int64)
    for at, values in parts:
        counts[at * CHUNK:(at + 1) * CHUNK] = np.frombuffer(values, dtype=np.int64)
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


def needed(size, percent: int):
    """Least number of shingles that a set of ``size`` shares with a similar one."""
    return -(-size * percent // 100)


def prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n``, ``content``, a digest of the set, ``alike``, one of size and prefix, and the ``prefix``."""
    level = commonness(docs, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, alike, firsts = [], [], [], []
            for s in column_sets(batch.column(1), words):
                first = s[np.argsort(level[slot(s)], kind="stable")][:len(s) - needed(len(s), percent) + 1]
                sizes.append(len(s))
                contents.append(hashlib.sha256(s.tobytes()).digest())
                alike.append(hashlib.sha256(len(s).to_bytes(8, "big") + first.tobytes()).digest())
                firsts.append(np.sort(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(alike, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "content", "alike", "prefix"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(sign, T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(
        "n long, content binary, alike binary, prefix array<long>").fields]))


def possible(sizes: np.ndarray, members: np.ndarray, firsts: list[np.ndarray], percent: int) -> np.ndarray:
    """Which groups may have a member similar to another set, in their own or another group.

    Of two prefixes take the one that ends first in the common order.  All
    that both sets share up to its end is in both prefixes, and the rest of
    its set is shorter than what it has to share.
    """
    rest = needed(sizes, percent) - 1
    share = overlaps(firsts) + np.maximum(rest[:, None], rest)
    pairs = share * (100 + percent) >= (sizes[:, None] + sizes) * percent
    pairs &= np.minimum(sizes[:, None], sizes) * 100 >= np.maximum(sizes[:, None], sizes) * percent
    np.fill_diagonal(pairs, members > 1)
    return pairs.any(axis=1)


def prefix_groups(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different sets (``content``, ``copies``, smallest id ``c``) and their groups (``g``, ``n``, ``members``,
    ``prefix``), with ``alike`` and ``part`` in both."""
    spark = signed.sparkSession
    sets = write_table(signed.where("n > 0").groupBy("content").agg(
        F.min("doc_id").alias("c"), F.count(F.lit(1)).alias("copies"),
        F.any_value(F.struct("alike", "n", "prefix")).alias("set")).select("content", "c", "copies", "set.*"),
        new_output_dir(spark, "sets"))
    large = write_table(sets.groupBy("alike").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts")).where("parts > 1"),
                        new_output_dir(spark, "large-groups"))
    sets = sets.join(large, "alike", "left") \
        .withColumn("part", F.pmod(F.xxhash64("c"), F.coalesce("parts", F.lit(1))))
    groups = sets.groupBy("alike", "part").agg(
        F.min("c").alias("g"), F.count(F.lit(1)).alias("members"),
        F.any_value(F.struct("n", "prefix")).alias("set")).select("alike", "part", "g", "members", "set.*")
    return sets.select("content", "c", "copies", "alike", "part"), write_table(groups, new_output_dir(spark, "groups"))


def prefix_tiles(groups: DataFrame, percent: int) -> DataFrame:
    """Rows ``tile``, ``g``, ``n``, ``members`` and ``prefix``, in which any two groups meet that may be similar.

    All lists of groups with the same first group are joined, as they hold
    much the same ones.  Sizes are cut into bands as wide as similar sets can
    differ.  A group is in its own band and a guest in the next, where it only
    has to meet those at home there.  A large band is cut into blocks.
    Shingles that no other group has are left out of the prefixes.
    """
    spark = groups.sparkSession
    lists = groups.select(F.explode("prefix").alias("shingle"), "g", "n", "members")
    shared = write_table(lists.groupBy("shingle").agg(F.min("g").alias("centre"), F.sum("members").alias("held"))
                         .where("held > 1").drop("held"), new_output_dir(spark, "shared-shingles"))
    met = write_table(likely_among(lists, shared, "shingle").join(shared, "shingle").groupBy("g").agg(
        F.any_value("n").alias("n"), F.any_value("members").alias("members"), F.collect_list("shingle").alias("prefix"),
        F.collect_set("centre").alias("centres")), new_output_dir(spark, "meetings"))

    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    places = met.select("g", "members", F.explode("centres").alias("centre"), band.alias("home")) \
        .withColumn("band", F.explode(F.array("home", F.col("home") + 1)))
    blocks = places.groupBy("centre", "band").agg(
        F.ceil(F.sum("members") / BLOCK).cast("int").alias("blocks"), F.sum("members").alias("held"),
        F.count_if(F.col("home") == F.col("band")).alias("at_home")).where("held > 1 and at_home > 0")
    own = F.pmod(F.hash("g"), F.col("blocks"))
    tiles = (places.join(blocks, ["centre", "band"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("g", F.xxhash64("centre", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile")))
    return tiles.join(met.drop("centres"), "g")


def surviving(tiles: DataFrame, percent: int) -> DataFrame:
    """Rows ``tile``, ``g`` of ``tiles`` (also ``n``, ``members``, ``prefix``) that full sets have to decide."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ends, flat = batch.column(4).offsets.to_numpy(), batch.column(4).values.to_numpy()
            firsts = (flat[a:b] for a, b in zip(ends, ends[1:]))
            yield from zip(*(batch.column(i).to_pylist() for i in range(4)), firsts)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, rows in groupby(read(batches), key=lambda row: row[0]):
            _, groups, sizes, held, firsts = zip(*rows)
            stay = np.flatnonzero(possible(np.array(sizes), np.array(held), list(firsts), percent))
            yield pa.RecordBatch.from_arrays([pa.array([tile] * len(stay), pa.int64()),
                                              pa.array([groups[i] for i in stay], kind)], names=["tile", "g"])

    kind = to_arrow_type(tiles.schema["g"].dataType)
    rows = tiles.select("tile", "g", "n", "members", "prefix")
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(select, T.StructType(rows.schema.fields[:2]))


def members(tiles: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows ``tile``, ``g`` as ``tile``, ``c`` for each different set of the group."""
    return tiles.join(groups.select("g", "alike", "part"), "g").join(sets, ["alike", "part"]).select("tile", "c")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their sets of shingles of ``words`` words have a
    Jaccard similarity of ``percent`` or more; a component is all that links
    reach and has the smallest id in it.  A text with fewer words is one
    shingle; a null text and one without words have none and no links.  Texts
    may be of any length.  Rows that repeat an id are one document with the
    links of all its rows; rows without an id are left out.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = write_table(prefixes(docs, words, percent), new_output_dir(spark, "prefixes"))
    sets, groups = prefix_groups(signed)
    near = write_table(members(surviving(prefix_tiles(groups, percent), percent), groups, sets), new_output_dir(spark, "near"))
    links = tile_links(near.join(likely_among(docs.withColumnRenamed("doc_id", "c"), near, "c"), "c"), words, percent)

    found = sets.join(components(links).withColumnRenamed("node", "c"), "c", "left") \
        .select("content", "copies", F.coalesce("component", "c").alias("component_id"))
    with_words, without = signed.where("n > 0"), signed.where("n = 0")
    found = join_results(with_words.select("doc_id", "n", "content"), found, "content", "copies", with_words.count(), "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        without.select("doc_id", "n", F.col("doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document of the collection."""
    return similar_documents(read_table(spark, folder, "documents"))

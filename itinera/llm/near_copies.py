"""Near duplicates: documents that share most of their word pairs.

Texts are compared as sets of hashed shingles of consecutive words.  The
smallest hashes of a set are its bottom-k sketch; similar sets share most of
it.  The steps are:

1. Documents with equal sets form one class, and only classes are compared.
2. Inverted lists of sketch values bring candidates together.  A value kept
   by one class only can link nothing, and a class that shares fewer values
   with others than two similar sketches have in common is out.  Of the rest
   only as many values open lists as are needed for similar sketches to meet
   in one, the rarest first, so very common values hardly ever open one.
3. Lists that hold much the same documents are joined into one group, which
   is cut into blocks, and a task compares two blocks at a time.  First the
   number of common values of two sketches sorts out documents without a
   likely partner, then the full sets of the others decide.  The result has
   one row for each linked document, never the pairs.
4. Links are joined to components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from itinera.llm.batches import pieces
from itinera.llm.components import components
from itinera.llm.prefilter import likely_among
from itinera.llm.shingles import column_sets, mixed
from itinera.llm.words import whole_rows
from itinera.session import new_output_dir
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

SKETCH = 32  # smallest hashes kept of each set
# Of two sketches of sets with similarity 0.8 this share is common, but for one pair in about 5,000,000.
COMMON_SHARE = 0.4
BLOCK = 512  # documents in a block; a task holds the sets of two
COLUMNS = 8_192  # values in one matrix product
PERCENT = 80  # least similarity of linked documents


def signatures(docs: DataFrame, words: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles``, two digests ``d1``, ``d2`` of the set and its ``sketch``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in pieces(texts):
                sets = list(column_sets(texts[a:b], words))
                d1 = [int(s.sum()) for s in sets]
                d2 = [int(mixed(s.view(np.uint64)).sum().view(np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array([len(s) for s in sets], pa.int64()), pa.array(d1, pa.int64()),
                     pa.array(d2, pa.int64()), pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "d1", "d2", "sketch"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(sign, T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(
        "n_shingles long, d1 long, d2 long, sketch array<long>").fields]))


def set_classes(signed: DataFrame) -> DataFrame:
    """One row per distinct non-empty set: ``c``, the smallest id that has it, ``n``, ``d1``, ``d2``, ``sketch``."""
    return (signed.where("n_shingles > 0").groupBy("d1", "d2")
            .agg(F.min("doc_id").alias("c"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``value`` and member ``c`` of the lists in which similar sketches meet.

    ``common`` tells how common a member's values are.  Of a text and its
    altered copies, the text itself has the most common ones.
    """
    values = classes.select("c", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    own = Window.partitionBy("c")
    ranked = (values.join(shared, "value")
              .withColumn("met", F.count(F.lit(1)).over(own))
              .withColumn("common", F.sum("members").over(own))
              .withColumn("nth", F.row_number().over(own.orderBy("members", "value"))))
    return ranked.where(F.col("nth") <= F.col("met") - F.ceil(F.col("size") * COMMON_SHARE) + 1) \
        .select("value", "c", "common")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values of each two sets, as a matrix product of their indicators."""
    count = np.zeros((len(sets), len(sets)), dtype=np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        count += held @ held.T
    np.fill_diagonal(count, [len(s) for s in sets])
    return count


def hopeful(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets may be similar to another one, by the sketches and by their sizes."""
    # Common values of two sketches include all that the sketch of their union has in common.
    kept = np.minimum(sizes, SKETCH)
    pairs = overlaps(sketches) >= COMMON_SHARE * np.minimum(kept[:, None], kept)
    pairs &= np.minimum(sizes[:, None], sizes) * 100 >= np.maximum(sizes[:, None], sizes) * percent
    np.fill_diagonal(pairs, False)
    return pairs.any(axis=1)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its component among ``sets``."""
    size = np.array([len(s) for s in sets], dtype=np.float64)
    common = overlaps(sets).astype(np.float64)
    near = common * 100 >= (size[:, None] + size - common) * percent
    root = np.arange(len(sets))
    new = np.ones(len(sets), dtype=bool)
    for i in range(len(sets)):
        if new[i]:
            front = reached = near[i] & new
            while front.any():
                new &= ~front
                front = near[front].any(axis=0) & new
                reached = reached | front
            root[reached] = i
    return root


def tile_runs(batches: Iterator[pa.RecordBatch],
              read: Callable[[pa.RecordBatch], Iterator]) -> Iterator[tuple[int, list, list]]:
    """Tile, ids and what ``read`` gives for each row, for each tile of two rows or more in sorted batches."""
    tile, ids, values = None, [], []
    for batch in batches:
        for key, name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), read(batch)):
            if key != tile:
                if len(ids) > 1:
                    yield tile, ids, values
                tile, ids, values = key, [], []
            ids.append(name)
            values.append(value)
    if len(ids) > 1:
        yield tile, ids, values


def promising(tiles: DataFrame, percent: int) -> DataFrame:
    """Rows ``tile``, ``c`` of ``tiles`` (also ``n``, ``sketch``) that may be similar to another row of their tile."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            ends, flat = batch.column(3).offsets.to_numpy(), batch.column(3).values.to_numpy()
            return ((n, flat[a:b]) for n, a, b in zip(batch.column(2).to_pylist(), ends[:-1], ends[1:]))

        for tile, ids, rows in tile_runs(batches, read):
            stay = np.flatnonzero(hopeful(np.array([n for n, _ in rows]), [s for _, s in rows], percent))
            yield pa.RecordBatch.from_arrays([pa.array([tile] * len(stay), pa.int64()),
                                              pa.array([ids[i] for i in stay], kind)], names=["tile", "c"])

    kind = to_arrow_type(tiles.schema["c"].dataType)
    rows = tiles.select("tile", "c", "n", "sketch")
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(select, T.StructType(rows.schema.fields[:2]))


def tile_links(tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar rows of each tile of ``tiles`` (``tile``, ``c``, ``text``)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, sets in tile_runs(batches, lambda batch: column_sets(batch.column(2), words)):
            root = linked(sets, percent)
            own = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array([ids[root[i]] for i in own], kind),
                                              pa.array([ids[i] for i in own], kind)], names=["a", "b"])

    id_type = tiles.schema["c"].dataType
    kind = to_arrow_type(id_type)
    rows = tiles.select("tile", "c", "text")
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))


def near_copy_groups(docs: DataFrame, words: int = 2, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if their sets of word shingles have a Jaccard
    similarity of ``percent`` or more; a component is all that links reach
    and has the smallest id in it, whose document is the one kept.  A null
    text and one without words have no shingles and no links.  Rows that
    repeat an id are one document with the links of all its rows; rows
    without an id are left out.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = write_table(signatures(docs, words), new_output_dir(spark, "signatures"))
    classes = set_classes(signed)
    lists = write_table(inverted_lists(classes), new_output_dir(spark, "lists"))

    centres = lists.groupBy("value").agg(F.min(F.struct(-F.col("common"), "c")).getField("c").alias("centre"))
    members = lists.join(centres, "value").select("centre", "c").distinct()
    blocks = members.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                           F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.hash("c"), F.col("blocks"))
    tiles = (members.join(blocks, "centre").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("c", F.xxhash64("centre", F.least("own", "other"), F.greatest("own", "other")).alias("tile")))
    near = write_table(promising(tiles.join(classes.select("c", "n", "sketch"), "c"), percent), new_output_dir(spark, "near"))
    texts = likely_among(docs.withColumnRenamed("doc_id", "c"), near, "c")
    links = tile_links(near.join(texts, "c"), words, percent)

    groups = classes.join(components(links).withColumnRenamed("node", "c"), "c", "left") \
        .select("d1", "d2", F.coalesce("component", "c").alias("component"))
    found = signed.join(groups, ["d1", "d2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were.

    Rows without a ``doc_id`` cannot be named by a decision and all stay.
    """
    kept = near_copy_groups(docs, words).where("kept").select("doc_id").distinct()
    rows = whole_rows(docs)
    return rows.join(kept, "doc_id", "left_semi").unionAll(rows.where("doc_id is null")).select("row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the collection."""
    return near_copy_groups(read_table(spark, folder, "documents"))

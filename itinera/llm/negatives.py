"""Hard negatives: vectors of another label that score nearly as high as an anchor's own.

Scores are inner products of whole numbers.  A task holds one block of anchors
and one of candidates.  It joins its anchors by a minimum spanning tree and
walks it from the root: what a candidate scores at an anchor can differ from
its score at the parent by the length of the edge times the length of the
candidate at most.  Only candidates whose bounds reach into the range that is
asked for are scored again, the others pass their bounds on, so the result is
exact.

The walk is done twice: for the best candidates of the anchor's own label, the
positives, and then for those of other labels that score a little less than
each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.attach import attach_row
from itinera.session import new_output_dir
from itinera.sources.sinks import write_table

ANCHOR_BLOCK = 512
CANDIDATE_BLOCK = 8_192
EXACT = 2**53  # whole numbers that a double holds exactly
SLACK = 1e-9  # relative rounding error allowed for in bounds

Select = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each point, its parent and the distance between them, parents first; the root is point 0, its own parent."""
    squares = (points * points).sum(axis=1)
    nearest, parent = np.full(len(points), np.inf), np.zeros(len(points), dtype=int)
    nearest[0], open_ = 0, np.ones(len(points), dtype=bool)
    for _ in range(len(points)):
        at = int(np.argmin(np.where(open_, nearest, np.inf)))
        open_[at] = False
        yield at, int(parent[at]), float(np.linalg.norm(points[at] - points[parent[at]]))
        distance = np.maximum(squares + squares[at] - 2 * points @ points[at], 0)
        closer = open_ & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at


def walk(anchors: np.ndarray, candidates: np.ndarray, select: Select) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the candidates that ``select`` picks by their bounds, and the exact scores of these.

    ``select`` gets the anchor's place and the lowest and highest possible
    score of every candidate.  All numbers are whole.
    """
    points, others = anchors.astype(np.float64), candidates.astype(np.float64)
    length = np.linalg.norm(others, axis=1)
    largest = np.abs(points).max() * np.abs(others).max() * points.shape[1]
    slack = SLACK * largest
    if largest < EXACT:  # products of doubles are exact and fast
        anchors, candidates = points, others
    tree = list(spanning_tree(points))
    children = np.bincount([parent for at, parent, _ in tree if at != parent], minlength=len(points))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at, parent, edge in tree:
        if at == parent:
            low = (candidates @ anchors[at]).astype(np.float64)
            high = low.copy()
        else:
            low, high = bounds[parent][0] - edge * length - slack, bounds[parent][1] + edge * length + slack
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        picked = select(at, low, high)
        exact = candidates[picked] @ anchors[at]
        low[picked] = high[picked] = exact
        if children[at]:
            bounds[at] = low, high
        yield at, picked, exact.astype(np.int64)


def top(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Id and score of the ``k`` highest ``scores`` of the rows at ``places``, ties to the smaller id."""
    for i in np.lexsort((ids[places], -scores))[:k]:
        yield int(ids[places[i]]), int(scores[i])


def kth_largest(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value, or less than any if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def best_of_label(anchors: pa.Table, rows: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
    """Anchor, id and score of the ``k`` highest other rows of each anchor's label."""
    names, labels = column(anchors, "id"), column(anchors, "label")
    ids, row_labels = column(rows, "id"), column(rows, "label")

    def reaching(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = np.flatnonzero((row_labels == labels[at]) & (ids != names[at]))
        return own[high[own] >= kth_largest(low[own], k)]

    for at, places, scores in walk(matrix(anchors), matrix(rows), reaching):
        for row, score in top(places, scores, ids, k):
            yield int(names[at]), row, score


def best_in_windows(anchors: pa.Table, rows: pa.Table, k: int, least: int,
                    most: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Anchor, positive, its score, id and score of the ``k`` highest rows of other labels in each positive's window."""
    names, labels = column(anchors, "id"), column(anchors, "label")
    ids, row_labels = column(rows, "id"), column(rows, "label")
    pairs = anchors["positives"].to_pylist()
    windows = [[(-(-least * p["score"] // 100), most * p["score"] // 100) for p in own] for own in pairs]

    def reaching(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        others = row_labels != labels[at]
        picked = np.zeros(len(low), dtype=bool)
        for start, end in set(windows[at]):
            sure = low[others & (low >= start) & (high <= end)]
            picked |= others & (high >= max(start, kth_largest(sure, k))) & (low <= end)
        return np.flatnonzero(picked)

    for at, places, scores in walk(matrix(anchors), matrix(rows), reaching):
        for positive, (start, end) in zip(pairs[at], windows[at]):
            inside = (scores >= start) & (scores <= end)
            for row, score in top(places[inside], scores[inside], ids, k):
                yield int(names[at]), positive["id"], positive["score"], row, score


def matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_pandas().to_numpy()


def in_blocks(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], Iterator[tuple]],
              names: list[str]) -> DataFrame:
    """What ``compare`` finds for each block of ``anchors`` with each block of ``rows``, as whole numbers."""
    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.agg(F.greatest(F.ceil(F.count(F.lit(1)) / size), F.lit(1)).cast("int").alias(name))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        named = [F.col(name).alias(name) for name in table.columns]  # both tables may stem from one
        return attach_row(table.select(named), sizes).withColumn(own, F.pmod(F.hash("id"), own)) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
            .select(F.size("v").alias("d"), "ab", "rb", *table.columns).groupBy("d", "ab", "rb")

    def found(left: pa.Table, right: pa.Table) -> pa.Table:
        made = list(compare(left, right)) if len(left) and len(right) else []
        columns = zip(*made) if made else [()] * len(names)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, columns)})

    sizes = attach_row(blocks(anchors, ANCHOR_BLOCK, "ab"), blocks(rows, CANDIDATE_BLOCK, "rb"))
    return dealt(anchors, "ab", "rb").cogroup(dealt(rows, "rb", "ab")).applyInArrow(
        found, ", ".join(f"{name} long" for name in names))


def first_of(found: DataFrame, of: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, numbered by ``rank``."""
    place = F.row_number().over(Window.partitionBy(*of).orderBy(*order))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """The hardest allowed negatives of each anchor and positive.

    Components count in whole steps of 1 / ``scale``, rounded down.  An
    anchor's positives are the ``positives`` other rows of its label with the
    highest score; a positive's negatives are the ``negatives`` highest rows
    of other labels that have ``least`` to ``most`` percent of its score.  Ties
    go to the smaller id, and all are returned if there are fewer.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or a label
    and vectors that are null, empty or hold null or non-finite components
    take no part; vectors of different lengths are never compared.  Rows that
    repeat an id are candidates one by one, and one of them, the first by
    label and vector, is the anchor.  Scores have to fit 64 bits.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"), is_anchor.alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite) \
        .withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    candidates = rows.drop("asks")
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("first")).select("id", "first.*")

    near = in_blocks(anchors, candidates, lambda a, r: best_of_label(a, r, positives), ["anchor", "id", "score"])
    near = first_of(near, ["anchor"], [F.desc("score"), F.col("id")], positives)
    asking = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = write_table(anchors.join(asking, "id"), new_output_dir(spark, "positives"))

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    hard = in_blocks(asking, candidates, lambda a, r: best_in_windows(a, r, negatives, least, most), names)
    return first_of(hard, names[:2], [F.desc("negative_score"), F.col("negative_id")], negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

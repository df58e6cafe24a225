"""Hard negatives against a search through all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.llm import negatives
from itinera.llm.negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def made_up(count: int, width: int = 6):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [c + rng.gauss(0, 0.2) for c in centre], "x"))
    return rows + [(count + i, i % 3, rows[5][2], "x") for i in range(count // 3)]  # one very common vector


def plain(rows, every, scale=256):
    cells = [(i, label, [math.floor(x * scale) for x in v]) for i, label, v, _ in rows]
    out = set()
    for a, label, v in cells:
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in cells if i != a)
        own = [(-s, i) for s, i, other in scores if other == label][:5]
        for p, positive in own:
            fit = [(-s, i) for s, i, other in scores if other != label and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("scale", [256, 2**24])
def test_equals_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 90)
    rows = made_up(240)
    odd = [(900, None, [1.0] * 6, "x"), (950, 1, None, "x"), (1000, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"),
           (1005, 1, [math.nan] * 6, "x"), (1010, 1, [math.inf] * 6, "x"), (1015, 1, [], "x"), (None, 1, [9.0] * 6, "x"),
           (1020, 2, [1.0], "x")]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 5 == 0, scale=scale)
    assert {tuple(r) for r in got.collect()} == plain(rows, 5, scale)


def test_empty_table_and_single_label(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(i, 1, [1.0, float(i)], "x") for i in range(4)]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []


def test_repeated_id_asks_once(spark):
    rows = [(0, 1, [1.0, 0.0], "x")] * 3 + [(1, 1, [1.0, 0.0], "x"), (2, 2, [0.8, 0.0], "x")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["positive_id"], r["negative_id"]) for r in got] == [(1, 2)]


def test_tree_spans_the_points_with_the_least_length():
    points = np.random.default_rng(4).normal(size=(40, 3))
    edges = list(spanning_tree(points))
    seen = set()
    for at, parent, length in edges:
        assert parent in seen or at == parent
        assert length == pytest.approx(np.linalg.norm(points[at] - points[parent]))
        seen.add(at)
    groups, total = list(range(40)), 0.0
    for d, i, j in sorted((np.linalg.norm(points[i] - points[j]), i, j) for i in range(40) for j in range(i)):
        if groups[i] != groups[j]:
            total += d
            groups = [groups[i] if g == groups[j] else g for g in groups]
    assert seen == set(range(40)) and sum(e for _, _, e in edges) == pytest.approx(total)

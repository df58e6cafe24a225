"""Whitened components against plain statements of the same sums."""

import random
from fractions import Fraction

import numpy as np
import pytest

from itinera.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def made_up(count: int, width: int = 5, offset: int = 1_000_000):
    rng = random.Random(3)
    return [(i, [offset + round(rng.gauss(0, 9 * (j + 1))) for j in range(width)], "x") for i in range(count)]


@pytest.mark.parametrize("counted", [True, False])
def test_components_match_a_plain_calculation(spark, counted):
    rows = made_up(150)
    rows += [(1_000 + i, rows[0][1], "x") for i in range(60)]  # one very common vector
    odd = [(2_000, None, "x"), (2_001, [1, None, 3, 4, 5], "x"), (2_002, [7], "x"), (2_003, [], "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=3, counted=counted).collect()
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, c) for i, _, _ in rows for c in (1, 2, 3)}
    assert len(got) == 3 * len(rows)

    fit = [x for _, x, _ in rows] if counted else [list(x) for x in {tuple(x) for _, x, _ in rows}]
    sums = [sum(c) for c in zip(*fit)]
    mean = [Fraction(s, len(fit)) for s in sums]
    centred = np.array([[float(c - m) for c, m in zip(x, mean)] for x in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    place = dict((i, x) for i, x, _ in rows)
    signs = {}
    for r in got:
        x, e = place[r["vec_id"]], values[-r["component"]]
        assert r["n"] == len(fit)
        assert int(r["deviation"]) == sum((len(fit) * c - s) ** 2 for c, s in zip(x, sums))
        plain = sum(float(c - m) * d for c, m, d in zip(x, mean, directions[:, -r["component"]])) / e ** 0.5
        if abs(plain) > 1e-6:
            signs.setdefault(r["component"], set()).add(round(r["whitened"] / plain, 6))
        assert r["explained"] == pytest.approx(e / values.sum())
        assert r["identity_error"] < 1e-9
    assert all(s in ({1.0}, {-1.0}) for s in signs.values()) and len(signs) == 3


def test_large_numbers_keep_deviations_exact(spark):
    rows = [(0, [2**40, 0], "x"), (1, [-(2**40), 3], "x"), (2, [5, 7], "x")]
    sums = [5, 10]
    for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect():
        assert int(r["deviation"]) == sum((3 * c - s) ** 2 for c, s in zip(rows[r["vec_id"]][1], sums))


@pytest.mark.parametrize("rows", [[], [(1, [4, 5], "x")] * 3, [(1, None, "x")], [(1, [], "x")]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_dimensions_that_follow_others_give_no_component(spark):
    rows = [(i, [i, 2 * i, 9], "x") for i in range(20)]
    assert {r["component"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}

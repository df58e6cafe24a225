"""Relations between columns of two tables against plain counts."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from itinera.operators.trends import pair_trends
from itinera.plans import synthetic

SCHEMA = "age double, day date, gender string, ill string"


def made_up(count: int, seed: int, linked: bool = True):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        n = rng.randrange(100)
        gender = rng.choice(["f", "m", None])
        ill = {"f": "Yes", "m": "No", None: "No"}[gender if linked else rng.choice(["f", "m", None])]
        rows.append((float(n), date(2024, 1, 1) + timedelta(n if linked else rng.randrange(100)), gender, ill))
    return rows


def plain_classes(rows, real):
    def classed(v, low, high):
        return "below" if v < low else "above" if v > high else min(int(10 * (v - low) / (high - low)), 9)

    days = [r[1].toordinal() for r in real]
    ages = [r[0] for r in real]
    return [(classed(a, min(ages), max(ages)), classed(d.toordinal(), min(days), max(days)), g, i) for a, d, g, i in rows]


def test_scores_equal_plain_counts(spark):
    real, other = made_up(200, 1), made_up(150, 2, linked=False) + [(400.0, date(2020, 1, 1), "x", None)]
    got = {(r["column_a"], r["column_b"]): r["score"] for r in pair_trends(
        *[spark.createDataFrame(t, SCHEMA) for t in (real, other)], ["gender", "ill", "day", "age"], ["age", "day"]).collect()}
    names = ["age", "day", "gender", "ill"]
    assert set(got) == set(combinations(names, 2))
    a, b = plain_classes(real, real), plain_classes(other, real)
    for i, j in combinations(range(4), 2):
        if (i, j) == (0, 1):
            r = [np.corrcoef([x[0] for x in t], [x[1].toordinal() for x in t])[0, 1] for t in (real, other)]
            wanted = 1 - abs(r[0] - r[1]) / 2
        else:
            p, q = (Counter((x[i], x[j]) for x in t) for t in (a, b))
            wanted = 1 - sum(abs(p[k] / len(a) - q[k] / len(b)) for k in p.keys() | q.keys()) / 2
        assert got[names[i], names[j]] == pytest.approx(wanted)


def test_equal_tables_score_one_and_broken_relations_less(spark):
    real, broken = (spark.createDataFrame(made_up(3000, 5, linked), SCHEMA) for linked in (True, False))
    columns, numeric = ["age", "day", "gender", "ill"], ["age", "day"]
    assert all(r["score"] == pytest.approx(1) for r in pair_trends(real, real, columns, numeric).collect())
    scores = {(r["column_a"], r["column_b"]): r["score"] for r in pair_trends(real, broken, columns, numeric).collect()}
    assert scores["age", "gender"] > 0.9 and scores["gender", "ill"] < 0.7 and scores["age", "day"] < 0.6


def test_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(5.0, date(2024, 1, i), "f", "No") for i in (1, 2)], SCHEMA)
    got = {r["column_b"]: r["score"] for r in pair_trends(rows, rows, ["age", "day", "ill"], ["age", "day"]).collect()
           if r["column_a"] == "age"}
    assert got == {"day": None, "ill": 1.0}


def test_quality_of_equal_sequences_is_one(spark):
    days = [(f"s{i}", date(2024, 1, 1 + d), 20.0 + i, *["x"] * 5, *["Yes" if d == i else "No"] * 5)
            for i in range(3) for d in range(4)]
    names = ", ".join(f"{c} string" for c in [*synthetic.CONTEXT[1:], *synthetic.SEQ_FLAGS])
    table = spark.createDataFrame(days, f"seq_id string, day date, age double, {names}")
    got = {r["column_name"]: r["score"] for r in synthetic.quality_summary(table, table).collect()}
    assert {"age", "weekday", "all pairs", "overall"} <= set(got) and all(v == pytest.approx(1) for v in got.values())


def test_sequence_lengths_need_no_table_of_all_sequences(spark):
    days = spark.sql("SELECT * FROM VALUES ('a', DATE'2024-05-01'), ('a', DATE'2024-05-02'), ('b', DATE'2024-05-05'), "
                     "(NULL, DATE'2024-05-05') AS t(seq_id, day)")
    found = synthetic.with_sequence_figures(days)
    assert sorted(map(tuple, found.select("seq_id", "sequence_length", "weekday").collect())) == [
        ("a", 2, 4), ("a", 2, 5), ("b", 1, 1)]
    assert "Join" not in found._jdf.queryExecution().toString()

"""Resampling and evaluation operators against brute-force statements."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors

from itinera.operators import evaluation, resample
from itinera.plans import models


def scored_rows(seed: int, n: int):
    rng = random.Random(seed)
    # Scores on a coarse grid so that ties between classes occur.
    return [(f"id{i:05d}", rng.choice(["Yes", "No", "No"]), rng.randint(0, 20) / 20.0) for i in range(n)]


def brute_auc(rows):
    pos = [s for _, y, s in rows if y == "Yes"]
    neg = [s for _, y, s in rows if y == "No"]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rows = scored_rows(3, 400)
    return rows, spark.createDataFrame(rows, "id string, y string, score double")


def test_auc_equals_pair_count(scored):
    rows, df = scored
    got = evaluation.auc_by(evaluation.score_counts(df, "y", "score")).first()["auc"]
    assert got == pytest.approx(brute_auc(rows), abs=1e-12)


def test_roc_curve_runs_from_origin_to_corner(scored):
    _, df = scored
    pts = evaluation.roc_curve(df, "y", "score").collect()
    fprs = sorted((r["fpr"], r["tpr"]) for r in pts)
    assert fprs[0] == (0.0, 0.0)
    assert fprs[-1] == (1.0, 1.0)
    assert all(0.0 <= f <= 1.0 and 0.0 <= t <= 1.0 for f, t in fprs)


def test_confusion_by_hand(spark):
    rows = [("Yes", "Yes"), ("Yes", "No"), ("No", "No"), ("No", "No"), ("No", "Yes")]
    df = spark.createDataFrame(rows, "y string, p string")
    r = evaluation.confusion(df, "y", "p").first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (1, 1, 2, 1)
    assert r["accuracy"] == pytest.approx(3 / 5)
    assert r["sensitivity"] == pytest.approx(1 / 2)
    assert r["specificity"] == pytest.approx(2 / 3)
    expected = (2 * 2 + 3 * 3) / 25
    assert r["kappa"] == pytest.approx((3 / 5 - expected) / (1 - expected))


def test_bootstrap_is_reproducible_and_brackets_the_mean(scored):
    _, df = scored
    a = evaluation.bootstrap_auc(df, "y", "score", "id", reps=30, seed=7).first()
    b = evaluation.bootstrap_auc(df, "y", "score", "id", reps=30, seed=7).first()
    assert a == b
    assert a["replicates"] == 30
    assert a["auc_lo"] <= a["mean_auc"] <= a["auc_hi"]


def test_split_is_disjoint_complete_and_stratified(scored):
    rows, df = scored
    out = resample.stratified_split(df, "y", "id", 0.75, "1234").collect()
    assert sorted(r["id"] for r in out) == sorted(r[0] for r in rows)
    per_class = Counter((r["y"], r["set"]) for r in out)
    sizes = Counter(y for _, y, _ in rows)
    for y, n in sizes.items():
        assert per_class[(y, "train")] == resample.ceil_frac(n, 0.75)
        assert per_class[(y, "train")] + per_class[(y, "test")] == n
    again = resample.stratified_split(df, "y", "id", 0.75, "1234").collect()
    assert {(r["id"], r["set"]) for r in out} == {(r["id"], r["set"]) for r in again}


def test_folds_cover_rows_once_with_balanced_sizes(scored):
    rows, df = scored
    out = resample.stratified_folds(df, "y", "id", 10, "1234").collect()
    assert sorted(r["id"] for r in out) == sorted(r[0] for r in rows)
    for y in ("Yes", "No"):
        sizes = Counter(r["fold"] for r in out if r["y"] == y)
        assert set(sizes) == set(range(10))
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_balance_classes_reaches_majority_size(scored):
    rows, df = scored
    out = resample.balance_classes(df, "y", "id").collect()
    sizes = Counter(r["y"] for r in out)
    majority = max(Counter(y for _, y, _ in rows).values())
    assert sizes["Yes"] == sizes["No"] == majority
    originals = [r for r in out if r["copy"] == 0]
    assert len(originals) == len(rows)


def test_resampled_trees_keep_no_copies_of_the_rows(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(f"t{i:03d}", "Yes" if i % 3 else "No", float(i % 3 > 0), Vectors.dense([float(i % 7), float(i % 3)]))
         for i in range(90)], ["trip_id", "overall", "label", "encoded"])
    kept = []
    monkeypatch.setattr(models, "stored_split", lambda *_: rows)
    monkeypatch.setattr(type(rows), "persist", lambda df, *_: kept.append(df.count()) or df)
    result = models.cart_bootstrap_auc(spark, "", reps=3).first()
    assert result["replicates"] == 3 and result["mean_auc"] == 1.0
    assert not kept


def test_screen_takes_thousands_of_levels(spark):
    """30,000 levels would need a matrix of 7 GB; rows are made up for the test."""
    rows = spark.range(30000).selectExpr(
        "'Trip ' || id AS trip_number", "CASE WHEN id % 2 = 0 THEN 'Female' ELSE 'Male' END AS gender",
        "'Asia' AS continent_clean", "id % 50 AS age", "2 * (id % 50) AS travel_duration")
    got = models.screened(rows, ["gender", "continent_clean"], ["travel_duration", "age"], "trip_number")
    assert got.count() == 30000 + 5
    assert {tuple(r) for r in got.where("NOT kept").collect()} == {
        ("age", False, "correlated_with:travel_duration"), ("gender_Male", False, "correlated_with:gender_Female"),
        ("continent_clean_Asia", False, "zero_variance")}

"""Classifier evaluation: confusion matrix, ROC curve, AUC, bootstrap AUC.

Scores are probabilities in [0, 1].  Curves and areas are computed from
per-score counts with exact running totals (no binning).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.attach import attach_row
from itinera.operators.ranking import running_totals

SCORE_BUCKETS = 1024


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def confusion(df: DataFrame, label: str, pred: str, positive: str = "Yes") -> DataFrame:
    """One row: tp, fp, tn, fn, accuracy, sensitivity, specificity, Cohen's kappa.

    A ratio with a zero denominator is null.
    """
    y = F.col(label) == positive
    p = F.col(pred) == positive
    c = df.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
               F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    acc = _ratio(F.col("tp") + F.col("tn"), n)
    expected = _ratio((F.col("tp") + F.col("fp")) * (F.col("tp") + F.col("fn"))
                      + (F.col("tn") + F.col("fn")) * (F.col("tn") + F.col("fp")), n * n)
    kappa = _ratio(acc - expected, 1 - expected)
    return c.select("tp", "fp", "tn", "fn", acc.alias("accuracy"),
                    _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
                    _ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
                    kappa.alias("kappa"))


def score_counts(df: DataFrame, label: str, score: str, positive: str = "Yes", weight: str | None = None,
                 key: tuple[str, ...] = ()) -> DataFrame:
    """Per (key, score): positives and negatives (weighted when ``weight`` is given)."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y = F.col(label) == positive
    return df.groupBy(*key, F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(y, w).otherwise(0.0)).alias("pos"), F.sum(F.when(~y, w).otherwise(0.0)).alias("neg"))


def _bucket(descending: bool) -> Column:
    b = F.floor(F.col("score") * SCORE_BUCKETS)
    return b


def auc_by(counts: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Area under the ROC curve per key from per-score counts.

    Mann-Whitney form: the probability that a positive scores above a
    negative, ties counting half; equal to the trapezoid area.
    """
    cum = running_totals(counts, [F.col("score").asc()], _bucket(False), ["neg"], key=key)
    below = F.col("cum_neg") - F.col("neg")
    parts = cum.groupBy(*key).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return parts.select(*key, _ratio(F.col("_num"), F.col("_p") * F.col("_n")).alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str, positive: str = "Yes") -> DataFrame:
    """ROC points per distinct threshold t (descending) plus (0, 0), and the AUC
    on every row.  A point is (fpr, tpr) of predicting positive when score >= t."""
    counts = score_counts(df, label, score, positive)
    cum = running_totals(counts, [F.col("score").desc()], _bucket(True), ["pos", "neg"], descending=True)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    points = attach_row(cum, totals).select(
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), F.col("_N")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("_P")).alias("tpr"))
    origin = df.sparkSession.createDataFrame([(math.inf, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    area = auc_by(counts)
    return attach_row(points.unionByName(origin), area)


def poisson_one(u: Column) -> Column:
    """A Poisson(1) draw from a uniform number by inverting the CDF."""
    cdf, term, k = 0.0, math.exp(-1.0), 0
    expr = None
    while k < 20:
        cdf += term
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        k += 1
        term /= k
    return expr.otherwise(F.lit(k))


def replicate_weight(id_col: str, replicate: Column, seed: int) -> Column:
    """A row's Poisson(1) weight in one bootstrap replicate.

    The uniform number is a hash of (seed, replicate, id), so the weights do
    not depend on partitioning and are recomputed identically after a lost
    task.
    """
    h = F.xxhash64(F.lit(seed), replicate, F.col(id_col))
    return poisson_one((F.pmod(h, F.lit(1 << 30)) + 0.5) / float(1 << 30))


def replicate_weights(df: DataFrame, id_col: str, reps: int, seed: int) -> DataFrame:
    """Bootstrap by Poisson(1) weights: one row per (row, replicate)."""
    rep = F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("replicate")
    return df.select("*", rep).withColumn("weight", replicate_weight(id_col, F.col("replicate"), seed))


def bootstrap_auc(df: DataFrame, label: str, score: str, id_col: str, reps: int = 100, seed: int = 1234,
                  positive: str = "Yes") -> DataFrame:
    """Mean AUC and 2.5 / 97.5 % quantiles over ``reps`` bootstrap replicates."""
    weighted = replicate_weights(df, id_col, reps, seed)
    counts = score_counts(weighted, label, score, positive, weight="weight", key=("replicate",))
    per_rep = auc_by(counts, key=("replicate",))
    return per_rep.agg(F.avg("auc").alias("mean_auc"),
                       F.percentile("auc", 0.025).alias("auc_lo"), F.percentile("auc", 0.975).alias("auc_hi"),
                       F.count("auc").alias("replicates"))

"""Real-versus-synthetic trip-day sequences: the pre-synthesis table,
daily symptom series and quality checks of synthetic sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.operators.quality import quality_report, sequence_violations
from itinera.operators.stats import rolling_mean
from itinera.operators.trends import pair_trends
from itinera.plans.cohort import DERMA, GASTRO, RESPI
from itinera.plans.panel import filled_panels, load_panel
from itinera.session import new_output_dir, use_utc
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

CONTEXT = ["age", "gender", "country_clean", "health_chronic", "smoking_status", "travel_purpose"]
SEQ_FLAGS = ["gastro_any", "respi_any", "skin_any", "body_any", "joint_any"]
BODY = ["fever", "dizziness", "ear_ache", "headache", "pain_eyes", "musle_pain", "aching_limbs", "body_other"]
JOINT = ["pain_joint", "swelling_joint", "location_swelling"]
# Answers meaning "no symptom" (compared case-insensitively).
NO_SYMPTOM = ["none", "no"]


def _any_symptom(cols):
    out = None
    for c in cols:
        x = ~F.lower(F.col(f"{c}_filled")).isin(NO_SYMPTOM)
        x = F.coalesce(x, F.lit(True))
        out = x if out is None else (out | x)
    return F.when(out, F.lit("Yes")).otherwise(F.lit("No"))


def presynthesis(filled_gps: DataFrame, min_age: float = 18) -> DataFrame:
    """One row per trip day of the filled adult panel: trip context (from the
    trip's first row) and five Yes/No symptom-group flags.

    Same schema as a synthetic sequence table: seq_id, context, day, flags.
    """
    rows = filled_gps.where(F.col("country_clean_filled").isNotNull() & F.col("gender_filled").isNotNull()
                            & (F.col("age_filled") >= min_age))
    first = Window.partitionBy("trip_id").orderBy("finished")
    ctx = [F.first(F.col(f"{c}_filled")).over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
           .alias(c) for c in CONTEXT]
    return rows.select(
        F.col("trip_id").alias("seq_id"), *ctx, F.to_date("finished").alias("day"),
        _any_symptom(GASTRO).alias("gastro_any"), _any_symptom(RESPI).alias("respi_any"),
        _any_symptom(DERMA).alias("skin_any"), _any_symptom(BODY).alias("body_any"),
        _any_symptom(JOINT).alias("joint_any"))


def load_presynthesis(spark: SparkSession, folder: str) -> DataFrame:
    gps, _ = filled_panels(load_panel(spark, folder), ["air_quality_main"], CONTEXT)
    return presynthesis(gps)


def daily_series(seq: DataFrame, label: str, n: int = 7) -> DataFrame:
    """Per day: rows with each flag 'Yes' and their n-row trailing means.

    The per-day aggregate has one row per calendar day, so its trailing
    window (no partition) is small.
    """
    per_day = seq.groupBy("day").agg(*[F.count_if(F.col(f) == "Yes").alias(f) for f in SEQ_FLAGS])
    smoothed = rolling_mean(per_day, SEQ_FLAGS, "day", n)
    return smoothed.select(F.lit(label).alias("series"), "day", *SEQ_FLAGS, *[f"{f}_mean7" for f in SEQ_FLAGS])


# ---------------------------------------------------------------- jobs

def presynthesis_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return load_presynthesis(spark, folder)


def daily_symptom_series(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return daily_series(load_presynthesis(spark, folder), "real")


def series_compare(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    s = daily_series(read_table(spark, folder, "synthetic_days"), "synthetic")
    return s.select("series", "day", *SEQ_FLAGS, "gastro_any_mean7", "body_any_mean7")


def sequence_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return sequence_violations(read_table(spark, folder, "synthetic_days"), "seq_id", "day", CONTEXT)


def with_sequence_figures(days: DataFrame) -> DataFrame:
    """Days of known sequences with their weekday and the sequence's number of days.

    The days are counted where they are gathered: a table of all sequences may
    look small enough to be sent to every task, and would then fill the driver.
    """
    length = F.count(F.lit(1)).over(Window.partitionBy("seq_id"))
    return days.where(F.col("seq_id").isNotNull()).withColumn("sequence_length", length) \
        .withColumn("weekday", F.dayofweek("day"))


def quality_summary(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Score of each column, the mean score of all pairs of columns, and the mean of both kinds."""
    spark = real.sparkSession
    columns = quality_report(with_sequence_figures(real), with_sequence_figures(synthetic), ["age", "sequence_length"],
                             ["gender", "country_clean", "health_chronic", "smoking_status", "travel_purpose",
                              "weekday", *SEQ_FLAGS])
    trends = pair_trends(real, synthetic, ["day", *CONTEXT, *SEQ_FLAGS], ["age", "day"]).agg(F.avg("score").alias("score"))
    scores = write_table(columns.unionByName(trends.select(
        F.lit("all pairs").alias("column_name"), F.lit("pair_trends").alias("metric"), "score")),
        new_output_dir(spark, "quality-scores"))
    is_pair = F.col("metric") == "pair_trends"
    overall = scores.agg(((F.avg(F.when(~is_pair, F.col("score"))) + F.avg(F.when(is_pair, F.col("score")))) / 2)
                         .alias("score"))
    return scores.unionByName(overall.select(F.lit("overall").alias("column_name"), F.lit("mean").alias("metric"), "score"))


def synthetic_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity of the synthetic sequences to the real presynthesis table, by column, by pairs and overall."""
    use_utc(spark)
    # The real table feeds several comparisons: store it once.
    real = write_table(load_presynthesis(spark, folder), new_output_dir(spark, "presynthesis"))
    return quality_summary(real, read_table(spark, folder, "synthetic_days"))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL over the tables (views under their table names); the tests
# compare the jobs above with them.

SERIES_COMPARE_SQL = """
WITH per_day AS (
    SELECT day,
           count(*) FILTER (WHERE gastro_any = 'Yes') AS gastro_any,
           count(*) FILTER (WHERE respi_any = 'Yes') AS respi_any,
           count(*) FILTER (WHERE skin_any = 'Yes') AS skin_any,
           count(*) FILTER (WHERE body_any = 'Yes') AS body_any,
           count(*) FILTER (WHERE joint_any = 'Yes') AS joint_any
    FROM synthetic_days GROUP BY day
)
SELECT 'synthetic' AS series, day, gastro_any, respi_any, skin_any, body_any, joint_any,
       CASE WHEN count(*) OVER w = 7 THEN avg(gastro_any) OVER w END AS gastro_any_mean7,
       CASE WHEN count(*) OVER w = 7 THEN avg(body_any) OVER w END AS body_any_mean7
FROM per_day
WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

SEQUENCE_CONTRACT_CHECK_SQL = """
SELECT DISTINCT seq_id, 'repeated_day' AS violation FROM (
    SELECT seq_id FROM synthetic_days WHERE seq_id IS NOT NULL GROUP BY seq_id, day HAVING count(*) > 1)
UNION ALL
SELECT seq_id, 'context_varies:' || col AS violation FROM (
    SELECT seq_id, unnest(['age', 'gender', 'country_clean', 'health_chronic', 'smoking_status',
                           'travel_purpose']) AS col,
           unnest([count(DISTINCT age), count(DISTINCT gender), count(DISTINCT country_clean),
                   count(DISTINCT health_chronic), count(DISTINCT smoking_status),
                   count(DISTINCT travel_purpose)]) AS n
    FROM synthetic_days WHERE seq_id IS NOT NULL GROUP BY seq_id)
WHERE n > 1
UNION ALL
SELECT NULL AS seq_id, 'null_key' AS violation FROM synthetic_days WHERE seq_id IS NULL
"""

"""Illness over time and by severity: time to the first symptom, weekly excess by country, severity after travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.functions.codes import severity_score
from itinera.functions.dates import parse_time
from itinera.operators.dedup import first_per_key
from itinera.operators.stats import any_one, binarize
from itinera.plans.cohort import ANY_SYMPTOM, GROUPS, any_sql, cohort_rows_sql, described_trips, load_cohort
from itinera.plans.followup import FEEDBACK_SPACING_SQL, clean_followups, spaced_feedback
from itinera.plans.outcomes import first_symptoms
from itinera.plans.panel import load_panel
from itinera.session import new_output_dir, use_utc
from itinera.sources.raw import read_export
from itinera.sources.sinks import write_table

# Symptoms that follow-up questionnaires rate one by one; free text isn't rated.
RATED_ITEMS = [*[f"survey_{part}_{part}_{i}" for part in ("gastro", "resp", "skin") for i in range(5)],
               "survey_body_fever", *[f"survey_body_body_{i}" for i in range(6)],
               *[f"survey_swelling_swelling_{i}" for i in range(2)],
               *[f"survey_swelling_swelling_points_{i}" for i in range(8)]]


def survival(trips: DataFrame, stratum: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of trips still free of symptoms, per stratum and overall.

    ``trips`` comes from ``first_symptoms``.  A trip without a symptom leaves
    on its last observed day, on which it still counts as at risk.  Windows
    run over one row per stratum and day.
    """
    strata = F.explode(F.array(F.struct(F.lit(False).alias("all"), F.col(stratum).alias("name")),
                               F.struct(F.lit(True).alias("all"), F.lit("Overall").alias("name"))))
    days = trips.select(strata.alias("part"), F.coalesce("days_to_onset", "days_observed").alias("day"), "days_to_onset") \
        .groupBy("part", "day").agg(F.count("days_to_onset").alias("onsets"),
                                    F.count_if(F.col("days_to_onset").isNull()).alias("censored"))
    by_day = Window.partitionBy("part").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum(F.col("onsets") + F.col("censored")).over(later))
    free = F.product(1 - F.col("onsets") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(F.col("part.name").alias("stratum"), "day", "at_risk", "onsets", "censored",
                       free.alias("symptom_free"))


def weekly_excess(cohort: DataFrame) -> DataFrame:
    """Ill trips per country, week and symptom group beside the number that all earlier weeks there suggest.

    Weeks are named by their Monday.  The windows run over one row per
    country, week and group.
    """
    flags = {g: any_one([binarize(c) for c in items]) for g, items in GROUPS.items()}
    week = F.trunc(F.to_date("finished"), "week").alias("week")
    trips = cohort.where("country_clean IS NOT NULL").groupBy("country_clean", week, "trip_id") \
        .agg(*[F.max(flag).alias(g) for g, flag in flags.items()])
    weeks = trips.groupBy("country_clean", "week").agg(F.count(F.lit(1)).alias("trips"),
                                                       *[F.count_if(g).alias(g) for g in GROUPS])
    rows = weeks.unpivot(["country_clean", "week", "trips"], list(GROUPS), "symptom_group", "ill")
    before = Window.partitionBy("country_clean", "symptom_group").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("expected", F.col("trips") * (F.sum("ill").over(before) / F.sum("trips").over(before)))
    return rows.select("country_clean", "week", "symptom_group", "trips", "ill", "expected",
                       F.when(F.col("expected") > 0, F.col("ill") / F.col("expected")).alias("ratio"))


def severity_shares(answers: DataFrame, items: list[str]) -> DataFrame:
    """Answers per feedback questionnaire, item and severity, and those of both questionnaires together."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), severity_score(c).alias("score")) for c in items]))
    counts = answers.select("feedback", cells.alias("c")).where("c.score IS NOT NULL") \
        .groupBy("feedback", "c.item", "c.score").agg(F.count(F.lit(1)).alias("n"))
    both = counts.groupBy(F.lit("Overall").alias("feedback"), "item", "score").agg(F.sum("n").alias("n"))
    return counts.unionByName(both).withColumn(
        "pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("feedback", "item")))


# ---------------------------------------------------------------- jobs

def symptom_free_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips still free of symptoms after each travel day, by continent and overall."""
    use_utc(spark)
    return survival(first_symptoms(load_cohort(spark, folder), "continent_clean"), "continent_clean")


def outbreak_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly number of ill travellers per country beside what earlier weeks suggest."""
    use_utc(spark)
    return weekly_excess(load_cohort(spark, folder))


def followup_severity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every single symptom after the trip, per feedback questionnaire and overall."""
    use_utc(spark)
    raw = read_export(spark, folder, "followup_surveys")
    followups = clean_followups(raw).select("response_id", "trip_id", "user_id", "finished")
    panel = write_table(load_panel(spark, folder), new_output_dir(spark, "panel"))
    covered = followups.join(described_trips(panel), "trip_id", "left_semi").select("response_id")
    labels = spaced_feedback(followups).join(covered, "response_id", "left_semi").select("response_id", "feedback")
    rated = first_per_key(raw.where(parse_time("finished").isNotNull()), ["id"], [parse_time("finished")])
    return severity_shares(rated.select(F.col("id").alias("response_id"), *RATED_ITEMS).join(labels, "response_id"),
                           RATED_ITEMS)


# ---------------------------------------------------------------- SQL statements of the same results

SYMPTOM_FREE_CURVE_SQL = cohort_rows_sql() + f""",
first_days AS (
    SELECT trip_id, continent_clean, CAST(min(departure) AS DATE) AS start, CAST(max(finished) AS DATE) AS last_day,
           CAST(min(finished) FILTER (WHERE {any_sql(ANY_SYMPTOM)}) AS DATE) AS onset
    FROM cohort GROUP BY trip_id, continent_clean
),
leaving AS (
    SELECT continent_clean AS stratum, FALSE AS everyone, coalesce(onset, last_day) - start AS day, onset FROM first_days
    UNION ALL SELECT 'Overall', TRUE, coalesce(onset, last_day) - start, onset FROM first_days
),
days_left AS (
    SELECT stratum, everyone, day, count(onset) AS onsets, count(*) - count(onset) AS censored
    FROM leaving GROUP BY stratum, everyone, day
),
risks AS (
    SELECT *, CAST(sum(onsets + censored) OVER (PARTITION BY stratum, everyone ORDER BY day DESC) AS BIGINT) AS at_risk
    FROM days_left
)
SELECT stratum, day, at_risk, onsets, censored,
       product(1 - onsets / at_risk) OVER (PARTITION BY stratum, everyone ORDER BY day) AS symptom_free
FROM risks
"""

OUTBREAK_WATCH_SQL = cohort_rows_sql() + ",\nill_days AS (" + " UNION ALL ".join(
    f"SELECT country_clean, CAST(date_trunc('week', finished) AS DATE) AS week, '{g}' AS symptom_group, trip_id, "
    f"({any_sql(items)}) AS ill FROM cohort WHERE country_clean IS NOT NULL" for g, items in GROUPS.items()) + """),
weeks AS (
    SELECT country_clean, week, symptom_group, count(DISTINCT trip_id) AS trips,
           count(DISTINCT trip_id) FILTER (WHERE ill) AS ill
    FROM ill_days GROUP BY country_clean, week, symptom_group
),
suggested AS (
    SELECT *, trips * (sum(ill) OVER earlier / sum(trips) OVER earlier) AS expected FROM weeks
    WINDOW earlier AS (PARTITION BY country_clean, symptom_group ORDER BY week
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT country_clean, week, symptom_group, trips, ill, expected, ill / nullif(expected, 0) AS ratio FROM suggested
"""

FOLLOWUP_SEVERITY_TABLE_SQL = cohort_rows_sql() + f""",
answer_counts AS (SELECT trip_id, count(*) AS n FROM answered WHERE finished >= departure GROUP BY trip_id),
described AS (
    SELECT t.trip_id FROM days d JOIN trips t ON t.trip_id = d.trip_id JOIN answer_counts a ON a.trip_id = d.trip_id
    WHERE t.trip_id IN (SELECT trip_id FROM cohort)
    QUALIFY row_number() OVER (PARTITION BY t.user_id ORDER BY a.n / d.n DESC, t.trip_id) = 1
),
feedback AS ({FEEDBACK_SPACING_SQL}),
one_answer AS (
    SELECT * FROM followup_surveys
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{{4}}-') AND try_cast(trim(finished) AS TIMESTAMPTZ) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY try_cast(trim(finished) AS TIMESTAMPTZ)) = 1
),
cells AS (
    UNPIVOT (SELECT id, baseline, {", ".join(f"coalesce({c}, '') AS {c}" for c in RATED_ITEMS)} FROM one_answer)
    ON {", ".join(RATED_ITEMS)} INTO NAME item VALUE answer
),
scored AS (
    SELECT f.feedback, c.item, CASE WHEN answer IN ('', 'false') THEN 0 WHEN answer = 'true' OR contains(answer, 'TRUE:') THEN 1
               WHEN try_cast(answer AS DOUBLE) IN (0, 1, 2, 3, 4, 5) THEN CAST(try_cast(answer AS DOUBLE) AS INTEGER) END AS score
    FROM cells c JOIN feedback f ON f.response_id = c.id JOIN described d ON d.trip_id = c.baseline
),
both_parts AS (SELECT * FROM scored UNION ALL SELECT 'Overall', item, score FROM scored)
SELECT feedback, item, score, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY feedback, item) AS pct
FROM both_parts WHERE score IS NOT NULL GROUP BY feedback, item, score
"""

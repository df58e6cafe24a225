"""Post-trip follow-up questionnaires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import codes
from itinera.functions.dates import parse_date, parse_time
from itinera.functions.text import (DIAGNOSIS_COLUMNS, DIAGNOSIS_TERMS, TREATMENT_KEYWORDS, UNKNOWN_DIAGNOSIS,
                                    concat_present, normalize_terms, tag_keywords)
from itinera.operators.dedup import first_per_key
from itinera.plans.daily import symptom_columns
from itinera.sources.raw import read_export

CLEAN_COLUMNS = ["response_id", "trip_id", "user_id", "finished", "consulted_doctor", "self_treament",
                 "diagnosis", "diagnosis_date"]


def diagnosis_of(raw_cols=DIAGNOSIS_COLUMNS):
    return normalize_terms(concat_present(list(raw_cols)))


def clean_followups(raw: DataFrame, with_symptoms: bool = False) -> DataFrame:
    """One row per response id with doctor visit, treatment tags, diagnoses.

    Rows without a finished time are dropped; repeated rows count once.
    """
    rows = raw.withColumn("_finished", parse_time("finished")).where(F.col("_finished").isNotNull())
    rows = first_per_key(rows, ["id"], [F.col("_finished")])
    extra = symptom_columns(rows) if with_symptoms else []
    return rows.select(
        F.col("id").alias("response_id"),
        F.col("baseline").alias("trip_id"),
        F.col("user_id"),
        F.col("_finished").alias("finished"),
        codes.recode("survey_consulted_doctor", codes.DOCTOR).alias("consulted_doctor"),
        tag_keywords("survey_self_treament").alias("self_treament"),
        diagnosis_of().alias("diagnosis"),
        parse_date("survey_diagnosed_infection_diagnosis_date").alias("diagnosis_date"),
        *extra,
    )


def load_clean_followups(spark: SparkSession, folder: str, with_symptoms: bool = False) -> DataFrame:
    return clean_followups(read_export(spark, folder, "followup_surveys"), with_symptoms)


# ---------------------------------------------------------------- jobs

def _utc(spark):
    from itinera.session import use_utc
    return use_utc(spark)


def clean_followup_surveys(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean follow-up table (one row per response id), written as Parquet."""
    from itinera.session import new_output_dir
    from itinera.sources.sinks import write_table
    _utc(spark)
    return write_table(load_clean_followups(spark, folder), out or new_output_dir(spark, "followups")) \
        .select(*CLEAN_COLUMNS)


def treatment_tags(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    raw = read_export(spark, folder, "followup_surveys")
    return raw.select("id", tag_keywords("survey_self_treament").alias("self_treament"))


def normalize_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    raw = read_export(spark, folder, "followup_surveys")
    return raw.select("id", diagnosis_of().alias("diagnosis"))


def ordered_distinct_text(value: str, order, sep: str = ", "):
    """Distinct non-null values of a group in order of first appearance, joined;
    '' when all are null.  An aggregate expression for ``groupBy.agg``."""
    rows = F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("_v"))))
    values = F.filter(F.transform(rows, lambda r: r["_v"]), lambda v: v.isNotNull())
    return F.array_join(F.array_distinct(values), sep)


def followup_diagnosis_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip the distinct diagnoses of its follow-ups in time order."""
    _utc(spark)
    f = load_clean_followups(spark, folder)
    return f.groupBy("trip_id").agg(
        ordered_distinct_text("diagnosis", [F.col("finished"), F.col("response_id")]).alias("diagnoses"))


def spaced_feedback(followups: DataFrame, min_days: int = 5) -> DataFrame:
    """At most two feedback questionnaires per user, at least ``min_days`` apart.

    Per user in time order a row is dropped when the user's next row is
    less than ``min_days`` whole days later, and the last row of a user
    with several rows is dropped (it has no successor).  Of the rest the
    first two are Feedback I and II.  Users may hold a large share of all
    rows (tester accounts), so rows are numbered with ``number_within``
    and the successor is found by a join on (user, position + 1).
    """
    from itinera.functions.dates import elapsed_days
    from itinera.operators.ranking import number_within
    f = followups.select("response_id", "user_id", "finished")
    order = [F.col("finished"), F.col("response_id")]
    day = F.to_date(F.col("finished"))
    numbered = number_within(f, "user_id", order, day, out="pos")
    counts = f.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    nxt = numbered.select(F.col("user_id").alias("_u"), (F.col("pos") - 1).alias("_p"),
                          F.col("finished").alias("next_finished"))
    paired = numbered.join(nxt, (numbered["user_id"] == nxt["_u"]) & (numbered["pos"] == nxt["_p"]), "left") \
        .join(counts, "user_id")
    keep = (F.col("n_rows") == 1) | (
        F.col("next_finished").isNotNull() & (elapsed_days("next_finished", "finished") >= min_days))
    kept = paired.where(keep).select("response_id", "user_id", "finished")
    renumbered = number_within(kept, "user_id", order, F.to_date(F.col("finished")), out="k")
    label = F.when(F.col("k") == 1, F.lit("Feedback I")).otherwise(F.lit("Feedback II"))
    return renumbered.where(F.col("k") <= 2).select("response_id", "user_id", "finished", label.alias("feedback"))


def feedback_spacing(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return spaced_feedback(load_clean_followups(spark, folder))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL over the raw tables (views under their table names, time zone
# UTC); the tests compare the jobs above with it.  The keyword lists and
# the term map are spliced in from the same constants the job uses.

def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _treatment_sql(text: str) -> str:
    hits = []
    for label, words in TREATMENT_KEYWORDS:
        cond = " OR ".join(f"contains(lower({text}), {_quote(w)})" for w in words)
        hits.append(f"CASE WHEN {cond} THEN {_quote(label)} END")
    joined = f"concat_ws(', ', {', '.join(hits)})"
    return f"CASE WHEN coalesce({joined}, '') = '' THEN 'None' ELSE {joined} END"


def _term_sql(term: str) -> str:
    cases = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in DIAGNOSIS_TERMS.items())
    return f"CASE {term} {cases} ELSE {term} END"


CLEAN_FOLLOWUP_SURVEYS_SQL = f"""
WITH raw AS (
    SELECT *, try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS fin
    FROM followup_surveys
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{{4}}-')
),
one AS (
    SELECT * FROM raw WHERE fin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fin) = 1
),
terms AS (
    SELECT *,
           list_distinct(list_transform(
               string_split(concat_ws(', ', {', '.join(DIAGNOSIS_COLUMNS)}), ','),
               lambda t: {_term_sql("replace(trim(t), 'TRUE:', '')")})) AS dx,
           coalesce({' OR '.join(f'{c} IS NOT NULL' for c in DIAGNOSIS_COLUMNS)}, FALSE) AS answered
    FROM one
)
SELECT id AS response_id, baseline AS trip_id, user_id, fin AS finished,
       CASE survey_consulted_doctor WHEN 'true' THEN 'Yes' WHEN 'false' THEN 'No' END AS consulted_doctor,
       {_treatment_sql("survey_self_treament")} AS self_treament,
       CASE WHEN answered THEN nullif(array_to_string(list_sort(
           CASE WHEN len(dx) = 1 THEN dx ELSE list_filter(dx, lambda t: t <> {_quote(UNKNOWN_DIAGNOSIS)}) END), ', '), '')
       END AS diagnosis,
       CAST(try_cast(trim(survey_diagnosed_infection_diagnosis_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)
           AS diagnosis_date
FROM terms
"""

FOLLOWUP_DIAGNOSIS_LIST_SQL = f"""
WITH clean_followups AS ({CLEAN_FOLLOWUP_SURVEYS_SQL}),
ordered AS (
    SELECT trip_id, diagnosis, row_number() OVER (PARTITION BY trip_id ORDER BY finished, response_id) AS pos
    FROM clean_followups
),
firsts AS (SELECT trip_id, diagnosis, min(pos) AS pos FROM ordered WHERE diagnosis IS NOT NULL GROUP BY 1, 2),
trips AS (SELECT DISTINCT trip_id FROM clean_followups)
SELECT t.trip_id, coalesce(string_agg(x.diagnosis, ', ' ORDER BY x.pos), '') AS diagnoses
FROM trips t LEFT JOIN firsts x ON x.trip_id = t.trip_id
GROUP BY t.trip_id
"""

FEEDBACK_SPACING_SQL = f"""
WITH clean_followups AS ({CLEAN_FOLLOWUP_SURVEYS_SQL}),
ordered AS (
    SELECT response_id, user_id, finished,
           lead(finished) OVER (PARTITION BY user_id ORDER BY finished, response_id) AS next_finished,
           count(*) OVER (PARTITION BY user_id) AS n_rows
    FROM clean_followups
),
kept AS (
    SELECT * FROM ordered
    WHERE n_rows = 1
       OR (next_finished IS NOT NULL
           AND floor((epoch_us(next_finished) - epoch_us(finished)) / 86400000000.0) >= 5)
),
labelled AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY finished, response_id) AS k FROM kept
)
SELECT response_id, user_id, finished, CASE WHEN k = 1 THEN 'Feedback I' ELSE 'Feedback II' END AS feedback
FROM labelled WHERE k <= 2
"""

_FOLLOWUP_ROWS = """
WITH raw AS (
    SELECT * FROM followup_surveys WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{4}-')
)"""

TREATMENT_TAGS_SQL = _FOLLOWUP_ROWS + f"""
SELECT id, {_treatment_sql("survey_self_treament")} AS self_treament FROM raw
"""

NORMALIZE_DIAGNOSES_SQL = _FOLLOWUP_ROWS + f""",
terms AS (
    SELECT id,
           list_distinct(list_transform(
               string_split(concat_ws(', ', {', '.join(DIAGNOSIS_COLUMNS)}), ','),
               lambda t: {_term_sql("replace(trim(t), 'TRUE:', '')")})) AS dx,
           coalesce({' OR '.join(f'{c} IS NOT NULL' for c in DIAGNOSIS_COLUMNS)}, FALSE) AS answered
    FROM raw
)
SELECT id,
       CASE WHEN answered THEN nullif(array_to_string(list_sort(
           CASE WHEN len(dx) = 1 THEN dx ELSE list_filter(dx, lambda t: t <> {_quote(UNKNOWN_DIAGNOSIS)}) END), ', '),
           '') END AS diagnosis
FROM terms
"""

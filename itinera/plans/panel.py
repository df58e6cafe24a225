"""Trip-day panel: clean trips joined with clean answers on a full calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.functions.dates import elapsed_days, fix_year
from itinera.operators.calendar import densify_days
from itinera.operators.fills import Backward, Forward, Split, default_fill, ffill_bounded, fill_in_order, fill_split
from itinera.operators.followups import classify_followups
from itinera.plans import daily
from itinera.plans.daily import load_clean_answers
from itinera.plans.followup import load_clean_followups
from itinera.plans.registrations import load_clean_trips

# Symptom and answer columns filled forward/backward, with the base level
# that is never spread (the "nothing to report" answer).
FILL_BASE = {c: "none" for c in daily.SEVERITY_COLUMNS}
FILL_BASE.update({
    "fever": "none",
    "location_swelling": "none",
    "body_other": "No",
    "impact": "Did not affect my activities",
    "rating_day": "It was a great day",
})
SYMPTOM_FILL_COLUMNS = (daily.SEVERITY_COLUMNS[:15] + ["fever"] + daily.SEVERITY_COLUMNS[15:21]
                        + ["pain_joint", "swelling_joint", "location_swelling", "body_other", "impact", "rating_day"])
SYMPTOM_FILL_COLUMNS = list(dict.fromkeys(SYMPTOM_FILL_COLUMNS))

# Context columns filled by the split rule (GPS, weather, air quality).
CONTEXT_COLUMNS = (["survey_latitude", "survey_longitude"] + daily.WEATHER
                   + ["main_weather", "description_weather"]
                   + [f"air_quality_components_{a}" for a in daily.AIR] + ["air_quality_main"])
# Trip constants, also split-filled (a no-op on the panel, kept for
# panels built from other sources).
TRIP_COLUMNS = ["travel_date", "travel_duration", "baseline_date", "age", "gender", "country_iso2c",
                "country_clean", "continent_clean", "health_chronic", "latitude", "longitude",
                "smoking_status", "travel_purpose", "trip_number"]


def fix_departure_years(trips: DataFrame) -> DataFrame:
    return trips.withColumn("travel_date", fix_year("travel_date", "baseline_date"))


def build_panel(trips: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per trip and travel day.

    Every answer of the trip plus a calendar row (trip constants, null
    answers) for each expected day without an answer; rows before
    departure dropped; travel_duration replaced by the trip's row count.
    Answers given under another user id belong to the trip all the same,
    and the trip's own user id stands in every row.
    """
    trips = fix_departure_years(trips)
    panel = densify_days(answers.drop("user_id"), trips, key="trip_id", start="travel_date", n="travel_duration")
    panel = panel.where(F.col("finished") >= F.col("travel_date"))
    return panel.withColumn("travel_duration", F.count(F.lit(1)).over(Window.partitionBy("trip_id")).cast("int"))


def load_panel(spark: SparkSession, folder: str) -> DataFrame:
    return build_panel(load_clean_trips(spark, folder), load_clean_answers(spark, folder))


def keep_answered(panel: DataFrame, key: str = "trip_id", flag: str = "answered") -> DataFrame:
    """Rows of keys with at least one real answer (a window, no join)."""
    return panel.withColumn("_any", F.max(F.col(flag)).over(Window.partitionBy(key))) \
        .where(F.col("_any")).drop("_any")


def forward_filled(panel: DataFrame) -> DataFrame:
    return ffill_bounded(panel, SYMPTOM_FILL_COLUMNS, FILL_BASE)


FILLED_BASE = {f"{c}_filled": FILL_BASE[c] for c in SYMPTOM_FILL_COLUMNS}
SYMPTOM_FILLS = [Forward(SYMPTOM_FILL_COLUMNS, FILL_BASE), Backward(list(FILLED_BASE), FILLED_BASE)]


def backward_filled(panel: DataFrame) -> DataFrame:
    return fill_in_order(panel, SYMPTOM_FILLS)


def defaults_filled(panel: DataFrame, split: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Every fill of the symptoms and, in the same pass, the split fill of the columns ``split``."""
    return default_fill(fill_in_order(panel, [*SYMPTOM_FILLS, Split(split)], drop=drop), FILLED_BASE)


def context_filled(panel: DataFrame) -> DataFrame:
    return fill_split(panel, CONTEXT_COLUMNS)


# Zero is the no-event value for rain, snow and gusts left empty after filling.
ZERO_WHEN_MISSING = ["rain_1h_filled", "snow_1h_filled", "wind_gust_filled"]


def filled_table(panel: DataFrame, context: Sequence[str] = CONTEXT_COLUMNS,
                 constants: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Answered trips with every fill applied (only the filled columns kept).

    Symptoms: bounded forward then backward fill, then base levels.
    Context and trip constants: split fill; a caller that uses few of them
    names those, and no others go through the fills.
    """
    unused = {*daily.FLAGS, *CONTEXT_COLUMNS, *TRIP_COLUMNS} - {*context, *constants}
    split = [*context, *constants]
    return defaults_filled(keep_answered(panel.drop(*unused)), split, drop=[*SYMPTOM_FILL_COLUMNS, *split])


def filled_panels(panel: DataFrame, context: Sequence[str] = CONTEXT_COLUMNS,
                  constants: Sequence[str] = TRIP_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(with GPS context, without GPS context) filled panels of answered trips.

    The GPS panel keeps trips with any air quality value and reads missing
    rain, snow and gusts as 0.
    """
    return split_by_context(filled_table(panel, context, constants))


def split_by_context(filled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(GPS, no-GPS) panels from the output of ``filled_table``."""
    context_names = [f"{c}_filled" for c in CONTEXT_COLUMNS]
    no_gps = filled.drop(*context_names)
    gps = filled.withColumn(
        "_any", F.max(F.col("air_quality_main_filled").isNotNull()).over(Window.partitionBy("trip_id"))) \
        .where(F.col("_any")).drop("_any")
    gps = gps.fillna(0.0, subset=[c for c in ZERO_WHEN_MISSING if c in gps.columns])
    return gps, no_gps


def last_panel_day(panel: DataFrame) -> DataFrame:
    return panel.groupBy("trip_id").agg(F.max("finished").alias("finish_trip_date"))


def label_followups(followups: DataFrame, panel: DataFrame) -> DataFrame:
    """Follow-ups with days after the trip's last panel day and their label."""
    ends = last_panel_day(panel)
    joined = followups.join(ends, "trip_id", "left")
    joined = joined.withColumn("days_after", elapsed_days("finished", "finish_trip_date"))
    return classify_followups(joined, "trip_id", "days_after", ["finished", "response_id"])


def load_labelled_followups(spark: SparkSession, folder: str) -> DataFrame:
    return label_followups(load_clean_followups(spark, folder), load_panel(spark, folder))


# ---------------------------------------------------------------- jobs

def _utc(spark):
    from itinera.session import use_utc
    return use_utc(spark)


PANEL_COLUMNS = ["trip_id", "user_id", "finished", "answered", "travel_date", "travel_duration", "age", "gender",
                 "continent_clean", "nausea", "diarrhea"]
FILL_KEY = ["trip_id", "finished"]


def trip_day_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trip-day panel written partitioned by month of the day's time."""
    from itinera.session import new_output_dir
    from itinera.sources.sinks import write_table
    _utc(spark)
    panel = load_panel(spark, folder).withColumn("month", F.date_format("finished", "yyyy-MM"))
    written = write_table(panel, out or new_output_dir(spark, "panel"), partition_by=["month"])
    return written.select(*PANEL_COLUMNS)


def label_followups_job(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return load_labelled_followups(spark, folder).select(
        "response_id", "trip_id", "finish_trip_date", "days_after", "follow_up_survey")


def keep_answered_trips(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return keep_answered(load_panel(spark, folder)).select("trip_id", "finished", "answered")


FILL_OUTPUT = ["nausea_filled", "diarrhea_filled", "cough_filled", "headache_filled", "rash_filled"]


def ffill_bounded_job(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return forward_filled(load_panel(spark, folder)).select(*FILL_KEY, *FILL_OUTPUT)


def bfill_bounded_job(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return backward_filled(load_panel(spark, folder)).select(*FILL_KEY, *FILL_OUTPUT)


def default_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return defaults_filled(load_panel(spark, folder)).select(
        *FILL_KEY, "nausea_filled", "location_swelling_filled", "body_other_filled", "impact_filled",
        "rating_day_filled")


def fill_split_job(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return context_filled(load_panel(spark, folder)).select(
        *FILL_KEY, "temp_filled", "humidity_filled", "main_weather_filled", "survey_latitude_filled",
        "air_quality_main_filled")


def fill_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Filled panels with and without GPS context, both written; returns the GPS one.

    The panel is written first, so the fills start from stored files (the
    lineage of the cleaning joins is cut); the filled table is written once
    and both outputs are selections of it, so the fills run once.
    """
    from itinera.session import new_output_dir
    from itinera.sources.sinks import write_table
    _utc(spark)
    base = out or new_output_dir(spark, "filled")
    panel = write_table(load_panel(spark, folder), f"{base}/panel")
    filled = write_table(filled_table(panel), f"{base}/filled")
    gps, no_gps = split_by_context(filled)
    write_table(no_gps, f"{base}/no_gps")
    return write_table(gps, f"{base}/gps")


def trip_rates(panel: DataFrame) -> DataFrame:
    """Per trip: days, unanswered days and response rate."""
    per_trip = panel.groupBy("trip_id", "user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(~F.col("answered")).alias("missing"))
    return per_trip.withColumn("rate", 1 - F.col("missing") / F.col("days"))


def response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Response rate per trip, each user's best rate and number of trips.

    Per-user figures come from a ``groupBy`` on the per-trip table (partial
    aggregation) joined back, not a window over the user, so a user with
    very many trips does not sort them all in one task.
    """
    _utc(spark)
    trips = trip_rates(load_panel(spark, folder))
    users = trips.groupBy("user_id").agg(F.max("rate").alias("best_rate"), F.count(F.lit(1)).alias("n_trips"))
    return trips.join(users, "user_id").select(
        "trip_id", "user_id", "days", "missing", "rate", "best_rate", "n_trips")


def best_trip_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's trips with the highest response rate (ties all kept)."""
    _utc(spark)
    trips = trip_rates(load_panel(spark, folder))
    best = trips.groupBy("user_id").agg(F.max("rate").alias("_best"))
    return trips.join(best, "user_id").where(F.col("rate") == F.col("_best")).select("user_id", "trip_id", "rate")


def unanswered_days(spark: SparkSession, folder: str) -> DataFrame:
    """Unanswered panel days ('missing') and answers numbered beyond the
    planned travel duration ('beyond')."""
    _utc(spark)
    trips = load_clean_trips(spark, folder)
    panel = build_panel(trips, load_clean_answers(spark, folder))
    planned = trips.select("trip_id", F.col("travel_duration").alias("planned"))
    numbered = panel.withColumn("_day", F.row_number().over(Window.partitionBy("trip_id").orderBy("finished")))
    missing = numbered.where(~F.col("answered")).select("trip_id", "finished", F.lit("missing").alias("kind"))
    beyond = numbered.where(F.col("answered")).join(planned, "trip_id") \
        .where(F.col("_day") > F.col("planned")).select("trip_id", "finished", F.lit("beyond").alias("kind"))
    return missing.unionByName(beyond)


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL over the raw tables (views under their table names, time zone
# UTC); the tests compare the jobs above with them.

_PANEL_ROWS = """
WITH reg AS (
    SELECT * FROM trip_registrations
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{4}-')
),
typed_trips AS (
    SELECT r.id, r.user_id,
           try_cast(trim(r.finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS baseline_date,
           try_cast(trim(r.registration_travel_travel_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS travel_date,
           try_cast(r.registration_travel_travel_duration AS DOUBLE) AS travel_duration,
           try_cast(r.registration_basics_age AS DOUBLE) AS age,
           CASE try_cast(r.registration_basics_gender AS DOUBLE)
                WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' WHEN 2 THEN 'Other' END AS gender,
           CASE upper(trim(r.registration_travel_country_identifier))
                WHEN 'AFRICA' THEN 'Africa' WHEN 'AMERICAS' THEN 'Americas' WHEN 'ASIA' THEN 'Asia'
                WHEN 'EU' THEN 'Europe'
                ELSE CASE WHEN c.continent IN ('North America', 'South America') THEN 'Americas'
                          ELSE c.continent END END AS continent_clean
    FROM reg r LEFT JOIN country_codes c ON c.iso2 = upper(trim(r.registration_travel_country_identifier))
),
one_trip AS (
    SELECT * FROM typed_trips
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY baseline_date NULLS LAST, user_id, age NULLS FIRST,
                                                         gender NULLS FIRST, travel_date NULLS FIRST) = 1
),
trips AS (
    SELECT id AS trip_id, user_id, baseline_date, travel_duration, age, gender, continent_clean,
           CASE WHEN (year(travel_date) < 2022 OR year(travel_date) > 2025) AND baseline_date IS NOT NULL
                THEN travel_date + to_years(year(baseline_date) - year(travel_date))
                ELSE travel_date END AS travel_date
    FROM one_trip o
    WHERE NOT EXISTS (SELECT 1 FROM test_accounts a
                      WHERE a.user_id = o.user_id AND (a.trip_id IS NULL OR a.trip_id = o.id))
),
raw AS (
    SELECT row_number() OVER () AS rid, id, user_id, baseline,
           try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS fin,
           CASE WHEN coalesce(survey_gastro_skip <> 'true', TRUE) THEN coalesce(survey_gastro_gastro_0, '0')
                ELSE survey_gastro_gastro_0 END AS nausea_code,
           CASE WHEN coalesce(survey_gastro_skip <> 'true', TRUE) THEN coalesce(survey_gastro_gastro_3, '0')
                ELSE survey_gastro_gastro_3 END AS diarrhea_code
    FROM daily_surveys
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{4}-')
),
rules AS (
    SELECT rule_no, user_id, try_cast(t_from AS DATE)::TIMESTAMP AS t_from,
           try_cast(t_to AS DATE)::TIMESTAMP AS t_to, new_trip_id
    FROM trip_overrides
),
matched AS (
    SELECT raw.*, rules.rule_no, rules.new_trip_id
    FROM raw LEFT JOIN rules
      ON rules.user_id = raw.user_id AND (rules.t_from IS NULL OR rules.t_from <= raw.fin) AND rules.t_to >= raw.fin
    QUALIFY row_number() OVER (PARTITION BY raw.rid ORDER BY rules.rule_no DESC NULLS LAST) = 1
),
answers AS (
    SELECT CASE WHEN rule_no IS NULL THEN baseline ELSE new_trip_id END AS trip_id, user_id, fin AS finished,
           id, nausea_code, diarrhea_code
    FROM matched
    WHERE (rule_no IS NULL OR new_trip_id IS NOT NULL)
      AND fin IS NOT NULL AND (CASE WHEN rule_no IS NULL THEN baseline ELSE new_trip_id END) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, CAST(fin AS DATE) ORDER BY fin, id) = 1
),
labelled AS (
    SELECT trip_id, user_id, finished,
           CASE try_cast(nausea_code AS DOUBLE) WHEN 0 THEN 'none' WHEN 1 THEN 'mild' WHEN 2 THEN 'moderate'
                WHEN 3 THEN 'bad' WHEN 4 THEN 'very bad' WHEN 5 THEN 'medical' END AS nausea,
           CASE try_cast(diarrhea_code AS DOUBLE) WHEN 0 THEN 'none' WHEN 1 THEN 'mild' WHEN 2 THEN 'moderate'
                WHEN 3 THEN 'bad' WHEN 4 THEN 'very bad' WHEN 5 THEN 'medical' END AS diarrhea
    FROM answers
),
answered AS (
    SELECT t.trip_id, t.user_id, a.finished, TRUE AS answered, t.travel_date, t.age, t.gender,
           t.continent_clean, a.nausea, a.diarrhea
    FROM labelled a JOIN trips t ON a.trip_id = t.trip_id
),
calendar AS (
    SELECT trip_id, user_id, travel_date + to_days(i) AS finished, FALSE AS answered, travel_date, age, gender,
           continent_clean, NULL AS nausea, NULL AS diarrhea
    FROM (SELECT *, unnest(generate_series(0, CAST(floor(travel_duration) AS BIGINT) - 1)) AS i
          FROM trips WHERE travel_date IS NOT NULL AND floor(travel_duration) >= 1)
),
both_rows AS (
    SELECT * FROM answered
    UNION ALL
    SELECT c.* FROM calendar c
    WHERE NOT EXISTS (SELECT 1 FROM answered a
                      WHERE a.trip_id = c.trip_id AND CAST(a.finished AS DATE) = CAST(c.finished AS DATE))
),
panel AS (
    SELECT trip_id, user_id, finished, answered, travel_date,
           CAST(count(*) OVER (PARTITION BY trip_id) AS INTEGER) AS travel_duration,
           age, gender, continent_clean, nausea, diarrhea
    FROM both_rows WHERE finished >= travel_date
)"""

TRIP_DAY_PANEL_SQL = _PANEL_ROWS + """
SELECT * FROM panel
"""

RESPONSE_RATES_SQL = _PANEL_ROWS + """,
per_trip AS (
    SELECT trip_id, user_id, count(*) AS days, count(*) FILTER (WHERE NOT answered) AS missing
    FROM panel GROUP BY trip_id, user_id
)
SELECT trip_id, user_id, days, missing, 1 - missing / days AS rate,
       max(1 - missing / days) OVER (PARTITION BY user_id) AS best_rate,
       count(*) OVER (PARTITION BY user_id) AS n_trips
FROM per_trip
"""

# Follow-up labels stated as a scan over each trip's follow-ups in time
# order, carrying which labels are already used.
LABEL_FOLLOWUPS_SQL = _PANEL_ROWS.replace("WITH reg AS", "WITH RECURSIVE reg AS", 1) + """,
fu AS (
    SELECT id AS response_id, baseline AS trip_id,
           try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS fin
    FROM followup_surveys
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{4}-')
),
one_fu AS (
    SELECT * FROM fu WHERE fin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fin) = 1
),
ends AS (SELECT trip_id, max(finished) AS finish_trip_date FROM panel GROUP BY trip_id),
fu_rows AS (
    SELECT f.response_id, f.trip_id, e.finish_trip_date,
           CAST(floor((epoch_us(f.fin) - epoch_us(e.finish_trip_date)) / 86400000000.0) AS INTEGER) AS days_after,
           row_number() OVER (PARTITION BY f.trip_id ORDER BY f.fin, f.response_id) AS i
    FROM one_fu f LEFT JOIN ends e ON e.trip_id = f.trip_id
),
scan(trip_id, i, label, used1, used2) AS (
    SELECT trip_id, i, label, label = 'Follow-up 1', label = 'Follow-up 2'
    FROM (SELECT trip_id, i,
                 CASE WHEN days_after BETWEEN 4 AND 21 THEN 'Follow-up 1'
                      WHEN days_after > 21 AND days_after <= 45 THEN 'Follow-up 2'
                      WHEN abs(days_after - 7) < abs(days_after - 30) THEN 'Follow-up 1'
                      ELSE 'Follow-up 2' END AS label
          FROM fu_rows WHERE i = 1)
    UNION ALL
    SELECT trip_id, i, label, used1 OR label = 'Follow-up 1', used2 OR label = 'Follow-up 2'
    FROM (SELECT r.trip_id, r.i, s.used1, s.used2,
                 CASE WHEN r.days_after BETWEEN 4 AND 21 THEN
                           CASE WHEN s.used1 THEN 'Duplicate' ELSE 'Follow-up 1' END
                      WHEN r.days_after > 21 AND r.days_after <= 45 THEN
                           CASE WHEN s.used2 THEN 'Duplicate' ELSE 'Follow-up 2' END
                      WHEN s.used1 OR s.used2 THEN 'Duplicate'
                      WHEN abs(r.days_after - 7) < abs(r.days_after - 30) THEN 'Follow-up 1'
                      ELSE 'Follow-up 2' END AS label
          FROM scan s JOIN fu_rows r ON r.trip_id = s.trip_id AND r.i = s.i + 1)
)
SELECT r.response_id, r.trip_id, r.finish_trip_date, r.days_after, s.label AS follow_up_survey
FROM fu_rows r JOIN scan s ON s.trip_id = r.trip_id AND s.i = r.i
"""

KEEP_ANSWERED_TRIPS_SQL = _PANEL_ROWS + """
SELECT trip_id, finished, answered FROM panel
WHERE trip_id IN (SELECT trip_id FROM panel WHERE answered)
"""

UNANSWERED_DAYS_SQL = _PANEL_ROWS + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY finished) AS day_no FROM panel)
SELECT trip_id, finished, 'missing' AS kind FROM numbered WHERE NOT answered
UNION ALL
SELECT n.trip_id, n.finished, 'beyond' AS kind
FROM numbered n JOIN trips t ON t.trip_id = n.trip_id
WHERE n.answered AND n.day_no > t.travel_duration
"""

BEST_TRIP_PER_USER_SQL = _PANEL_ROWS + """,
rates AS (
    SELECT trip_id, user_id, 1 - count(*) FILTER (WHERE NOT answered) / count(*) AS rate
    FROM panel GROUP BY trip_id, user_id
)
SELECT user_id, trip_id, rate FROM rates
QUALIFY rate = max(rate) OVER (PARTITION BY user_id)
"""

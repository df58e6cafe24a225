"""Analysis cohort and its descriptive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.operators.stats import any_one, binarize, lump_min, shares, summary_table
from itinera.plans.daily import load_clean_answers
from itinera.plans.followup import load_clean_followups
from itinera.plans.panel import build_panel, trip_rates
from itinera.plans.registrations import load_clean_trips
from itinera.session import use_utc
from itinera.sources.raw import read_table

# Symptom groups of the daily questionnaire.
GASTRO = ["nausea", "vomiting", "stomach_pain", "diarrhea", "constipation"]
RESPI = ["cough", "sore_throat", "runny_nose", "out_of_breath_resting", "out_of_breath_running"]
DERMA = ["rash", "itchy_insect_bite", "itchy_other", "sunburn", "itchy_red_eyes"]
GENERAL = ["fever", "dizziness", "ear_ache", "headache", "pain_eyes", "musle_pain", "aching_limbs"]
JOINT = ["pain_joint", "swelling_joint"]
SYMPTOMS = GASTRO + RESPI + DERMA + GENERAL + JOINT
# A day counts as one with any symptom also for a free-text symptom or a swollen place.
ANY_SYMPTOM = [*SYMPTOMS, "body_other", "location_swelling"]
GROUPS = {"gastrointestinal": GASTRO, "respiratory": RESPI, "dermatologic": DERMA, "general": GENERAL}

COHORT_START = "2022-04-01"
EXCLUDED_PURPOSE = "Refugee/Ukraine"
TRIP_ATTRIBUTES = ["travel_purpose", "continent_clean", "country_clean", "gender"]


def select_cohort(panel: DataFrame) -> DataFrame:
    """Answered panel rows of the analysis cohort.

    Registered from April 2022, departed before the answer, adult, trip of
    more than one panel day, not a refugee trip; a null in any tested
    column drops the row.
    """
    cond = (
        F.col("answered")
        & (F.col("baseline_date") >= F.lit(COHORT_START).cast("timestamp"))
        & (F.col("travel_date") <= F.col("finished"))
        & (F.col("age") > 17)
        & (F.col("travel_duration") > 1)
        & (F.col("travel_purpose") != F.lit(EXCLUDED_PURPOSE))
    )
    return panel.where(F.coalesce(cond, F.lit(False)))


def load_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return select_cohort(build_panel(load_clean_trips(spark, folder), load_clean_answers(spark, folder)))


def indicators(cohort: DataFrame) -> DataFrame:
    """Per trip: days with any symptom overall and per group, days per symptom,
    answered days, and the trip's purpose, continent, country and gender."""
    binary = {c: binarize(c) for c in SYMPTOMS}
    day_flags = {g: any_one([binary[c] for c in cols]) for g, cols in GROUPS.items()}
    day_flags["overall"] = any_one([binarize(c) for c in ANY_SYMPTOM])
    aggs = [F.count_if(day_flags[g]).alias(g) for g in ["overall", *GROUPS]]
    aggs += [F.count_if(binary[c] == 1).alias(c) for c in SYMPTOMS]
    aggs.append(F.count(F.lit(1)).alias("survey_day"))
    return cohort.groupBy("trip_id", *TRIP_ATTRIBUTES).agg(*aggs)


def load_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return indicators(load_cohort(spark, folder))


RATE_GROUPS = {"gastrointestinal": "gastrointestinal", "respiratory": "respiratory", "skin": "dermatologic",
               "general": "general"}


def country_rates(ind: DataFrame, map_names: DataFrame) -> DataFrame:
    """Share (%) and number of trips with each symptom group per country."""
    aggs = []
    for name, col in RATE_GROUPS.items():
        aggs.append((100.0 * F.avg((F.col(col) > 0).cast("double"))).alias(f"{name}_percentage"))
    for name, col in RATE_GROUPS.items():
        aggs.append(F.count_if(F.col(col) > 0).alias(f"{name}_count"))
    rates = ind.groupBy("country_clean").agg(*aggs)
    names = F.broadcast(map_names.select(F.col("name").alias("_name"), F.col("map_name").alias("_map")))
    joined = rates.join(names, rates["country_clean"] == names["_name"], "left")
    return joined.select("country_clean", F.coalesce("_map", "country_clean").alias("map_name"),
                         *[f"{n}_percentage" for n in RATE_GROUPS], *[f"{n}_count" for n in RATE_GROUPS])


def diagnosis_terms(followups: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per (follow-up, diagnosis term) with the trip's continent and country."""
    terms = followups.select("trip_id", F.explode(F.split(F.col("diagnosis"), ", ")).alias("diagnosis"))
    terms = terms.where(F.trim(F.col("diagnosis")) != "")
    return terms.join(trips.select("trip_id", "continent_clean", "country_clean"), "trip_id", "inner")


def diagnosis_counts(spark: SparkSession, folder: str) -> DataFrame:
    terms = diagnosis_terms(load_clean_followups(spark, folder), load_clean_trips(spark, folder))
    return terms.groupBy("diagnosis", "continent_clean").agg(F.count_distinct("trip_id").alias("trips"))


# ---------------------------------------------------------------- jobs

def cohort_select(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return load_cohort(spark, folder).select("trip_id", "finished", "age", "travel_duration", "travel_purpose")


def symptom_indicators(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return load_indicators(spark, folder).select(
        "trip_id", *TRIP_ATTRIBUTES, "overall", *GROUPS, *SYMPTOMS, "survey_day")


def country_symptom_rates(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return country_rates(load_indicators(spark, folder), read_table(spark, folder, "map_names"))


def symptoms_long(spark: SparkSession, folder: str) -> DataFrame:
    """Country rates reshaped to one row per (country, symptom group)."""
    use_utc(spark)
    wide = country_rates(load_indicators(spark, folder), read_table(spark, folder, "map_names"))
    pct = wide.unpivot(["country_clean"], [f"{n}_percentage" for n in RATE_GROUPS], "symptom", "percentage") \
        .withColumn("symptom", F.regexp_replace("symptom", "_percentage$", ""))
    cnt = wide.unpivot(["country_clean"], [f"{n}_count" for n in RATE_GROUPS], "symptom", "count") \
        .withColumn("symptom", F.regexp_replace("symptom", "_count$", ""))
    return pct.join(cnt, [pct["country_clean"].eqNullSafe(cnt["country_clean"]), pct["symptom"] == cnt["symptom"]]) \
        .select(pct["country_clean"], pct["symptom"], "percentage", "count")


def purpose_shares(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    counts = load_indicators(spark, folder).groupBy("continent_clean", "travel_purpose") \
        .agg(F.count(F.lit(1)).alias("n"))
    return shares(counts, "continent_clean", within="share_in_continent") \
        .select("continent_clean", "travel_purpose", "n", "share_in_continent", "share_total")


def lump_rare_purposes(spark: SparkSession, folder: str, min_trips: int = 10) -> DataFrame:
    use_utc(spark)
    trips = load_indicators(spark, folder).select("trip_id", "travel_purpose")
    return lump_min(trips, "travel_purpose", min_trips).select("trip_id", "travel_purpose")


def diagnosis_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return diagnosis_counts(spark, folder)


def diagnosis_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips per continent-country-diagnosis path (null parts skipped)."""
    use_utc(spark)
    terms = diagnosis_terms(load_clean_followups(spark, folder), load_clean_trips(spark, folder))
    path = F.concat_ws("-", "continent_clean", "country_clean", "diagnosis")
    return terms.groupBy(path.alias("path")).agg(F.count_distinct("trip_id").alias("trips"))


def radial_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Bar number and label angle for a circular diagnosis chart.

    Runs on the small per-(diagnosis, continent) aggregate.
    """
    use_utc(spark)
    counts = diagnosis_counts(spark, folder)
    w = Window.orderBy(F.col("continent_clean").asc_nulls_last(), F.col("diagnosis").asc_nulls_last())
    numbered = counts.withColumn("id", F.row_number().over(w).cast("long"))
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return numbered.withColumn("angle", 90.0 - 360.0 * (F.col("id") - 0.5) / total) \
        .select("id", "continent_clean", "diagnosis", "trips", "angle")


def described_trips(panel: DataFrame) -> DataFrame:
    """``trip_id`` of each cohort user's trip with the highest response rate (ties by trip id).

    Chosen with ``min(struct(-rate, trip_id))`` per user, an aggregate that
    is combined map-side for users with many trips.
    """
    ind = indicators(select_cohort(panel)).select("trip_id")
    rates = trip_rates(panel).join(ind, "trip_id", "left_semi")
    best = rates.groupBy("user_id").agg(F.min(F.struct((-F.col("rate")).alias("r"), F.col("trip_id"))).alias("_b"))
    return best.select(F.col("_b.trip_id").alias("trip_id"))


def participant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive table of the cohort (one trip per user) by continent and overall."""
    use_utc(spark)
    trips = load_clean_trips(spark, folder)
    people = trips.join(described_trips(build_panel(trips, load_clean_answers(spark, folder))), "trip_id", "inner")
    return summary_table(people, "continent_clean", ["age", "travel_duration"],
                         ["gender", "smoking_status", "health_chronic", "travel_purpose"])


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL over the raw tables (views under their table names, time zone
# UTC), composed from the SQL statements of the cleaning jobs; the tests
# compare the jobs above with them.

def _binary_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} IN ('None', 'none', 'No') THEN 0 ELSE 1 END"


def any_sql(cols: list[str]) -> str:
    return " OR ".join(f"coalesce({_binary_sql(c)} = 1, FALSE)" for c in cols)


def cohort_rows_sql() -> str:
    from itinera.plans.daily import clean_daily_sql
    from itinera.plans.registrations import CLEAN_REGISTRATIONS_SQL
    symptoms = ", ".join(f"a.{c}" for c in ANY_SYMPTOM)
    return f"""
WITH clean_trips AS ({CLEAN_REGISTRATIONS_SQL}),
trips AS (
    SELECT *, CASE WHEN (year(travel_date) < 2022 OR year(travel_date) > 2025) AND baseline_date IS NOT NULL
                   THEN travel_date + to_years(year(baseline_date) - year(travel_date))
                   ELSE travel_date END AS departure
    FROM clean_trips
),
clean_answers AS ({clean_daily_sql([*SYMPTOMS, "body_other"])}),
answered AS (
    SELECT t.trip_id, a.finished, t.departure, t.baseline_date, t.age, t.gender, t.travel_purpose,
           t.continent_clean, t.country_clean, {symptoms}
    FROM clean_answers a JOIN trips t ON a.trip_id = t.trip_id
),
calendar AS (
    SELECT trip_id, departure + to_days(i) AS finished, departure
    FROM (SELECT trip_id, departure, unnest(generate_series(0, CAST(floor(travel_duration) AS BIGINT) - 1)) AS i
          FROM trips WHERE departure IS NOT NULL AND floor(travel_duration) >= 1)
),
panel_rows AS (
    SELECT trip_id, finished, departure FROM answered
    UNION ALL
    SELECT c.trip_id, c.finished, c.departure FROM calendar c
    WHERE NOT EXISTS (SELECT 1 FROM answered a
                      WHERE a.trip_id = c.trip_id AND CAST(a.finished AS DATE) = CAST(c.finished AS DATE))
),
days AS (SELECT trip_id, count(*) AS n FROM panel_rows WHERE finished >= departure GROUP BY trip_id),
cohort AS (
    SELECT a.*, CAST(d.n AS INTEGER) AS travel_duration
    FROM answered a JOIN days d ON d.trip_id = a.trip_id
    WHERE a.finished >= a.departure AND a.baseline_date >= TIMESTAMP '2022-04-01' AND a.age > 17
      AND d.n > 1 AND a.travel_purpose <> 'Refugee/Ukraine'
),
indicators AS (
    SELECT trip_id, travel_purpose, continent_clean, country_clean, gender,
           count(*) FILTER (WHERE {any_sql(ANY_SYMPTOM)}) AS overall,
           {", ".join(f"count(*) FILTER (WHERE {any_sql(cols)}) AS {g}" for g, cols in GROUPS.items())},
           {", ".join(f"count(*) FILTER (WHERE {_binary_sql(c)} = 1) AS {c}" for c in SYMPTOMS)},
           count(*) AS survey_day
    FROM cohort GROUP BY trip_id, travel_purpose, continent_clean, country_clean, gender
)"""


COHORT_SELECT_SQL = cohort_rows_sql() + """
SELECT trip_id, finished, age, travel_duration, travel_purpose FROM cohort
"""

SYMPTOM_INDICATORS_SQL = cohort_rows_sql() + """
SELECT * FROM indicators
"""

_COUNTRY_RATES_ROWS = cohort_rows_sql() + """,
rates AS (
    SELECT country_clean,
           100.0 * avg((gastrointestinal > 0)::DOUBLE) AS gastrointestinal_percentage,
           100.0 * avg((respiratory > 0)::DOUBLE) AS respiratory_percentage,
           100.0 * avg((dermatologic > 0)::DOUBLE) AS skin_percentage,
           100.0 * avg((general > 0)::DOUBLE) AS general_percentage,
           count(*) FILTER (WHERE gastrointestinal > 0) AS gastrointestinal_count,
           count(*) FILTER (WHERE respiratory > 0) AS respiratory_count,
           count(*) FILTER (WHERE dermatologic > 0) AS skin_count,
           count(*) FILTER (WHERE general > 0) AS general_count
    FROM indicators GROUP BY country_clean
),
wide AS (
    SELECT r.country_clean, coalesce(m.map_name, r.country_clean) AS map_name,
           gastrointestinal_percentage, respiratory_percentage, skin_percentage, general_percentage,
           gastrointestinal_count, respiratory_count, skin_count, general_count
    FROM rates r LEFT JOIN map_names m ON m.name = r.country_clean
)"""

COUNTRY_SYMPTOM_RATES_SQL = _COUNTRY_RATES_ROWS + """
SELECT * FROM wide
"""

PURPOSE_SHARES_SQL = cohort_rows_sql() + """,
counts AS (SELECT continent_clean, travel_purpose, count(*) AS n FROM indicators GROUP BY continent_clean, travel_purpose)
SELECT continent_clean, travel_purpose, n,
       100.0 * n / sum(n) OVER (PARTITION BY continent_clean) AS share_in_continent,
       100.0 * n / sum(n) OVER () AS share_total
FROM counts
"""

LUMP_RARE_PURPOSES_SQL = cohort_rows_sql() + """,
counts AS (SELECT travel_purpose, count(*) AS n FROM indicators WHERE travel_purpose IS NOT NULL GROUP BY 1)
SELECT i.trip_id,
       CASE WHEN i.travel_purpose IS NULL THEN NULL WHEN c.n >= 10 THEN i.travel_purpose ELSE 'Other' END
           AS travel_purpose
FROM indicators i LEFT JOIN counts c ON c.travel_purpose = i.travel_purpose
"""

SYMPTOMS_LONG_SQL = _COUNTRY_RATES_ROWS + """
SELECT country_clean, 'gastrointestinal' AS symptom, gastrointestinal_percentage AS percentage,
       gastrointestinal_count AS count FROM wide
UNION ALL SELECT country_clean, 'respiratory', respiratory_percentage, respiratory_count FROM wide
UNION ALL SELECT country_clean, 'skin', skin_percentage, skin_count FROM wide
UNION ALL SELECT country_clean, 'general', general_percentage, general_count FROM wide
"""


def _diagnosis_terms_sql() -> str:
    from itinera.plans.followup import CLEAN_FOLLOWUP_SURVEYS_SQL
    from itinera.plans.registrations import CLEAN_REGISTRATIONS_SQL
    return f"""
WITH clean_followups AS ({CLEAN_FOLLOWUP_SURVEYS_SQL}),
clean_trips AS ({CLEAN_REGISTRATIONS_SQL}),
terms AS (
    SELECT f.trip_id, unnest(string_split(f.diagnosis, ', ')) AS diagnosis
    FROM clean_followups f WHERE f.diagnosis IS NOT NULL
),
placed AS (
    SELECT t.trip_id, t.diagnosis, c.continent_clean, c.country_clean
    FROM terms t JOIN clean_trips c ON c.trip_id = t.trip_id
    WHERE trim(t.diagnosis) <> ''
)"""


DIAGNOSIS_BY_CONTINENT_SQL = _diagnosis_terms_sql() + """
SELECT diagnosis, continent_clean, count(DISTINCT trip_id) AS trips FROM placed GROUP BY diagnosis, continent_clean
"""

DIAGNOSIS_HIERARCHY_SQL = _diagnosis_terms_sql() + """
SELECT concat_ws('-', continent_clean, country_clean, diagnosis) AS path, count(DISTINCT trip_id) AS trips
FROM placed GROUP BY 1
"""

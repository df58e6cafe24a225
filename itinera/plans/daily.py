"""Daily answers: one clean row per trip and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import codes
from itinera.functions.dates import parse_time, utc_day
from itinera.functions.flags import JOINTS, all_zero, one_of_n, yes_no
from itinera.functions.text import json_first
from itinera.operators.dedup import first_per_key
from itinera.operators.rules import apply_rules
from itinera.sources.raw import read_export, read_table

# Questionnaire sections: skip flag and items (raw name -> clean name).
SECTIONS = {
    "gastro": ("survey_gastro_skip", [
        ("survey_gastro_gastro_0", "nausea"), ("survey_gastro_gastro_1", "vomiting"),
        ("survey_gastro_gastro_2", "stomach_pain"), ("survey_gastro_gastro_3", "diarrhea"),
        ("survey_gastro_gastro_4", "constipation")]),
    "respi": ("survey_resp_skip", [
        ("survey_resp_resp_0", "cough"), ("survey_resp_resp_1", "sore_throat"),
        ("survey_resp_resp_2", "runny_nose"), ("survey_resp_resp_3", "out_of_breath_resting"),
        ("survey_resp_resp_4", "out_of_breath_running")]),
    "skin": ("survey_skin_skip", [
        ("survey_skin_skin_0", "rash"), ("survey_skin_skin_1", "itchy_insect_bite"),
        ("survey_skin_skin_2", "itchy_other"), ("survey_skin_skin_3", "sunburn"),
        ("survey_skin_skin_4", "itchy_red_eyes")]),
    "body": ("survey_body_skip", [
        ("survey_body_fever", "fever"), ("survey_body_body_0", "dizziness"),
        ("survey_body_body_1", "ear_ache"), ("survey_body_body_2", "headache"),
        ("survey_body_body_3", "pain_eyes"), ("survey_body_body_4", "musle_pain"),
        ("survey_body_body_5", "aching_limbs"), ("survey_body_other", "body_other")]),
    "swelling": ("survey_swelling_skip", [
        ("survey_swelling_swelling_0", "pain_joint"), ("survey_swelling_swelling_1", "swelling_joint")]),
}
FLAG_NAMES = {"gastro": "gastro_any", "respi": "respi_any", "skin": "skin_any", "body": "body_any",
              "swelling": "swelling_any"}
FLAGS = list(FLAG_NAMES.values())

# The 23 symptoms rated on the none..medical severity scale.
SEVERITY_COLUMNS = [clean for sec in ("gastro", "respi", "skin") for _, clean in SECTIONS[sec][1]] + [
    "dizziness", "ear_ache", "headache", "pain_eyes", "musle_pain", "aching_limbs", "pain_joint", "swelling_joint"]
POINT_COLUMNS = [f"survey_swelling_swelling_points_{i}" for i in range(8)]

WEATHER = ["clouds", "dew_point", "feels_like", "humidity", "pressure", "rain_1h", "snow_1h", "sunrise",
           "sunset", "temp", "uvi", "visibility", "wind_deg", "wind_gust", "wind_speed"]
AIR = ["co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2"]

ANSWER_COLUMNS = (
    ["trip_id", "user_id", "finished", "response_id"] + FLAGS
    + [clean for sec in SECTIONS.values() for _, clean in sec[1]]
    + ["location_swelling", "impact", "rating_day", "survey_latitude", "survey_longitude"]
    + WEATHER + ["main_weather", "description_weather"] + [f"air_quality_components_{a}" for a in AIR]
    + ["air_quality_main"]
)


def answered_items(raw: DataFrame, items: list[str] | None = None) -> list:
    """Section items with empty answers of answered sections read as '0'."""
    out = {}
    for skip, pairs in SECTIONS.values():
        answered = F.coalesce(F.col(skip) != F.lit("true"), F.lit(True))
        for rawname, _ in pairs:
            out[rawname] = F.when(answered, F.coalesce(F.col(rawname), F.lit("0"))).otherwise(F.col(rawname))
    return out


def item_value(rawname: str, text) -> F.Column:
    """Numeric value of an item; free text 'other' symptoms count as 1."""
    if rawname == "survey_body_other":
        return F.when(text.isNull(), None).when(text == "0", F.lit(0.0)).otherwise(F.lit(1.0))
    return codes.to_double(text)


def symptom_columns(raw: DataFrame) -> list:
    """Flags, labelled items and swelling location of raw answer rows."""
    items = answered_items(raw)
    cols = []
    for sec, (_, pairs) in SECTIONS.items():
        values = [item_value(r, items[r]) for r, _ in pairs]
        cols.append(yes_no(~all_zero(values)).alias(FLAG_NAMES[sec]))
    for sec, (_, pairs) in SECTIONS.items():
        for rawname, clean in pairs:
            v = item_value(rawname, items[rawname])
            if rawname == "survey_body_fever":
                label = codes.recode(v, codes.FEVER)
            elif rawname == "survey_body_other":
                label = codes.recode(v, {0: "No", 1: "Yes"})
            else:
                label = codes.recode(v, codes.SEVERITY)
            cols.append(label.alias(clean))
    marks = [F.col(p).isNotNull() for p in POINT_COLUMNS]
    cols.append(one_of_n(marks, JOINTS).alias("location_swelling"))
    cols.append(codes.recode("survey_impact", codes.IMPACT, numeric=True).alias("impact"))
    cols.append(codes.recode("survey_day", codes.DAY_RATING, numeric=True).alias("rating_day"))
    return cols


def parse_answers(raw: DataFrame) -> DataFrame:
    """Typed, labelled answer rows keyed by their export trip id."""
    main, description = json_first("context_open_weather_weather")
    return raw.select(
        F.col("baseline").alias("trip_id"),
        F.col("user_id"),
        parse_time("finished").alias("finished"),
        F.col("id").alias("response_id"),
        *symptom_columns(raw),
        codes.to_double("latitude").alias("survey_latitude"),
        codes.to_double("longitude").alias("survey_longitude"),
        *[codes.to_double(f"context_open_weather_{w}").alias(w) for w in WEATHER],
        main.alias("main_weather"), description.alias("description_weather"),
        *[codes.to_double(f"context_open_weather_air_quality_components_{a}").alias(f"air_quality_components_{a}")
          for a in AIR],
        codes.recode("context_open_weather_air_quality_main_aqi", codes.AIR_QUALITY, numeric=True)
        .alias("air_quality_main"),
    )


def clean_answers(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw daily export to one answer per (trip, UTC day).

    Override rules re-assign trips first; answers without time or trip are
    dropped; per trip-day the earliest answer wins (ties by response id).
    """
    parsed = apply_rules(parse_answers(raw), rules)
    parsed = parsed.where(F.col("finished").isNotNull() & F.col("trip_id").isNotNull())
    keyed = parsed.withColumn("_day", utc_day("finished"))
    best = first_per_key(keyed, ["trip_id", "_day"], [F.col("finished"), F.col("response_id")])
    return best.drop("_day").select(*ANSWER_COLUMNS)


def load_clean_answers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_answers(read_export(spark, folder, "daily_surveys"), read_table(spark, folder, "trip_overrides"))


# ---------------------------------------------------------------- jobs

CLEAN_TABLE_COLUMNS = ["trip_id", "user_id", "finished"] + FLAGS + [
    "nausea", "diarrhea", "cough", "rash", "headache", "pain_joint", "location_swelling",
    "survey_latitude", "survey_longitude", "temp", "main_weather", "description_weather", "air_quality_main"]


def clean_daily_surveys(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean daily answer table, written partitioned by month of the answer."""
    from itinera.session import new_output_dir, use_utc
    from itinera.sources.sinks import write_table
    use_utc(spark)
    answers = load_clean_answers(spark, folder).withColumn("month", F.date_format("finished", "yyyy-MM"))
    written = write_table(answers, out or new_output_dir(spark, "daily"), partition_by=["month"])
    return written.select(*CLEAN_TABLE_COLUMNS)


def weather_first(spark: SparkSession, folder: str) -> DataFrame:
    from itinera.session import use_utc
    use_utc(spark)
    raw = read_export(spark, folder, "daily_surveys")
    main, description = json_first("context_open_weather_weather")
    return raw.select("id", main.alias("main_weather"), description.alias("description_weather"))


def day_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each answer within its trip and answered days per trip."""
    from pyspark.sql import Window
    from itinera.session import use_utc
    use_utc(spark)
    answers = load_clean_answers(spark, folder)
    w = Window.partitionBy("trip_id")
    return answers.select(
        "trip_id", "finished",
        F.row_number().over(w.orderBy("finished", "response_id")).alias("survey_day"),
        F.count(F.lit(1)).over(w).alias("n_days"))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL over the raw tables (views under their table names, time zone
# UTC); the tests compare the jobs above with them.

WEATHER_FIRST_SQL = """
WITH raw AS (
    SELECT id, trim(context_open_weather_weather) AS w FROM daily_surveys
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{4}-')
),
first AS (
    SELECT id,
           CASE WHEN w IS NOT NULL AND json_valid(w) AND json_type(w) = 'ARRAY'
                     AND json_type(w, '$[0]') = 'OBJECT' THEN json_extract(w, '$[0]') END AS o
    FROM raw
)
SELECT id,
       CASE WHEN o IS NOT NULL THEN lower(coalesce(json_extract_string(o, '$.main'), '')) END AS main_weather,
       CASE WHEN o IS NOT NULL THEN lower(coalesce(json_extract_string(o, '$.description'), '')) END
           AS description_weather
FROM first
"""

DAY_NUMBERS_SQL = """
WITH raw AS (
    SELECT row_number() OVER () AS rid, id, user_id, baseline,
           try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS fin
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
assigned AS (
    SELECT id, fin, CASE WHEN rule_no IS NULL THEN baseline ELSE new_trip_id END AS trip_id
    FROM matched WHERE rule_no IS NULL OR new_trip_id IS NOT NULL
),
per_day AS (
    SELECT * FROM assigned WHERE fin IS NOT NULL AND trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, CAST(fin AS DATE) ORDER BY fin, id) = 1
)
SELECT trip_id, fin AS finished,
       row_number() OVER (PARTITION BY trip_id ORDER BY fin, id) AS survey_day,
       count(*) OVER (PARTITION BY trip_id) AS n_days
FROM per_day
"""


def _item_sql(skip: str, rawname: str) -> str:
    """Numeric value of one item in SQL: empty items of answered sections are 0."""
    text = f"CASE WHEN coalesce({skip} <> 'true', TRUE) THEN coalesce({rawname}, '0') ELSE {rawname} END"
    if rawname == "survey_body_other":
        return f"CASE WHEN ({text}) IS NULL THEN NULL WHEN ({text}) = '0' THEN 0.0 ELSE 1.0 END"
    return f"try_cast({text} AS DOUBLE)"


def _labels_sql(value: str, mapping: dict) -> str:
    cases = " ".join(f"WHEN {float(k)} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {value} {cases} END"


def _daily_select_sql(labels: list[str]) -> str:
    parts = []
    for sec, (skip, pairs) in SECTIONS.items():
        zero = " AND ".join(f"coalesce({_item_sql(skip, r)} = 0, FALSE)" for r, _ in pairs)
        parts.append(f"CASE WHEN {zero} THEN 'No' ELSE 'Yes' END AS {FLAG_NAMES[sec]}")
    items = {clean: (skip, r) for skip, pairs in SECTIONS.values() for r, clean in pairs}
    for clean in labels:
        mapping = {"fever": codes.FEVER, "body_other": {0: "No", 1: "Yes"}}.get(clean, codes.SEVERITY)
        parts.append(f"{_labels_sql(_item_sql(*items[clean]), mapping)} AS {clean}")
    marks = [f"({p} IS NOT NULL)::INT" for p in POINT_COLUMNS]
    one = " ".join(f"WHEN {p} IS NOT NULL THEN '{j}'" for p, j in zip(POINT_COLUMNS, JOINTS))
    parts.append(f"CASE {' + '.join(marks)} WHEN 0 THEN 'None' WHEN 1 THEN CASE {one} END ELSE 'Multiple' END"
                 " AS location_swelling")
    return ",\n           ".join(parts)


def clean_daily_sql(labels: list[str]) -> str:
    """The clean daily answers in SQL with the given labelled items."""
    return f"""
WITH raw AS (
    SELECT row_number() OVER () AS rid, *,
           try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS fin,
           trim(context_open_weather_weather) AS w
    FROM daily_surveys
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{{4}}-')
),
rules AS (
    SELECT rule_no, user_id AS rule_user, try_cast(t_from AS DATE)::TIMESTAMP AS t_from,
           try_cast(t_to AS DATE)::TIMESTAMP AS t_to, new_trip_id
    FROM trip_overrides
),
matched AS (
    SELECT raw.*, rules.rule_no, rules.new_trip_id
    FROM raw LEFT JOIN rules
      ON rules.rule_user = raw.user_id AND (rules.t_from IS NULL OR rules.t_from <= raw.fin) AND rules.t_to >= raw.fin
    QUALIFY row_number() OVER (PARTITION BY raw.rid ORDER BY rules.rule_no DESC NULLS LAST) = 1
),
assigned AS (
    SELECT *, CASE WHEN rule_no IS NULL THEN baseline ELSE new_trip_id END AS trip_id
    FROM matched WHERE rule_no IS NULL OR new_trip_id IS NOT NULL
),
per_day AS (
    SELECT *,
           CASE WHEN w IS NOT NULL AND json_valid(w) AND json_type(w) = 'ARRAY'
                     AND json_type(w, '$[0]') = 'OBJECT' THEN json_extract(w, '$[0]') END AS first_weather
    FROM assigned WHERE fin IS NOT NULL AND trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, CAST(fin AS DATE) ORDER BY fin, id) = 1
)
SELECT trip_id, user_id, fin AS finished,
           {_daily_select_sql(labels)},
       try_cast(latitude AS DOUBLE) AS survey_latitude,
       try_cast(longitude AS DOUBLE) AS survey_longitude,
       try_cast(context_open_weather_temp AS DOUBLE) AS temp,
       CASE WHEN first_weather IS NOT NULL
            THEN lower(coalesce(json_extract_string(first_weather, '$.main'), '')) END AS main_weather,
       CASE WHEN first_weather IS NOT NULL
            THEN lower(coalesce(json_extract_string(first_weather, '$.description'), '')) END AS description_weather,
       {_labels_sql("try_cast(context_open_weather_air_quality_main_aqi AS DOUBLE)", codes.AIR_QUALITY)}
           AS air_quality_main
FROM per_day
"""


CLEAN_DAILY_SURVEYS_SQL = clean_daily_sql(["nausea", "diarrhea", "cough", "rash", "headache", "pain_joint"])

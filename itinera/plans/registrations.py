"""Registrations (baseline questionnaire): one clean row per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import codes
from itinera.functions.dates import parse_time
from itinera.functions.flags import chronic_label
from itinera.operators.blocklist import exclude_test_accounts, test_account_rows
from itinera.operators.dedup import first_per_key, nulls_last
from itinera.operators.ranking import number_within
from itinera.sources.raw import read_export, read_table

CHRONIC_COLUMNS = [f"registration_health_chronics_{i}" for i in range(5)]

# Region words the app offers instead of a country.
REGION_WORDS = {"AFRICA": "Africa", "AMERICAS": "Americas", "ASIA": "Asia", "EU": "Europe"}

CLEAN_COLUMNS = [
    "trip_id", "user_id", "baseline_date", "age", "gender", "country_iso2c", "country_clean",
    "continent_clean", "travel_purpose", "travel_date", "travel_duration", "smoking_status",
    "health_chronic", "latitude", "longitude", "trip_number",
]


def country_code(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def with_country(df: DataFrame, countries: DataFrame, code: str = "country_iso2c") -> DataFrame:
    """Add country_clean and continent_clean from the country code table.

    North and South America are folded into Americas; the app's region
    words give their continent and no country.  country_codes is a fixed
    ISO table of a few hundred rows, so it is broadcast.
    """
    cc = F.broadcast(countries.select(
        F.col("iso2").alias("_iso2"), F.col("name").alias("country_clean"), F.col("continent").alias("_continent")))
    joined = df.join(cc, df[code] == cc["_iso2"], "left")
    region = codes.recode(F.col(code), REGION_WORDS)
    folded = F.when(F.col("_continent").isin("North America", "South America", "Americas"), F.lit("Americas")) \
        .otherwise(F.col("_continent"))
    return joined.withColumn("continent_clean", F.coalesce(region, folded)).drop("_iso2", "_continent")


def parse_registrations(raw: DataFrame, *also: Column) -> DataFrame:
    """Typed and labelled registration rows (no dedup, no exclusion), with the columns in ``also``."""
    return raw.select(
        F.col("id").alias("trip_id"),
        F.col("user_id"),
        parse_time("finished").alias("baseline_date"),
        codes.to_double("registration_basics_age").alias("age"),
        codes.recode("registration_basics_gender", codes.GENDER, numeric=True).alias("gender"),
        country_code("registration_travel_country_identifier").alias("country_iso2c"),
        codes.travel_purpose("registration_travel_travel_purpose").alias("travel_purpose"),
        parse_time("registration_travel_travel_date").alias("travel_date"),
        codes.to_double("registration_travel_travel_duration").alias("travel_duration"),
        codes.recode("registration_health_smoking", codes.SMOKING, numeric=True).alias("smoking_status"),
        chronic_label(CHRONIC_COLUMNS).alias("health_chronic"),
        codes.to_double("latitude").alias("latitude"),
        codes.to_double("longitude").alias("longitude"),
        *also,
    )


def one_per_trip(parsed: DataFrame) -> DataFrame:
    """Per trip id the submission with the earliest finished time (null last)."""
    return first_per_key(parsed, ["trip_id"], nulls_last(F.col("baseline_date")), tiebreak_all=True)


def with_trip_numbers(trips: DataFrame) -> DataFrame:
    """'Trip n' by travel date within user (null dates last, ties by trip id).

    Numbered with the hot-key-safe ``number_within``: a tester account can
    hold a large share of all trips.
    """
    numbered = number_within(
        trips, "user_id",
        [F.col("travel_date").asc_nulls_last(), F.col("trip_id")],
        F.to_date(F.col("travel_date")), out="_pos")
    return numbered.withColumn("trip_number", F.concat(F.lit("Trip "), F.col("_pos").cast("string"))).drop("_pos")


def clean_trips(raw: DataFrame, accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Registration export to one clean row per trip (test accounts removed)."""
    trips = one_per_trip(parse_registrations(raw))
    trips = exclude_test_accounts(trips, accounts)
    trips = with_country(trips, countries)
    return with_trip_numbers(trips).select(*CLEAN_COLUMNS)


def load_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(
        read_export(spark, folder, "trip_registrations"),
        read_table(spark, folder, "test_accounts"),
        read_table(spark, folder, "country_codes"),
    )


def blocked_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations removed as developer or review test accounts."""
    raw = read_export(spark, folder, "trip_registrations").select(F.col("id").alias("trip_id"), "user_id")
    return test_account_rows(raw, read_table(spark, folder, "test_accounts")).distinct()


# ---------------------------------------------------------------- jobs

def _session(spark: SparkSession) -> SparkSession:
    from itinera.session import use_utc
    return use_utc(spark)


def clean_registrations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean registration table, written as Parquet (one row per trip)."""
    from itinera.session import new_output_dir
    from itinera.sources.sinks import write_table
    _session(spark)
    return write_table(load_clean_trips(spark, folder), out or new_output_dir(spark, "registrations"))


def trip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """'Trip n' per user by departure date."""
    _session(spark)
    return load_clean_trips(spark, folder).select("trip_id", "user_id", "travel_date", "trip_number")


def age_group(c: Column | str) -> Column:
    """Age bins 18-38, 39-59, 60+ (inclusive); under 18 or unknown gives null."""
    age = F.col(c) if isinstance(c, str) else c
    return F.when((age >= 18) & (age <= 38), F.lit("18-38")) \
        .when((age >= 39) & (age <= 59), F.lit("39-59")) \
        .when(age >= 60, F.lit("60+"))


def age_groups(spark: SparkSession, folder: str) -> DataFrame:
    _session(spark)
    return load_clean_trips(spark, folder).select("trip_id", "age", age_group("age").alias("age_group"))


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country name and continent of every registration row."""
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations").select(
        "id", country_code("registration_travel_country_identifier").alias("country_iso2c"))
    return with_country(raw, read_table(spark, folder, "country_codes")) \
        .select("id", "country_iso2c", "country_clean", "continent_clean")


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Registration country codes without a country entry or a map name."""
    _session(spark)
    codes_used = read_export(spark, folder, "trip_registrations") \
        .select(country_code("registration_travel_country_identifier").alias("country_iso2c")) \
        .where(F.col("country_iso2c").isNotNull()).distinct()
    cc = F.broadcast(read_table(spark, folder, "country_codes").select(
        F.col("iso2").alias("_iso2"), F.col("name")))
    maps = read_table(spark, folder, "map_names")
    known = maps.select(F.col("name").alias("_n")).union(maps.select(F.col("map_name").alias("_n"))).distinct()
    named = codes_used.join(cc, codes_used["country_iso2c"] == cc["_iso2"], "left")
    named = named.join(F.broadcast(known), named["name"] == known["_n"], "left")
    reason = F.when(F.col("_iso2").isNull(), F.lit("no_code")).when(F.col("_n").isNull(), F.lit("no_map"))
    return named.select("country_iso2c", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def travel_purpose_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw purpose answer and its study category for every registration row."""
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations")
    purpose = F.col("registration_travel_travel_purpose")
    return raw.select(
        "id", purpose.alias("raw_purpose"), codes.travel_purpose(purpose).alias("travel_purpose"),
        purpose.isin(codes.TEST_PURPOSES).alias("test_entry"))


def chronic_condition(spark: SparkSession, folder: str) -> DataFrame:
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations")
    return raw.select("id", chronic_label(CHRONIC_COLUMNS).alias("health_chronic"))


def fix_departure_year(spark: SparkSession, folder: str) -> DataFrame:
    """Departure times with mistyped years repaired from the registration year."""
    from itinera.functions.dates import fix_year
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations")
    return raw.select(
        "id", fix_year(parse_time("registration_travel_travel_date"), parse_time("finished")).alias("travel_date"))


def pseudonymize_keys(spark: SparkSession, folder: str, salt: str = "itinera") -> DataFrame:
    """Salted one-way codes for trip and user ids."""
    from itinera.functions.ids import pseudonymize
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations")
    return raw.select(pseudonymize("id", salt, "trip_id").alias("trip_hash"),
                      pseudonymize("user_id", salt, "user_id").alias("user_hash"))


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Every registration row whose trip id occurs on two or more rows."""
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations").select("id", "finished")
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return raw.join(counts, "id", "inner").select("id", "finished", "copies")


def blocklist_check(spark: SparkSession, folder: str) -> DataFrame:
    _session(spark)
    return blocked_trips(spark, folder).select("trip_id", "user_id")


def first_batch_filter(cutoff: str = "2024-01-01") -> Column:
    """Rows of the first load: finished before the cutoff or unknown."""
    t = parse_time("finished")
    return t.isNull() | (t < F.lit(cutoff).cast("timestamp"))


def merge_registrations(existing: DataFrame, batch: DataFrame, accounts: DataFrame,
                        countries: DataFrame) -> DataFrame:
    """Merge a batch of raw registration rows into the clean trip table.

    ``existing`` is the table of parsed submissions kept so far (one per
    trip).  Per trip id the earliest finished submission over both wins,
    new trips are inserted; test accounts are removed after the merge and
    trip numbers recomputed for users whose trips changed.
    """
    incoming = one_per_trip(parse_registrations(batch))
    merged = one_per_trip(existing.unionByName(incoming))
    kept = exclude_test_accounts(merged, accounts)
    return with_trip_numbers(with_country(kept, countries)).select(*CLEAN_COLUMNS)


def upsert_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Load registrations in two batches (before 2024 / from 2024) and merge.

    The first batch is cleaned and written; the second is merged by trip
    id into it and the merged table written.  The result equals cleaning
    the whole export at once.
    """
    from itinera.session import new_output_dir
    from itinera.sources.sinks import write_table
    _session(spark)
    raw = read_export(spark, folder, "trip_registrations")
    accounts = read_table(spark, folder, "test_accounts")
    countries = read_table(spark, folder, "country_codes")
    base = new_output_dir(spark, "registrations-upsert")
    first = write_table(one_per_trip(parse_registrations(raw.where(first_batch_filter()))), f"{base}/submissions-1")
    merged = merge_registrations(first, raw.where(~first_batch_filter()), accounts, countries)
    written = write_table(merged, f"{base}/trips")
    return written.select("trip_id", "user_id", "baseline_date", "travel_duration", "trip_number")


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL over the raw tables (registered as views under their table
# names, time zone UTC); the tests compare the jobs above with them.

_REGISTRATION_ROWS = """
WITH reg AS (
    SELECT * FROM trip_registrations
    WHERE regexp_matches(coalesce(started, ''), '^\\s*[0-9]{4}-')
)"""

_CLEAN_TRIPS = _REGISTRATION_ROWS + """,
typed AS (
    SELECT id, user_id,
           try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS baseline_date,
           try_cast(trim(registration_travel_travel_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS travel_date,
           try_cast(registration_basics_age AS DOUBLE) AS age
    FROM reg
),
one AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY baseline_date NULLS LAST, user_id, age NULLS FIRST,
                                                         travel_date NULLS FIRST) = 1
),
kept AS (
    SELECT * FROM one o
    WHERE NOT EXISTS (SELECT 1 FROM test_accounts a
                      WHERE a.user_id = o.user_id AND (a.trip_id IS NULL OR a.trip_id = o.id))
)"""

TRIP_NUMBERS_SQL = _CLEAN_TRIPS + """
SELECT id AS trip_id, user_id, travel_date,
       'Trip ' || row_number() OVER (PARTITION BY user_id ORDER BY travel_date NULLS LAST, id) AS trip_number
FROM kept
"""

AGE_GROUPS_SQL = _CLEAN_TRIPS + """
SELECT id AS trip_id, age,
       CASE WHEN age >= 18 AND age <= 38 THEN '18-38'
            WHEN age >= 39 AND age <= 59 THEN '39-59'
            WHEN age >= 60 THEN '60+' END AS age_group
FROM kept
"""

DUPLICATE_REGISTRATIONS_SQL = _REGISTRATION_ROWS + """
SELECT id, finished, copies
FROM (SELECT id, finished, count(*) OVER (PARTITION BY id) AS copies FROM reg)
WHERE copies > 1
"""

CHRONIC_CONDITION_SQL = _REGISTRATION_ROWS + """,
marks AS (
    SELECT id, registration_health_chronics_0 IS NOT NULL AS c0,
           (registration_health_chronics_1 IS NOT NULL)::INT AS c1,
           (registration_health_chronics_2 IS NOT NULL)::INT AS c2,
           (registration_health_chronics_3 IS NOT NULL)::INT AS c3,
           (registration_health_chronics_4 IS NOT NULL)::INT AS c4
    FROM reg
)
SELECT id,
       CASE WHEN c0 THEN 'None'
            WHEN c1 + c2 + c3 + c4 = 1 THEN
                 CASE WHEN c1 = 1 THEN 'High blood pressure' WHEN c2 = 1 THEN 'Diabetes'
                      WHEN c3 = 1 THEN 'Heart diseases' ELSE 'Immunosuppression' END
            ELSE 'Multiple' END AS health_chronic
FROM marks
"""

COUNTRY_LOOKUP_SQL = _REGISTRATION_ROWS + """,
coded AS (SELECT id, upper(trim(registration_travel_country_identifier)) AS code FROM reg)
SELECT r.id, r.code AS country_iso2c, c.name AS country_clean,
       CASE r.code WHEN 'AFRICA' THEN 'Africa' WHEN 'AMERICAS' THEN 'Americas'
                   WHEN 'ASIA' THEN 'Asia' WHEN 'EU' THEN 'Europe'
                   ELSE CASE WHEN c.continent IN ('North America', 'South America') THEN 'Americas'
                             ELSE c.continent END END AS continent_clean
FROM coded r LEFT JOIN country_codes c ON c.iso2 = r.code
"""

BLOCKLIST_CHECK_SQL = _REGISTRATION_ROWS + """
SELECT DISTINCT r.id AS trip_id, r.user_id
FROM reg r JOIN test_accounts a ON a.user_id = r.user_id AND (a.trip_id IS NULL OR a.trip_id = r.id)
"""

FIX_DEPARTURE_YEAR_SQL = _REGISTRATION_ROWS + """,
typed AS (
    SELECT id,
           try_cast(trim(finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS b,
           try_cast(trim(registration_travel_travel_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS t
    FROM reg
)
SELECT id,
       CASE WHEN (year(t) < 2022 OR year(t) > 2025) AND b IS NOT NULL THEN t + to_years(year(b) - year(t))
            ELSE t END AS travel_date
FROM typed
"""


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _purpose_sql(p: str) -> str:
    """Purpose category in SQL, from the same code table and text rules."""
    coded = " ".join(f"WHEN {p} = {_quote(k)} THEN {_quote(v)}" for k, v in codes.PURPOSE_CODES.items())
    texts = " ".join(f"WHEN {p} IN ({', '.join(_quote(t) for t in values)}) THEN {_quote(label)}"
                     for label, values in codes.PURPOSE_TEXT_RULES)
    return f"CASE WHEN {p} IS NULL THEN NULL {coded} {texts} ELSE {p} END"


def _label_sql(text: str, mapping: dict) -> str:
    cases = " ".join(f"WHEN {float(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE try_cast({text} AS DOUBLE) {cases} END"


CLEAN_REGISTRATIONS_SQL = _REGISTRATION_ROWS + f""",
parsed AS (
    SELECT r.id AS trip_id, r.user_id,
           try_cast(trim(r.finished) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS baseline_date,
           try_cast(r.registration_basics_age AS DOUBLE) AS age,
           {_label_sql("r.registration_basics_gender", codes.GENDER)} AS gender,
           upper(trim(r.registration_travel_country_identifier)) AS country_iso2c,
           {_purpose_sql("r.registration_travel_travel_purpose")} AS travel_purpose,
           try_cast(trim(r.registration_travel_travel_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS travel_date,
           try_cast(r.registration_travel_travel_duration AS DOUBLE) AS travel_duration,
           {_label_sql("r.registration_health_smoking", codes.SMOKING)} AS smoking_status,
           CASE WHEN r.registration_health_chronics_0 IS NOT NULL THEN 'None'
                WHEN (r.registration_health_chronics_1 IS NOT NULL)::INT + (r.registration_health_chronics_2 IS NOT NULL)::INT
                     + (r.registration_health_chronics_3 IS NOT NULL)::INT
                     + (r.registration_health_chronics_4 IS NOT NULL)::INT = 1 THEN
                     CASE WHEN r.registration_health_chronics_1 IS NOT NULL THEN 'High blood pressure'
                          WHEN r.registration_health_chronics_2 IS NOT NULL THEN 'Diabetes'
                          WHEN r.registration_health_chronics_3 IS NOT NULL THEN 'Heart diseases'
                          ELSE 'Immunosuppression' END
                ELSE 'Multiple' END AS health_chronic,
           try_cast(r.latitude AS DOUBLE) AS latitude,
           try_cast(r.longitude AS DOUBLE) AS longitude
    FROM reg r
),
one AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (
        PARTITION BY trip_id
        ORDER BY baseline_date NULLS LAST, user_id NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
                 country_iso2c NULLS FIRST, travel_purpose NULLS FIRST, travel_date NULLS FIRST,
                 travel_duration NULLS FIRST, smoking_status NULLS FIRST, health_chronic NULLS FIRST,
                 latitude NULLS FIRST, longitude NULLS FIRST) = 1
),
kept AS (
    SELECT * FROM one o
    WHERE NOT EXISTS (SELECT 1 FROM test_accounts a
                      WHERE a.user_id = o.user_id AND (a.trip_id IS NULL OR a.trip_id = o.trip_id))
)
SELECT k.trip_id, k.user_id, k.baseline_date, k.age, k.gender, k.country_iso2c, c.name AS country_clean,
       CASE k.country_iso2c WHEN 'AFRICA' THEN 'Africa' WHEN 'AMERICAS' THEN 'Americas'
                            WHEN 'ASIA' THEN 'Asia' WHEN 'EU' THEN 'Europe'
                            ELSE CASE WHEN c.continent IN ('North America', 'South America') THEN 'Americas'
                                      ELSE c.continent END END AS continent_clean,
       k.travel_purpose, k.travel_date, k.travel_duration, k.smoking_status, k.health_chronic,
       k.latitude, k.longitude,
       'Trip ' || row_number() OVER (PARTITION BY k.user_id ORDER BY k.travel_date NULLS LAST, k.trip_id)
           AS trip_number
FROM kept k LEFT JOIN country_codes c ON c.iso2 = k.country_iso2c
"""

# Codes with the job's default salt.
PSEUDONYMIZE_KEYS_SQL = _REGISTRATION_ROWS + """
SELECT CASE WHEN id IS NOT NULL THEN substring(sha256('itinera' || 'trip_id' || id), 1, 15) END AS trip_hash,
       CASE WHEN user_id IS NOT NULL THEN substring(sha256('itinera' || 'user_id' || user_id), 1, 15) END AS user_hash
FROM reg
"""

UNMATCHED_COUNTRIES_SQL = _REGISTRATION_ROWS + """,
used AS (
    SELECT DISTINCT upper(trim(registration_travel_country_identifier)) AS country_iso2c FROM reg
    WHERE registration_travel_country_identifier IS NOT NULL
),
named AS (SELECT u.country_iso2c, c.iso2, c.name FROM used u LEFT JOIN country_codes c ON c.iso2 = u.country_iso2c)
SELECT country_iso2c, name,
       CASE WHEN iso2 IS NULL THEN 'no_code' ELSE 'no_map' END AS reason
FROM named
WHERE iso2 IS NULL
   OR NOT EXISTS (SELECT 1 FROM map_names m WHERE m.name = named.name OR m.map_name = named.name)
"""

# Merging the two loads gives the same trips as cleaning the whole export.
UPSERT_REGISTRATIONS_SQL = f"""
WITH clean AS ({CLEAN_REGISTRATIONS_SQL})
SELECT trip_id, user_id, baseline_date, travel_duration, trip_number FROM clean
"""

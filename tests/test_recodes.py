"""Scalar recodes and follow-up labels on worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from itinera.functions.dates import elapsed_days, fix_year, parse_time
from itinera.functions.flags import chronic_label
from itinera.functions.text import json_first, normalize_terms, tag_keywords
from itinera.operators.followups import classify_followups


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


@pytest.mark.parametrize("days,labels", [
    ([7, 30], ["Follow-up 1", "Follow-up 2"]),
    ([7, 8, 60], ["Follow-up 1", "Duplicate", "Duplicate"]),
    ([2, 10, 25], ["Follow-up 1", "Duplicate", "Follow-up 2"]),
    ([46, 50], ["Follow-up 2", "Duplicate"]),
    ([None, 10], ["Follow-up 2", "Follow-up 1"]),
])
def test_followup_labels(spark, days, labels):
    rows = [("t", f"r{i}", dt.datetime(2023, 1, 1) + dt.timedelta(days=i), d) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "trip_id string, response_id string, finished timestamp, d int")
    out = classify_followups(df, "trip_id", "d", ["finished", "response_id"]).orderBy("finished").collect()
    assert [r["follow_up_survey"] for r in out] == labels


def test_treatment_tags(spark):
    df = one_col(spark, ["Imodium and fenistil", None, "nothing", "a restaurant meal"])
    assert column(df, tag_keywords("x")) == [
        "Antidiarrheal, Topical Treatments, Antihistamines", "None", "None", "Natural Remedies"]


def test_diagnosis_terms(spark):
    df = one_col(spark, ["Giardia, SARS-COV-2 (Covid)", "TRUE: Giardia", "Uw diagnose of kies hieronder",
                         "Uw diagnose of kies hieronder, Tungiasis", None])
    assert column(df, normalize_terms(F.col("x"))) == [
        "COVID-19, Giardiasis", " Giardia", "Unknown Diagnosis", "Tungiasis", None]


def test_first_weather_entry(spark):
    df = one_col(spark, ['[{"main":"Rain"}]', ' [{"main":"Clouds","description":"Few Clouds"}]', "{}", "[]",
                         "n/a", None])
    main, desc = json_first("x")
    got = [tuple(r) for r in df.orderBy("i").select(main, desc).collect()]
    assert got == [("rain", ""), ("clouds", "few clouds"), (None, None), (None, None), (None, None), (None, None)]


def test_times_and_years(spark):
    df = one_col(spark, ["2002-05-01T10:00:00.000Z", "2024-02-29 08:00:00+00:00", "2023-07-01T00:00:00", "junk"])
    ref = F.lit(dt.datetime(2023, 3, 1))
    got = column(df, fix_year(parse_time("x"), ref))
    assert got == [dt.datetime(2023, 5, 1, 10), dt.datetime(2024, 2, 29, 8), dt.datetime(2023, 7, 1), None]
    leap = one_col(spark, ["2032-02-29T06:00:00Z"])
    assert column(leap, fix_year(parse_time("x"), ref)) == [dt.datetime(2023, 2, 28, 6)]


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([(0, dt.datetime(2023, 1, 1, 12), dt.datetime(2023, 1, 2, 0))],
                               "i int, a timestamp, b timestamp")
    assert column(df, elapsed_days("a", "b")) == [-1]
    assert column(df, elapsed_days("b", "a")) == [0]


def test_chronic_labels(spark):
    rows = [(0, "x", None, None, None, None), (1, None, "y", None, None, None),
            (2, None, "y", None, "z", None), (3, None, None, None, None, None), (4, None, None, None, None, "w")]
    df = spark.createDataFrame(rows, "i int, c0 string, c1 string, c2 string, c3 string, c4 string")
    assert column(df, chronic_label(["c0", "c1", "c2", "c3", "c4"])) == [
        "None", "High blood pressure", "Multiple", "Multiple", "Immunosuppression"]

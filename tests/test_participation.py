"""Participation and surveillance on small made-up trips with results worked out by hand."""

from datetime import date, datetime

from pyspark.sql import functions as F

from itinera.functions.codes import TEST_PURPOSES, severity_score
from itinera.plans import cohort, surveillance


def test_trips_seen_briefly_count_while_they_are_seen(spark):
    trips = spark.createDataFrame([("x", 2, 9), ("x", None, 2), ("x", None, 5), ("x", 5, 5)],
                                  "place string, days_to_onset int, days_observed int")
    got = {(r["stratum"], r["day"]): tuple(r)[2:] for r in surveillance.survival(trips, "place").collect()}
    assert got == {(s, d): v for s in ("x", "Overall") for d, v in ((2, (4, 1, 1, 0.75)), (5, (2, 1, 1, 0.375)))}


def test_weeks_are_compared_with_earlier_ones_only(spark):
    ill, well = "mild", "none"
    rows = [("a", 6, ill), ("b", 7, well), ("a", 13, well), ("b", 14, ill), ("c", 19, ill), ("c", 20, ill)]
    days = spark.createDataFrame([(t, "Peru", datetime(2024, 5, d, 12), c) for t, d, c in rows],
                                 "trip_id string, country_clean string, finished timestamp, cough string")
    days = days.withColumns({c: F.lit("none") for c in cohort.SYMPTOMS if c != "cough"})
    got = [tuple(r)[1:] for r in surveillance.weekly_excess(days).where("symptom_group = 'respiratory'").orderBy("week").collect()]
    assert got == [(date(2024, 5, 6), "respiratory", 2, 1, None, None), (date(2024, 5, 13), "respiratory", 3, 2, 1.5, 2 / 1.5),
                   (date(2024, 5, 20), "respiratory", 1, 1, 0.6, 1 / 0.6)]


def test_every_way_of_coding_severity_is_read(spark):
    want = {None: 0, "": 0, "false": 0, "0": 0, "true": 1, "1.0": 1, "TRUE: Knee": 1, "3": 3, "5": 5,
            "6": None, "2.5": None, "True": None, "bad": None}
    rows = spark.createDataFrame([(text,) for text in want], "text string")
    assert {r[0]: r[1] for r in rows.select("text", severity_score("text")).collect()} == want

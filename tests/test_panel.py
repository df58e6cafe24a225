"""Trip-day panel on hand-built trips and answers."""

from __future__ import annotations

import datetime as dt

from itinera.plans.panel import build_panel

T = dt.datetime


def trips(spark):
    rows = [
        # trip, user, departure, registered, planned days
        ("A", "u1", T(2023, 3, 1, 10), T(2023, 2, 20), 3.0),
        ("B", "u1", T(2002, 5, 1, 8), T(2023, 4, 20), 2.0),
        ("C", "u2", T(2023, 6, 1, 7), T(2023, 5, 1), 0.0),
        ("c", "u2", T(2023, 6, 1, 7), T(2023, 5, 1), 1.0),
    ]
    return spark.createDataFrame(
        rows, "trip_id string, user_id string, travel_date timestamp, baseline_date timestamp, travel_duration double")


def answers(spark):
    rows = [
        ("A", "u1", T(2023, 3, 1, 12), "mild"),
        ("A", "u1", T(2023, 3, 3, 9), None),
        ("A", "u1", T(2023, 2, 28, 9), "bad"),
        ("C", "u2", T(2023, 6, 2, 9), "none"),
    ]
    return spark.createDataFrame(rows, "trip_id string, user_id string, finished timestamp, nausea string")


def test_panel_rows(spark):
    got = sorted((r["trip_id"], r["finished"], r["answered"], r["nausea"], r["travel_duration"])
                 for r in build_panel(trips(spark), answers(spark)).collect())
    assert got == [
        ("A", T(2023, 3, 1, 12), True, "mild", 3),
        ("A", T(2023, 3, 2, 10), False, None, 3),
        ("A", T(2023, 3, 3, 9), True, None, 3),
        ("B", T(2023, 5, 1, 8), False, None, 2),
        ("B", T(2023, 5, 2, 8), False, None, 2),
        ("C", T(2023, 6, 2, 9), True, "none", 1),
        ("c", T(2023, 6, 1, 7), False, None, 1),
    ]


def test_one_row_per_trip_and_day(spark):
    panel = build_panel(trips(spark), answers(spark))
    days = panel.selectExpr("trip_id", "to_date(finished) AS d").groupBy("trip_id", "d").count()
    assert days.where("count > 1").count() == 0


def test_answer_under_another_user_id_belongs_to_the_trip(spark):
    other = answers(spark).union(spark.createDataFrame(
        [("A", "u9", T(2023, 3, 2, 9), "mild")], "trip_id string, user_id string, finished timestamp, nausea string"))
    rows = build_panel(trips(spark), other).where("trip_id = 'A'").collect()
    assert sorted((r["finished"].day, r["answered"], r["user_id"]) for r in rows) == [
        (1, True, "u1"), (2, True, "u1"), (3, True, "u1")]

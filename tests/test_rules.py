"""Override rules against a plain statement: the matching rule with the highest number wins."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from itinera.operators.rules import apply_rules

START = datetime(2024, 1, 1)


def test_highest_matching_rule_wins(spark):
    rng = random.Random(4)
    rules = []
    for n in range(30):
        first = rng.randint(0, 20)
        rules.append((n, f"u{n % 3}", None if n % 7 == 0 else first, first + rng.randint(-1, 6), None if n % 4 == 0 else f"new{n}"))
    # Half days, so that times equal to a rule's bounds occur.
    rows = [(f"r{i}", f"u{i % 4}", "old", START + timedelta(hours=12 * rng.randint(-4, 60))) for i in range(300)]
    rows.append(("none", "u0", "old", None))

    def text(day):
        return None if day is None else (START + timedelta(days=day)).strftime("%Y-%m-%d")
    want = {}
    for i, user, trip, ts in rows:
        hits = [r for r in rules if ts and r[1] == user and (r[2] is None or START + timedelta(days=r[2]) <= ts)
                and ts <= START + timedelta(days=r[3])]
        trip = max(hits)[4] if hits else trip
        if trip:
            want[i] = trip
    got = apply_rules(
        spark.createDataFrame(rows, "id string, user_id string, trip_id string, finished timestamp"),
        spark.createDataFrame([(n, u, text(a), text(b), t) for n, u, a, b, t in rules],
                              "rule_no long, user_id string, t_from string, t_to string, new_trip_id string")).collect()
    assert len(got) == len(want) and {r["id"]: r["trip_id"] for r in got} == want


def test_rows_of_one_user_stay_spread_over_tasks(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        rows = spark.range(0, 4_000, numPartitions=4).selectExpr(
            "id", "'u1' AS user_id", "'old' AS trip_id", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, id) AS finished")
        rules = spark.createDataFrame([(1, "u1", None, "2024-01-20", "new")],
                                      "rule_no long, user_id string, t_from string, t_to string, new_trip_id string")
        sizes = apply_rules(rows, rules).groupBy(F.spark_partition_id()).count().collect()
        assert [r["count"] for r in sizes] == [1_000] * 4
    finally:
        spark.conf.set(threshold, before)

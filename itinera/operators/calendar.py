"""Calendar densification: one row per trip and expected travel day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.dates import utc_day


def expected_days(trips: DataFrame, start: str, n: str, ts: str) -> DataFrame:
    """Expand each trip to ``start + 0..n-1`` days (time of day kept).

    ``n`` is truncated to a whole number; trips with n < 1 or no start
    expand to nothing.  A lateral ``explode(sequence)``, no cross join.
    """
    days = F.floor(F.col(n)).cast("int")
    usable = trips.where(F.col(start).isNotNull() & (days >= 1))
    return usable.withColumn("_i", F.explode(F.sequence(F.lit(0), days - 1))) \
        .withColumn(ts, F.col(start) + F.make_dt_interval(days=F.col("_i"))) \
        .drop("_i")


def densify_days(answers: DataFrame, trips: DataFrame, key: str, start: str, n: str,
                 ts: str = "finished", flag: str = "answered",
                 join_keys: Sequence[str] | None = None) -> DataFrame:
    """Trip-day panel: every answer plus a row per expected day without one.

    ``answers`` carry the answer columns, ``trips`` the trip constants.
    Answers join their trip on ``join_keys``; calendar rows carry the trip
    constants and null answers.  A calendar row is dropped when its UTC day
    already holds an answer.  The result is hash-partitioned by ``key`` so
    later windows per trip reuse one shuffle.
    """
    join_keys = list(join_keys or [key])
    answered = answers.join(trips, join_keys, "inner").withColumn(flag, F.lit(True))
    calendar = expected_days(trips, start, n, ts).withColumn(flag, F.lit(False))
    both = answered.unionByName(calendar, allowMissingColumns=True).repartition(key)
    has_answer = F.max(F.col(flag)).over(Window.partitionBy(key, utc_day(F.col(ts))))
    return both.withColumn("_has_answer", has_answer) \
        .where(F.col(flag) | ~F.col("_has_answer")).drop("_has_answer")

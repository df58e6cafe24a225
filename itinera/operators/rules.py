"""Manual trip re-assignment rules (user + time range -> trip)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.dates import parse_time


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules with their day bounds as midnight UTC timestamps (null start = open)."""
    return rules.select(
        F.col("rule_no").cast("long").alias("rule_no"),
        F.col("user_id").alias("rule_user"),
        parse_time(F.col("t_from")).alias("rule_from"),
        parse_time(F.col("t_to")).alias("rule_to"),
        F.col("new_trip_id").alias("rule_trip"),
    )


def rule_spans(rules: DataFrame) -> DataFrame:
    """Each user's rules as time spans that don't overlap, with the winning rule's trip.

    A span starts where a rule starts or just after one ends, and lasts to the
    next such point.  The rules are few, typed by hand, so joining them to
    their own spans is cheap.
    """
    r = prepare_rules(rules).withColumn("rule_from", F.coalesce("rule_from", F.lit("0001-01-01").cast("timestamp")))
    points = F.explode(F.array("rule_from", F.expr("rule_to + INTERVAL 1 MICROSECOND")))
    spans = r.select(F.col("rule_user").alias("span_user"), points.alias("span_from")).distinct()
    spans = spans.withColumn(
        "span_to", F.lead("span_from").over(Window.partitionBy("span_user").orderBy("span_from")))
    covering = spans.join(r, (F.col("span_user") == F.col("rule_user")) & (F.col("rule_from") <= F.col("span_from"))
                          & (F.col("span_from") <= F.col("rule_to")))
    return covering.groupBy("span_user", "span_from", "span_to").agg(
        F.max(F.struct("rule_no", "rule_trip")).alias("rule"))


def apply_rules(df: DataFrame, rules: DataFrame, user: str = "user_id", ts: str = "finished",
                key: str = "trip_id") -> DataFrame:
    """Re-assign ``key`` of rows matched by a rule; the highest rule_no wins.

    A rule matches rows of its user with from <= ts <= to.  The winning
    rule's trip replaces ``key``; a winning rule without a trip drops the
    row.  Spans of a user don't overlap, so one join is enough.  The spans go
    to every task and the rows stay where they are: gathered by user, those
    of a tester with a tenth of all answers would fill one task's memory.
    """
    spans = F.broadcast(rule_spans(rules))
    matched = df.join(spans, (df[user] == spans["span_user"]) & (spans["span_from"] <= df[ts])
                      & (df[ts] < spans["span_to"]), "left")
    kept = matched.where(F.col("rule").isNull() | F.col("rule.rule_trip").isNotNull())
    return kept.withColumn(key, F.when(F.col("rule").isNotNull(), F.col("rule.rule_trip")).otherwise(F.col(key))) \
        .select(*df.columns)

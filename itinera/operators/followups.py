"""Follow-up questionnaire labelling (Follow-up 1 / Follow-up 2 / Duplicate)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST, SECOND, DUPLICATE = "Follow-up 1", "Follow-up 2", "Duplicate"


def classify_followups(df: DataFrame, key: str, days: str, order: Sequence[str],
                       out: str = "follow_up_survey") -> DataFrame:
    """Label follow-ups of each key from d = days after the trip's last day.

    Scanning rows in order: 4 <= d <= 21 takes label 1 when unused, else
    Duplicate; 21 < d <= 45 the same with label 2; any other d (null
    included) takes the nearer target (|d-7| < |d-30| gives 1, else 2) only
    when no label is used yet, else Duplicate.

    As windows: only band rows and the key's first row can take a label
    (after the first row some label is always used); the first such row of
    each class gets it.
    """
    d = F.col(days)
    band = F.when((d >= 4) & (d <= 21), F.lit(1)).when((d > 21) & (d <= 45), F.lit(2))
    nearest = F.when(F.abs(d - 7) < F.abs(d - 30), F.lit(1)).otherwise(F.lit(2))
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn("_first", F.row_number().over(w) == 1)
    ranked = ranked.withColumn("_class", F.when(band.isNotNull(), band).when(F.col("_first"), nearest))
    wc = Window.partitionBy(key, "_class").orderBy(*order)
    ranked = ranked.withColumn("_k", F.row_number().over(wc))
    label = F.when(F.col("_class").isNotNull() & (F.col("_k") == 1),
                   F.when(F.col("_class") == 1, F.lit(FIRST)).otherwise(F.lit(SECOND))).otherwise(F.lit(DUPLICATE))
    return ranked.withColumn(out, label).drop("_first", "_class", "_k")

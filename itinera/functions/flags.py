"""Row-wise flags and one-of-N labels over answer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Joint names of the eight swelling points, in answer order.
JOINTS = ["Shoulder", "Elbow", "Wrist", "Fingers", "Hip", "Knee", "Ankle", "Toes"]

# Chronic conditions of answers 1-4 (answer 0 means no condition).
CHRONIC = ["High blood pressure", "Diabetes", "Heart diseases", "Immunosuppression"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_true(conds: Sequence[Column]) -> Column:
    total = None
    for c in conds:
        x = F.coalesce(c, F.lit(False)).cast("int")
        total = x if total is None else total + x
    return total


def one_of_n(marks: Sequence[Column], labels: Sequence[str], none: str = "None",
             multiple: str = "Multiple") -> Column:
    """``none`` when no mark is set, the label of the single mark, else ``multiple``."""
    n = count_true(marks)
    expr = F.when(n == 0, F.lit(none))
    for m, label in zip(marks, labels):
        expr = expr.when((n == 1) & F.coalesce(m, F.lit(False)), F.lit(label))
    return expr.otherwise(F.lit(multiple))


def chronic_label(cols: Sequence[Column | str]) -> Column:
    """Chronic-condition label from the five presence answers.

    Answer 0 present: 'None'.  Exactly one of answers 1-4 present: its
    condition.  Anything else, all five empty included: 'Multiple'.
    """
    present = [_col(c).isNotNull() for c in cols]
    n = count_true(present[1:])
    expr = F.when(present[0], F.lit("None"))
    for p, label in zip(present[1:], CHRONIC):
        expr = expr.when((n == 1) & p, F.lit(label))
    return expr.otherwise(F.lit("Multiple"))


def all_zero(values: Sequence[Column]) -> Column:
    """True when every value is numerically 0 (nulls are not 0)."""
    cond = None
    for v in values:
        z = F.coalesce(v == F.lit(0.0), F.lit(False))
        cond = z if cond is None else (cond & z)
    return cond


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))

"""Time parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """ISO-8601 text to timestamp; no offset means UTC, unparsable gives null.

    Accepts 'T' or a blank between date and time, fractions of a second,
    'Z' and numeric offsets.  Text without an offset gets 'Z' so that the
    instant never depends on the session time zone.
    """
    text = F.trim(_col(c))
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    has_time = text.rlike(r"[T ][0-9]{2}:[0-9]{2}")
    zoned = F.when(has_zone | ~has_time, text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def parse_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' (or a longer ISO text) to date; unparsable gives null."""
    return F.to_date(parse_time(_col(c)))


def utc_day(c: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def fix_year(ts: Column | str, ref: Column | str, lo: int = 2022, hi: int = 2025) -> Column:
    """Replace a year outside [lo, hi] by the year of ``ref``.

    Month, day and time of day stay; 29 February in a non-leap target year
    becomes 28 February.  Unchanged when ``ref`` is null.
    """
    t = _col(ts)
    r = _col(ref)
    years = F.year(utc_day(r)) - F.year(utc_day(t))
    moved = F.add_months(utc_day(t), years * 12)
    time_of_day = F.unix_micros(t) - F.unix_micros(F.to_timestamp(utc_day(t)))
    shifted = F.timestamp_micros(F.unix_micros(F.to_timestamp(moved)) + time_of_day)
    out_of_range = (F.year(utc_day(t)) < lo) | (F.year(utc_day(t)) > hi)
    return F.when(out_of_range & r.isNotNull(), shifted).otherwise(t)


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole days elapsed, floored (-0.5 days gives -1)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(DAY_MICROS)).cast("int")

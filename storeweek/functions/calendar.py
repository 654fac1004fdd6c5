"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def is_leap_year(date: Column) -> Column:
    """Full Gregorian rule: divisible by 4 and not by 100, or divisible by 400."""
    y = F.year(date)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def unix_day(date: Column) -> Column:
    """Days since 1970-01-01, for range frames over weeks."""
    return F.unix_date(date)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_days_between(date: Column, ts: Column) -> Column:
    """Whole days, rounded down, from midnight UTC of ``date`` to the instant ``ts``."""
    micros = F.unix_micros(ts) - F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")

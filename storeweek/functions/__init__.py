"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from storeweek.functions.parse import (
    parse_int,
    parse_date,
    parse_amount,
    parse_measure,
    normalize_flag,
    is_missing_text,
)
from storeweek.functions.calendar import is_leap_year, utc_date, whole_days_between, unix_day
from storeweek.functions.money import (
    sum_null_as_zero,
    ratio_or_zero,
    money_mean,
    safe_ratio,
    total_markdown,
)

__all__ = [
    "parse_int",
    "parse_date",
    "parse_amount",
    "parse_measure",
    "normalize_flag",
    "is_missing_text",
    "is_leap_year",
    "utc_date",
    "whole_days_between",
    "unix_day",
    "sum_null_as_zero",
    "ratio_or_zero",
    "money_mean",
    "safe_ratio",
    "total_markdown",
]

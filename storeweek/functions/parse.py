"""Typed parsing of the text fields of the landed CSV lines.

Every parser trims blanks first and returns null for text it cannot read,
never raising, so one broken field cannot fail a job under ANSI mode.
Validation happens with anchored regular expressions before any cast, which
keeps the accepted forms exact and independent of Spark's lenient casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accepted text forms. \z is the very end, while $ would also match before a final line break.
INT_PATTERN = r"^-?[0-9]+\z"
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
MEASURE_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, type_name: str = "bigint") -> Column:
    """The integer the trimmed text spells, else null (also on overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t).try_cast(type_name)


def parse_date(c: Column | str) -> Column:
    """A day-first ``d/M/yyyy`` date, else an ISO ``yyyy-MM-dd`` one, else null.

    Impossible calendar dates such as 31/02 or month 13 give null.
    """
    t = F.trim(_col(c))
    # The pattern check fixes the accepted shapes (four-digit year, one- or
    # two-digit day and month); the cast then rejects impossible dates. It reads
    # year-month-day text several times faster than a date format is read.
    year_first = F.regexp_replace(t, DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.when(t.rlike(DAY_FIRST_PATTERN), year_first.try_cast("date")).when(
        t.rlike(ISO_DATE_PATTERN), t.try_cast("date")
    )


def parse_amount(c: Column | str) -> Column:
    """Plain decimal text with at most two decimals as an exact amount, else null.

    ``NA``, empty, comma-grouped and broken text are null; negatives and zero stay.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t).try_cast(MONEY)


def parse_measure(c: Column | str) -> Column:
    """Decimal number text as a double, else null (``NA``, ``NaN``, empty, decimal
    commas and broken text); 0 stays 0, so NaN never reaches a comparison."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MEASURE_PATTERN), t).try_cast("double")


def normalize_flag(c: Column | str) -> Column:
    """1 when the text, ignoring case and blanks, is ``true`` or ``1``; else 0."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin("true", "1"), F.lit(1)).otherwise(F.lit(0))


def is_missing_text(c: Column | str, *tokens: str) -> Column:
    """True when the field is null, empty after trimming, or one of ``tokens``."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | t.isin(*tokens)

"""Money arithmetic: sums stay exact decimals and are turned into doubles last."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")


def sum_null_as_zero(*cols: Column | str) -> Column:
    """Adds columns, a null counting as 0 (decimal precision grows by one per term)."""
    terms = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)) for c in cols]
    return reduce(lambda a, b: a + b, terms)


def total_markdown() -> Column:
    """The five promotional markdowns of a features row, nulls as 0: decimal(22,2)."""
    return sum_null_as_zero(*MARKDOWNS).cast("decimal(22,2)")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """0 when the denominator is null or 0; else the quotient as a double."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when either is null or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def money_mean(c: Column) -> Column:
    """Mean of the non-null values as a double: the exact sum divided by the count.

    Null when all values are null.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))

"""Cleaning: from landed text lines to typed warehouse rows.

Typing happens once, here, with the parsers of ``storeweek.functions``: a
field that cannot be read becomes null instead of failing the job, and the
row is kept so that the quality report can count it. Whole-row duplicates are
removed after typing, so ``100.5`` and ``100.50`` are the same amount. Cleaning
a clean table again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.functions import normalize_flag, parse_amount, parse_date, parse_int, parse_measure

TASK_LINES = 250_000  # landed lines in a partition of a large feed, on average


def typed_sales_columns(df: DataFrame) -> list[Column]:
    """The five typed sales columns of a frame of text (or already typed) fields."""
    return [
        parse_int(F.col("store").cast("string"), "bigint").alias("store"),
        parse_int(F.col("dept").cast("string"), "int").alias("dept"),
        _date_or_parse("date", df).alias("date"),
        parse_amount(F.col("weekly_sales").cast("string")).alias("weekly_sales"),
        normalize_flag(F.col("isholiday").cast("string")).alias("isholiday"),
    ]


def _date_or_parse(name: str, df: DataFrame) -> Column:
    # An already typed date column passes through unchanged.
    if dict(df.dtypes).get(name) == "date":
        return F.col(name)
    return parse_date(F.col(name))


def _measure_or_parse(name: str, df: DataFrame) -> Column:
    # So does an already typed measure, whose text form may have an exponent.
    if dict(df.dtypes).get(name) == "double":
        return F.col(name)
    return parse_measure(F.col(name).cast("string"))


def type_sales_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type each line's sales fields, keeping the named extra columns (e.g. lineage)."""
    return lines.select(*[F.col(k) for k in keep], *typed_sales_columns(lines))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Type every field, normalise the holiday flag and drop whole-row duplicates.

    ``raw`` holds the text columns store, dept, date, weekly_sales, isholiday
    (any other column, such as lineage, is not data and is dropped). Rows with
    nulls and rows sharing (store, dept, date) with another amount all stay.
    The distinct is a hash aggregate: duplicates are removed map-side before
    the shuffle, and rows spread over all five columns, so no key is hot.
    """
    return raw.select(*typed_sales_columns(raw)).distinct()


def partitions_for(spark: SparkSession, lines: int) -> tuple[int, ...]:
    """The number of partitions for a feed of so many lines, or none where Spark's own choice is fine enough.

    Partitions of large feeds grow in number and not in size, since aggregates and joins hold the rows of a partition in memory.
    """
    tasks = lines // TASK_LINES
    return (tasks,) if tasks > spark.sparkContext.defaultParallelism else ()


def distinct_rows(typed: DataFrame, lines: int) -> DataFrame:
    """The distinct rows of a typed feed of so many ``lines``.

    Rows of large feeds are dealt out first: a distinct that begins in the reading tasks holds all rows of a file part there.
    """
    spread = partitions_for(typed.sparkSession, lines)
    return (typed.repartition(*spread, *typed.columns) if spread else typed).distinct()


def distinct_by_store_week(typed: DataFrame, lines: int) -> DataFrame:
    """The distinct rows of a typed feed of so many ``lines``, each store-week in one partition.

    Equal rows share a store-week, so they meet, and grouping or joining on store and date needs no further shuffle. For a
    join, give both sides the same ``lines``: with different numbers of partitions, one side would move again.
    """
    return typed.repartition(*partitions_for(typed.sparkSession, lines), "store", "date").distinct()


def clean_store_weeks(raw: DataFrame, columns: list[Column], lines: int | None = None) -> DataFrame:
    """The distinct clean rows that have a store and a date, each store-week in one partition.

    ``columns`` are the typed columns of the feed; ``lines`` is as in ``distinct_by_store_week``, by default those of the feed.
    Rows without one of the two go first: all of them would land in few partitions.
    """
    typed = raw.select(*columns).where(F.col("store").isNotNull() & F.col("date").isNotNull())
    return distinct_by_store_week(typed, raw.count() if lines is None else lines)


def typed_feature_columns(df: DataFrame) -> list[Column]:
    cols = [
        parse_int(F.col("store").cast("string"), "bigint").alias("store"),
        _date_or_parse("date", df).alias("date"),
    ]
    for name in ("temperature", "fuel_price"):
        cols.append(_measure_or_parse(name, df).alias(name))
    for i in range(1, 6):
        cols.append(parse_amount(F.col(f"markdown{i}").cast("string")).alias(f"markdown{i}"))
    for name in ("cpi", "unemployment"):
        cols.append(_measure_or_parse(name, df).alias(name))
    cols.append(normalize_flag(F.col("isholiday").cast("string")).alias("isholiday"))
    return cols


def type_feature_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*[F.col(k) for k in keep], *typed_feature_columns(lines))


def clean_features(raw: DataFrame) -> DataFrame:
    """Type the twelve feature fields and drop whole-row duplicates.

    Measures that cannot be read (NA, NaN, decimal commas, broken text) are
    null; 0 stays 0. Rows sharing (store, date) with other values all stay.
    """
    return raw.select(*typed_feature_columns(raw)).distinct()


def normalize_type(c: Column) -> Column:
    """Store format trimmed and upper-cased; empty text becomes null."""
    t = F.upper(F.trim(c))
    return F.when(t != "", t)


def clean_stores(raw: DataFrame) -> DataFrame:
    """One current row per store from the exported store dimension.

    The row with the latest ``updated_at`` wins; ties go to the greatest type,
    then the greatest size, nulls counting lowest. This is a max over a struct,
    which Spark aggregates partially on each partition, so a store with many
    versions never gathers in one place.
    """
    typed = raw.select(
        F.col("store").cast("bigint").alias("store"),
        normalize_type(F.col("type")).alias("type"),
        F.col("size").cast("bigint").alias("size"),
        F.col("updated_at"),
    )
    latest = typed.groupBy("store").agg(F.max(F.struct("updated_at", "type", "size")).alias("r"))
    return latest.select("store", "r.type", "r.size", "r.updated_at")


"""Declared schemas of the landed feeds and the clean warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

SALES_FIELDS = ("store", "dept", "date", "weekly_sales", "isholiday")
FEATURE_FIELDS = (
    "store",
    "date",
    "temperature",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
    "isholiday",
)
FEATURE_MEASURES = FEATURE_FIELDS[2:11]
LINEAGE_FIELDS = ("file_path", "line_no", "arrived_at")


def text_schema(fields) -> StructType:
    """All-text schema for reading CSV files without inference."""
    return StructType([StructField(f, StringType(), True) for f in fields])


def landed_lines_schema(fields) -> StructType:
    """Schema of a feed of landed lines: lineage columns plus text fields."""
    return StructType(
        [StructField("file_path", StringType(), False), StructField("line_no", IntegerType(), False)]
        + [StructField(f, StringType(), True) for f in fields]
        + [StructField("arrived_at", TimestampType(), False)]
    )


CLEAN_SALES = StructType(
    [
        StructField("store", LongType()),
        StructField("dept", IntegerType()),
        StructField("date", DateType()),
        StructField("weekly_sales", MONEY),
        StructField("isholiday", IntegerType(), False),
    ]
)

CLEAN_FEATURES = StructType(
    [
        StructField("store", LongType()),
        StructField("date", DateType()),
        StructField("temperature", DoubleType()),
        StructField("fuel_price", DoubleType()),
    ]
    + [StructField(f"markdown{i}", MONEY) for i in range(1, 6)]
    + [
        StructField("cpi", DoubleType()),
        StructField("unemployment", DoubleType()),
        StructField("isholiday", IntegerType(), False),
    ]
)

CLEAN_STORES = StructType(
    [
        StructField("store", LongType(), False),
        StructField("type", StringType()),
        StructField("size", LongType()),
        StructField("updated_at", TimestampType()),
    ]
)

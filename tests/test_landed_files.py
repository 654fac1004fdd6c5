"""Reading delivered CSV files as they are. All lines here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeweek.functions import parse_date, parse_int
from storeweek.operators import clean

HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday\n"


def test_cleaning_typed_features_again_keeps_every_value(spark):
    names = ["store", "date", "temperature", "fuel_price", *[f"markdown{i}" for i in range(1, 6)], "cpi", "unemployment", "isholiday"]
    raw = spark.createDataFrame([("1", "1/3/2019", "0.0005", "12345678.9", "1", "2", "3", "4", "5.5", "200", "8.0", "TRUE")], names)
    once = clean.clean_features(raw)
    assert once.collect() == clean.clean_features(once).collect() and once.first().temperature == 0.0005


def test_a_final_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(parse_date(F.lit("2019-03-01\n")).alias("d"), parse_int(F.lit("5\n")).alias("i")).first()
    assert row.d is None and row.i is None

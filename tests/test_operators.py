"""Operators checked against brute force on small made-up rows."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pandas as pd
from pyspark.sql import functions as F

from storeweek.operators import reports
from storeweek.operators.ranking import rank_desc


def test_bucketed_rank_equals_competition_rank(spark):
    rng = random.Random(5)
    rows = []
    for group in (2019, 2020, 2021):
        n = rng.randint(1, 400)
        for store in range(n):
            # few distinct values, so ties are common and cross bucket edges
            rows.append((group, store, decimal.Decimal(rng.choice([-5, 0, 1, 2, 2, 3, 50, 50, 1000])) / 4))
    df = spark.createDataFrame(rows, "year int, store bigint, total decimal(28,2)")
    got = {(r["year"], r["store"]): (r["rank"], r["group_size"]) for r in rank_desc(df, "year", "total", buckets=8).collect()}
    pdf = pd.DataFrame(rows, columns=["year", "store", "total"])
    pdf["total"] = pdf["total"].astype(float)
    pdf["rank"] = pdf.groupby("year")["total"].rank(method="min", ascending=False).astype(int)
    pdf["size"] = pdf.groupby("year")["total"].transform("size")
    for r in pdf.itertuples():
        assert got[(r.year, r.store)] == (r.rank, r.size)


def test_weekly_winner_ties_and_null_totals(spark):
    d1, d2 = dt.date(2024, 1, 5), dt.date(2024, 1, 12)
    rows = [
        (3, 1, d1, decimal.Decimal("10.00")),
        (2, 1, d1, decimal.Decimal("4.00")),
        (2, 2, d1, decimal.Decimal("6.00")),
        (1, 1, d2, None),
        (5, 1, d2, decimal.Decimal("-1.00")),
        (4, 1, d2, None),
    ]
    sales = spark.createDataFrame(rows, "store bigint, dept int, date date, weekly_sales decimal(18,2)").withColumn(
        "isholiday", F.lit(0)
    )
    got = [tuple(r) for r in reports.weekly_top_store(sales).collect()]
    # 10 = 4 + 6: store 2 wins the tie; a null total ranks below a negative one
    assert got == [(d1, 2, decimal.Decimal("10.00")), (d2, 5, decimal.Decimal("-1.00"))]


def test_week_gaps_on_and_off_the_weekly_grid(spark):
    from storeweek.operators import analysis

    d = dt.date(2024, 1, 5)
    rows = [
        # store 1, dept 1: weeks 0, 1 and 4 -> two missing weeks
        (1, 1, d, decimal.Decimal("1.00")),
        (1, 1, d + dt.timedelta(days=7), decimal.Decimal("1.00")),
        (1, 1, d + dt.timedelta(days=28), decimal.Decimal("1.00")),
        (1, 1, d + dt.timedelta(days=28), decimal.Decimal("2.00")),
        # store 1, dept 2: a date three days off the grid -> undefined
        (1, 2, d, decimal.Decimal("1.00")),
        (1, 2, d + dt.timedelta(days=10), decimal.Decimal("1.00")),
        # a single week
        (2, 1, d, None),
    ]
    sales = spark.createDataFrame(rows, "store bigint, dept int, date date, weekly_sales decimal(18,2)").withColumn(
        "isholiday", F.lit(0)
    )
    got = {(r["store"], r["dept"]): (r["n_weeks"], r["n_missing"]) for r in analysis.store_dept_week_gaps(sales).collect()}
    assert got == {(1, 1): (3, 2), (1, 2): (2, None), (2, 1): (1, 0)}

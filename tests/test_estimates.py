"""Estimates and learned answers, checked by the properties they promise:
rank error of the median, error of the distinct counts, sampling error, the
k-means fixed point, and a held-out accuracy better than the mean baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeweek.operators import analysis, estimates, learning, reports
from storeweek.plans import inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_sales(spark):
    return inputs.sales(spark, data_dir("sf0.01")).persist()


def test_approx_median_within_rank_error(spark, mid_sales):
    got = {r["dept"]: (r["n"], r["median_sales"]) for r in estimates.approx_dept_median_sales(mid_sales).collect()}
    amounts = (
        mid_sales.where(F.col("dept").isNotNull() & F.col("weekly_sales").isNotNull())
        .groupBy("dept")
        .agg(F.sort_array(F.collect_list(F.col("weekly_sales").cast("double"))).alias("v"))
        .collect()
    )
    assert amounts
    for row in amounts:
        v = np.array(row["v"])
        n, med = got[row["dept"]]
        assert n == len(v)
        m = float(med)
        below = int((v < m).sum())
        at_most = int((v <= m).sum())
        # some rank of the value (ties counted either way) lies within 1% of n/2
        assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n


def test_approx_distinct_counts_within_bound(spark, mid_sales):
    exact = {r["dept"]: r for r in analysis.dept_store_coverage(mid_sales.where(F.col("store").isNotNull() & F.col("date").isNotNull())).collect()}
    exact_sw = {
        r["dept"]: r["c"]
        for r in mid_sales.where(F.col("dept").isNotNull() & F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("dept")
        .agg(F.count_distinct("store").alias("s"), F.count_distinct("store", "date").alias("c"))
        .collect()
    }
    exact_s = {
        r["dept"]: r["s"]
        for r in mid_sales.where(F.col("dept").isNotNull() & F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("dept")
        .agg(F.count_distinct("store").alias("s"))
        .collect()
    }
    assert exact
    for r in estimates.approx_stores_per_dept(mid_sales).collect():
        s, sw = exact_s[r["dept"]], exact_sw[r["dept"]]
        assert abs(r["approx_stores"] - s) <= max(2, 0.1 * s)
        assert abs(r["approx_store_weeks"] - sw) <= max(2, 0.1 * sw)


def test_sampled_totals_close_for_large_years(spark):
    sales = inputs.sales(spark, data_dir("sf0.1"))
    exact = {
        r["year"]: (r["n"], float(r["t"]))
        for r in sales.where(F.col("date").isNotNull() & F.col("weekly_sales").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("weekly_sales").alias("t"))
        .collect()
    }
    est = {r["year"]: r for r in estimates.sampled_total_sales(sales).collect()}
    checked = 0
    for year, (n, t) in exact.items():
        if n >= 100_000:
            checked += 1
            assert abs(est[year]["est_total"] - t) <= 0.2 * abs(t)
    for year, r in est.items():
        assert r["n_sampled"] <= exact[year][0]


def test_smoothing_matches_recursion(spark):
    sales = spark.createDataFrame(
        [(1, 1, "2024-01-05", "10.00"), (1, 2, "2024-01-05", "5.00"), (1, 1, "2024-01-12", "20.00"),
         (1, 1, "2024-01-26", "-4.00"), (2, 1, "2024-01-05", "7.00")],
        "store bigint, dept int, date string, weekly_sales string",
    ).select("store", "dept", F.to_date("date").alias("date"), F.col("weekly_sales").cast("decimal(18,2)").alias("weekly_sales"), F.lit(0).alias("isholiday"))
    got = {r["store"]: r for r in estimates.sales_smoothing_forecast(sales).collect()}
    level = 15.0
    for x in (20.0, -4.0):
        level = 0.3 * x + 0.7 * level
    assert got[1]["n_weeks"] == 3 and math.isclose(got[1]["forecast"], level, rel_tol=1e-12)
    assert str(got[1]["forecast_date"]) == "2024-02-02"
    assert got[2]["forecast"] == 7.0


def test_store_segments_fixed_point(spark):
    sales = inputs.sales(spark, data_dir("sf0.1"))
    rows = learning.store_segments(sales).collect()
    assert rows
    pts = np.array([[r["x1"], r["x2"]] for r in rows])
    seg = np.array([r["segment"] for r in rows])
    k = min(4, len(rows))
    assert set(seg.tolist()) == set(range(k))
    centres = np.array([pts[seg == j].mean(axis=0) for j in range(k)])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = d[np.arange(len(rows)), seg]
    assert (own <= d.min(axis=1) + 1e-9).all()
    # standardised inputs
    assert abs(pts[:, 0].mean()) < 1e-9 and abs(pts[:, 0].std() - 1) < 1e-9


def test_weekly_sales_model_beats_mean_baseline(spark):
    folder = data_dir("sf0.01")
    s, f, t = inputs.sales(spark, folder), inputs.features(spark, folder), inputs.stores(spark, folder)
    swf = reports.sales_with_features(s, f)
    pred = learning.weekly_sales_model(swf, t).persist()
    assert pred.where(F.col("predicted").isNull()).count() == 0
    rows = learning.model_rows(swf, t)
    train = rows.where(F.col("yr") < 2024)
    sd = train.groupBy("store", "dept").agg(F.avg("y").alias("m_sd"))
    dm = train.groupBy("dept").agg(F.avg("y").alias("m_d"))
    base = pred.join(sd, ["store", "dept"], "left").join(dm, "dept", "left")
    mae = base.agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.coalesce("m_sd", "m_d"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n_test = rows.where(F.col("yr") == 2024).count()
    assert mae["n"] == n_test > 0
    assert mae["model"] < mae["baseline"]

"""Fast estimates: approximate quantiles and distinct counts, sampling, and an
exponential-smoothing forecast.

The approximate aggregates are mergeable sketches (quantile summaries and
HyperLogLog++), so they combine partially on each partition like any sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.operators import reports

# Relative standard deviation of the HyperLogLog++ distinct-count sketches; a
# 10% error bound is then ten standard errors away.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_dept_median_sales(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median department-week amount per department (rank error <= n / accuracy)."""
    s = sales.where(F.col("dept").isNotNull() & F.col("weekly_sales").isNotNull())
    return s.groupBy("dept").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("weekly_sales", 0.5, accuracy).cast("decimal(18,2)").alias("median_sales"),
    )


def approx_stores_per_dept(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct stores and store-weeks carrying each department."""
    s = sales.where(F.col("dept").isNotNull() & F.col("store").isNotNull() & F.col("date").isNotNull())
    return s.groupBy("dept").agg(
        F.approx_count_distinct("store", rsd).alias("approx_stores"),
        F.approx_count_distinct(F.struct("store", "date"), rsd).alias("approx_store_weeks"),
    )


SAMPLE_SCALE = 1_000_000


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of
    the row's own values rather than by its position, so a task rerun after an
    executor loss keeps exactly the same rows."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(SAMPLE_SCALE))
    return df.where(h < F.lit(int(round(fraction * SAMPLE_SCALE))))


def sampled_total_sales(sales: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Yearly chain-wide sales estimated from a uniform one-in-1/fraction sample of
    clean rows (whole-row distinct, so every row has its own hash)."""
    s = sales.where(F.col("date").isNotNull() & F.col("weekly_sales").isNotNull())
    kept = sample_rows(s, fraction, seed)
    return kept.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.sum("weekly_sales").cast("double") / F.lit(fraction)).alias("est_total"),
    )


def sales_smoothing_forecast(sales: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next-week forecast per store by simple exponential smoothing of its weekly totals.

    The level after week n is sum_i w_i x_i with w_1 = (1-a)^(n-1) and
    w_i = a (1-a)^(n-i) for i > 1, so the recursion becomes one window
    (row number and series length per store) and one weighted sum, all
    JVM-side. A store's window holds one row per week.
    """
    w = reports.store_week_totals(sales).where(F.col("total_sales").isNotNull()).select(
        "store", "date", F.col("total_sales").cast("double").alias("x")
    )
    series = Window.partitionBy("store")
    ordered = series.orderBy("date")
    indexed = w.select(
        "store",
        "date",
        "x",
        F.row_number().over(ordered).alias("i"),
        F.count(F.lit(1)).over(series).alias("n"),
    )
    keep = F.lit(1.0 - alpha)
    weight = F.when(F.col("i") == 1, F.pow(keep, F.col("n") - 1)).otherwise(
        F.lit(alpha) * F.pow(keep, F.col("n") - F.col("i"))
    )
    return indexed.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.max("date").alias("last_date"),
        F.date_add(F.max("date"), 7).alias("forecast_date"),
        F.sum(weight * F.col("x")).alias("forecast"),
    )

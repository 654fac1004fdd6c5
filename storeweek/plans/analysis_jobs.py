"""Jobs of the analyses beyond the weekly report: trends, rankings, coverage,
conditions and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeweek.operators import analysis, estimates, learning, reports
from storeweek.plans import inputs
from storeweek.session import scratch_root
from storeweek.sources import feeds
from storeweek.sources.warehouse import write_dataset


def yoy_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.yoy_store_growth(inputs.sales(spark, folder))


def rolling_sales_4w(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rolling_sales_4w(inputs.sales(spark, folder))


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.week_over_week_change(inputs.sales(spark, folder))


def feature_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.feature_gap_fill(inputs.features(spark, folder))


def cpi_adjusted_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.cpi_adjusted_sales(inputs.sales(spark, folder), inputs.features(spark, folder))


def fuel_price_weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fuel_price_weekly_stats(inputs.features(spark, folder))


def unemployment_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.unemployment_band_sales(inputs.sales(spark, folder), inputs.features(spark, folder))


def store_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.store_rank_by_year(inputs.sales(spark, folder))


def dept_store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.dept_store_coverage(inputs.sales(spark, folder), feeds.sales_feed(spark, folder).count())


def sales_rollup_type_store(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_rollup_type_store(inputs.sales(spark, folder), inputs.stores(spark, folder))


def sales_per_square_foot(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_per_square_foot(inputs.sales(spark, folder), inputs.stores(spark, folder))


def top_store_depts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_store_depts(inputs.sales(spark, folder))


def markdown_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.markdown_monthly_totals(inputs.features(spark, folder))


def store_dept_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.store_dept_week_gaps(inputs.sales(spark, folder))


def sales_anomaly_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_anomaly_weeks(inputs.sales(spark, folder))


def holiday_lift_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.holiday_lift_by_store(inputs.sales(spark, folder))


def store_type_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.store_type_sales(inputs.sales(spark, folder), inputs.stores(spark, folder))


def dept_share_of_store(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.dept_share_of_store(inputs.sales(spark, folder))


def dept_seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.dept_seasonal_index(inputs.sales(spark, folder))


def approx_dept_median_sales(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_dept_median_sales(inputs.sales(spark, folder))


def approx_stores_per_dept(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_stores_per_dept(inputs.sales(spark, folder))


def sampled_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sampled_total_sales(inputs.sales(spark, folder))


def sales_smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sales_smoothing_forecast(inputs.sales(spark, folder))


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    return learning.store_segments(inputs.sales(spark, folder))


def weekly_sales_model(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.sales_with_features(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder))
    known = write_dataset(rows, scratch_root(spark, "model-rows"))  # read by every step of the fit
    return learning.weekly_sales_model(known, inputs.stores(spark, folder))


def dept_offer_lift(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.dept_offer_lift(inputs.sales(spark, folder), inputs.features(spark, folder))


def fuel_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fuel_sales_correlation(inputs.sales(spark, folder), inputs.features(spark, folder))


def dept_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.dept_yoy_growth(inputs.sales(spark, folder))


def holiday_week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.holiday_week_calendar(inputs.sales(spark, folder), inputs.features(spark, folder))

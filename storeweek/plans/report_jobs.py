"""Jobs of the weekly business report and its follow-up questions.

Each job cleans the feeds it needs (see ``storeweek.plans.inputs``) and
returns the report as a sorted DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeweek.operators import reports
from storeweek.plans import inputs


def store_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_week_totals(inputs.store_week_sales(spark, folder))


def sales_with_features(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_with_features(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder))


def customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_visits(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder), inputs.stores(spark, folder))


def holiday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_sales(inputs.sales(spark, folder))


def leap_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leap_year_sales(inputs.sales(spark, folder))


def high_unemployment_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_unemployment_sales(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder))


def monthly_dept_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_dept_sales(inputs.sales(spark, folder))


def weeks_as_top_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weeks_as_top_store(inputs.store_week_sales(spark, folder))


def store_dept_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_dept_sales(inputs.sales(spark, folder))


def min_fuel_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.min_fuel_price(inputs.features(spark, folder))


def yearly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_store_sales(inputs.sales(spark, folder))


def sales_with_offers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_with_offers(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder))


def sales_without_offers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_without_offers(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder))


def holiday_sales_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_sales_by_type(inputs.sales(spark, folder), inputs.stores(spark, folder))


def worst_leap_year_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_leap_year_store(inputs.sales(spark, folder))


def unemployment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unemployment_forecast(inputs.sales(spark, folder), inputs.features(spark, folder))


def weekly_top_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_top_store(inputs.store_week_sales(spark, folder))


def weekly_cheapest_fuel_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_cheapest_fuel_store(inputs.features(spark, folder))


def offer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offer_comparison(inputs.store_week_sales(spark, folder), inputs.store_week_features(spark, folder))


def dept_sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dept_sales_by_year_month(inputs.sales(spark, folder))


def dept_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dept_performance(inputs.sales(spark, folder))

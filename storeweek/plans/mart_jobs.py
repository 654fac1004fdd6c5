"""Jobs that keep the warehouse's history and store-week mart, and the analyses on them.

Jobs that store a table do so in a database of their own and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeweek.operators import history, mart, reports
from storeweek.plans import inputs
from storeweek.plans.warehouse_jobs import run_database
from storeweek.sources import feeds, warehouse


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each sales figure with the time it was in force."""
    return warehouse.stored_table(history.sales_history(inputs.typed_sales_lines(spark, folder)), run_database(spark, "history"), "sales_history")


def store_week_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart table: latest sales, conditions and format of every store and week."""
    return warehouse.stored_table(_mart(spark, folder), run_database(spark, "mart"), "store_week")


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return mart.store_week_mart(inputs.typed_sales_lines(spark, folder), inputs.typed_feature_lines(spark, folder), inputs.stores(spark, folder))


def markdown_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Sales gained per unit of each kind of markdown, stores and holidays held constant."""
    return mart.markdown_effects(_mart(spark, folder))


def comparable_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Like-for-like growth of weekly sales against 52 weeks before."""
    return mart.comparable_store_growth(mart.store_week_figures(inputs.typed_sales_lines(spark, folder)))


def sales_by_format_at_the_time(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per store format, each week under the format its store had then."""
    totals = reports.store_week_totals(inputs.store_week_sales(spark, folder))
    return history.sales_by_format_at_the_time(totals, feeds.store_master(spark, folder))

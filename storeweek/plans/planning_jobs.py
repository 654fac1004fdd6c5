"""Jobs that plan from past sales: forecasts, their training table, missing departments and control stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.operators import deliveries, mart, planning
from storeweek.plans import inputs


def forecast_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales figure with what had landed when its week began, so that later files don't leak into a model's inputs."""
    return planning.forecast_training_table(inputs.typed_sales_lines(spark, folder), inputs.typed_feature_lines(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2023, 10, 1)) -> DataFrame:
    """Sales of the next 13 weeks for every active department of every store, with a range, to plan stock."""
    return planning.demand_forecast(inputs.typed_sales_lines(spark, folder), as_of)


def assortment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Departments that stores of the same format carry and a store lacks, with the weekly sales it could expect."""
    return planning.assortment_gaps(deliveries.latest_sales(inputs.typed_sales_lines(spark, folder)), inputs.stores(spark, folder))


def control_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The five stores that move most like each store, to judge trials against."""
    lines = inputs.typed_sales_lines(spark, folder)
    n_stores = lines.agg(F.approx_count_distinct("store")).first()[0]
    return planning.control_stores(mart.store_week_figures(lines), n_stores)

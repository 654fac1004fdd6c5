"""Clean inputs of the jobs, derived lazily from the feed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeweek.operators import clean
from storeweek.sources import feeds


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales rows (the clean_sales result)."""
    feed = feeds.sales_feed(spark, folder)
    return clean.distinct_rows(clean.type_sales_lines(feed), feed.count())


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean features rows (the clean_features result)."""
    feed = feeds.feature_feed(spark, folder)
    return clean.distinct_rows(clean.type_feature_lines(feed), feed.count())


def sales_by_store_week(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales rows, each store-week in one partition."""
    feed = feeds.sales_feed(spark, folder)
    return clean.distinct_by_store_week(clean.type_sales_lines(feed), feed.count())


def features_by_store_week(spark: SparkSession, folder: str) -> DataFrame:
    """Clean features rows, partitioned like ``sales_by_store_week``."""
    feed = feeds.feature_feed(spark, folder)
    return clean.distinct_by_store_week(clean.type_feature_lines(feed), feeds.sales_feed(spark, folder).count())


def store_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales rows with a store and a date, partitioned by both, for jobs that work per store-week."""
    feed = feeds.sales_feed(spark, folder)
    return clean.clean_store_weeks(feed, clean.typed_sales_columns(feed))


def store_week_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean features rows with a store and a date, partitioned like ``store_week_sales``, which they are joined with."""
    feed = feeds.feature_feed(spark, folder)
    return clean.clean_store_weeks(feed, clean.typed_feature_columns(feed), feeds.sales_feed(spark, folder).count())


def stores(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per store (the clean_stores result)."""
    return clean.clean_stores(feeds.store_master(spark, folder))


def typed_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed sales line typed as in cleaning, with its lineage kept."""
    return clean.type_sales_lines(feeds.sales_feed(spark, folder), keep=("file_path", "line_no", "arrived_at"))


def typed_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed feature line typed as in cleaning, with its lineage kept."""
    return clean.type_feature_lines(feeds.feature_feed(spark, folder), keep=("file_path", "line_no", "arrived_at"))


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Register the clean tables as temporary views (``sales_data``,
    ``features_data``, ``store_data``) for SQL users; returns the view names.

    Views are lazy: each query that uses one cleans its feed as part of its plan.
    """
    views = {"sales_data": sales(spark, folder), "features_data": features(spark, folder), "store_data": stores(spark, folder)}
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names

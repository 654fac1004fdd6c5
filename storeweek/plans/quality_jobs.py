"""Jobs that check the feeds and the warehouse: line validation, quality
counts, delivery audits, key problems and feed consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.operators import quality, reconcile
from storeweek.plans import inputs, warehouse_jobs
from storeweek.schemas import FEATURE_FIELDS, SALES_FIELDS
from storeweek.session import scratch_root
from storeweek.sources import feeds
from storeweek.sources.warehouse import write_dataset


def validate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bad sales lines to a quarantine dataset and return it read back."""
    return write_dataset(quality.validate_sales_rows(feeds.sales_feed(spark, folder)), scratch_root(spark, "quarantine-sales"))


def validate_features_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bad feature lines to a quarantine dataset and return it read back."""
    return write_dataset(quality.validate_features_rows(feeds.feature_feed(spark, folder)), scratch_root(spark, "quarantine-features"))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts of every check as a dataset and return it read back."""
    counts = quality.data_quality_report(
        inputs.sales_by_store_week(spark, folder),
        inputs.features_by_store_week(spark, folder),
        inputs.stores(spark, folder),
        feeds.store_master(spark, folder),
    )
    return write_dataset(counts, scratch_root(spark, "quality-report"))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_load_audit(feeds.sales_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(feeds.sales_feed(spark, folder))


def duplicate_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sales_keys(inputs.sales(spark, folder))


def orphan_sales_stores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_sales_stores(inputs.sales(spark, folder), inputs.stores(spark, folder))


def missing_feature_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_feature_weeks(inputs.sales(spark, folder), inputs.features(spark, folder))


def offer_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.offer_week_labels(inputs.sales(spark, folder), inputs.features(spark, folder))


def store_type_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_type_changes(feeds.store_master(spark, folder))


def holiday_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.holiday_flag_mismatch(inputs.sales(spark, folder), inputs.features(spark, folder))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of either feed that deliver an earlier file's content again."""
    sales = reconcile.resent_files(feeds.sales_feed(spark, folder), SALES_FIELDS)
    features = reconcile.resent_files(feeds.feature_feed(spark, folder), FEATURE_FIELDS)
    return sales.select(F.lit("sales").alias("feed"), "*").unionByName(features.select(F.lit("features").alias("feed"), "*"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean sales and features, read them back and balance them against the landed lines per week."""
    sales = reconcile.reconcile_load("sales", inputs.typed_sales_lines(spark, folder), warehouse_jobs.clean_sales(spark, folder))
    features = reconcile.reconcile_load("features", inputs.typed_feature_lines(spark, folder), warehouse_jobs.clean_features(spark, folder))
    return sales.unionByName(features)

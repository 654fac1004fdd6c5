"""The landed feeds as tables: one Parquet dataset per feed in a folder.

``sales_feed`` and ``feature_feed`` hold one row per landed CSV line (text
fields plus the file it came from, its line number and arrival time),
``store_master`` the exported store dimension and ``landed_objects`` the
listing of the landing area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_FEED = "sales_feed"
FEATURE_FEED = "feature_feed"
STORE_MASTER = "store_master"
LANDED_OBJECTS = "landed_objects"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, SALES_FEED)


def feature_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, FEATURE_FEED)


def store_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, STORE_MASTER)


def landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, LANDED_OBJECTS)

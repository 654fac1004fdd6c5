"""Jobs that move data: gathering the landing area, writing warehouse tables
and reading them back.

Jobs that write do so under a fresh folder of the session's checkpoint
location (shared storage on a cluster), in a database of their own, and
return what they wrote as read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.operators import clean
from storeweek.plans import inputs
from storeweek.schemas import CLEAN_SALES, FEATURE_FIELDS, SALES_FIELDS
from storeweek.session import scratch_root
from storeweek.sources import feeds, landing, warehouse
from storeweek.sources.csv import read_clean_csv, scan_csv_raw, sink_csv


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a database for one run, located under the checkpoint folder."""
    name = f"retail_{purpose}_{uuid.uuid4().hex[:10]}"
    warehouse.ensure_database(spark, name, location=scratch_root(spark, f"warehouse-{purpose}"))
    return name


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean sales rows as CSV files with ISO dates and return them read back."""
    target = scratch_root(spark, "clean-sales")
    sink_csv(inputs.sales(spark, folder), target)
    return read_clean_csv(spark, target, CLEAN_SALES)


def clean_features(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse features table with the clean feature rows and return it read back."""
    return warehouse.stored_table(inputs.features(spark, folder), run_database(spark, "features"), "features_data")


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse stores table with one current row per store and return it read back."""
    return warehouse.stored_table(inputs.stores(spark, folder), run_database(spark, "stores"), "store_data")


def landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines of every sales CSV file of the landing tree, with their source file, as one
    Parquet dataset and return it read back."""
    lines = landing.gather_landed_lines(feeds.landed_objects(spark, folder), feeds.sales_feed(spark, folder))
    return warehouse.write_dataset(lines, scratch_root(spark, "landed-sales"))


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed CSV object with its size, time and number of landed lines."""
    return landing.landing_manifest(
        feeds.landed_objects(spark, folder), feeds.sales_feed(spark, folder), feeds.feature_feed(spark, folder)
    )


def publish_features(spark: SparkSession, features: DataFrame, database: str, table: str = "features_data") -> DataFrame:
    """Replace the warehouse features table and return a ten-row load check."""
    warehouse.ensure_database(spark, database)
    warehouse.replace_table(features, database, table)
    return warehouse.preview(spark, database, table, 10)


def features_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feature feed into a fresh warehouse table and show ten of its rows."""
    return publish_features(spark, inputs.features(spark, folder), run_database(spark, "features"))


def write_sales_by_year(spark: SparkSession, sales: DataFrame, database: str, table: str = "sales_data") -> DataFrame:
    """Replace the warehouse sales table, partitioned by calendar year (a null
    date goes to the null-year partition), and return it read back."""
    warehouse.ensure_database(spark, database)
    warehouse.replace_table(sales.withColumn("year", F.year("date")), database, table, partition_by=("year",))
    return warehouse.read_table(spark, database, table).select(*SALES_FIELDS, F.col("year").cast("int"))


def sales_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    return write_sales_by_year(spark, inputs.sales(spark, folder), run_database(spark, "sales"))


def clean_sales_files(spark: SparkSession, landing: str, target: str, single_file: bool = False) -> None:
    """Clean every sales CSV file of a landing folder (header row, all text) and
    write the clean rows as CSV with ISO dates to ``target``, in one file on request."""
    sink_csv(clean.clean_sales(scan_csv_raw(spark, landing, SALES_FIELDS)), target, single_file=single_file)


def clean_features_files(spark: SparkSession, landing: str, database: str, table: str = "features_data") -> DataFrame:
    """Clean every feature CSV file of a landing folder into the warehouse
    features table (created database, replaced table) and return ten rows of it."""
    return publish_features(spark, clean.clean_features(scan_csv_raw(spark, landing, FEATURE_FIELDS)), database, table)

"""Whole-application flows: the weekly report batch, publishing results, and
the full refresh from landed files to published reports.

The clean inputs are kept (persisted) for the batch and released after it;
the full refresh cuts lineage by writing the warehouse tables and reading
them back, so reports start from stored tables, not from the raw feeds.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.operators import clean, quality, reports
from storeweek.plans import inputs
from storeweek.plans.warehouse_jobs import run_database
from storeweek.schemas import FEATURE_FIELDS
from storeweek.session import scratch_root
from storeweek.sources import feeds, landing, warehouse

WAREHOUSE_TABLES = ("sales_data", "features_data", "store_data")


@contextmanager
def kept(*dfs: DataFrame):
    """Keep inputs cached (memory, spilling to disk) for a batch of reports and
    release them afterwards."""
    held = [df.persist() for df in dfs]
    try:
        yield held
    finally:
        for df in held:
            df.unpersist()


def weekly_report(sales: DataFrame, features: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    """The eleven results of the weekly report."""
    return {
        "customer_visits": reports.customer_visits(sales, features, stores),
        "holiday_sales": reports.holiday_sales(sales),
        "leap_year_sales": reports.leap_year_sales(sales),
        "high_unemployment_sales": reports.high_unemployment_sales(sales, features),
        "monthly_dept_sales": reports.monthly_dept_sales(sales),
        "weeks_as_top_store": reports.weeks_as_top_store(sales),
        "store_dept_sales": reports.store_dept_sales(sales),
        "min_fuel_price": reports.min_fuel_price(features),
        "yearly_store_sales": reports.yearly_store_sales(sales),
        "sales_with_offers": reports.sales_with_offers(sales, features),
        "sales_without_offers": reports.sales_without_offers(sales, features),
    }


def business_questions(sales: DataFrame, features: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    """The follow-up answers to the report's questions."""
    return {
        "holiday_sales_by_type": reports.holiday_sales_by_type(sales, stores),
        "worst_leap_year_store": reports.worst_leap_year_store(sales),
        "unemployment_forecast": reports.unemployment_forecast(sales, features),
        "weekly_top_store": reports.weekly_top_store(sales),
        "weekly_cheapest_fuel_store": reports.weekly_cheapest_fuel_store(features),
        "offer_comparison": reports.offer_comparison(sales, features),
        "dept_sales_by_year_month": reports.dept_sales_by_year_month(sales),
        "dept_performance": reports.dept_performance(sales),
    }


def as_long(results: dict[str, DataFrame]) -> DataFrame:
    """All results in one frame: the report name and each row as JSON."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publish(results: dict[str, DataFrame], root: str, fmt: str = "parquet", mode: str = "errorifexists") -> dict[str, str]:
    """Save every result as its own dataset under ``root``; returns name -> path.

    Existing datasets are refused unless ``mode="overwrite"``."""
    paths = {}
    for name, df in results.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode(mode)
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.format(fmt).save(path)
        paths[name] = path
    return paths


def read_published(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Published results read back, in the long form of ``as_long``."""
    return as_long({name: spark.read.parquet(path) for name, path in paths.items()})


def report_from_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Read the three warehouse tables once, keep them for all eleven report results, and release them.

    The results are written as one dataset and returned read back, so nothing stays cached.
    """
    with kept(*(warehouse.read_table(spark, database, name) for name in WAREHOUSE_TABLES)) as (s, f, t):
        return warehouse.write_dataset(as_long(weekly_report(s, f, t)), scratch_root(spark, "weekly-report"))


def retail_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean feeds into the warehouse and make the weekly report from its tables."""
    database = run_database(spark, "report")
    replace_warehouse(inputs.sales(spark, folder), inputs.features(spark, folder), inputs.stores(spark, folder), database)
    return report_from_warehouse(spark, database)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Save every report result as its own Parquet dataset and return them read back."""
    # Kept by store-week, so that the reports group and join them in place.
    with kept(inputs.sales_by_store_week(spark, folder), inputs.features_by_store_week(spark, folder), inputs.stores(spark, folder)) as (s, f, t):
        results = {**weekly_report(s, f, t), **business_questions(s, f, t)}
        paths = publish(results, scratch_root(spark, "reports"))
    return read_published(spark, paths)


def replace_warehouse(sales: DataFrame, features: DataFrame, stores: DataFrame, database: str) -> None:
    """Replace the three warehouse tables."""
    for name, df in zip(WAREHOUSE_TABLES, (sales, features, stores)):
        warehouse.replace_table(df, database, name)


def refresh_warehouse(spark: SparkSession, listing: DataFrame, sales_lines: DataFrame, feature_lines: DataFrame, raw_stores: DataFrame, database: str) -> dict[str, DataFrame]:
    """Clean the landed sales and feature files and the store export, replace the
    three warehouse tables and return them read back from storage."""
    sales = clean.clean_sales(landing.gather_landed_lines(listing, sales_lines, root="landing/sales/"))
    features = clean.clean_features(
        landing.gather_landed_lines(listing, feature_lines, root="landing/features/", fields=FEATURE_FIELDS)
    )
    stores = clean.clean_stores(raw_stores)
    warehouse.ensure_database(spark, database)
    replace_warehouse(sales, features, stores, database)
    return {name: warehouse.read_table(spark, database, name) for name in WAREHOUSE_TABLES}


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files -> clean warehouse tables -> every report and the quality
    counts, published; returns the published results read back."""
    tables = refresh_warehouse(
        spark,
        feeds.landed_objects(spark, folder),
        feeds.sales_feed(spark, folder),
        feeds.feature_feed(spark, folder),
        feeds.store_master(spark, folder),
        run_database(spark, "refresh"),
    )
    parts = clean.partitions_for(spark, tables["sales_data"].count())
    by_store_week = (tables[name].repartition(*parts, "store", "date") for name in ("sales_data", "features_data"))
    with kept(*by_store_week, tables["store_data"]) as (sales, features, stores):
        results = {
            **weekly_report(sales, features, stores),
            **business_questions(sales, features, stores),
            "data_quality_report": quality.data_quality_report(sales, features, stores, feeds.store_master(spark, folder)),
        }
        paths = publish(results, scratch_root(spark, "published"))
    return read_published(spark, paths)

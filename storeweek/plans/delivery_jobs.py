"""Jobs over deliveries: the current-amount table and restated figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.operators import clean, deliveries
from storeweek.plans import inputs
from storeweek.plans.warehouse_jobs import run_database
from storeweek.session import scratch_root
from storeweek.sources import feeds, warehouse
from storeweek.streaming import tables
from storeweek.streaming.ingest import LATEST_SCHEMA


def upsert_sales_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed sales lines into a current sales table and return its rows."""
    return merge_delivery(spark, feeds.sales_feed(spark, folder), scratch_root(spark, "current-sales"))


def sales_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.sales_corrections(inputs.typed_sales_lines(spark, folder))


def merge_delivery(spark: SparkSession, lines: DataFrame, current_root: str) -> DataFrame:
    """Merge a delivery of landed sales lines into the current sales table kept
    under ``current_root`` and return the new current rows.

    The merged table is written as a new version; readers keep seeing the
    previous version until the new one is complete, so a failed batch leaves
    the earlier rows in place.
    """
    current = tables.read_current(spark, current_root, LATEST_SCHEMA)
    typed = clean.type_sales_lines(lines, keep=("file_path", "line_no", "arrived_at"))
    tables.write_version(deliveries.merge_latest(current, typed), current_root, tables.next_version(spark, current_root))
    return deliveries.current_view(tables.read_current(spark, current_root, LATEST_SCHEMA))


def load_changed_weeks(spark: SparkSession, typed_lines: DataFrame, database: str, table: str = "current_sales") -> DataFrame:
    """Load a delivery into the current sales table, stored by week, and list the weeks whose figures it changes.

    Only the partitions of those weeks are written; weeks that received nothing but copies of their
    figures are neither written nor listed, so loading a delivery again does nothing. Deliveries are loaded in the order of their arrival.
    The table is created from the first one. Per listed week: the number of new and of changed figures, and total sales before and after.
    """
    incoming = deliveries.latest_sales(typed_lines)
    if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
        warehouse.create_partitioned(incoming.limit(0), database, table, "date")
    current = warehouse.read_table(spark, database, table)
    # Stored, because the table that they are compared with is about to change.
    changes = warehouse.write_dataset(deliveries.changed_figures(current, incoming), scratch_root(spark, "changed-figures"))
    new = F.col("before").isNull()
    gained = F.sum(F.col("weekly_sales") - F.coalesce("before", F.lit(0)))
    weeks = changes.groupBy("date").agg(F.count_if(new).alias("n_new"), F.count_if(~new).alias("n_changed"), gained.alias("gained"))
    dates = [r.date for r in weeks.select("date").collect()]  # as many as the calendar has weeks
    held = current.where(F.col("date").isin(dates))
    before = F.coalesce("held", F.lit(0)).cast("decimal(28,2)")
    listed = weeks.join(held.groupBy("date").agg(F.sum("weekly_sales").alias("held")), "date", "left").select(
        "date", "n_new", "n_changed", before.alias("sales_before"), (before + F.col("gained")).cast("decimal(28,2)").alias("sales_after")
    )
    listed = warehouse.write_dataset(listed, scratch_root(spark, "changed-weeks"))
    if dates:
        kept = held.join(changes, deliveries.KEY, "left_anti")
        warehouse.replace_partitions(kept.unionByName(changes.drop("before")), database, table, "date")
    return listed


def refresh_changed_weeks(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the sales that arrived before ``since`` by week, then load the rest and list the weeks that it changed."""
    lines, database = inputs.typed_sales_lines(spark, folder), run_database(spark, "deliveries")
    load_changed_weeks(spark, lines.where(F.col("arrived_at") < F.lit(since)), database)
    return load_changed_weeks(spark, lines.where(F.col("arrived_at") >= F.lit(since)), database)

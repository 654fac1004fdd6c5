"""Warehouse tables in the session catalog.

Tables are written with ``saveAsTable`` (Parquet); a database can be given an
explicit location, e.g. on shared storage. Writes finish before anything reads
them, and every function raises on failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "retail"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> None:
    """Create the database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(df: DataFrame, database: str, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``database.table`` with ``df`` (the whole table, not just touched partitions)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{database}`.`{table}`")


def create_partitioned(df: DataFrame, database: str, table: str, partition_by: str) -> None:
    """Create a table whose partitions ``replace_partitions`` can replace one by one; an existing table is an error."""
    # The setting stays with the table and holds for all later inserts.
    writer = _by_partition(df, partition_by).write.format("parquet").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).saveAsTable(f"`{database}`.`{table}`")


def replace_partitions(df: DataFrame, database: str, table: str, partition_by: str) -> None:
    """Replace the partitions found in ``df`` with its rows; all others keep their files.

    New files are written aside and moved into place once the whole job has succeeded, so a failed job
    leaves the earlier rows, and ``df`` may read the partitions that it replaces.
    """
    columns = df.sparkSession.table(f"`{database}`.`{table}`").columns
    _by_partition(df.select(columns), partition_by).write.insertInto(f"`{database}`.`{table}`", overwrite=True)


def _by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    # Few files per partition; adaptive execution splits partitions that are too large for a task.
    return df.hint("rebalance", partition_by)


def stored_table(df: DataFrame, database: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``database.table`` with ``df`` and return its rows as stored."""
    replace_table(df, database, table, partition_by)
    return read_table(df.sparkSession, database, table).select(df.columns)


def create_table(df: DataFrame, database: str, table: str, mode: str = "errorifexists") -> None:
    """Create ``database.table`` from ``df``; by default fail when it exists.

    ``mode='overwrite'`` replaces an existing table.
    """
    df.write.mode(mode).format("parquet").saveAsTable(f"`{database}`.`{table}`")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")


def scan_table_sql(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A whole warehouse table through SQL text (the planner prunes its columns)."""
    return spark.sql(f"SELECT * FROM `{database}`.`{table}`")


def preview(spark: SparkSession, database: str, table: str, n: int = 10) -> DataFrame:
    """A few rows of a freshly written table as a load check (no order promised)."""
    return read_table(spark, database, table).limit(n)


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet dataset at ``path`` (refused when it exists) and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

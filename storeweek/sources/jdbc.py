"""Relational databases over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller. Writes are batched and spread over partitions; reads of large tables
are split into parallel slices on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeweek.schemas import SALES_FIELDS


def load_to_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Insert the rows of ``df`` into ``table`` in batches. Any failed insert
    raises; each partition commits on its own, so a failed load can be partial."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def load_clean_sales(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, **kw) -> None:
    """Append clean sales rows, five columns in the feed's order."""
    load_to_table(df.select(*SALES_FIELDS), url, table, properties, mode=kw.pop("mode", "append"), **kw)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read a whole table; with ``partition_column``, in ``num_partitions``
    parallel range slices. Missing bounds are read from the table (MIN/MAX,
    two numbers). Rows outside the bounds still land in the edge slices."""
    props = dict(properties or {})
    if not partition_column or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        found = {k.lower(): v for k, v in bounds.asDict().items()}
        lower_bound = int(found["lo"] or 0)
        upper_bound = int(found["hi"] or 0)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=props,
    )


def import_to_warehouse(
    spark: SparkSession,
    url: str,
    table: str,
    database: str,
    target: str,
    properties: dict[str, str] | None = None,
    mode: str = "errorifexists",
    **slices,
) -> DataFrame:
    """Copy a database table into a new warehouse table (fails if it exists unless
    ``mode='overwrite'``) and return the warehouse table."""
    from storeweek.sources import warehouse

    df = read_table(spark, url, table, properties, **slices)
    warehouse.create_table(df, database, target, mode=mode)
    return warehouse.read_table(spark, database, target)

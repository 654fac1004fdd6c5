"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeweek.session import scratch_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files that every
    executor can reach, never a recomputation with other partition contents.
    """
    spark = df.sparkSession
    path = scratch_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Exact competition rank within groups that may be very large.

``rank().over(Window.partitionBy(g).orderBy(v))`` sorts each whole group in
one task. With few groups (years) and many members (stores) that is one task
per group. Here the value range of each group is first cut into buckets of
equal width; rows are ranked inside (group, bucket) partitions and
offset by the number of rows in the buckets above. Equal values always fall in
the same bucket, so the result is the exact rank with ties sharing a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, group: str, value: str, out: str = "rank", buckets: int = 4096) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same group with a strictly
    greater ``value`` (nulls are not expected), and ``group_size``.

    ``buckets`` cut the range between a group's least and greatest value; a group whose
    values are all equal is one bucket.
    """
    v = F.col(value).cast("double")
    ends = df.groupBy(group).agg(F.min(v).alias("_least"), F.max(v).alias("_most"))
    # Bucket numbers fall as values grow, so bucket order is rank order.
    number = F.coalesce(F.width_bucket(v, F.col("_least"), F.col("_most"), F.lit(buckets)), F.lit(1))
    with_bucket = df.join(ends, group).withColumn("_bucket", -number).drop("_least", "_most")
    sizes = with_bucket.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = sizes.select(
        group,
        "_bucket",
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("group_size"),
    )
    local = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc())
    ranked = with_bucket.join(offsets, [group, "_bucket"]).withColumn(
        out, (F.rank().over(local) + F.col("_offset")).cast("int")
    )
    return ranked.drop("_bucket", "_offset")

"""Balanced shards from global prefix sums of document sizes.

Documents are laid out in one global order, their byte sizes summed up along it,
and the total is cut at equal targets. The sums come from per-partition totals
(one row per partition) plus a running sum inside each partition, so no task
ever sees more than its own range. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeweek.llm.storage import stored


def balanced_shards(rows: DataFrame, key: str, size: str, order: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in it) to every row.

    Shards are contiguous runs of the order (``order``, ``key``). A row goes where its middle
    byte lies, so each cut is at most half a row from its target. ``size`` must
    be positive, ``key`` unique; repeated keys keep their rows but may swap slots.
    An empty table gives an empty result, and fewer rows than shards leave some shards empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    # The key is part of the range, so one value of ``order`` may fill many partitions.
    # Stored, since the partition numbers must not change between the sums and their use.
    ranged = stored(
        stored(rows, "shard-sizes").repartitionByRange(order, key).withColumn("part", F.spark_partition_id()), "shard-ranges"
    )
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy("part")
        .agg(F.sum(size).alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
        .withColumn("bytes_before", F.coalesce(F.sum("part_bytes").over(by_part), F.lit(0)))
        .withColumn("rows_before", F.coalesce(F.sum("part_rows").over(by_part), F.lit(0)))
        .withColumn("all_bytes", F.sum("part_bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .drop("part_bytes", "part_rows")
    )
    inside = Window.partitionBy("part").orderBy(order, key)
    placed = (
        ranged.withColumn("end", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(inside))
        .join(F.broadcast(totals), "part")  # one row per partition
        .withColumn("index", F.col("rows_before") + F.col("row") - 1)
        .withColumn("shard", _target(F.col("bytes_before") + F.col("end"), F.col(size), F.col("all_bytes"), n_shards))
    )
    placed = stored(placed.select(*rows.columns, "index", "shard"), "shard-places")
    first = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("index") - F.col("first")).drop("index", "first")


def _target(end: Column, size: Column, total: Column, n_shards: int) -> Column:
    """The shard of a row's middle byte, in whole numbers; 31 digits hold any real total."""
    twice = (2 * end - size).cast("decimal(28,0)")
    return F.floor(twice * F.lit(n_shards) / (2 * total).cast("decimal(28,0)")).cast("int")


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Contiguous shards of near-equal bytes over documents (``doc_id``, ``text``).

    A document's size is its text's UTF-8 bytes plus 16 for its record; null text
    counts as empty. Equal texts lie side by side, so a group of copies spans no
    more shards than its bytes need. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return balanced_shards(sizes, "doc_id", "size", "text_hash", n_shards).drop("text_hash")

"""Groups of things connected by links, and blocks that compare large groups in parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek.llm.storage import stored


class Forest:
    """Union-find over any hashable items; each group's root is its smallest item."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, x):
        parent = self.parent
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def link(self, a, b) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> list[tuple]:
        """(item, root) of every item that isn't its group's root."""
        return [(x, self.root(x)) for x in list(self.parent) if self.root(x) != x]


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``links`` (``a``, ``b``: long); the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones, are
    linked to the smallest node among its neighbours. That takes a number of rounds that grows with the logarithm
    of the number of nodes. Each round is a few joins and sums on the links, stored before the next one.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while (now := _state(edges)) != seen and now[0]:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.least").alias("b")).where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0))).first())


SPREAD = 32  # tasks among which the rows of a large group are dealt


def pair_blocks(rows: DataFrame, group: str, item: Column, size: Column, limit: int) -> DataFrame:
    """Add ``part``, ``low`` and ``high``, copying rows so that each pair of a group meets in one block.

    A group whose sizes add up to at most ``limit`` is one block. A larger one is dealt
    into parts of about ``limit``, and every two parts form a block (``group``, ``low``, ``high``) that holds
    both. Pairs inside one part belong to the block with ``low`` = ``high`` alone.
    """
    totals = rows.groupBy(group).agg(F.sum(size).alias("total")).where(F.col("total") > limit)
    large = totals.select(group, F.ceil(F.col("total") / limit).cast("int").alias("parts"))
    # Each group is joined in ``SPREAD`` slices, so that a large one does not gather in one task.
    slices = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("slice")
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(item, F.lit(SPREAD)), F.lit(SPREAD)).cast("int"))
    dealt = sliced.join(large.select("*", slices), [group, "slice"], "left").drop("slice").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(item), "parts").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other", "parts")

"""Near-duplicate embeddings by randomised-rotation binary codes.

Vectors are turned by a random rotation and stored as the signs of their
components, with a factor that corrects inner products estimated from them. The
estimate is unbiased and has a known error bound, so only pairs whose upper bound
reaches the threshold are computed exactly. Vectors are compared where they share
the signs of one of several random projections; the number of
these tables follows from the recall asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.components import Forest, connected_components, pair_blocks
from storeweek.llm.storage import stored

BOUND = 3.0  # standard errors
TILE = 1024


def tables_for(n: int, threshold: float, missed: float, bucket: int) -> tuple[int, int]:
    """(bits, tables) so that buckets of unrelated vectors hold about ``bucket`` of ``n``.

    A pair right at the threshold shares no bucket with a chance of at most ``missed``; closer pairs with less.
    """
    bits = max(1, int(np.ceil(np.log2(max(2, n / bucket)))))
    agree = (1 - np.arccos(threshold) / np.pi) ** bits
    return bits, int(np.ceil(np.log(missed) / np.log(1 - agree)))


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, missed: float = 0.005, bucket: int = 256) -> DataFrame:
    """Link vectors (``vec_id`` long, ``embedding`` array) with a cosine of at least ``threshold``.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id reachable
    by links, itself included) and ``kept`` (it is that one). No pair below the threshold is
    linked; of those right at it, a share of ``missed`` may be overlooked. Equal vectors are compared once and
    count with all their rows. Null and zero vectors and those with null or non-finite components have no links.
    Vectors of different lengths are never linked.
    """
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select("vec_id", values.alias("embedding"), norm.alias("norm"))
    usable = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")) & ~F.isnan("norm"), F.lit(False))
    rows = stored(rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    distinct = stored(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    bits, tables = tables_for(distinct.count(), threshold, missed, bucket)
    coded = distinct.select("first", "copies", "embedding").mapInArrow(_code(bits, tables), "first long, copies long, vector binary, keys binary, bucket array<long>")
    dealt = pair_blocks(
        coded.select("first", "copies", "vector", "keys", F.posexplode("bucket").alias("nth", "bucket")), "bucket", F.col("first"), F.lit(1), 8 * TILE
    )
    keys = ["bucket", "low", "high"]
    ordered = dealt.select(*keys, "nth", "part", "first", "copies", "vector", "keys").repartition(*keys).sortWithinPartitions(*keys)
    found = stored(ordered.mapInArrow(_compare(threshold), "first long, links long, b long"), "vector-links")
    groups = connected_components(found.select(F.col("first").alias("a"), "b"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    by_vector = (
        distinct.join(links, "first", "left")
        .join(groups, distinct["first"] == groups["node"], "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    # Rows without a usable vector get a key of their own, so they don't gather in one task.
    key = F.coalesce(F.col("embedding"), F.array(F.col("vec_id").cast("double"), F.lit(float("nan"))))
    joined = rows.select("vec_id", key.alias("embedding")).join(by_vector, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _code(bits: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each vector's bucket in every table, from the signs of its projections."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = [np.array(v) for v in batch.column("embedding").to_pylist()]
            buckets = np.zeros((len(vectors), tables), np.int64)
            lengths = np.array([len(v) for v in vectors])
            for size in np.unique(lengths).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng([size, 1]).normal(size=(size, tables * bits))
                which = np.flatnonzero(lengths == size)
                signs = (np.stack([vectors[i] for i in which]) @ planes[size] > 0).reshape(-1, tables, bits)
                buckets[which] = signs @ (1 << np.arange(bits)) + (size << 42) + (np.arange(tables) << 32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("first"),
                    batch.column("copies"),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                    pa.array([b.tobytes() for b in buckets], pa.binary()),
                    pa.array(list(buckets), pa.list_(pa.int64())),
                ],
                ["first", "copies", "vector", "keys", "bucket"],
            )

    return code


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside each block: per vector their number and one vector that it is connected with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            out = []
            for *this, nth, part, first, copies, vector, keys in zip(*(c.to_pylist() for c in batch.columns)):
                if this != block:
                    out += _links_in(rows, threshold)
                    block, rows = this, []
                rows.append((nth, part, first, copies, vector, keys))
            yield _found(out)
        yield _found(_links_in(rows, threshold))

    return compare


def _found(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))], ["first", "links", "b"])


def _links_in(rows: list[tuple], threshold: float) -> list[tuple[int, int, int]]:
    if len(rows) < 2:
        return []
    nth, part, first, copies, vector, keys = zip(*rows)
    part, first, copies = np.array(part), np.array(first), np.array(copies)
    unit = np.frombuffer(b"".join(vector)).reshape(len(rows), -1)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    # A pair belongs to the first table in which it meets.
    before = np.frombuffer(b"".join(keys), np.int64).reshape(len(rows), -1)[:, : nth[0]]
    across = len(np.unique(part)) > 1
    codes = BinaryCodes(unit)
    links, forest = np.zeros(len(rows), np.int64), Forest()
    for i in range(0, len(rows), TILE):
        for j in range(i, len(rows), TILE):
            a, b = codes.pairs(slice(i, i + TILE), slice(j, j + TILE), threshold)
            ok = (a < b) & ((part[a] != part[b]) | (not across))
            a, b = a[ok], b[ok]
            ok = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            a, b = a[ok], b[ok]
            new = ~(before[a] == before[b]).any(1)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            for x, y in zip(first[a].tolist(), first[b].tolist()):
                forest.link(x, y)
    return [(int(first[i]), int(links[i]), forest.root(int(first[i]))) for i in np.flatnonzero(links)]


class BinaryCodes:
    """Signs of rotated unit vectors, with the factor that makes estimates from them unbiased."""

    def __init__(self, unit: np.ndarray) -> None:
        size = unit.shape[1]
        self.turned = (unit @ rotation(size)).astype(np.float32)
        self.signs = np.where(self.turned > 0, 1, -1).astype(np.float32) / np.float32(size**0.5)
        self.factor = (self.turned * self.signs).sum(1)  # inner product of a vector and its code
        self.error = BOUND * np.sqrt(np.maximum(0, 1 / self.factor**2 - 1) / max(1, size - 1))

    def pairs(self, a: slice, b: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose inner product may reach ``threshold`` by the confidence bound."""
        estimate = (self.signs[a] @ self.turned[b].T) / self.factor[a, None]
        i, j = np.nonzero(estimate + self.error[a, None] >= threshold)
        return i + a.start, j + b.start

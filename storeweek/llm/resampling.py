"""Importance resampling towards a target: a draw of documents whose words resemble a given set of texts.

Words, and runs of words, are hashed by CRC-32 into buckets. Documents and target texts are counted by
bucket, and a document's weight is its mean log ratio of both. Noise that depends only
on its id turns the weights into a random draw without replacement. The CRCs of
distinct features are computed together: those of one length form a matrix, worked through column by column.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.llm.storage import stored
from storeweek.llm.terms import LETTERS_DIGITS, Words, found_words, packed, radix_order, text_parts


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def crc32_of_ranges(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte range; equal short ranges are computed once."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for first, last in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)]):
        here, size = order[first:last], int(lengths[order[first]])
        number = np.arange(len(here))
        if size <= 16:
            keys = [packed(data, starts[here] + k, np.full(len(here), size - k)) for k in range(0, size, 8)]
            by_value = radix_order(*keys)
            new = np.ones(len(here), bool)
            new[1:] = np.any([k[by_value[1:]] != k[by_value[:-1]] for k in keys], axis=0)
            number[by_value] = np.cumsum(new) - 1
            distinct = here[by_value[new]]
        else:
            distinct = here
        crc = np.full(len(distinct), 0xFFFFFFFF, np.uint32)
        at = starts[distinct]
        for column in range(size):
            crc = _TABLE[(crc ^ data[at + column]) & 0xFF] ^ (crc >> np.uint32(8))
        out[here] = ~crc[number]
    return out


def _features(words: Words, width: int, carried: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(starts, ends, text) of the runs of 1 to ``width`` words; those that end in the first ``carried`` words are left out."""
    for n in range(1, width + 1):
        last = np.arange(max(n - 1, carried), len(words.starts))
        last = last[words.text[last] == words.text[last - n + 1]]
        yield words.starts[last - n + 1], words.ends[last], words.text[last]


def bucketed(texts: list[bytes | None], width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text numbers, buckets) of all features of the texts, some at a time."""
    before, tail = -1, b""
    for numbers, run in text_parts(texts, LETTERS_DIGITS):
        # The next part of a long text begins with the last words of the one before.
        carried = len(tail.split()) if numbers[0] == before else 0
        if carried:
            run = [tail + b" " + run[0], *run[1:]]
        words = found_words(run, LETTERS_DIGITS)
        for starts, ends, text in _features(words, width, carried):
            yield np.array(numbers)[text], crc32_of_ranges(words.data, starts, ends - starts) % np.uint32(buckets)
        before, own = numbers[-1], np.flatnonzero(words.text == len(run) - 1)[1 - width :] if width > 1 else ()
        tail = b" ".join(words.data[words.starts[i] : words.ends[i]].tobytes() for i in own)


def count_buckets(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Features per bucket over the whole ``text`` column; each task puts out at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in bucketed(batch.column("text").to_pylist(), width, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())])


def _weigh(gains: np.ndarray, width: int, seed: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros((2, len(batch)), np.int64)
            for text, found in bucketed(batch.column("text").to_pylist(), width, len(gains)):
                n += np.bincount(text, minlength=len(n))
                # Sorted by text, so that sums of whole numbers stay exact.
                sums = np.concatenate(([0], np.cumsum(gains[found])))
                total += np.diff(sums[np.searchsorted(text, np.arange(len(n) + 1))])
            words = n if width == 1 else _word_counts(batch.column("text").to_pylist())
            weight = total // np.maximum(n, 1)
            noise = []
            for key in batch.column("key").to_pylist():
                h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
                noise.append(math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
            columns = [batch.column("doc_id"), *map(pa.array, (n, weight, weight + np.array(noise, np.int64), words))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "score", "n_words"])

    return weigh


def _word_counts(texts: list[bytes | None]) -> np.ndarray:
    out = np.zeros(len(texts), np.int64)
    for numbers, run in text_parts(texts, LETTERS_DIGITS):
        out += np.bincount(np.array(numbers)[found_words(run, LETTERS_DIGITS).text], minlength=len(out))
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int, width: int = 1, buckets: int = 10_000, least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words so that they resemble the ``target`` texts.

    Words are runs of letters and digits, only A to Z lower-cased; features are all runs of 1 to
    ``width`` words. ``weight`` is the mean gain of a document's features in thousandths, 0 without any; ``score`` adds
    Gumbel noise from ``seed`` and the id, so the draw is the same in every run. The highest scores are drawn.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, null if not drawn) for every row of
    ``docs`` (``doc_id``, ``text``). Ties go to the smaller doc_id, null first; repeated rows are drawn each for itself.
    """
    gains = bucket_gains(count_buckets(docs, width, buckets), count_buckets(target, width, buckets))
    rows = docs.select("doc_id", F.col("doc_id").cast("string").alias("key"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(_weigh(gains, width, seed), f"doc_id {kind}, n_features long, weight long, score long, n_words long"), "resampling")
    eligible = F.col("n_words") >= least_words
    # Scores are whole thousandths of log ratios, so their number is bounded, whatever the number of documents.
    levels = scored.where(eligible).groupBy("score").count()
    above = F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select("score", F.coalesce(above, F.lit(0)).alias("above"), F.sum("count").over(Window.partitionBy()).alias("all"))
    ranked = scored.where(eligible).join(levels, "score")
    # The noise spreads documents over the scores: even equal texts share one only by chance.
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = ranked.where(F.col("above") * 100 < F.col("all") * percent).withColumn("rank", place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") * 100 <= F.col("all") * percent, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.join(levels.where(F.col("above") * 100 < F.col("all") * percent).select(F.col("score").alias("reached")), (F.col("score") == F.col("reached")) & eligible, "left_anti")
    return drawn.select(*columns, "rank").unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))

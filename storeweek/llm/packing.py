"""Best-fit packing of tokenised documents into sequences of a fixed length.

Bulk-synchronous rounds: documents and the free gaps of open sequences are
range-sorted together by size. Each partition sweeps its range from large to small
and gives every document its successor, the smallest gap that still holds it.
Documents left without a gap take the unused gaps of the partitions above, matched by
rank. Then the gaps shrink and the next round begins. A round moves only ids and sizes.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.storage import stored
from storeweek.llm.words import slices

#: Signs that close a word; no apostrophe, since it may begin a shortened word.
SIGNS = ".,;:!?\"()[]{}&%$#*|-"
#: The bytes of Latin-1 characters in UTF-8: ASCII, the lead bytes C2 and C3, and what follows them.
LATIN = bytes([*range(0xC0), 0xC2, 0xC3])
SWEPT = "item long, size int, is_gap boolean, part int, rank long, sequence long, offset int"


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int, cached_words: int = 1 << 19) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document's ids are those of its text (null: none), then ``end_id``; only documents longer
    than ``length`` are cut. The tokenizer must ignore case, split letters from
    other signs and mark word ends with ``</w>``. So each word is encoded once and remembered, up to about ``cached_words``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(held.value, cached_words)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for first, texts in slices(batch.column("text").to_pylist()):
                for i, ids in enumerate(encode(texts), first):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at : at + 4 * length]
                        out.append((i, k, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *values = zip(*out) if out else [()] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), *map(pa.array, values, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return rows.mapInArrow(cut, schema)


def _encoder(tokenizer: str, cached_words: int) -> Callable[[list[bytes]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    ends = np.zeros(model.get_vocab_size(), bool)
    ends[[i for token, i in model.get_vocab().items() if token.endswith("</w>")]] = True
    cache: dict[str, bytes] = {}

    def encode_letters(words: list[str]) -> None:
        """Encode words of letters together; each gives the ids up to one word end."""
        ids = np.array(model.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        at = np.flatnonzero(ends[ids]) + 1
        if len(at) == len(words) and at[-1] == len(ids):
            data, at = ids.tobytes(), (4 * at).tolist()
            cache.update(zip(words, (data[a:b] for a, b in zip([0, *at], at))))
        else:
            for word, found in zip(words, model.encode_batch_fast(words, add_special_tokens=False)):
                cache[word] = np.array(found.ids, "<u4").tobytes()

    def learn(words: set[str]) -> None:
        # Closing signs are split from letters in any case, and case never matters.
        split, cores, signs, other = [], [], [], []
        for word in words:
            core = word.rstrip(SIGNS)
            if core.isalpha():
                split.append(word)
                cores.append(core.lower() if core.isascii() else core)
                signs.append(word[len(core) :])
            else:
                other.append(word)
        if fresh := list(set(cores).difference(cache)):
            encode_letters(fresh)
        other += set(signs).difference(cache)
        for word, found in zip(other, model.encode_batch_fast(other, add_special_tokens=False)):
            cache[word] = np.array(found.ids, "<u4").tobytes()
        for word, core, closing in zip(split, cores, signs):
            cache[word] = cache[core] + cache[closing] if closing else cache[core]

    def encode(texts: list[bytes]) -> Iterator[bytes]:
        # In Latin-1 texts, lower-casing early leaves fewer different words. It changes no id, save where it would make a special token like <|endoftext|>.
        as_is = [b"<|" in t or t.translate(None, LATIN) for t in texts]
        words = [(t.decode("utf-8", "replace") if kept else t.decode("utf-8", "replace").lower()).replace("\n", " ").split(" ") for t, kept in zip(texts, as_is)]
        every = {w for run in words for w in run}
        if len(cache) > cached_words:
            cache.clear()
        if new := every.difference(cache):
            learn(new)
        for run in words:
            yield b"".join(map(cache.__getitem__, run))

    return encode


def pack(items: DataFrame, capacity: int, range_rows: int = 250_000) -> DataFrame:
    """Place every row of ``items`` (``item`` long, unique; ``size`` int, 1 to ``capacity``).

    Returns ``item``, ``sequence`` and ``offset``. Sequences are filled without holes from offset 0. Enough
    sequences for all sizes together are opened first; if documents remain when no
    gap fits, more are opened for them. Each round places at least one document. A partition
    sweeps about ``range_rows`` documents and gaps; larger ranges mean fewer rounds.
    """
    spark = items.sparkSession
    docs = items.where(F.col("size") < capacity).select("item", "size", F.lit(False).alias("is_gap"))
    placed = items.where(F.col("size") == capacity).select("item", (-1 - F.col("item")).alias("sequence"), F.lit(0).alias("offset"))
    left, n_docs = docs.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("size")).first()
    opened, state = 0, docs
    fresh = True
    while left:
        if fresh:
            more = -(-left // capacity)
            gaps = spark.range(opened, opened + more).select(F.col("id").alias("item"), F.lit(capacity).alias("size"), F.lit(True).alias("is_gap"))
            state, opened = state.unionByName(gaps), opened + more
        order = [F.desc("size"), F.desc("is_gap"), F.asc("item")]
        ranges = -(-(n_docs + opened) // range_rows)
        ranged = state.repartitionByRange(ranges, *order) if ranges > 1 else state.coalesce(1)
        swept = stored(ranged.sortWithinPartitions(*order).mapInArrow(_sweep(capacity), SWEPT), "pack-sweep")
        parts = (
            swept.where("sequence is null and rank is not null")
            .groupBy("part")
            .agg(F.count_if("is_gap").alias("gaps"), F.count_if(~F.col("is_gap")).alias("docs"))
            .orderBy("part")
            .collect()  # one row per partition
        )
        crossed = _match_ranks([(r.part, r.docs, r.gaps) for r in parts])
        found = swept.where("sequence is not null").select("item", "sequence", "offset")
        waiting = swept.where("sequence is null")
        if crossed:
            matches = spark.createDataFrame(crossed, "part int, first long, last long, gap_part int, mirror long")
            takers = (
                waiting.where("not is_gap")
                .join(F.broadcast(matches), "part")
                .where("rank between first and last")
                .select(F.col("gap_part").alias("part"), (F.col("mirror") - F.col("rank")).alias("rank"), F.col("item").alias("taker"), F.col("size").alias("taken"))
            )
            paired = stored(waiting.where("is_gap").join(takers, ["part", "rank"], "left"), "pack-ranks")
            taken = paired.where("taker is not null").select(F.col("taker").alias("item"), F.col("item").alias("sequence"), (capacity - F.col("size")).alias("offset"))
            found = found.unionByName(taken)
            gaps = paired.select("item", (F.col("size") - F.coalesce("taken", F.lit(0))).alias("size"), "is_gap")
            waiting = waiting.where("not is_gap").join(taken, "item", "left_anti").select("item", "size", "is_gap").unionByName(gaps)
        placed = placed.unionByName(found)
        state = waiting.select("item", "size", "is_gap").where("size > 0")
        rest, n_docs = state.where("not is_gap").agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("size")).first()
        fresh, left = rest == left, rest
    return placed


def _sweep(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best fit within one range of sizes, from large to small.

    Puts out each document with its place, or with its rank among those left over, and each gap
    as it is now. Gaps that hold anything from the ranges below get a rank too.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        free: dict[int, list[int]] = {}  # sequences by free size
        sizes: list[int] = []  # of them, in order
        left, size = 0, 0

        def put(size: int, sequence: int) -> None:
            if size not in free:
                free[size] = []
                insort(sizes, size)
            free[size].append(sequence)

        for batch in batches:
            out = []
            for item, size, is_gap in zip(*(c.to_pylist() for c in batch.columns)):
                if is_gap:
                    put(size, item)
                    continue
                at = bisect_left(sizes, size)
                if at == len(sizes):
                    out.append((item, size, False, part, left, None, None))
                    left += 1
                    continue
                gap = sizes[at]
                sequence = free[gap].pop()
                if not free[gap]:
                    del free[gap], sizes[at]
                out.append((item, size, False, part, None, sequence, capacity - gap))
                if gap > size:
                    put(gap - size, sequence)
            yield _swept(out)
        out, rank = [], 0
        for gap in reversed(sizes):
            for sequence in free[gap]:
                out.append((sequence, gap, True, part, rank if gap >= size else None, None, None))
                rank += 1
        yield _swept(out)

    return sweep


def _swept(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), [c.split()[0] for c in SWEPT.split(", ")])


def _match_ranks(parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Which left-over documents take which unused gaps of the partitions above.

    ``parts``: (partition, documents, gaps) from large sizes to small. Returns (partition, first rank, last
    rank, partition of the gaps, mirror): the document of rank r takes the gap of rank mirror - r, so
    that the smallest unused gap goes first.
    """
    out, unused = [], []
    for part, docs, gaps in parts:
        at = 0
        while at < docs and unused:
            above, count = unused.pop()
            n = min(count, docs - at)
            out.append((part, at, at + n - 1, above, count - 1 + at))
            at += n
            if count > n:
                unused.append((above, count - n))
        if gaps:
            unused.append((part, gaps))
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """Sequences of at most ``length`` tokens over documents (``doc_id``, ``text``).

    Returns the columns of ``tokenised_pieces`` with ``sequence_id`` and ``offset``. Null and empty texts are one
    end token; an empty table gives no rows. Other columns are ignored.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_file, end_id, length).withColumn("item", F.monotonically_increasing_id()), "pack-pieces")
    places = pack(pieces.select("item", F.col("length").cast("int").alias("size")), length)
    return pieces.join(places, "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), F.col("offset").cast("long").alias("offset")
    )

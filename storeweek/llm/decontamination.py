"""Benchmark passages inside documents, found by one Aho-Corasick automaton.

Every benchmark item is cut into windows of consecutive words. All windows go into
one automaton over word numbers, which reads each document once and reports every
window it meets. Word positions are mapped back to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A to Z, keeps a to z, digits and non-ASCII bytes, and turns all else into blanks.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

RESULT = "n_words long, hits array<struct<word:int,start:int,end:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13, max_bytes: int = 2 << 20) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``hits`` and ``items``.

    A window is ``width`` consecutive words of an item; an item with fewer words, but
    not none, is one window. ``hits`` lists each document word inside an occurrence of
    a window, with its number and its character span in the original text; ``items``
    the ids of the items met, sorted as text. Null and empty texts have no words and no
    hits; items without an id or words match nothing. Rows with equal doc_id each get a
    result. Only ``doc_id``, ``text`` and ``item_id``, ``text`` are read.

    The automaton holds at most about ``max_bytes`` of benchmark text, and takes some 150 times as much memory. A larger
    benchmark is split by item and read in several passes, whose hits are then merged by
    ``doc_id``, which must be unique in that case.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // max_bytes) or 1
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k)
        held = docs.sparkSession.sparkContext.broadcast([(r.item, words_of(r.text.encode())) for r in part.toLocalIterator()])
        schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {RESULT}"
        scanned = texts.mapInArrow(_scanner(held, width), schema)
        found = scanned if found is None else found.unionByName(scanned)
    if passes == 1:
        return found
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def window_automaton(items: list[tuple[str, list[bytes]]], width: int) -> tuple[dict[bytes, int], ahocorasick.Automaton | None]:
    """Numbers of the items' words, from 1, and the automaton of all windows over them."""
    numbers: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[str]] = {}
    for item, words in items:
        run = [numbers.setdefault(w, len(numbers) + 1) for w in words]
        for i in range(max(1, len(run) - width + 1) if run else 0):
            windows.setdefault(tuple(run[i : i + width]), set()).add(item)
    if not windows:
        return numbers, None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for run, owners in windows.items():
        automaton.add_word(run, (len(run), owners))
    automaton.make_automaton()
    return numbers, automaton


def _scanner(held, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = window_automaton(held.value, width)
        for batch in batches:
            n_words, hits, items = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                words = words_of(text)
                n_words.append(len(words))
                hit, met = np.zeros(len(words), bool), set()
                if automaton and words:
                    for last, (length, owners) in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
                        hit[last - length + 1 : last + 1] = True
                        met |= owners
                hits.append(_spans(text, np.flatnonzero(hit)) if met else [])
                items.append(sorted(met))
            kind = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(hits, kind), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "hits", "items"],
            )

    return scan


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the words numbered ``hit`` in the original text."""
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    # Bytes 128 to 191 continue a character.
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))[edges]
    return [{"word": w, "start": s, "end": e} for w, s, e in zip(hit.tolist(), chars[0::2][hit].tolist(), chars[1::2][hit].tolist())]


def contaminated(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least one word in ``one_in`` lies in a benchmark passage."""
    n_hit = F.size("hits").cast("long")
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (n_hit > 0) & (one_in * n_hit >= F.col("n_words")))

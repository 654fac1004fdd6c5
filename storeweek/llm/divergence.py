"""Source divergence audit: how far each source's vocabulary lies from its language and from the other sources.

Terms are counted per source inside the tasks, in numpy: short ones as packed 64-bit words,
radix-sorted and run-counted, long ones as sorted byte strings. Spark adds the counts up. A source's probability
of a term that it lacks is one constant, so pairs of sources are compared only on terms that one of them has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeweek.llm.storage import stored
from storeweek.llm.terms import LETTERS, Words, found_words, packed, radix_order, text_parts, unpacked

HELD_ROWS = 1 << 21  # counts that a task keeps before it puts them out
PAIRED = 1 << 19  # counts compared with each other at once
COUNTS = "lang string, source string, term binary, n long, docs long"

#: Counts of short terms: two packed words, group, occurrences and documents. Long terms: the last two by (term, group).
Short = list[np.ndarray]
Long = dict[tuple[bytes, int], list[int]]


def _counted(words: Words, group: np.ndarray) -> tuple[Short, Long]:
    """Counts of ``words`` by term and by the group of their text; texts of a group keep their order."""
    lengths = words.ends - words.starts
    found = []
    for least, most in ((1, 8), (9, 16)):
        here = np.flatnonzero((lengths >= least) & (lengths <= most))
        starts, size, text = words.starts[here], lengths[here], words.text[here]
        keys = [packed(words.data, starts, size), packed(words.data, starts + 8, size - 8), group[text].astype(np.uint32)]
        order = radix_order(*keys)
        keys, text = [k[order] for k in keys], text[order]
        new = np.ones(len(order), bool)
        new[1:] = reduce(np.logical_or, (k[1:] != k[:-1] for k in keys))
        first = np.flatnonzero(new)
        new[1:] |= text[1:] != text[:-1]
        found.append([*(k[first] for k in keys), np.diff(first, append=len(order)), np.add.reduceat(new, first, dtype=np.int64) if len(first) else first])
    long: Long = {}
    here = np.flatnonzero(lengths > 16)
    data = words.data.tobytes()
    terms = sorted((data[a:b], t) for a, b, t in zip(words.starts[here].tolist(), words.ends[here].tolist(), words.text[here].tolist()))
    for (term, text), same in groupby(terms):
        total = long.setdefault((term, int(group[text])), [0, 0])
        total[0] += sum(1 for _ in same)
        total[1] += 1
    return [np.concatenate(c) for c in zip(*found)], long


def _added(tables: list[tuple[Short, Long]], one_text: bool = False) -> tuple[Short, Long]:
    """The sum of several counts; with ``one_text`` they are of parts of one document."""
    *keys, n, docs = (np.concatenate(c) for c in zip(*(short for short, _ in tables)))
    order = radix_order(*keys)
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = reduce(np.logical_or, (k[1:] != k[:-1] for k in keys))
    first = np.flatnonzero(new)
    if len(first):
        n, docs = np.add.reduceat(n[order], first), np.add.reduceat(docs[order], first)
    long: Long = {}
    for _, counts in tables:
        for key, (a, b) in counts.items():
            total = long.setdefault(key, [0, 0])
            total[0] += a
            total[1] += b
    if one_text:
        docs = np.ones_like(docs)
        long = {key: [a, 1] for key, (a, _) in long.items()}
    return [*(k[first] for k in keys), n, docs], long


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language, source and term over the texts of a partition."""
    groups: dict[tuple[str, str], int] = {}
    held: list[tuple[Short, Long]] = []
    rows = 0

    def rows_out(short: Short, long: Long) -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array([g[k] for g in groups], pa.string()) for k in (0, 1))
        for at in range(0, len(short[0]), 1 << 17):
            high, low, group, n, docs = (c[at : at + (1 << 17)] for c in short)
            terms = pa.array(unpacked(high, low), pa.binary())
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(group)), sources.take(pa.array(group)), terms, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])
        if long:
            group = pa.array([g for _, g in long], pa.int64())
            terms = pa.array([t for t, _ in long], pa.binary())
            n, docs = (pa.array([c[k] for c in long.values()], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([langs.take(group), sources.take(group), terms, n, docs], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        of_text = np.array([groups.setdefault(g, len(groups)) for g in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())])
        # Runs with the same last text are parts of it alone.
        for _, runs in groupby(text_parts(batch.column("text").to_pylist(), LETTERS), lambda run: run[0][-1]):
            tables = [_counted(found_words(texts, LETTERS), of_text[numbers]) for numbers, texts in runs]
            held.append(tables[0] if len(tables) == 1 else _added(tables, one_text=True))
            rows += len(held[-1][0][0]) + 8 * len(held[-1][1])
            if rows > HELD_ROWS:
                held = [_added(held)]
                rows = len(held[0][0][0]) + 8 * len(held[0][1])
                if rows > HELD_ROWS // 2:
                    yield from rows_out(*held[0])
                    held, rows = [], 0
    if held:
        yield from rows_out(*_added(held))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed probability in billionths, rounded down, plus one; exact however large the counts."""
    return F.expr(f"1 + cast({n} + 1 as decimal(20)) * 1000000000 div cast({total} + {terms} as decimal(20))")


def _excess(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Ranks, for each language and source of ``docs`` (``text``, ``lang``, ``source``), what sets it apart.

    Terms are runs of letters, only A to Z lower-cased; a language keeps those in at least
    ``least_documents`` of its documents. p and q are probabilities in billionths, smoothed by one
    occurrence of every kept term, and a term's value is (p - q)² / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other source of the language
    as item and the sum over all kept terms as value, q being the other source's. Part ``term`` has the ``top`` terms that the source
    uses more than its language, q being the language's. Equal values are ordered by item. Null text, language and source count as empty;
    repeated rows count each time, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(text.alias("text"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    counts = rows.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    terms = stored(
        counts.groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_documents)
        .drop("docs"),
        "source-terms",
    )
    kept = terms.select("lang", "term", "lang_n", F.inline("sources"))
    per_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    per_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left")
    groups = stored(groups.na.fill(0).withColumn("none", F.when(F.col("terms") > 0, _share("0", "total", "terms"))), "source-totals")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    own = shares.withColumn("q", _share("lang_n", "lang_total", "terms")).where("p > q")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr(_excess("p", "q")).alias("value"))
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = own.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)

    # As if no source had any term, then corrected for the terms of either source, then for those of both.
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    absent = groups.join(others, "lang").where("source != item").select("lang", "source", "item", F.expr(f"coalesce(terms * {_excess('none', 'item_none')}, 0)").alias("value"))
    single = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("k")).join(others, "lang").where("source != item")
    there = F.expr(f"struct(source, item, k * ({_excess('p', 'item_none')} - {_excess('none', 'item_none')}) as value)")
    back = F.expr(f"struct(item as source, source as item, k * ({_excess('item_none', 'p')} - {_excess('item_none', 'none')}) as value)")
    single = single.select("lang", F.inline(F.array(there, back)))
    both = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("sources")).where(F.size("sources") > 1)
    both = both.select("lang", "sources").mapInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = absent.unionByName(single).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranks).alias("rank"))
    return pairs.unionByName(own)


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to their values, for each pair of sources."""

    def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        lists = batch.column("sources")
        sizes = np.diff(lists.offsets.to_numpy())
        starts = np.cumsum(np.concatenate(([0], sizes)))
        cuts = np.flatnonzero(np.diff(starts[:-1] // PAIRED, prepend=-1))
        for first, last in zip(cuts.tolist(), [*cuts[1:].tolist(), len(sizes)]):
            some = lists.slice(first, last - first).flatten()
            term = np.repeat(np.arange(last - first), sizes[first:last])
            lang, source = batch.column("lang").slice(first, last - first).dictionary_encode(), some.field("source").dictionary_encode()
            n = len(source.dictionary)
            group = lang.indices.to_numpy()[term].astype(np.int64) * n + source.indices.to_numpy()
            p, none = some.field("p").to_numpy(), some.field("none").to_numpy()
            total: dict[int, int] = {}
            left, apart = np.arange(len(term)), 0
            while True:  # each count with the next of its term, then with the one after it, and so on
                apart += 1
                left = left[left + apart < len(term)]
                left = left[term[left + apart] == term[left]]
                if not len(left):
                    break
                right = left + apart
                for a, b in ((left, right), (right, left)):
                    value = excess(p[a], p[b]) - excess(p[a], none[b]) - excess(none[a], p[b]) + excess(none[a], none[b])
                    pair, number = np.unique(group[a] * n + group[b] % n, return_inverse=True)
                    sums = np.zeros(len(pair), np.int64)
                    np.add.at(sums, number, value)
                    for key, v in zip(pair.tolist(), sums.tolist()):
                        total[key] = total.get(key, 0) + v
            keys = np.array(list(total), np.int64)
            names = [lang.dictionary.take(pa.array(keys // n // n)), *(source.dictionary.take(pa.array(k)) for k in (keys // n % n, keys % n))]
            yield pa.RecordBatch.from_arrays([*names, pa.array(list(total.values()), pa.int64())], ["lang", "source", "item", "value"])

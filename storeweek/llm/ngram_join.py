"""Exact Jaccard join of documents on their sets of word n-grams.

Two steps find every pair that is similar enough, without comparing all pairs.

1. Candidates. A set is cut by hash range into more parts than two linked sets can have
   differences, so linked sets agree on at least one whole part. Sets that agree on a part are connected; only
   connected groups go on. N-grams that many documents share are left out of the parts, or
   common passages would connect documents that have nothing else in common. Sets made
   of such n-grams to a large part are cut with them.
2. Join inside a group. Two linked sets share one of their rarest n-grams, so a set without company there is
   done at once, and one with few such partners is compared with them alone. The others go through an index
   from n-gram to sets, held in order of size in blocks of positions. A block is skipped when no set in it has a fitting size, or when
   all its sets are already connected with the one asked. The overlaps of a set are derived from
   those of the set before it by the n-grams in which the two differ, where these are fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.components import Forest, connected_components, pair_blocks
from storeweek.llm.storage import stored
from storeweek.llm.words import hashed_words, mixed, shingles, slices

STEP = 1.5  # ratio between the size classes
BLOCK = 512  # positions in an index block
TASK_NGRAMS = 1 << 24  # n-grams of the sets that one task connects, on average
HELD_LINKS = 1 << 20  # sets whose links a task keeps before it puts them out
COMMON = 20  # documents that make an n-gram common
MOST_COMMON = 1 << 20  # common n-grams that are left out at most; any choice gives the same links
MANY = 0.3  # share of common n-grams from which a set is cut with them


def link_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable over links. A to Z count as a to z. A text with fewer words is one n-gram; null
    and blank texts have none and stay alone. Equal sets are one set from the first step on,
    so copies never form pairs. Sets are known by 64-bit hashes.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_ngrams(docs, width))
    sets = stored(_hashed_sets(docs, width), "ngram-sets")
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"))
    # Every task names a set about once, so few tasks keep the links of large groups few; their number follows the
    # n-grams. A task takes its partitions one after the other, each sorted by itself, so that a sort fits in memory.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, (distinct.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_NGRAMS)
    agreeing = _parts(docs, width, percent, common).repartition("part").sortWithinPartitions("part").coalesce(tasks).mapInArrow(_chain, "a long, b long")
    groups = connected_components(agreeing)
    asked = distinct.join(groups, distinct.set_id == groups.node).select("set_id", "first", "n_shingles", "component")
    blocks = pair_blocks(asked, "component", F.col("set_id"), F.col("n_shingles"), 2_000_000)
    texts = docs.select(F.col("doc_id").alias("first"), F.col("text").cast("binary").alias("text"))
    dealt = texts.join(blocks.hint("shuffle_hash"), "first").select("component", "low", "high", "part", "set_id", "text")
    keys = ["component", "low", "high"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_join_blocks(width, percent), "a long, b long")
    linked = connected_components(links)
    known = distinct.join(linked, distinct.set_id == linked.node).select("set_id", "first", "component")
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    others = known.join(smallest, "component").select("set_id", "component_id")
    alone = distinct.join(others, "set_id", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    # Texts without words have no set; a key of their own keeps them from gathering in one task.
    keyed = sets.select("doc_id", "n_shingles", F.coalesce("set_id", F.xxhash64("doc_id")).alias("set_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return keyed.join(alone, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def size_class(n: int) -> int:
    return int(np.log(n) / np.log(STEP) + 1e-9)


@cache
def part_count(kind: int, percent: int) -> tuple[int, int]:
    """(parts, spare) for pairs whose smaller set is of size class ``kind``.

    Linked sets differ in fewer n-grams than there are parts, even without ``spare`` of them. Few sets
    have more empty parts than that.
    """
    least = STEP**kind
    differences = int(np.ceil(least * STEP + 1e-6)) * (100 - percent) // percent
    if not differences:
        return 1, 0
    spare = 0
    for _ in range(8):
        empty = (differences + 1 + spare) * np.exp(-least / (differences + 1 + spare))
        spare = min(int(empty + 2 * empty**0.5) + 1, differences + 3)
    return differences + 1 + spare, spare


def part_hashes(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of one sorted set; two linked sets have at least one of them in common.

    The shares of common n-grams of two linked sets differ by at most 1 - ``percent`` / 100. So the sets between the two limits
    are cut both ways, and linked sets are cut alike at least once.
    """
    if not len(grams):
        return grams
    usual = _is_in(grams, common)
    share = usual.mean()
    out = []
    if share >= MANY:
        out += _cut(grams, len(grams), percent, 0)
    if share <= MANY + 1 - percent / 100 + 1e-9:
        out += _cut(grams[~usual], len(grams), percent, 1)
    return np.concatenate(out)


def _is_in(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(grams), bool)
    return common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams


def _cut(grams: np.ndarray, size: int, percent: int, way: int) -> list[np.ndarray]:
    """The parts for every size class in which a set linked with one of ``size`` may be the smaller one."""
    out = []
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(grams))))
    for kind in range(size_class(-(-size * percent // 100)), size_class(size) + 1):
        parts, spare = part_count(kind, percent)
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
        at = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
        full = at[1:] > at[:-1]
        if (~full).sum() > spare:
            full[:] = True  # the parts agreed on might all be empty
        number = np.flatnonzero(full).astype(np.uint64) + np.uint64(2 * kind + way + 1) * np.uint64(2**40)
        out.append(mixed((sums[at[1:]] - sums[at[:-1]])[full] + number * np.uint64(0xD6E8FEB86659FD93)))
    return out


def common_ngrams(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes, sorted, of the n-grams found in ``COMMON`` documents or more, and at most ``MOST_COMMON`` of them.

    Each task counts its own documents and passes on the n-grams that it met more than once.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in slices(batch.column("text").to_pylist()):
                held += shingles(*hashed_words(texts), width)
                size += sum(map(len, held[-len(texts) :]))
                if size > 1 << 22:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(gram[n > 1].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.least(F.sum("n"), F.lit(100_000)).alias("n")).where(F.col("n") >= COMMON)
    counts = stored(counts, "common-ngrams")
    room, least = MOST_COMMON, 100_001
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["n"]
    return np.sort(counts.where(F.col("n") >= least).select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def _set_ids(sets: list[np.ndarray]) -> list[int | None]:
    return [int(mixed(mixed(s).sum(dtype=np.uint64, keepdims=True))[0].view(np.int64)) if len(s) else None for s in sets]


def _hashed_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text").to_pylist()):
                sets = shingles(*hashed_words(texts), width)
                columns = [batch.column("doc_id").slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_ids(sets), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, n_shingles long, set_id long")


def _parts(docs: DataFrame, width: int, percent: int, common) -> DataFrame:
    """``part`` and ``set_id`` for every part of every set; each task gives a set's parts once.

    They take about as much room as the texts, so they go straight to the shuffle and are never stored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch.column("text").to_pylist()):
                sets = shingles(*hashed_words(texts), width)
                new = {key: s for key, s in zip(_set_ids(sets), sets) if key is not None and key not in seen}
                if new:
                    seen.update(new)
                    parts = [part_hashes(s, common.value, percent) for s in new.values()]
                    owners = np.repeat(np.array(list(new), np.int64), [len(p) for p in parts])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(owners)], ["part", "set_id"])

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(cut, "part long, set_id long")


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect the sets of equal parts, which follow each other; one link per set and ``HELD_LINKS`` sets at most."""
    forest, last = Forest(), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        part, key = (np.concatenate((x, batch.column(k).to_numpy())) for k, x in enumerate(last))
        same = (part[1:] == part[:-1]) & (key[1:] != key[:-1])
        for a, b in np.unique(np.sort(np.stack((key[:-1][same], key[1:][same]), 1), axis=1), axis=0).tolist():
            forest.link(a, b)
        if len(forest.parent) > HELD_LINKS:
            yield _links(forest.edges())
            forest = Forest()
        last = part[-1:], key[-1:]
    yield _links(forest.edges())


def _join_blocks(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, texts, keys, parts = None, [], [], []

        def linked() -> pa.RecordBatch:
            sets = [s for _, run in slices(texts) for s in shingles(*hashed_words(run), width)]
            return _links([(keys[a], keys[b]) for a, b in similar_sets(sets, percent, np.array(parts))])

        for batch in batches:
            for *this, part, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if this != block:
                    if len(texts) > 1:
                        yield linked()
                    block, texts, keys, parts = this, [], [], []
                texts.append(text)
                keys.append(key)
                parts.append(part)
        if len(texts) > 1:
            yield linked()

    return join


def similar_sets(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which a Jaccard similarity of ``percent`` or more connects.

    ``sets`` holds sorted arrays. With two values in ``parts``, only pairs across them are asked for.
    """
    n = len(sets)
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    parts = np.zeros(n, int) if parts is None else parts[order]
    across = len(np.unique(parts)) > 1
    _, grams, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    # N-grams are numbered from rare to common. Those of one set alone can't overlap; sizes still count them.
    number = np.argsort(np.argsort(times, kind="stable"))
    alone = int((times == 1).sum())
    runs = [np.sort(g) for g in np.split(number[grams], np.cumsum(size)[:-1])]
    held = [g[g >= alone] for g in runs]
    rare = _RareIndex([g[: len(g) + 1 + -len(g) * percent // 100] for g in runs], held, alone, len(times))
    blocks: dict[int, _Block] = {}
    forest, group = Forest(), np.arange(n)

    def connect(others: np.ndarray) -> None:
        for g in np.unique(others[others != group[i]]).tolist():
            low, high = sorted((int(group[i]), g))
            forest.link(low, high)
            group[group == high] = low

    for i in range(n):
        end = int(np.searchsorted(size, size[i] * 100 // percent, "right"))
        near = rare.partners(i, n // 4)
        if near is not None:
            near = near[(near < end) & (group[near] != group[i])]
            if across:
                near = near[parts[near] != parts[i]]
            if len(near):
                overlap = rare.overlaps(i, near)
                connect(group[near[overlap * 100 >= percent * (size[i] + size[near] - overlap)]])
            continue
        for at in range(i // BLOCK * BLOCK, end, BLOCK):
            span = slice(max(at, i + 1), min(at + BLOCK, end))
            if span.start >= span.stop or not across and (group[span] == group[i]).all():
                continue
            if at not in blocks:
                blocks[at] = _Block(held, at, min(at + BLOCK, n))
            block = blocks[at]
            overlap = block.overlaps(i)[span.start - block.start : span.stop - block.start]
            found = overlap * 100 >= percent * (size[i] + size[span] - overlap)
            if across:
                found &= parts[span] != parts[i]
            connect(group[span][found])
    return [(int(order[a]), int(order[b])) for a, b in forest.edges()]


def _places(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``first`` and are ``n`` long, one after the other."""
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


class _RareIndex:
    """Finds the sets that share one of a set's rarest n-grams, ``heads``; sets are asked for in order."""

    def __init__(self, heads: list[np.ndarray], held: list[np.ndarray], alone: int, n_grams: int) -> None:
        self.heads = [h[h >= alone] for h in heads]
        grams = np.concatenate(self.heads)
        self.owner = np.repeat(np.arange(len(heads)), [len(h) for h in self.heads])[np.argsort(grams, kind="stable")]
        self.last = np.cumsum(np.bincount(grams, minlength=n_grams))
        self.first = np.concatenate(([0], self.last[:-1]))
        self.size = np.array([len(h) for h in held])
        self.start, self.grams = np.cumsum(self.size) - self.size, np.concatenate(held)
        self.mine = np.zeros(n_grams, bool)

    def partners(self, i: int, most: int) -> np.ndarray | None:
        """Later sets that share a rare n-gram with set ``i``; None if the index lists hold more than ``most`` entries."""
        head = self.heads[i]
        self.first[head] += 1  # the sets before have done the same, so this entry is that of set i
        n = self.last[head] - self.first[head]
        return np.unique(self.owner[_places(self.first[head], n)]) if n.sum() <= most else None

    def overlaps(self, i: int, others: np.ndarray) -> np.ndarray:
        """Overlap of set ``i`` with each of ``others``."""
        own = self.grams[self.start[i] : self.start[i] + self.size[i]]
        self.mine[own] = True
        n = self.size[others]
        found = np.add.reduceat(self.mine[self.grams[_places(self.start[others], n)]], np.cumsum(n) - n, dtype=np.int64)
        self.mine[own] = False
        return found


class _Block:
    """Index lists of the sets at the positions from ``start`` to ``end``."""

    def __init__(self, held: list[np.ndarray], start: int, end: int) -> None:
        self.held, self.start, self.end = held, start, end
        grams = np.concatenate(held[start:end])
        owner = np.repeat(np.arange(end - start), [len(h) for h in held[start:end]])
        by_gram = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[by_gram], owner[by_gram]
        self.last: np.ndarray | None = None
        self.counts = np.zeros(end - start, np.int64)

    def _count(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each set of the block has."""
        first, last = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, "right")
        return np.bincount(self.owner[_places(first, last - first)], minlength=len(self.counts))

    def overlaps(self, i: int) -> np.ndarray:
        """Overlap of set ``i`` with each set of the block, from those asked for before where that is less work."""
        mine = self.held[i]
        if self.last is not None:
            gained = np.setdiff1d(mine, self.last, assume_unique=True)
            lost = np.setdiff1d(self.last, mine, assume_unique=True)
            if len(gained) + len(lost) < len(mine):
                self.counts = self.counts + self._count(gained) - self._count(lost)
                self.last = mine
                return self.counts
        self.counts, self.last = self._count(mine), mine
        return self.counts

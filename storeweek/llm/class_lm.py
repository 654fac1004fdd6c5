"""Class-based n-gram language model with Brown's exchange clustering.

The most frequent words are put into classes, moving each word to the class that
raises the likelihood of the class bigrams most, until few words move. Every other word then
joins the class it fits best by the same measure, from the classes found next to it; only words too
rare to tell form a class of their own. A word's probability is that of its class after the two
classes before it, times that of the word within its class. All counts come from
every training text; words, their counts and classes stay distributed, and only tables of a fixed size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.storage import stored
from storeweek.llm.words import hashed_words, slices

CLUSTERED = 1000  # words that are moved between classes until these settle
LEAST = 5  # occurrences that a word needs for a class other than that of rare words
CLASSES = 48  # with the classes of rare words and of text ends
FREQUENT = 100_000  # words whose counts and classes every task holds
END = np.uint64(0x1C69B3F74AC4AE35)  # stands for the end of a text
PRIOR = 4.0  # weight of the shorter context
OPEN = 255  # stands for a class still to be looked up
Batches = Iterator[pa.RecordBatch]


@dataclass
class ClassModel:
    tokens: int  # N, tokens in training
    words: int  # V, distinct ones, the end included
    known: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray  # their counts
    classes: np.ndarray  # their classes; 0 is the class of rare words
    log_next: np.ndarray  # log10 probability of a class after two others, flattened
    log_total: np.ndarray  # log10 of each class's smoothed number of tokens


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the words of each text, each followed by the end of the text."""
    words, bounds = hashed_words(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _token_slices(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for _, texts in slices(batch.column("text").to_pylist()):
            yield token_hashes(texts)


def _summed(parts: Iterator[np.ndarray], most: int = 1 << 22) -> Batches:
    """Counts of equal values, each put out when many have gathered."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        value, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], ["value", "n"])

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > most:
            yield counted(held)
            held, size = [], 0
    if held:
        yield counted(held)


def _count(texts: DataFrame, values: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(``value``, ``n``): how often ``values(hashes, bounds)`` gives each value over all texts."""
    parts = texts.mapInArrow(lambda batches: _summed(values(*x) for x in _token_slices(batches)), "value long, n long")
    return parts.groupBy("value").agg(F.sum("n").alias("n"))


def _place(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in ``known``, and whether it does."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def train_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from every text of ``docs`` (null: empty). Also returns the stored table (``value``, ``n``, ``class``) of all words.

    Repeated rows count each time. From a table without rows the model knows no word, and all tokens are equally likely.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counts = stored(_count(texts, lambda hashes, _: hashes), "word-counts")
    n_words, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.where(F.col("value") != int(END)).orderBy(F.desc("n"), "value").limit(CLUSTERED).toArrow()
    clustered = np.sort(top["value"].to_numpy().view(np.uint64))
    spark = docs.sparkSession

    # Bigrams of the words to be clustered; 0 is any other word, 1 the end.
    held = spark.sparkContext.broadcast(clustered)

    def word_pairs(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
        words = np.where(hashes == END, 1, 0)
        if len(held.value):
            at, found = _place(held.value, hashes)
            words = np.where(found, at + 2, words)
        return np.append(1, words[:-1]) * (CLUSTERED + 2) + words

    pairs = _count(texts, word_pairs).toArrow()
    size = len(clustered) + 2
    first, second = np.divmod(pairs["value"].to_numpy(), CLUSTERED + 2)
    bigrams = np.zeros((size, size))
    bigrams[first, second] = pairs["n"].to_numpy()
    chosen = exchange(bigrams, CLASSES)
    member = np.eye(CLASSES)[chosen]
    settled = np.append(clustered, END), np.append(chosen[2:], 1)
    joined = _join_classes(texts, *settled, member.T @ bigrams @ member)
    given = spark.createDataFrame(list(zip(settled[0].view(np.int64).tolist(), settled[1].tolist())), joined.schema)
    words = counts.join(joined.unionByName(given), "value", "left").select("value", "n", F.coalesce("class", F.lit(0)).alias("class"))
    words = stored(words, "word-classes")

    top = words.orderBy(F.desc("n"), "value").limit(FREQUENT).toArrow()
    known, n, classes = top["value"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["class"].to_numpy()
    order = np.argsort(known)
    frequent = known[order], n[order], classes[order]
    rows = classed_texts(docs, *frequent, words)
    found = rows.mapInArrow(lambda batches: _summed(triples(*_classes(batch)) for batch in batches), "value long, n long")
    found = found.groupBy("value").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(CLASSES**3)
    seen[found["value"].to_numpy()] = found["n"].to_numpy()
    in_class, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("n").alias("words")).collect():  # one row per class
        in_class[r["class"]], kinds[r["class"]] = r.tokens, r.words
    kinds[0] += 1  # one place for unseen words
    log_next = np.log10(next_class(seen.reshape(CLASSES, CLASSES, CLASSES))).ravel()
    return ClassModel(tokens, n_words, *frequent, log_next, np.log10(np.maximum(in_class + 0.5 * kinds, 0.5))), words


def _join_classes(texts: DataFrame, known: np.ndarray, classes: np.ndarray, both: np.ndarray) -> DataFrame:
    """(``value``, ``class``) of every word outside ``known`` that occurs at least ``LEAST`` times.

    ``both`` holds the bigrams of classes, with all these words in class 0.
    """
    order = np.argsort(known)
    held = texts.sparkSession.sparkContext.broadcast((known[order], classes[order], both))
    same = 2 * CLASSES  # the places before it are the classes before a word, then those after it

    def neighbours(batches: Batches) -> Batches:
        def put_out(words: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
            value, number = np.unique(np.concatenate(words), return_inverse=True)
            key, n = np.unique(number * (same + 1) + np.concatenate(places), return_counts=True)
            columns = [value[key // (same + 1)].view(np.int64), (key % (same + 1)).astype(np.int32), n]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["value", "place", "n"])

        words, places, size = [], [], 0
        for hashes, _ in _token_slices(batches):
            found = classes_of(hashes, *held.value[:2])
            at = np.flatnonzero(found == 0)  # never the last token, which is an end
            repeats = np.append(False, hashes[1:] == hashes[:-1])
            before = np.where(repeats[at], same, np.append(1, found[:-1])[at])
            other = at[~repeats[at + 1]]
            words += [hashes[at], hashes[other]]
            places += [before, CLASSES + found[other + 1]]
            size += len(at) + len(other)
            if size > 1 << 22:
                yield put_out(words, places)
                words, places, size = [], [], 0
        if size:
            yield put_out(words, places)

    def join(batches: Batches) -> Batches:
        both = held.value[2]
        for batch in batches:
            lists = batch.column("places")
            row, flat = lists.value_parent_indices().to_numpy(), lists.flatten()
            found = np.zeros((len(batch), same + 1))
            found[row, flat.field("place").to_numpy()] = flat.field("n").to_numpy()
            best = [best_classes(both, part[:, :CLASSES], part[:, CLASSES:same], part[:, same]) for part in np.split(found, range(256, len(found), 256))]
            yield pa.RecordBatch.from_arrays([batch.column("value"), pa.array(np.concatenate(best).astype(np.int32))], ["value", "class"])

    found = texts.mapInArrow(neighbours, "value long, place int, n long").repartition("value").groupBy("value", "place").agg(F.sum("n").alias("n"))
    occurs = F.sum(F.when((F.col("place") < CLASSES) | (F.col("place") == same), F.col("n")))
    words = found.groupBy("value").agg(occurs.alias("occurs"), F.collect_list(F.struct("place", "n")).alias("places"))
    return words.where(F.col("occurs") >= LEAST).select("value", "places").mapInArrow(join, "value long, class int")


def classes_of(hashes: np.ndarray, known: np.ndarray, classes: np.ndarray) -> np.ndarray:
    at, found = _place(known, hashes)
    return np.where(found, classes[at], 0)


def triples(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it, as one number; ends stand before a text."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[bounds[:-1]] = two[bounds[:-1]] = 1
    second = bounds[:-1] + 1
    two[second[second < bounds[1:]]] = 1
    return (two * CLASSES + one) * CLASSES + classes


def next_class(seen: np.ndarray) -> np.ndarray:
    """Smoothed probability of each class after two others, from their counts."""
    single = seen.sum((0, 1)) + 0.5
    single /= single.sum()
    pairs = seen.sum(0)
    double = (pairs + PRIOR * single) / (pairs.sum(1, keepdims=True) + PRIOR)
    return (seen + PRIOR * double) / (seen.sum(2, keepdims=True) + PRIOR)


def _log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-9))


def gains(both: np.ndarray, before: np.ndarray, after: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How much mutual information each class gains by taking in a word that is in none.

    ``both`` holds the bigrams of classes without the word, ``before`` and ``after`` its neighbours'
    classes, ``own`` how often it follows itself. Leading axes stand for several words.
    """
    rows, columns, corner = both.sum(-1), both.sum(-2), np.diagonal(both, axis1=-2, axis2=-1)
    own, logs = np.asarray(own)[..., None], _log(both)
    gain = (_log(both + after[..., None, :]) - logs).sum(-1) + (_log(both + before[..., None]) - logs).sum(-2)
    gain += _log(corner + after + before + own) + _log(corner) - _log(corner + after) - _log(corner + before)
    gain -= _log(rows + after.sum(-1, keepdims=True) + own) - _log(rows) + _log(columns + before.sum(-1, keepdims=True) + own) - _log(columns)
    gain[..., :2] = -np.inf
    return gain


def best_classes(both: np.ndarray, before: np.ndarray, after: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The class with the largest gain for each of several words that ``both`` counts in class 0."""
    without = np.repeat(both[None], len(own), 0)
    without[:, 0] -= after
    without[:, :, 0] -= before
    without[:, 0, 0] -= own
    return gains(without, before, after, own).argmax(1)


def exchange(bigrams: np.ndarray, n_classes: int, rounds: int = 15) -> np.ndarray:
    """A class for every word, from 2 on; words 0 and 1 keep classes 0 and 1.

    Starts with words dealt by their order and moves one word at a time to the class with the
    largest mutual information between neighbouring classes.
    """
    size = len(bigrams)
    chosen = np.arange(size)
    chosen[2:] = 2 + np.arange(size - 2) % (n_classes - 2)
    member = np.eye(n_classes)[chosen]
    both = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for w in range(2, size):
            own = bigrams[w, w]
            after = np.bincount(chosen, bigrams[w], n_classes)
            before = np.bincount(chosen, bigrams[:, w], n_classes)
            old = chosen[w]
            after[old] -= own
            before[old] -= own
            both[old] -= after
            both[:, old] -= before
            both[old, old] -= own
            gain = gains(both, before, after, own)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            both[new] += after
            both[:, new] += before
            both[new, new] += own
            chosen[w] = new
            moved += new != old
        if moved <= size // 200:
            break
    return chosen


def classed_texts(docs: DataFrame, known: np.ndarray, counts: np.ndarray, classes: np.ndarray, words: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``logs`` (sum of log10 smoothed word counts), ``classes``, ``rest``.

    Counts and classes of the ``known`` words are at hand in every task; only other words are looked up in ``words`` by a join.
    ``classes`` has a byte per token; ``rest`` has what was looked up for the bytes that are ``OPEN``.
    """
    if not len(known):  # nothing was learned; one entry that no word meets
        known, counts, classes = np.zeros((3, 1), np.uint64)
    held = docs.sparkSession.sparkContext.broadcast((known, np.log10(counts + 0.5), classes.astype(np.uint8)))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def classed(batches: Batches) -> Batches:
        known, log_count, classes = held.value
        for batch in batches:
            at = 0
            for _, texts in slices(batch.column("text").to_pylist()):
                hashes, bounds = token_hashes(texts)
                place, found = _place(known, hashes)
                data = np.where(found, classes[place], np.uint8(OPEN)).tobytes()
                rare = np.concatenate(([0], np.cumsum(~found)))[bounds].astype(np.int32)
                values = [
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(np.where(found, log_count[place], 0.0), bounds[:-1])),
                    pa.array([data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()),
                    pa.ListArray.from_arrays(rare, hashes[~found].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *values], ["doc_id", "n_tokens", "logs", "classes", "rare"])
                at += len(texts)

    key = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(classed, f"doc_id {key}, n_tokens long, logs double, classes binary, rare array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "classed-texts")
    looked_up = (
        found.select("row", F.posexplode("rare").alias("at", "value"))
        .join(words, "value", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
            F.count_if(F.col("n").isNull()).alias("unknown"),
            F.collect_list(F.col("at").cast("long") * 256 + F.coalesce("class", F.lit(0))).alias("rest"),
        )
    )
    return found.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("logs"),
        "classes",
        "rest",
    )


def _classes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(classes, bounds) of all tokens in rows of ``classed_texts``."""
    classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8).astype(np.int64)
    rest = batch.column("rest")
    looked_up = rest.flatten().to_numpy()
    classes[classes == OPEN] = looked_up[np.lexsort((looked_up, rest.value_parent_indices().to_numpy()))] % 256
    return classes, np.concatenate(([0], np.cumsum(batch.column("n_tokens").to_numpy())))


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``; null text is empty) with a trained model and its table of words.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``base_score`` (log10
    probability by smoothed word counts alone), ``score`` (log10 probability by the model) and
    ``perplexity``.
    """
    held = docs.sparkSession.sparkContext.broadcast((model.log_next, model.log_total))
    rows = classed_texts(docs, model.known, model.counts, model.classes, words)

    def fit(batches: Batches) -> Batches:
        log_next, log_total = held.value
        for batch in batches:
            if len(batch):
                classes, bounds = _classes(batch)
                fits = np.add.reduceat(log_next[triples(classes, bounds)] - log_total[classes], bounds[:-1])
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(fits)], ["doc_id", "n_tokens", "n_known", "logs", "fit"])

    key = rows.schema["doc_id"].dataType.simpleString()
    total = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    return rows.mapInArrow(fit, f"doc_id {key}, n_tokens long, n_known long, logs double, fit double").select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("logs") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("logs") + F.col("fit")).alias("score"),
        F.pow(F.lit(10.0), -(F.col("logs") + F.col("fit")) / F.col("n_tokens")).alias("perplexity"),
    )

"""Text quality: random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. A word's context vector is the sum of
the index vectors of the words around it in all texts, labelled or not, so words used alike get
similar vectors. A document is the mean of its words' vectors; a two-layer network turns
that into a probability, which a temperature learned on texts set aside calibrates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storeweek.llm.words import SIGNS, hashed_words, slices

WORDS = 1 << 14  # hashed vocabulary
SIZE = 64
ONES = 4  # non-zero places of an index vector
BLOCK = 1 << 15  # words whose vectors are added up at once
AGAIN = WORDS - 1  # stands for a word that repeats the one before it


@dataclass
class QualityModel:
    vectors: np.ndarray  # WORDS x SIZE
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # weights and biases of both layers
    temperature: float = 1.0


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, bounds) of all texts' words; runs of other signs are words as well."""
    hashes, bounds = hashed_words(texts, SIGNS)
    words = (hashes % np.uint64(WORDS - 1)).astype(np.int64)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    words[again[~np.isin(again, bounds)]] = AGAIN
    return words, bounds


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    words, bounds = word_numbers(texts)
    n = np.diff(bounds)
    text, sums = np.repeat(np.arange(len(texts)), n), np.zeros((len(texts), SIZE))
    for at in range(0, len(words), BLOCK):
        own = text[at : at + BLOCK]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        sums[own[first]] += np.add.reduceat(vectors[words[at : at + BLOCK]], first, axis=0)
    return np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], 0)


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = 20_000) -> QualityModel:
    """Learn word vectors from all documents (``doc_id``, ``text``), and the network from a bounded sample with a 0 or 1 ``label``.

    About ``max_documents`` labelled ids are drawn by a hash of doc_id. Rows with a null label or
    text are skipped, and repeated rows count each time. Without texts of both labels there is nothing to tell apart: every text
    then gets the one label as its score, and 1 if there is none.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where("label in (0, 1)")
    share = min(1.0, max_documents / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    # The drawn ids are bounded, so the texts stay where they are.
    sample = texts.join(F.broadcast(drawn), "doc_id").repartition(8)
    contexts = texts.select("text").mapInArrow(_count_contexts, "word int, total binary").repartition("word").mapInArrow(_add_contexts, "word int, total binary")
    vectors = np.zeros((WORDS, SIZE))
    for r in contexts.collect():  # at most one row per hashed word
        vectors[r.word] = np.frombuffer(r.total)
    # Log-damped, so that frequent neighbours don't drown the rest; the index vector tells unseen words apart.
    vectors = np.sign(vectors) * np.log1p(np.abs(vectors))
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6) + 0.5 * index_vectors()
    vectors = vectors.astype(np.float32)
    found = sample.mapInArrow(_pool(vectors), "doc_id long, label double, pooled binary").toArrow().to_pydict()
    order = np.argsort(np.array(found["doc_id"]), kind="stable")
    y = np.array(found["label"])[order]
    if not 0 < y.sum() < len(y):
        # A network without weights: its bias alone decides.
        layers = [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.array([30.0 if y.all() else -30.0])]
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), layers)
    x = np.frombuffer(b"".join(found["pooled"]), np.float32).reshape(-1, SIZE)[order]
    return _fit(x, y, vectors)


def index_vectors() -> np.ndarray:
    """Each word's fixed random vector with ``ONES`` places of 1 or -1."""
    rng = np.random.default_rng(11)
    out = np.zeros((WORDS, SIZE), np.float32)
    for _ in range(ONES):
        out[np.arange(WORDS), rng.integers(0, SIZE, WORDS)] += rng.choice([-1, 1], WORDS)
    return out


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's context vector over some of the texts."""
    index, total = np.vstack((index_vectors(), np.zeros((1, SIZE), np.float32))), np.zeros((WORDS, SIZE))
    for batch in batches:
        for _, texts in slices(batch.column("text").to_pylist()):
            words, bounds = word_numbers(texts)
            text = np.pad(np.repeat(np.arange(len(texts)), np.diff(bounds)), 2, constant_values=-1)
            around = np.pad(words, 2)
            for at in range(0, len(words), BLOCK):
                here = words[at : at + BLOCK]
                own = text[at + 2 : at + 2 + len(here)]
                near = np.zeros((len(here), SIZE), np.float32)
                for k in (at, at + 1, at + 3, at + 4):
                    near += index[np.where(text[k : k + len(here)] == own, around[k : k + len(here)], WORDS)]
                order = np.argsort(here, kind="stable")
                first = np.flatnonzero(np.diff(here[order], prepend=-1))
                total[here[order][first]] += np.add.reduceat(near[order], first, axis=0)
    yield _context_rows(total)


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((WORDS, SIZE))
    for batch in batches:
        for word, part in zip(batch.column("word").to_pylist(), batch.column("total").to_pylist()):
            total[word] += np.frombuffer(part)
    yield _context_rows(total)


def _context_rows(total: np.ndarray) -> pa.RecordBatch:
    words = np.flatnonzero(total.any(1))
    return pa.RecordBatch.from_arrays([pa.array(words.astype(np.int32)), pa.array([total[w].tobytes() for w in words], pa.binary())], ["word", "total"])


def _pool(vectors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for _, texts in slices(batch.column("text").to_pylist()) for row in pooled(texts, vectors).astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "pooled"]
            )

    return pool


def _fit(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 32, steps: int = 3000) -> QualityModel:
    """Adam on the log loss over nine tenths of the rows, temperature on the rest."""
    rng = np.random.default_rng(5)
    aside = rng.random(len(y)) < 0.1
    if not 0 < y[~aside].sum() < (~aside).sum():
        aside[:] = False
    mean, scale = x.mean(0), x.std(0) + 1e-3
    layers = [rng.normal(0, SIZE**-0.5, (SIZE, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = QualityModel(vectors, mean, scale, layers)
    z, t = ((x - mean) / scale)[~aside], y[~aside]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(t), 256)
        a, target = z[rows], t[rows]
        h = np.tanh(a @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(h @ layers[2] + layers[3]))) - target) / len(rows)
        back = error[:, None] * layers[2] * (1 - h**2)
        for w, g, (m, v) in zip(layers, (a.T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)), moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logit, t = logits(x[aside], model), y[aside]
        loss = {k: np.logaddexp(0, np.where(t > 0, -logit, logit) / k).mean() for k in np.geomspace(0.5, 8, 40)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def logits(x: np.ndarray, model: QualityModel) -> np.ndarray:
    w1, b1, w2, b2 = model.layers
    return np.tanh((x - model.mean) / model.scale @ w1 + b1) @ w2 + b2


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) to ``docs``, from each whole ``text``.

    Null and empty texts get the network's answer to a text without words. A column of
    ``docs`` named score is replaced.
    """
    kept = docs.drop("score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [1 / (1 + np.exp(-logits(pooled(run, model.vectors), model) / model.temperature)) for _, run in slices(texts, 1 << 19)]
            scores = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType())]))

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one to three characters are hashed to a fixed number of features. Training
counts them per language; scoring multiplies each text's sparse feature counts
with the broadcast matrix of log probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

FEATURES = 1 << 16
PART_BYTES = 1 << 18  # longer texts are worked through in parts
#: How much less likely, in nats per n-gram, a text may be than usual for its language: 1.6, and for n n-grams 6 / sqrt(n) more.
SURPRISE = 1.6, 6.0
UNDETERMINED = "und"
_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: For each character, itself if it is a letter, else a blank.
_LETTER = np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # per language
    log_prob: np.ndarray  # features x languages

    def usual(self) -> np.ndarray:
        """The mean log probability of an n-gram in texts of each language."""
        return (np.exp(self.log_prob, dtype=np.float64) * self.log_prob).sum(0)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bounds, letters): hashed n-grams of all texts, where each text's begin, and its number of letters.

    Case is ignored and each run of other signs counts as one blank.
    """
    lower = [t.decode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer((" " + " ".join(lower) + "  ").encode("utf-32-le", "replace"), np.uint32)
    chars = _LETTER[data]
    begins = np.cumsum([0, *(len(t) + 1 for t in lower)])
    letter = chars != 32
    keep = letter | np.concatenate(([True], letter[:-1]))
    keep[begins] = True  # every text begins with a blank of its own
    kept = np.concatenate(([0], np.cumsum(keep)))
    letters = np.diff(np.concatenate(([0], np.cumsum(letter)))[begins])
    chars = chars[keep]
    grams = np.empty((len(chars) - 2, 3), np.uint32)
    h = np.zeros(len(chars) - 2, np.uint32)
    for k in range(3):
        h = (h ^ chars[k : k + len(h)]) * _WEIGHTS[k]
        grams[:, k] = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    return grams, np.minimum(kept[begins], len(grams)), letters


def train_language_model(docs: DataFrame, label: str, max_documents: int = 20_000, max_languages: int = 200) -> LanguageModel:
    """Learn from a bounded sample of the labelled ``docs`` (``doc_id``, ``text``, ``label``).

    About ``max_documents`` rows are drawn by a hash of doc_id, evenly over the
    languages, so rare ones keep all their rows. Rows without a label or text are
    skipped, and repeated rows count each time. More than ``max_languages`` labels raise an error; without any,
    the model knows no language.
    """
    labelled = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.col(label).alias("lang")).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().limit(max_languages + 1).collect()}
    if len(counts) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} values")
    if not counts:
        return LanguageModel([], np.zeros(0), np.zeros((FEATURES, 0), np.float32))
    languages = sorted(counts)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, max_documents / len(languages) / counts[lang])).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded, so a fixed number of partial counts reaches the driver.
    parts = drawn.repartition(8).mapInArrow(_counter(languages), "counts binary").collect()
    total = np.zeros((len(languages), FEATURES)) + sum(np.frombuffer(p.counts, np.float32).reshape(len(languages), -1) for p in parts)
    total += 0.1
    documents = np.array([counts[lang] for lang in languages])
    return LanguageModel(languages, np.log(documents / documents.sum()), np.log(total / total.sum(1, keepdims=True)).T.astype(np.float32))


def _counter(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(languages)}
        total = np.zeros(len(languages) * FEATURES, np.float32)
        for batch in batches:
            langs = np.array([number[x] for x in batch.column("lang").to_pylist()])
            for numbers, texts in text_parts(batch.column("text").to_pylist()):
                grams, bounds, _ = features(texts)
                lang = np.repeat(langs[numbers], np.diff(bounds))
                total += np.bincount((lang[:, None] * FEATURES + grams[: len(lang)]).ravel(), minlength=len(total)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    return count


def text_parts(texts: list[bytes | None], limit: int = PART_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in runs of at most ``limit`` bytes or little more, with each one's number; null is empty.

    A longer text is cut at blanks, or between characters where there are none.
    """
    numbers, run, size = [], [], 0
    for i, text in enumerate(texts):
        text, at = text or b"", 0
        while len(text) - at > limit:
            cut = text.rfind(b" ", at + limit // 2, at + limit)
            if cut < 0:
                cut = at + limit
                while text[cut] & 0xC0 == 0x80 and cut > at + limit // 2:  # inside a character
                    cut -= 1
            yield [i], [text[at:cut]]
            at = cut
        numbers.append(i)
        run.append(text[at:])
        size += len(text) - at
        if size >= limit:
            yield numbers, run
            numbers, run, size = [], [], 0
    if run:
        yield numbers, run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the prediction's posterior probability) and ``fits`` to ``docs``.

    The whole ``text`` counts. Null text and text without any letter give ``und`` with score 0, and so does every text if
    the model knows no language. ``fits`` is true for texts that read like the predicted language: other languages, and letters that
    form no words, are much less likely under it than its own texts. Without letters it is false; if no language is known, any letter will do.
    Repeated rows each get a result. Columns of ``docs`` that bear the new names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "fits")
    held = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("fits", BooleanType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        names = np.array([*model.languages, UNDETERMINED], object)
        usual = model.usual()
        for batch in batches:
            best, score, fits = predict(batch.column("text").cast(pa.binary()).to_pylist(), model, usual)
            found = [pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(fits, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "lang_pred", "score", "fits"])

    return kept.mapInArrow(identify, schema)


def predict(texts: list[bytes | None], model: LanguageModel, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language number (-1: none), posterior probability, and whether it reads like that language."""
    n_languages = len(model.languages)
    sums, letters, grams_of = np.zeros((len(texts), n_languages)), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    # With many languages the parts are smaller, so that a part's matrix of log probabilities stays small.
    for numbers, run in text_parts(texts, min(PART_BYTES, (1 << 23) // max(1, n_languages))):
        grams, bounds, found = features(run)
        letters[numbers] += found
        grams_of[numbers] += np.diff(bounds)
        if n_languages:
            logs = np.zeros((len(grams) + 1, n_languages), np.float32)  # one more, for a text at the end without any
            for k in range(3):
                logs[:-1] += model.log_prob[grams[:, k]]
            sums[numbers] += np.add.reduceat(logs, bounds[:-1], axis=0, dtype=np.float64)
    if not n_languages or not len(texts):
        return np.full(len(texts), -1), np.zeros(len(texts)), letters > 0
    odds = sums + model.log_prior
    odds = np.exp(odds - odds.max(1, keepdims=True))
    best = odds.argmax(1)
    every = np.arange(len(best))
    n = np.maximum(3 * grams_of, 1)
    surprise = usual[best] - sums[every, best] / n
    fits = surprise <= SURPRISE[0] + SURPRISE[1] / np.sqrt(n / 3)
    known = letters > 0
    return np.where(known, best, -1), np.where(known, odds[every, best] / odds.sum(1), 0.0), fits & known

"""Tokens, source vocabularies and resampling against the tokenizers library and plain-Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from storeweek.llm import bpe, divergence, resampling, terms

LOWER = {c: c + 32 for c in range(65, 91)}
PIECES = [" ", " ", "  ", "\n", "\n\n", "\t", "a", "b", "the", "The", "'s", "'ll", "don't", "1", "22", "!", "...", "é", "É", "你好", "😀", "　", "\xa0"]
PIECES += ["\x85", "\x1c", "\x1d\x1e", "<|endoftext|>", "<|endoftext", "zzzz", "aaaaaaa", "=====", "\r\n", "՘", "\U000323b0", "x́", "​", "½", "pneumonoultramicroscopic"]


def made_up_texts(n, longest=40, seed=1):
    rng = random.Random(seed)
    return [None, "", " ", "\n \n", *("".join(rng.choices(PIECES, k=rng.randint(1, longest))) for _ in range(n))]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokenizer_file, library):
    texts = made_up_texts(3000)
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, "no id", "x", "x")] * 2, "doc_id long, text string, ids string, decoded string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file), tokenizer_file).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, text
        assert r.decoded == library.decode(expected, skip_special_tokens=False) == text
    empty = bpe.encode_texts(docs.where("false"), tokenizer_file)
    assert empty.columns == ["doc_id", "ids"] and empty.count() == 0


def test_every_character_is_split_as_in_the_library(tokenizer_file, library):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = bpe.Encoder(bpe.BytePairs(f.read()), cached_words=100)
    texts = ["".join(f"a{chr(c)}1" for c in range(at, at + 128) if not 0xD800 <= c < 0xE000) for at in range(0, 0x110000, 128)]
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        for found, expected in zip(encoder.encode(some), library.encode_batch(some, add_special_tokens=False)):
            assert np.frombuffer(found, "<u4").tolist() == expected.ids


def test_long_texts_are_encoded_in_parts(tokenizer_file, library, monkeypatch):
    monkeypatch.setattr(bpe, "PART_CHARS", 50)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = bpe.Encoder(bpe.BytePairs(f.read()))
    rng = random.Random(3)
    texts = [" ".join(t or "" for t in made_up_texts(40)), "no spaces" * 100, "".join(rng.choices("0123456789", k=3000)), "a" * 1000, "lettersonly" * 300]
    for text in texts:
        parts = list(bpe.text_parts(text))
        assert "".join(parts) == text
        ids = [i for part in parts for i in np.frombuffer(next(encoder.encode([part])), "<u4").tolist()]
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        bpe.BytePairs(f.read())


def divergence_by_hand(rows, least, top):
    """Every value of the audit from plain counts."""
    counts, documents, by_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        by_lang[lang or ""].update(words)
        documents[lang or ""].update(set(words))
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in documents.items()}

    def shares(count, words):
        total = sum(count[t] for t in words) + len(words)
        return {t: 1 + 10**9 * (count[t] + 1) // total for t in words}

    own = {group: shares(n, kept[group[0]]) for group, n in counts.items()}
    lang_shares = {lang: shares(n, kept[lang]) for lang, n in by_lang.items()}
    out = []
    for (lang, source), p in own.items():
        others = [(sum((p[t] - q[t]) ** 2 // q[t] for t in p), s) for (other, s), q in own.items() if other == lang and s != source]
        q = lang_shares[lang]
        found = [((p[t] - q[t]) ** 2 // q[t], t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, values, most in (("pair", others, None), ("term", found, top)):
            ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
            out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergence_equals_plain_counts(spark, monkeypatch):
    rng = random.Random(4)
    words = ["wort", "Wort", "über", "eightlet", "ninelette", "sixteen" * 2 + "xx", "seventeen" * 2, "unbreakablylongword" * 3, *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None, "é"])) for _ in range(300)]
    rows += [(None, "fr", "a"), ("unique", "fr", "b"), ("12 34", "fr", None)] + [("copy of a text", "en", "hot")] * 50
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int").repartition(3)
    for least, top in ((3, 200), (1, 4)):
        assert sorted(map(tuple, divergence.source_divergence(frame, least, top).collect())) == divergence_by_hand(rows, least, top)
    assert divergence.source_divergence(frame.where("false")).count() == 0


def test_parts_of_a_long_text_count_as_one_document(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(terms, "PART_BYTES", 64)
    monkeypatch.setattr(divergence, "HELD_ROWS", 40)
    texts = ["short one", "again and again " * 50 + "extraordinarily long " * 20, "again", "x" * 300]
    batch = pa.RecordBatch.from_pydict({"text": [t.encode() for t in texts], "lang": ["en"] * 4, "source": ["a"] * 4})
    found = defaultdict(lambda: [0, 0])
    for out in divergence._count_terms(iter([batch, batch])):
        for r in out.to_pylist():
            found[r["term"].decode()][0] += r["n"]
            found[r["term"].decode()][1] += r["docs"]
    expected = {w: [2 * sum(t.split().count(w) for t in texts), 2 * sum(w in t.split() for t in texts)] for w in " ".join(texts).split()}
    assert found == expected


def resampled_by_hand(docs, target, percent, width):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = [features(text) for _, text in docs]
    s, t = Counter(b for _, run in found for b in run), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = []
    for (key, _), (_, run) in zip(docs, found):
        weight = sum(gain[b] for b in run) // len(run) if run else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(run), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((row for row, (n, _) in zip(out, found) if n >= 20), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = k
    return sorted(map(tuple, out))


@pytest.mark.parametrize("width", [1, 3])
def test_resampling_equals_plain_python(spark, width):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["É", "é", "Wide", "seventeenletters1", "seventeenletters2"]
    texts = [None, "", "!!", *(" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(400)), *(["the same text " * 8] * 100)]
    target = [" ".join(words[:30]), None, "w1, w2; w3"]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, rank int").repartition(4)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = sorted(map(tuple, resampling.resample(frame, aim, 30, width).collect()))
    assert found == resampled_by_hand(list(enumerate(texts)), target, 30, width)
    assert resampling.resample(frame.where("false"), aim, 30, width).count() == 0
    assert resampling.resample(spark.createDataFrame([(None, "a b " * 20)] * 10, "doc_id long, text string"), aim, 50).where("rank is not null").count() == 5


def test_parts_of_long_texts_give_the_same_features(monkeypatch):
    rng = random.Random(6)
    texts = [None, " ".join(rng.choices(["one", "Two", "3", "vier!"], k=500)), "", "x" * 500 + " end", "short text"]
    raw = [t and t.encode() for t in texts]
    for width in (1, 2, 4):
        seen = []
        for limit in (1 << 20, 50):
            monkeypatch.setattr(terms, "PART_BYTES", limit)
            seen.append(Counter((t, b) for text, found in resampling.bucketed(raw, width, 1000) for t, b in zip(text.tolist(), found.tolist())))
        assert seen[0] == seen[1] and seen[0].total() > 400 * width

"""The operators over a folder of tables, against plain Python versions on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib

import pytest

from storeweek.llm import queries
from storeweek.llm.decontamination import contaminated, mark_benchmark_passages

WIDTH = 13
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts():
    """Items and documents over few words, so that windows overlap, repeat and nearly match."""
    rng = random.Random(11)
    run = lambda n: " ".join(rng.choices(["red", "blue", "42", "été", "x"], k=n))
    items = [run(n) for n in (40, 20, 13, 12, 5, 14)] + ["", None, "!?", "Only-One"]
    items.append(items[1])  # the same passage under another id
    docs = [None, "", " ?! ", "only", "ONLY one", run(400), run(30)]
    for item in items[:6]:
        words = item.split()
        docs += [item.upper(), run(8) + ", " + "... ".join(words) + "\n" + run(300), " ".join(words[:12]), " ".join(words[1:] + words[:1])]
    docs += [run(3000) + " " + items[0], docs[8], docs[8]]
    return items, docs


def _words(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return WORD.findall(lower)


def _marked(items, text):
    """Number of words, of words in a window's occurrence, and the ids of the items met."""
    words, hit, met = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        n = min(WIDTH, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for at in range(len(words) - n + 1):
            if tuple(words[at : at + n]) in windows:
                hit.update(range(at, at + n))
                met.add(item_id)
    return len(words), len(hit), sorted(met)


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="storeweek-llm-tables-")
    items, docs = _texts()
    spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(items)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = [(i, t, "x", 1) for i, t in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, items string, shard int").write.parquet(f"{root}/documents.parquet")
    return root


def test_contaminated_documents_equal_a_search_for_every_window(spark, folder):
    items, docs = _texts()
    want = {}
    for doc_id, text in enumerate(docs):
        n_words, n_hit, met = _marked([(f"q{i}", t) for i, t in enumerate(items)], text)
        digest = hashlib.sha256(",".join(met).encode()).hexdigest()
        want[doc_id] = (n_words, n_hit, len(met), digest, n_hit > 0 and 20 * n_hit >= n_words)
    got = {r[0]: tuple(r[1:]) for r in queries.contaminated_documents(spark, folder).collect()}
    assert got == want
    assert {w[4] for w in want.values() if w[1]} == {True, False}


def test_a_benchmark_read_in_several_passes_gives_the_same_marks(spark, folder):
    docs, items = (queries.table(spark, folder, name) for name in ("documents", "benchmark"))
    marks = lambda **limit: {
        r.doc_id: (r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
        for r in contaminated(mark_benchmark_passages(docs, items, **limit)).collect()
    }
    assert marks(max_bytes=200) == marks()


def test_document_shards_lie_where_the_running_sum_of_bytes_puts_them(spark, folder):
    _, docs = _texts()
    rows = queries.document_shards(spark, folder).collect()
    data = {i: (t or "").encode() for i, t in enumerate(docs)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in data.items()}
    assert len(rows) == len(docs) and {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    total, before = sum(r.size for r in rows), 0
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    for last, row in zip([None, *ordered], ordered):
        assert row.shard == (2 * before + row.size) * 40 // (2 * total)
        assert row.slot == (last.slot + 1 if last and last.shard == row.shard else 0)
        before += row.size
    places = {}
    for place, row in enumerate(ordered):
        places.setdefault(data[row.doc_id], []).append(place)
    assert all(p == list(range(p[0], p[0] + len(p))) for p in places.values())  # copies lie side by side

"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeweek.llm import chat_format, class_lm, decontamination, embedding_links, language_id, ngram_join, packing, quality, sharding, warc
from storeweek.llm.components import connected_components, pair_blocks
from storeweek.llm.words import hashed_words
from storeweek.session import scratch_root

DOCS = "doc_id long, text string, source string, score string, part string, size string"
WORDS = [f"w{i}" for i in range(300)]


def docs_frame(spark, texts):
    """Documents with the given texts, and columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, "x", "x", "x") for i, t in enumerate(texts)], DOCS)


def odd_texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=n)) for n in (3, 30, 60, 120, 400, 3000)]
    near = [t.replace("w7 ", "other ", 1).replace("w9", "W9") for t in base]
    return [None, "", "  \n\t ", "one", "One", "two words", *base, *near, base[3], base[3], base[4] + " more words at the end", "é x 你好"]


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts()
    # A chain in which only neighbours are alike, and many copies of one text with an edit each.
    chain = [" ".join(WORDS[i * 3 : i * 3 + 60]) for i in range(8)]
    edited = [" ".join(WORDS[100:170][:k] + ["edit"] + WORDS[100:170][k + 1 :]) for k in range(60)]
    texts += chain + edited
    for width, percent in ((4, 85), (5, 80), (1, 50)):
        sets = []
        for t in texts:
            w = (t or "").encode().lower().split()
            sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
        group = list(range(len(texts)))
        for a, b in combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        found = {r.doc_id: r for r in ngram_join.link_documents(docs_frame(spark, texts), width, percent).collect()}
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert [found[i].component_id for i in range(len(texts))] == group


def test_blocks_of_sets_across_parts():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**60, 80, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(80) < 0.04, rng.integers(0, 2**60, 80, dtype=np.uint64), base)) for _ in range(40)]
    parts = np.arange(40) % 2
    linked = ngram_join.similar_sets(sets, 85, parts)
    edges = [(a, b) for a, b in combinations(range(40), 2) if parts[a] != parts[b] and 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    assert _groups(40, linked) == _groups(40, edges) and edges


def _groups(n, edges):
    group = list(range(n))
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_connected_components_and_pair_blocks(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7), (102, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    rows = spark.createDataFrame([("g", i) for i in range(30)] + [("h", 99)], "g string, i long")
    blocks = {}
    for r in pair_blocks(rows, "g", F.col("i"), F.lit(1), 8).collect():
        blocks.setdefault((r.g, r.low, r.high), []).append((r.i, r.part))
    met = Counter()
    for (_, low, high), members in blocks.items():
        for (a, p), (b, q) in combinations(sorted(members), 2):
            if low == high or p != q:
                met[a, b] += 1
    assert set(met) == set(combinations(range(30), 2)) and set(met.values()) == {1}


@pytest.mark.parametrize("range_rows", [250_000, 40])
def test_packing_is_gapless_and_tight(spark, range_rows):
    rng = random.Random(1)
    sizes = [min(100, int(rng.lognormvariate(3, 1)) + 1) for _ in range(600)] + [100, 1]
    items = spark.createDataFrame(list(enumerate(sizes)), "item long, size int")
    rows = packing.pack(items, 100, range_rows).collect()
    assert sorted(r.item for r in rows) == list(range(len(sizes)))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence, []).append((r.offset, sizes[r.item]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(s for _, s in parts[:k]) for k in range(len(parts))]
        assert sum(s for _, s in parts) <= 100
    assert len(sequences) <= math.ceil(sum(sizes) / 100) + 2
    assert packing.pack(items.where("false"), 100).count() == 0


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(), "l'été's I'll DON'T  <|endoftext|> 12a a1, ΣΑΣ İstanbul x́ ... Ends.\nHere!! ok"]
    texts += ["Plain <|EndOfText|> text", "<|ENDOFTEXT|>", "Plain <|endoftext|> text"]
    encoded = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    rows = packing.pack_documents(docs_frame(spark, texts), path, 1, 64).collect()
    assert len(rows) == sum(math.ceil(len(ids) / 64) for ids in encoded)
    import zlib

    for r in rows:
        part = encoded[r.doc_id][r.start : r.start + 64]
        assert (r.start, r.length, r.ids_crc32) == (64 * r.piece, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))


def test_shards_are_balanced_and_contiguous(spark):
    texts = odd_texts() * 4 + ["copy"] * 200
    rows = sharding.shard_documents(docs_frame(spark, texts), 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size = Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        size[r.shard] += r.size
    largest = max(r.size for r in rows)
    assert max(size.values()) - min(size[k] for k in range(5)) <= 2 * largest
    for k in range(5):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    assert sharding.shard_documents(docs_frame(spark, ["x"]).where("false"), 5).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = [list(map(float, centres[i % 30] + rng.normal(size=24) * 0.25)) for i in range(300)] + [[1.0] * 24] * 40
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.9
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = sorted(embedding_links.link_embeddings(frame, bucket=32).collect())
    assert len(rows) == len(vectors) + len(odd)
    n_links = np.array([r.n_links for r in rows])
    expected = alike.sum(1) - 1
    assert (n_links[: len(vectors)] <= expected).all() and n_links.sum() >= 0.98 * expected.sum() > 0
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in rows[len(vectors) :])
    assert {r.component_id for r in rows[300:340]} == {300} and rows[339].n_links == 39


def test_benchmark_words_and_spans(spark):
    words = [f"q{i}" for i in range(20)]
    texts = ["Before -- " + ", ".join(words[2:16]).upper() + " after é", "short ITEM!", "q1 q2 q3", None, "", "é " + " ".join(words) + " " + "x " * 2000]
    items = [(1, " ".join(words)), (2, "short item"), (3, None), (4, "?!"), (None, "after"), (1, "short item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for max_bytes in (1 << 20, 40):  # one pass, then several
        found = decontamination.contaminated(decontamination.mark_benchmark_passages(docs_frame(spark, texts), benchmark, max_bytes=max_bytes))
        rows = {r.doc_id: r for r in found.collect()}
        assert [rows[i].n_hit for i in range(6)] == [14, 2, 0, 0, 0, 20]
        assert [rows[i].n_words for i in range(6)] == [17, 2, 3, 0, 0, 2021]
        assert rows[0]["items"] == ["1"] and rows[1]["items"] == ["1", "2"]
        assert [rows[i].contaminated for i in range(6)] == [True, True, False, False, False, False]
        assert [texts[5][h.start : h.end] for h in rows[5].hits] == words


def test_chat_examples_train_each_reply_once(spark):
    turns = [
        (1, 0, "system", "be <|end|> kind"), (1, 1, "user", "a <\\|text|> <|turn|>"), (1, 2, "assistant", "one <\\\\|end|>"),
        (1, 3, "user", None), (1, 4, "assistant", "two"), (1, 5, "user", "left"), (2, 0, "user", ""), (3, None, None, None), (4, 1, "assistant", ""),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, said string")
    examples = chat_format.format_conversations(frame)
    assert examples.where("conv_id = 1").count() == 3
    for r in chat_format.conversation_digests(examples).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_archives_read_back_whole(spark):
    long = "é<p>line\r\n\r\nWARC/1.1\r\n" * 300
    html = [long, "same", "same", None, "", "no line break " * 50, long + "x", "same"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\n", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    for least in (0, 5):
        folder = scratch_root(spark, "archive-test")
        warc.write_archives(pages, folder, "2026-01-01T00:00:00Z", least_bytes=least, chunk_bytes=500)
        rows = warc.read_archives(spark, folder, with_data=True, chunk_bytes=700).collect()
        for i, text in enumerate(html):
            payload = (text or "").encode()
            own = sorted((r for r in rows if r.record_id == f"<urn:page:{i}>"), key=lambda r: r.chunk)
            assert [r.chunk for r in own] == list(range(len(own))) and [r.last for r in own] == [False] * (len(own) - 1) + [True]
            assert own[-1].payload_bytes == len(payload) and own[-1].payload_digest == warc.sha1_base32(hashlib.sha1(payload))
            copies = [k for k, other in enumerate(html) if (other or "") == (text or "") and len(payload) >= least]
            if copies and max(copies) != i:
                assert (own[0].record_type, own[0].refers_to) == ("revisit", f"<urn:page:{max(copies)}>")
            else:
                assert own[0].record_type == "response" and b"".join(r.data for r in own) == payload


def test_broken_archives_raise():
    lines = b"".join(r + b"\n" for r in warc.records(1, None, b"payload\nof two lines", None, "2026", 100)).split(b"\n")
    reader = warc.ArchiveReader(False, 100)
    for line in lines[:-4]:
        reader.feed(line)
    with pytest.raises(ValueError, match="breaks off"):
        reader.finish()
    reader = warc.ArchiveReader(False, 100)
    for line in lines[:-1]:
        reader.feed(line.replace(b"of two", b"of 222"))
    with pytest.raises(ValueError, match="digest"):
        reader.finish()


def test_class_model_scores(spark):
    rng = random.Random(5)
    noun, verb = [f"n{i}" for i in range(20)], [f"v{i}" for i in range(20)]
    texts = [" ".join(rng.choice(noun if k % 2 else verb) for k in range(rng.randint(2, 30))) for _ in range(3000)] + [None, "", "New words n1"]
    docs = docs_frame(spark, texts)
    model, counts = class_lm.train_class_model(docs.where("doc_id < 2900"))
    rows = {r.doc_id: r for r in class_lm.score_texts(docs, model, counts).collect()}
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    count = Counter(w for run in tokens[:2900] for w in run)
    total = sum(count.values()) + 0.5 * (len(count) + 1)
    for i, run in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(run), sum(w in count for w in run))
        assert rows[i].base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / total) for w in run))
    held_out = [rows[i] for i in range(2900, 3000)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.15 * sum(r.n_tokens for r in held_out)


def test_less_frequent_words_get_fitting_classes(spark):
    rng = random.Random(6)
    noun, verb = ([f"{kind}{i}" for i in range(700)] for kind in "nv")
    often = [20] * 550 + [1] * 150  # more words than are clustered at first
    texts = [" ".join(rng.choices(noun if k % 2 else verb, often)[0] for k in range(30)) for _ in range(6000)] + ["once n1"]
    docs = docs_frame(spark, texts)
    model, words = class_lm.train_class_model(docs)
    found = {r["value"]: (r["n"], r["class"]) for r in words.collect()}
    kinds = {}
    for word in noun + verb:
        n, number = found[int(hashed_words([word.encode()])[0].view(np.int64)[0])]
        assert (number > 1) == (n >= class_lm.LEAST)
        kinds.setdefault(number, set()).add(word[0])
    assert all(len(kinds[number]) == 1 for number in kinds if number)
    # Words that tasks don't hold are looked up, with the same result.
    few = replace(model, known=model.known[::9], counts=model.counts[::9], classes=model.classes[::9])
    some = docs.where("doc_id > 5900")
    whole, looked_up = ({r.doc_id: r.score for r in class_lm.score_texts(some, m, words).collect()} for m in (model, few))
    assert len(whole) == 100 and looked_up == pytest.approx(whole)


def test_classes_give_probabilities():
    seen = np.random.default_rng(0).integers(0, 5, (6, 6, 6)).astype(float)
    assert np.allclose(class_lm.next_class(seen).sum(2), 1)


def test_languages_and_quality_on_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    aside = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(docs.where(~aside), "lang")
    found = language_id.identify_languages(docs.where(aside), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    trained = quality.train_quality_model(docs, labels.where(~aside))
    scored = quality.score_quality(docs.where(aside), trained).join(labels, "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95
    odd = docs_frame(spark, [None, "", "12 %% --", "x", "\U0001f600 12 \U0001f680", "\U00020000"])
    assert [r.lang_pred == "und" for r in language_id.identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False, True, False]
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, trained).collect())
    with pytest.raises(ValueError):
        language_id.train_language_model(docs.withColumn("lang", F.col("doc_id").cast("string")), "lang")


def test_models_that_learned_nothing_give_defined_results(spark):
    docs, none = docs_frame(spark, ["some text", None, "12"]), docs_frame(spark, ["x"]).where("false")
    found = language_id.identify_languages(docs, language_id.train_language_model(none, "source")).orderBy("doc_id")
    assert [(r.lang_pred, r.score, r.fits) for r in found.collect()] == [("und", 0, True), ("und", 0, False), ("und", 0, False)]
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    for texts, known, score in ((docs, labels, 1), (docs, labels.selectExpr("doc_id", "0 as quality"), 0), (none, labels, 1)):
        scored = quality.score_quality(docs, quality.train_quality_model(texts, known))
        assert [round(r.score, 9) for r in scored.collect()] == [score] * 3
    model, counts = class_lm.train_class_model(none)
    scored = class_lm.score_texts(docs, model, counts).collect()
    assert sorted((r.n_tokens, r.n_known, r.base_score) for r in scored) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)] and all(math.isfinite(r.score) for r in scored)
    assert class_lm.score_texts(none, model, counts).count() == 0


def test_long_texts_give_the_same_answers_in_bounded_memory():
    """Ten megabytes of words, with 50 languages; the limit holds for what numpy takes besides the text."""
    rng = np.random.default_rng(1)
    text = " ".join(rng.choice(WORDS, 2_600_000)).encode()
    assert len(text) > 10_000_000
    table = rng.normal(-11, 1, (language_id.FEATURES, 50)).astype(np.float32)
    model = language_id.LanguageModel([str(i) for i in range(50)], np.zeros(50), table)
    vectors = quality.index_vectors()
    used = []
    for work in (lambda: language_id.predict([text, b"w1"], model, table[0]), lambda: quality.pooled([b"w1 w2", text], vectors)):
        tracemalloc.start()
        found = work()
        used.append(tracemalloc.get_traced_memory()[1] / 1e6)
        tracemalloc.stop()
    assert max(used) < 300, used
    numbers = quality.word_numbers([text])[0]
    assert np.allclose(found[1], np.bincount(numbers, minlength=quality.WORDS) @ vectors / len(numbers), atol=1e-6)


def test_long_texts_are_cut_between_characters():
    texts = [None, b"short", "ab cde fgh ijk".encode() * 9, "你好😀".encode() * 20, b""]
    parts = list(language_id.text_parts(texts, 16))
    joined = [b""] * len(texts)
    for numbers, run in parts:
        assert sum(map(len, run)) < 2 * 16 + 16
        for i, part in zip(numbers, run):
            part.decode()
            joined[i] += part
    assert joined == [t or b"" for t in texts]


def test_word_vectors_come_from_unlabelled_texts_too(spark):
    texts = ["good clear prose", "bad loud noise"] * 20 + ["some fresh words", "fresh"]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    model = quality.train_quality_model(docs_frame(spark, texts).repartition(3), labels)
    some, fresh, words = quality.word_numbers([b"some fresh words"])[0]
    index = quality.index_vectors()
    near = index[some] + index[words]
    near = np.sign(near) * np.log1p(np.abs(near))
    assert np.allclose(model.vectors[fresh], near / np.linalg.norm(near) + 0.5 * index[fresh], atol=1e-5)


def test_words_are_cut_at_white_space_only():
    hashes, bounds = hashed_words([b"One  two\x0bthree", b"", b"one\xc2\xa0two one"])
    assert np.diff(bounds).tolist() == [3, 0, 2] and hashes[0] == hashes[4] != hashes[3]

"""Byte-level BPE: texts to token ids and back, with numpy merging many words at once.

The symbols of all new words lie in one flat array. Each round looks every neighbouring pair up
among the sorted pairs of the merge list by binary search and merges, in each word, its
pair of the lowest rank. Words already seen come from a cache.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 1 << 20  # longer texts are worked through in parts
BATCH_BYTES = 1 << 25  # ids or texts put out at once
BATCH_ROWS = 1000  # rows taken from Arrow at once
NEVER = np.iinfo(np.int64).max
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Two or more white-space characters; between them, each space begins a word.
_RUN = re.compile(f"([{_SPACES}]{{2,}})")
_LINE = re.compile("(\n)")
#: Where a long text may be cut: before white space that follows another character.
_CUT = re.compile(f"(?<=[^{_SPACES}])(?=[{_SPACES}])")
#: The byte-level splitting pattern, for letters {0} and numbers {1}.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^\s{0}{1}]+|\s+(?!\S)|\s+"
_ASCII_PIECES = re.compile(_SPLIT.format("A-Za-z", "0-9"), re.ASCII)
_PIECES = regex.compile(_SPLIT.format(r"\p{L}", r"\p{N}"))
_UNASSIGNED = "\u0378"


def split_word(word: str) -> list[str]:
    """The pieces within which a byte-level tokenizer merges."""
    if word.isascii():
        return _ASCII_PIECES.findall(word)
    # Characters newer than the tokenizer's Unicode tables, and Python's, count as signs.
    known = "".join([_UNASSIGNED if unicodedata.category(c) == "Cn" else c for c in word])
    pieces = _PIECES.findall(known)
    if known == word:
        return pieces
    ends = list(accumulate(map(len, pieces)))
    return [word[a:b] for a, b in zip([0, *ends], ends)]


class BytePairs:
    """The vocabulary and merges of a byte-level BPE tokenizer file.

    Its added tokens are recognised in texts, as the file says. Files with other steps
    (a normaliser, another splitting pattern, several merges to one token) raise a ValueError.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added)
        if (model["type"], split.get("type"), split.get("add_prefix_space"), spec["normalizer"]) != ("BPE", "ByteLevel", False, None) or not plain:
            raise ValueError("not a plain byte-level BPE tokenizer")
        byte_of = _byte_characters()
        self.added = {t["content"]: t["id"] for t in added}
        self.bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in model["vocab"].items() if token not in self.added}
        self.bytes.update({i: content.encode() for content, i in self.added.items()})
        vocab = model["vocab"]
        self.symbol = np.array([vocab[c] for _, c in sorted((b, c) for c, b in byte_of.items())])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        if len(np.unique(merged)) < len(merged):
            raise ValueError("two merges give one token")
        self.size = max(self.bytes) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        # Bytes that never stand side by side in a token are never merged.
        self.joined = np.zeros((256, 256), bool)
        tokens = np.frombuffer(b"".join(self.bytes.values()), np.uint8)
        inside = np.ones(len(tokens), bool)
        inside[np.cumsum([len(t) for t in self.bytes.values()]) - 1] = False
        at = np.flatnonzero(inside)
        self.joined[tokens[at], tokens[at + 1]] = True

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit numbers; no word is empty."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        apart = np.ones(len(data), bool)
        apart[1:] = ~self.joined[data[:-1], data[1:]]
        apart[ends[ends < len(data)]] = True
        found = np.full(len(data), -1, np.int64)
        symbols, places, word = self.symbol[data], np.arange(len(data)), np.cumsum(apart)
        at, ranks = np.zeros(len(data), np.int64), np.full(len(data), NEVER)  # of each symbol's pair with the next
        new = np.arange(len(data))
        while len(symbols):
            new = new[new < len(symbols) - 1]
            pairs = symbols[new] * self.size + symbols[new + 1]
            at[new] = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            ranks[new] = np.where((self.keys[at[new]] == pairs) & (word[new + 1] == word[new]), self.ranks[at[new]], NEVER)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
            # In a row of one symbol, like aaaa, every other pair is merged, from the left.
            take = np.flatnonzero((ranks == least) & (least < NEVER))
            begins = np.diff(take, prepend=-2) > 1
            take = take[(take - np.maximum.accumulate(np.where(begins, take, 0))) % 2 == 0]
            symbols[take] = self.merged[at[take]]
            ranks[take] = NEVER
            done = least == NEVER
            found[places[done]] = symbols[done]
            left = ~done
            left[take + 1] = False
            moved = np.cumsum(left)[take] - 1  # where the merged symbols are next
            symbols, places, word, at, ranks = (a[left] for a in (symbols, places, word, at, ranks))
            changed = np.zeros(len(symbols) + 1, bool)
            changed[moved] = changed[moved - 1] = True
            new = np.flatnonzero(changed)
        kept = found >= 0
        ids = found[kept].astype("<u4").tobytes()
        bounds = (4 * np.cumsum(kept)[ends - 1]).tolist()
        return [ids[a:b] for a, b in zip([0, *bounds], bounds)]


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + k): b for k, b in enumerate(others)}}


class Encoder:
    """Encodes texts and remembers the ids of about ``cached_words`` words."""

    def __init__(self, pairs: BytePairs, cached_words: int = 1 << 17):
        self.pairs, self.limit = pairs, cached_words
        self.cache: dict[str, bytes] = {}  # words at the start of a line or text
        self.spaced: dict[str, bytes] = {}  # words after one space
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(pairs.added, key=len, reverse=True))) + ")") if pairs.added else None

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        if len(self.cache) + len(self.spaced) > self.limit:
            self.cache.clear()
            self.spaced.clear()
        # A text is a list of runs; each run's first word has no space before it, the others have one.
        runs = [self._runs(t) for t in texts]
        self._learn({r[0] for text in runs for r in text}, self.cache, "")
        self._learn({w for text in runs for r in text for w in r[1:]}, self.spaced, " ")
        for text in runs:
            yield b"".join([ids for r in text for ids in (self.cache[r[0]], *map(self.spaced.__getitem__, r[1:]))])

    def _runs(self, text: str) -> list[list[str]]:
        out: list[list[str]] = []
        for k, plain in enumerate(self.added.split(text) if self.added else [text]):
            if k % 2:
                out.append([plain])
                continue
            parts = _RUN.split(plain)
            # Of several spaces, the last belongs to what follows, unless nothing does.
            last = [parts.pop(), parts.pop()][1:] if len(parts) > 1 and not parts[-1] else []
            before = ""
            for part in parts:
                if before is None:
                    out.append([part[:-1]])
                    before = part[-1]
                else:
                    out += [line.split(" ") for line in _LINE.split(before + part)]
                    before = None
            out.append(last or [""])
        return out

    def _learn(self, words: set[str], cache: dict[str, bytes], space: str) -> None:
        new = list(words.difference(cache))
        pieces = [split_word(space + w) if w not in self.pairs.added or space else [] for w in new]
        every = {p: k for k, p in enumerate(dict.fromkeys(p for run in pieces for p in run))}
        ids = self.pairs.merge([p.encode("utf-8", "replace") for p in every])
        for word, run in zip(new, pieces):
            cache[word] = b"".join([ids[every[p]] for p in run])
        if not space:
            cache.update({t: np.array([i], "<u4").tobytes() for t, i in self.pairs.added.items()})


def text_parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PART_CHARS``, cut where no word is divided."""
    at = 0
    while len(text) - at > PART_CHARS:
        cut = _CUT.search(text, at + PART_CHARS)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``ids``, the whole text's token ids as little-endian 32-bit numbers.

    ``ids`` is binary; ``numpy.frombuffer(ids, "<u4")`` reads it. Null text counts as empty. Repeated
    rows give repeated rows, and other columns of ``docs`` are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_pairs(held.value))

        def ids(texts: list[str | None]) -> Iterator[bytes]:
            short, size = [], 0
            for text in texts:
                text = text or ""
                if len(text) > PART_CHARS:
                    yield from encoder.encode(short)
                    short, size = [], 0
                    yield b"".join([found for part in text_parts(text) for found in encoder.encode([part])])
                else:
                    short.append(text)
                    size += len(text)
                    if size >= PART_CHARS:
                        yield from encoder.encode(short)
                        short, size = [], 0
            yield from encoder.encode(short)

        yield from _converted(batches, "text", "ids", pa.binary(), ids)

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text of the ids; null ids give an empty text.

    Bytes that are no UTF-8 become replacement characters. An id outside the vocabulary raises an error.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        held = encoded.sparkSession.sparkContext.broadcast(f.read())
    rows = encoded.select("doc_id", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _pairs(held.value).bytes.__getitem__

        def texts(runs: list[bytes | None]) -> Iterator[str]:
            for ids in runs:
                parts = (np.frombuffer(ids or b"", "<u4", min(PART_CHARS, len(ids) // 4 - at), 4 * at) for at in range(0, len(ids or b"") // 4, PART_CHARS))
                yield b"".join([b"".join(map(token, part.tolist())) for part in parts]).decode("utf-8", "replace")

        yield from _converted(batches, "ids", "decoded", pa.string(), texts)

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


@lru_cache(maxsize=2)
def _pairs(tokenizer: str) -> BytePairs:
    return BytePairs(tokenizer)


def _converted(batches: Iterator[pa.RecordBatch], source: str, name: str, kind: pa.DataType, convert: Callable[[list], Iterator]) -> Iterator[pa.RecordBatch]:
    """Each batch with ``name`` made from ``source``, which stays only if it is not a text; large results go out in several batches."""
    for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, len(whole), BATCH_ROWS)):
        kept = batch.select([c for c in batch.schema.names if c != "text"])
        first, out, size = 0, [], 0
        for value in convert(batch.column(source).to_pylist()):
            out.append(value)
            size += len(value)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([*kept.slice(first, len(out)).columns, pa.array(out, kind)], [*kept.schema.names, name])
                first, out, size = first + len(out), [], 0
        if out:
            yield pa.RecordBatch.from_arrays([*kept.slice(first, len(out)).columns, pa.array(out, kind)], [*kept.schema.names, name])

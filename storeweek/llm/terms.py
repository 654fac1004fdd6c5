"""Words of many texts as byte ranges of one buffer, and equal ones found by sorting.

Words of up to 8 bytes become one 64-bit number and words of up to 16 bytes two, radix-sorted in
numpy. Longer ones are sorted as byte strings. All comparisons are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from storeweek.llm.words import LOWER

PART_BYTES = 1 << 20

#: 1 for the bytes of letters (A to Z and every byte of a non-ASCII character), else 0.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)], np.uint8)
#: The same with digits.
LETTERS_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)


@dataclass
class Words:
    """Words of some texts: word i is ``data[starts[i]:ends[i]]``, in lower case and followed by one blank."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # the number of each word's text


def text_parts(texts: list[bytes | None], classes: np.ndarray) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in runs of about ``PART_BYTES``, with each one's number.

    A longer text is cut between words and has runs of its own.
    """
    gap = re.compile(b"[" + re.escape(bytes(np.flatnonzero(classes == 0).astype(np.uint8))) + b"]")
    numbers, run, size = [], [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if run and size + len(text) > PART_BYTES:
            yield numbers, run
            numbers, run, size = [], [], 0
        at = 0
        while len(text) - at > PART_BYTES and (cut := gap.search(text, at + PART_BYTES)):
            yield [i], [text[at : cut.start()]]
            at = cut.start()
        numbers.append(i)
        run.append(text[at:])
        size += len(text)
    if run:
        yield numbers, run


def found_words(texts: list[bytes], classes: np.ndarray) -> Words:
    """The longest runs of bytes of class 1, with only A to Z lower-cased."""
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    inside = classes[data] != 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    place = np.cumsum(keep)
    data, inside = np.where(inside, LOWER[data], 32)[keep].astype(np.uint8), inside[keep]
    ends = np.flatnonzero(~inside)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    bounds = np.searchsorted(starts, np.concatenate(([0], place))[begins])
    return Words(data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(bounds)))


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """The stable order of rows by unsigned ``keys``, the first one leading; sorted 16 bits at a time."""
    order = None
    for key in reversed(keys):
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                step = np.argsort(digit if order is None else digit[order], kind="stable")
                order = step if order is None else order[step]
    return np.arange(len(keys[0])) if order is None else order


def packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each range as a big-endian number, filled up with zeros."""
    data = np.concatenate((data, np.zeros(8, np.uint8)))
    every = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    spare = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    found = every[np.minimum(starts, len(every) - 1)].astype(np.uint64)
    return np.where(spare < 64, found >> np.minimum(spare, 63) << np.minimum(spare, 63), 0)


def unpacked(*numbers: np.ndarray) -> list[bytes]:
    """The words behind packed numbers; words hold no zero bytes."""
    return np.ascontiguousarray(np.stack(numbers, 1).astype(">u8")).view(f"S{8 * len(numbers)}").ravel().tolist()

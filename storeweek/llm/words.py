"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are joined into one byte buffer, so that finding and hashing words costs a
few array operations per buffer instead of a Python step per word. Two different
words share a hash with a chance of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Lower-cases A to Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: 0 for white space, 1 for all else.
PLAIN = np.ones(256, np.uint8)
PLAIN[list(SPACES)] = 0
#: 0 for white space, 1 for letters and digits (every byte of a non-ASCII character too), 2 for other signs.
SIGNS = np.array([0 if b in SPACES else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """A scrambled copy in which every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, both modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def _piece(data: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``, which begins and ends between words."""
    data = LOWER[data]
    kind = np.concatenate(([0], classes[data], [0]))
    edge = kind[1:] != kind[:-1]
    starts = np.flatnonzero(edge[:-1] & (kind[1:-1] != 0))
    ends = np.flatnonzero(edge[1:] & (kind[1:-1] != 0)) + 1
    power, inverse = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def hashed_words(texts: list[bytes], classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the words hashes[bounds[i]:bounds[i + 1]], in order.

    A word is a longest run of bytes of one class other than 0. A to Z count as a to z.
    Long buffers are worked through in pieces cut at white space.
    """
    joined = b"\n".join(texts)
    data = np.frombuffer(joined, np.uint8)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and joined[end] not in SPACES:
            end += 1
        s, h = _piece(data[at:end], classes)
        starts.append(s + at)
        hashes.append(h)
        at = end
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def slices(texts: list[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``limit`` bytes together, with each run's first index; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or b"")
        size += len(run[-1])
        if size >= limit:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words, hashed and sorted.

    A text with fewer words has its whole word sequence as one run; one without words has none.
    """
    weight = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k : k + len(runs)] * weight[k]
    runs = mixed(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            short = (hashes[a:b] * weight[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
            out.append(mixed(short) if b > a else short[:0])
    return out

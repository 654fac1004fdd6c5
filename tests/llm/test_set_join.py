"""The join of n-gram sets inside one group, against all pairs compared one by one, on sets made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from storeweek.llm.components import Forest
from storeweek.llm.ngram_join import similar_sets


def groups(n, links):
    forest = Forest()
    for a, b in links:
        forest.link(a, b)
    return [forest.root(i) for i in range(n)]


def made_up_sets(rng):
    """Varied copies of a few sets, next to sets that only share common items."""
    bases = [np.unique(rng.integers(0, 400, rng.integers(1, 60))) for _ in range(rng.integers(1, 12))]
    for _ in range(rng.integers(2, 120)):
        base = bases[rng.integers(len(bases))]
        kept = base[rng.random(len(base)) > 0.07 * rng.integers(0, 4)]
        yield np.unique(np.concatenate((kept, rng.integers(0, 10**6, rng.integers(0, 4)), base[:1]))).astype(np.uint64)


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_groups_equal_those_of_all_pairs(percent):
    rng = np.random.default_rng(percent)
    for _ in range(60):
        sets = list(made_up_sets(rng))
        n = len(sets)
        shared = lambda i, j: len(np.intersect1d(sets[i], sets[j]))
        links = [(i, j) for i in range(n) for j in range(i) if 100 * (k := shared(i, j)) >= percent * (len(sets[i]) + len(sets[j]) - k)]
        assert groups(n, similar_sets(sets, percent)) == groups(n, links)
        parts = np.arange(n) % 2
        assert groups(n, similar_sets(sets, percent, parts)) == groups(n, [(i, j) for i, j in links if parts[i] != parts[j]])

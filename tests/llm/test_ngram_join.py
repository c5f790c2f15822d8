"""The n-gram join and its tries against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import ngram_join
from tests.llm.conftest import ODD
from tests.llm.test_copies import edited, groups, key


@pytest.mark.parametrize("seed,size,crowd", [(1, 5, 4000), (2, 4, 4000), (3, 5, 2)])
def test_equals_all_pairs(documents, monkeypatch, seed, size, crowd):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    monkeypatch.setattr(ngram_join, "TRIE_SETS", min(crowd, 1000))
    monkeypatch.setattr(ngram_join, "FEW", 24 if seed == 1 else 3)
    monkeypatch.setattr(ngram_join, "SAMPLED", 2)
    rows = edited(seed) + [(1000 + i, t) for i, t in edited(seed)[:20]]
    found = ngram_join.ngram_join(documents(rows), shingle_words=size).collect()
    assert key(tuple(r) for r in found) == key(groups(rows, size))


def test_odd_rows(documents):
    found = ngram_join.ngram_join(documents(ODD)).collect()
    assert len(found) == len(ODD)
    assert key(tuple(r) for r in found if r["n_shingles"]) == key(g for g in groups(ODD) if g[1])
    assert ngram_join.ngram_join(documents([])).count() == 0


def test_a_descent_finds_all_similar_sets():
    g = np.random.default_rng(1)
    for _ in range(30):
        base = np.unique(g.integers(0, 1 << 40, 60).astype(np.uint64))
        sets = [np.unique(np.concatenate([base[g.random(len(base)) > g.choice([0, .05, .1, .3])],
                                          g.integers(0, 1 << 40, g.integers(0, 9)).astype(np.uint64)])) for _ in range(40)]
        for probe in sets[:5]:
            want = [i for i, s in enumerate(sets)
                    if 100 * len(np.intersect1d(s, probe)) >= 80 * len(np.union1d(s, probe))]
            assert sorted(ngram_join.Trie(sets).linked(probe)) == want


def test_sets_of_similar_size_meet_whatever_the_batches():
    rows = [(1, 100, 1), (1, 124, 2), (1, 126, 3), (1, 300, 4), (2, 5, 1), (3, 10, 5), (3, 20, 6), (4, 9, 7), (4, 9, 8)]
    for size in range(1, 10):
        batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i: i + size])], ["shingle", "n", "node"])
                   for i in range(0, len(rows), size)]
        met = [tuple(x.values()) for b in ngram_join._meet(iter(batches)) for x in b.to_pylist()]
        assert met == [(1, 100, 1, 1), (1, 124, 2, 1), (1, 126, 3, 3), (4, 9, 7, 7), (4, 9, 8, 7)]


def test_bitmaps_never_rule_out_a_link():
    g = np.random.default_rng(2)
    for size in (3, 60, 64, 70, 500, 520, 3000):
        base = np.unique(g.integers(0, 1 << 50, size).astype(np.uint64))
        sets = [base, *(np.unique(np.concatenate([base[g.random(len(base)) > p], g.integers(0, 1 << 50, int(p * size)).astype(np.uint64)]))
                        for p in (.02, .05, .1, .11, .5))]
        n = np.array([len(s) for s in sets])
        maps = ngram_join.bitmaps(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), n)
        for i, s in enumerate(sets[1:], 1):
            length = min(len(maps[0]), len(maps[i]))
            fits = ngram_join.may_reach(*ngram_join._words([maps[0], maps[i]], length), n[0], n[i])
            assert fits or 100 * len(np.intersect1d(s, base)) < 80 * len(np.union1d(s, base))
            assert not fits or i < 5 or size < 10

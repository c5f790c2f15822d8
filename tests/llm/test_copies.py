"""Exact and near duplicates against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shopflow.llm import content_sort, near_duplicates
from tests.llm.conftest import ODD


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    w = words(text)
    return {tuple(w[i: i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def groups(rows: list[tuple], size: int = 5) -> list[tuple]:
    """(doc_id, set size, smallest id linked) by comparing all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] is None, rows[i][0] or 0) for i in range(len(rows)) if group[i] == g) for g in group}
    return [(d, len(s), None if least[g][0] else least[g][1]) for (d, _), s, g in zip(rows, sets, group)]


def edited(seed: int) -> list[tuple]:
    """Families of texts that differ in ever more words; made up."""
    r = random.Random(seed)
    word = lambda: r.choice("abcdefghijklmnop") + str(r.randint(0, 400))
    out = []
    for size in (1, 3, 4, 6, 15, 40, 120, 400):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 4, 8):
            copy = base[:]
            for _ in range(min(edits, size)):
                copy[r.randrange(size)] = word()
            out.append((len(out), " ".join(copy).upper() if edits == 1 else "  ".join(copy)))
    return out


def key(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("seed,size", [(1, 4), (2, 4), (1, 5)])
def test_near_duplicates_equal_all_pairs(documents, seed, size):
    rows = edited(seed)
    found = near_duplicates.near_duplicates(documents(rows), shingle_words=size).collect()
    assert key((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == key(groups(rows, size))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_crowded_bands_are_split(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 2)
    rows = edited(3)
    found = near_duplicates.near_duplicates(documents(rows)).collect()
    assert key((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == key(groups(rows))


def test_a_crowd_is_dealt_out_in_blocks(spark):
    group = lambda i: 0 if i < 600 else 600 if i < 700 else i
    rows = [(5, i, group(i)) for i in range(730)]
    found = near_duplicates.in_blocks(spark.createDataFrame(rows, "band long, node long, group long"), 50).collect()
    tasks: dict[int, list] = {}
    for x in found:
        tasks.setdefault(x["band"], []).append((x["node"], x["side"]))
    assert max(map(len, tasks.values())) < 200
    met = [tuple(sorted((a, b))) for t in tasks.values() for k, (a, s) in enumerate(t) for b, z in t[:k]
           if group(a) != group(b) and (s == near_duplicates.WHOLE or s != z)]
    assert len(met) == len(set(met)) == 600 * 130 + 100 * 30 + 30 * 29 // 2


def test_near_duplicates_of_odd_rows(documents):
    found = near_duplicates.near_duplicates(documents(ODD)).collect()
    linked = [r for r in found if r["n_shingles"]]
    assert len(found) == len(ODD)
    assert key((r["doc_id"], r["n_shingles"], r["component_id"]) for r in linked) == key(g for g in groups(ODD) if g[1])
    assert near_duplicates.near_duplicates(documents([])).count() == 0
    kept = near_duplicates.keep_one_of_each(documents(ODD))
    assert kept.columns == documents([]).columns and kept.filter("lower(text) = 'one'").count() == 1


def test_exact_duplicates_equal_grouping(documents):
    r = random.Random(1)
    rows = [(i, r.choice(["a b", "a  b", "a\tb", "ab", " ab", "", None, "x" * 50 + str(r.randint(0, 3))])) for i in range(400)]
    rows += ODD
    found = content_sort.exact_duplicates(documents(rows)).collect()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    ids: dict[str, list] = {}
    for i, t in rows:
        ids.setdefault(hashlib.sha256(normal(t).encode()).hexdigest(), []).append(i)
    assert len(found) == len(rows)
    for x in found:
        same = ids[x["text_sha256"]]
        assert (x["keep_id"], x["group_size"]) == (min((i for i in same if i is not None), default=None), len(same))
    kept = [x for x in found if x["kept"]]
    assert len(kept) == len(ids) and all(x["doc_id"] == x["keep_id"] for x in kept)
    assert content_sort.exact_duplicates(documents([])).count() == 0
    assert content_sort.keep_first_copies(documents(rows)).count() == len(ids)

"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shopflow.llm import search
from tests.llm.conftest import ODD


def plain(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 25 + 75 * c.total() * n_docs // total
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("block,exact", [(1 << 16, 1 << 53), (60, 1 << 53), (1 << 16, 0)])
def test_equals_scoring_all_pairs(spark, documents, monkeypatch, block, exact):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "EXACT", exact)
    monkeypatch.setattr(search, "SCORED_ROWS", 37)
    r = random.Random(block)
    word = lambda: r.choice(["The", "the", "été", "X1", "of"] + [f"w{i}" for i in range(150)])
    text = lambda n: r.choice([" ", "-", "\n"]).join(word() for _ in range(r.randint(0, n)))
    rows = [(i, text(60)) for i in range(400)]
    rows += [(1000 - i, r.choice(rows[:6])[1].replace(" ", ", ")) for i in range(120)] + ODD
    queries = [(i, text(12)) for i in range(20)] + [(50, None), (51, ""), (52, "unseen"), (53, rows[0][1]), (None, "the word é")]
    table = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(x) for x in search.search(documents(rows), table, k=10).collect()]
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(found, key=key) == sorted(plain(rows, queries, 10), key=key)


def test_nothing_to_search(spark, documents):
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(documents([]), queries).count() == 0
    assert search.search(documents(ODD), queries.limit(0)).count() == 0
    assert search.search(documents(ODD), queries.withColumn("text", search.F.lit("?"))).count() == 0

"""Removal of repeated passages against a table of all their strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import repeats
from tests.llm.conftest import ODD


def brute(texts: list[str | None], size: int = repeats.MIN_BYTES) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i: i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i: i + size]] > 1:
                gone[i: i + size] = b"\1" * size
        rest = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return out


def corpus(seed: int) -> list[str]:
    """Random text with planted passages of lengths about the limit, near copies and loops."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(200)[:n] for n in (398, 399, 400, 401, 450, 700)]
    docs = [text(r.randint(0, 300)) for _ in range(30)]
    for p in passages:
        for _ in range(3):
            i = r.randrange(len(docs))
            at = r.randint(0, len(docs[i]))
            docs[i] = docs[i][:at] + p + docs[i][at:]
    copy = docs[0] + text(150)
    docs += [copy, copy, copy[:500] + "x" + copy[501:], "ab" * 400, "z" * 401, "z" * 399, "y" * 400]
    return docs


@pytest.mark.parametrize("seed,most", [(1, 100_000), (2, 1), (3, 0)])
def test_equals_table_of_all_strings(documents, seed, most):
    texts = corpus(seed)
    rows = repeats.remove_repeats(documents(list(enumerate(texts))), most=most).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows] == brute(texts)


def test_odd_rows(documents):
    rows = repeats.remove_repeats(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    assert sorted((r["n_bytes"], r["n_removed"]) for r in rows)[-1] == (150_000, 150_000)
    assert repeats.remove_repeats(documents([])).count() == 0


def test_rounds_give_the_order_of_all_suffixes():
    r = np.random.default_rng(4)
    before, after = (r.integers(97, 99, (40, 6)).astype(np.uint8) for _ in range(2))
    anchor = np.repeat([5, 9], 20)
    for k, order, common in repeats.insert_columns(anchor, before, after):
        suffix = [(*before[i, :k][::-1], anchor[i] << 8, *after[i]) for i in range(40)]
        assert [suffix[i] for i in order] == sorted(suffix)
        for a, b, n in zip(order, order[1:], common[1:]):
            same = next((j for j, (x, y) in enumerate(zip(suffix[a], suffix[b])) if x != y), len(suffix[a]))
            assert n == same + (repeats.ANCHOR - 1 if same > k else 0)

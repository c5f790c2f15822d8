"""Language, quality, toxicity and language-model scores: exact counts and held-out accuracy.

All texts are made up from syllables and marker words.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import context_tree, language, quality, toxicity
from shopflow.llm import textbytes as tb
from tests.llm.conftest import ODD

SYLLABLES = {"xa": "tha ren ing ou st er and".split(), "xb": "sch keit ung ein ich auf dü".split()}


def text(r: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 3))) for _ in range(n))


def test_quality_counts_equal_plain_python(documents, labels):
    r = random.Random(2)
    rows = ODD + [(100 + i, "\n".join(r.choice(["a b c d e", "#x $ é", "", " ", text(r, "xa", 9)]) for _ in range(r.randint(0, 12))))
                  for i in range(120)]
    found = quality.assess_quality(documents(rows), labels([])).collect()
    def plain(t):
        words, windows, lines, again = re.findall(r"[^\x20\x09-\x0D]+", t or ""), {}, set(), 0
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i: i + 5]), []).append(i)
        repeated = len({j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)})
        for line in (t or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in lines
                lines.add(line)
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), again, repeated, failed, not failed
    key = lambda x: tuple((v is None, v or 0) for v in x)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert sorted((tuple(x[n] for n in names) for x in found), key=key) == sorted(((i, *plain(t)) for i, t in rows), key=key)


def test_quality_learns_from_labels(documents, labels):
    r = random.Random(3)
    rows = [(i, text(r, "xa", 60) if i % 3 else " ".join(w + "***" for w in text(r, "xa", 60).split())) for i in range(400)]
    known = labels([(i, int(i % 3 > 0), 0) for i in range(300)])
    found = {x["doc_id"]: x for x in quality.assess_quality(documents(rows), known).collect()}
    assert all(found[i]["kept"] == (i % 3 > 0) for i in range(300, 400))


def test_language_of_mixed_and_odd_text(spark, documents):
    r = random.Random(4)
    rows = [(i, text(r, "xa" if i % 2 else "xb", 40)) for i in range(200)]
    mixed = [(500, text(r, "xa", 30) + " " + text(r, "xb", 8)), (501, text(r, "xa", 8) + " " + text(r, "xb", 30))]
    docs = documents(rows + mixed + ODD).withColumn(
        "lang", F.when(F.col("doc_id").between(10, 199), F.when(F.col("doc_id") % 2 == 1, "xa").otherwise("xb")))
    found = language.identify_languages(docs, learn_from=F.col("doc_id") < 150)
    by_id = {x["doc_id"]: x for x in found.collect()}
    assert all(by_id[i]["lang_pred"] == ("xa" if i % 2 else "xb") for i in range(150, 200))
    assert (by_id[500]["lang_pred"], by_id[501]["lang_pred"]) == ("xa", "xb")
    assert all(0 <= x["score"] <= 1 for x in by_id.values())
    nothing = language.identify_languages(documents(ODD).withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {x["lang_pred"] for x in nothing} == {"und"} and len(nothing) == len(ODD)


def test_forward_backward_equals_all_paths():
    g = np.random.default_rng(1)
    field = language.Field(["a", "b", "c"])
    field.switch[:] = g.normal(size=(3, 3))
    lengths = [1, 4, 2]
    emissions = g.normal(size=(7, 3)).astype(np.float32)
    steps = language.steps_of(np.repeat(np.arange(3), lengths))
    both, _ = field.marginals(emissions, steps)
    at = 0
    for n in lengths:
        total = np.zeros((n, 3))
        for path in np.ndindex(*[3] * n):
            weight = math.exp(sum(emissions[at + i, k] for i, k in enumerate(path)) + sum(field.switch[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                total[i, k] += weight
        assert np.allclose(both[steps.slot][at: at + n], total / total.sum(1, keepdims=True), atol=1e-4)
        at += n


def test_toxicity_finds_marker_words(documents, labels):
    r = random.Random(5)
    def one(i):
        words = text(r, "xa", r.randint(20, 150)).split()
        if i % 2:
            words[r.randrange(len(words))] = r.choice(["nastyword", "vileword", "rudeword"])
        return " ".join(words)
    rows = [(i, one(i)) for i in range(600)]
    found = toxicity.score_toxicity(documents(rows + [(1000 + i, t) for i, (_, t) in enumerate(ODD)]),
                                    labels([(i, 1, i % 2) for i in range(500)])).collect()
    score = {x["doc_id"]: x for x in found}
    right = [score[i]["predicted"] == i % 2 for i in range(500, 600)]
    assert sum(right) >= 95 and len(found) == 600 + len(ODD)
    assert all(0 <= x["score"] <= 1 for x in found)
    assert toxicity.drop_toxic(documents(rows), labels([])).count() == 600  # nothing to learn from


def test_gradient_of_the_network():
    g = np.random.default_rng(2)
    net = toxicity.Network(np.sort(g.integers(0, 1 << 63, 5).astype(np.uint64)))
    net.p = {k: v.astype(np.float64) + 0.1 * g.normal(size=v.shape) for k, v in net.p.items()}
    word, affix = g.integers(0, 6, 60), g.integers(0, 50, (2 * toxicity.AFFIX_BYTES, 60))
    start, size, y = np.array([0, 20, 50]), np.array([32, 32, 10]), np.array([1.0, 0.0, 1.0])
    def loss():
        p = net.run(net.inputs(word, affix)[1], start, size)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    slopes = net.slopes(word, affix, start, size, y, np.ones(3))
    for k, at in (("again", (0, 3, 5)), ("again", (1, 2, 20)), ("into", (1, 4, 7)), ("look", (3,)), ("out", (9,)), ("word", (word[3], 2))):
        net.p[k][at] += 1e-3
        up = loss()
        net.p[k][at] -= 2e-3
        assert slopes[k][at] == pytest.approx((up - loss()) / 2e-3, rel=0.05, abs=2e-5)
        net.p[k][at] += 1e-3


def test_word_model_equals_its_formula(documents):
    r = random.Random(6)
    rows = [(i, text(r, "xa", r.randint(0, 30))) for i in range(60)] + [(100, None), (101, "Never seen")]
    held_out = F.col("doc_id") % 7 == 2
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    count = Counter(w for i, t in rows if i % 7 != 2 for w in words(t))
    for frequent in (1 << 16, 3):
        found = context_tree.score_texts(documents(rows), held_out, frequent=frequent).collect()
        assert len(found) == len(rows)
        for x in found:
            tokens = words(dict(rows)[x["doc_id"]])
            base = sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in tokens)
            assert (x["n_tokens"], x["n_known"], x["train_tokens"]) == (len(tokens), sum(count[w] > 0 for w in tokens), count.total())
            assert x["base_score"] == pytest.approx(base) and x["score"] < 0


@pytest.mark.parametrize("bits", [22, 6])
def test_rare_contexts_count_at_full_depth(documents, bits):
    r = random.Random(8)
    rows = [(i, text(r, "xa", 300)) for i in range(60)] + [(i, text(r, "xb", 40)) for i in range(60, 64)] + [(70, None), (71, "Zq é")]
    held_out = F.col("doc_id") % 7 == 2
    counts = context_tree.count_corpus(documents([x for x in rows if x[0] % 7 != 2])).filter("not of_words")
    tree = context_tree.fit(counts, nodes=1 << 40)  # a node for every context
    want = dict(zip([i for i, _ in rows], tree.scores(tb.block_of([t or "" for _, t in rows]))))
    found = context_tree.score_texts(documents(rows), held_out, slot_bits=bits).collect()
    assert {x["doc_id"]: x["score"] for x in found} == pytest.approx(want, rel=1e-4)


def test_context_tree_is_a_distribution(documents):
    r = random.Random(7)
    train = [(i, text(r, "xa", 80)) for i in range(60)]
    counts = context_tree.count_corpus(documents(train)).filter("not of_words")
    tree = context_tree.fit(counts, nodes=500)
    assert np.allclose((10.0 ** tree.log10[1:]).sum(1), 1, atol=1e-3)
    alike, other = tree.scores(tb.block_of([text(random.Random(8), "xa", 50), text(random.Random(8), "xb", 50)]))
    assert alike > other / 2 and -alike * math.log2(10) / 300 < 2.5
    assert context_tree.score_texts(documents([]), F.lit(False)).count() == 0

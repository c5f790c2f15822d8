"""Toxicity scores by a small recurrent network over overlapping windows.

Each word enters as its own vector, if the training texts know it, plus
vectors of its first and last characters. A gated recurrent layer reads every
window of `WINDOW` words in both directions, attention pools its states, and a
logistic output scores the window. Neighbouring windows overlap and cover the whole
text; a document is as toxic as its worst window.

The network is trained in numpy on at most `PER_LABEL` documents of each
label. All their windows first learn the document's label; then only the worst
window of each document does, since a toxic document is mostly harmless words.
Null and empty texts score 0. Without both labels every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb
from shopflow.llm.tables import labelled_sample, numbered, without_rows

PER_LABEL = 1000
WINDOW = 32
STRIDE = 24
WORD_SIZE, AFFIX_SIZE, HIDDEN = 8, 4, 8
AFFIX_BYTES, AFFIX_BITS = 3, 12
MIN_DOCUMENTS = 4
THRESHOLD = 0.5


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows(words_in_row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and row of every window; the last one ends with its text."""
    n = words_in_row
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(n)), count)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    start = np.minimum(place * STRIDE, np.maximum(0, n - WINDOW)[row])
    return (np.cumsum(n) - n)[row] + start, np.minimum(WINDOW, n[row]), row


class Network:
    """Two recurrent layers (one for each direction), attention and output."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 3):
        g = np.random.default_rng(seed)
        normal = lambda *shape: (g.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.vocabulary = vocabulary  # sorted hashes of the known words
        self.slots = np.zeros(1 << 18, np.int32)
        self.slots[(vocabulary >> np.uint64(46)).astype(np.int64)] = np.arange(len(vocabulary)) + 1
        size = WORD_SIZE + AFFIX_SIZE
        self.p = {
            "word": np.zeros((len(vocabulary) + 1, WORD_SIZE), np.float32),
            "affix": np.zeros((2 * AFFIX_BYTES, 1 << AFFIX_BITS, AFFIX_SIZE), np.float32),
            "into": np.stack([normal(size, 3 * HIDDEN) for _ in range(2)]),
            "bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "again": np.stack([normal(HIDDEN, 3 * HIDDEN) for _ in range(2)]),
            "look": normal(2 * HIDDEN, 1)[:, 0], "out": normal(2 * HIDDEN, 1)[:, 0], "shift": np.zeros(1, np.float32)}

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, from 1; 0 for others."""
        slot = self.slots[(hashes >> np.uint64(46)).astype(np.int64)]
        return np.where((slot > 0) & (self.vocabulary[slot - 1] == hashes), slot, 0) if len(self.vocabulary) else slot

    def inputs(self, word: np.ndarray, affix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's vector, and what both directions' gates get from it (a column for each word)."""
        letters = sum(vectors.take(bucket, axis=0) for vectors, bucket in zip(self.p["affix"], affix))
        x = np.concatenate([self.p["word"].take(word, axis=0), letters], 1)
        return x, np.concatenate(list(self.p["into"]), 1).T @ x.T + self.p["bias"].reshape(-1, 1)

    def run(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, keep: bool = False):
        """Probability of each window; with `keep`, also what the gradient needs."""
        p, H, n = self.p, HIDDEN, len(start)
        states = np.zeros((WINDOW, 2 * H, n), np.float32)
        kept = []
        last = inputs.shape[1] - 1
        short = bool((size < WINDOW).any())
        for d in range(2):
            h = np.zeros((H, n), np.float32)
            again = p["again"][d].T.copy()
            gate_inputs = inputs[d * 3 * H: (d + 1) * 3 * H]
            for t in (range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1)):
                x = np.take(gate_inputs, np.minimum(start + t, last), axis=1)
                u = again @ h
                gates = 1 / (1 + np.exp(-(x[: 2 * H] + u[: 2 * H])))
                z, r = gates[:H], gates[H:]
                new = np.tanh(x[2 * H:] + r * u[2 * H:])
                after = new + z * (h - new)
                on = t < size
                if short:
                    after = np.where(on, after, h)
                if keep:
                    kept.append((d, t, h, z, r, new, u[2 * H:], on))
                states[t, d * H: (d + 1) * H] = h = after
        look = np.einsum("thn,h->tn", states, p["look"])
        look[np.arange(WINDOW)[:, None] >= size] = -1e9
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,thn->hn", share, states)
        score = sigmoid(p["out"] @ pooled + p["shift"])
        return (score, states, share, pooled, kept) if keep else score

    def slopes(self, word: np.ndarray, affix: np.ndarray, start: np.ndarray, size: np.ndarray,
               label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the windows' mean weighted log loss."""
        p, H = self.p, HIDDEN
        at = np.minimum(start[:, None] + np.arange(WINDOW), len(word) - 1)
        word, affix = word[at.ravel()], affix[:, at.ravel()]
        x, inputs = self.inputs(word, affix)
        own = np.arange(len(start)) * WINDOW
        score, states, share, pooled, kept = self.run(inputs, own, size, keep=True)
        error = ((score - label) * weight / len(start)).astype(np.float32)
        g = {"out": pooled @ error, "shift": np.array([error.sum()])}
        d_pooled = p["out"][:, None] * error
        d_share = np.einsum("hn,thn->tn", d_pooled, states)
        d_look = share * (d_share - (share * d_share).sum(0))
        g["look"] = np.einsum("tn,thn->h", d_look, states)
        d_states = share[:, None] * d_pooled + d_look[:, None] * p["look"][:, None]
        d_inputs = np.zeros_like(inputs)
        g["again"] = np.zeros_like(p["again"])
        carry, direction = 0, 1
        for d, t, h, z, r, new, u, on in reversed(kept):
            if d != direction:
                carry, direction = 0, d
            dh = d_states[t, d * H: (d + 1) * H] + carry
            live = dh * on
            d_new = live * (1 - z) * (1 - new * new)
            d_z, d_r = live * (h - new) * z * (1 - z), d_new * u * r * (1 - r)
            d_inputs[d * 3 * H: (d + 1) * 3 * H, own + t] = np.concatenate([d_z, d_r, d_new])
            d_u = np.concatenate([d_z, d_r, d_new * r])
            g["again"][d] += h @ d_u.T
            carry = live * z + dh * ~on + p["again"][d] @ d_u
        d_inputs = d_inputs.T
        both = np.concatenate(list(p["into"]), 1)
        g["into"] = np.stack(np.split(x.T @ d_inputs, 2, axis=1))
        g["bias"] = d_inputs.sum(0).reshape(2, -1)
        dx = d_inputs @ both.T
        columns = lambda index, values, rows: np.stack([np.bincount(index, weights=v, minlength=rows) for v in values.T], 1)
        g["word"] = columns(word, dx[:, :WORD_SIZE], len(p["word"]))
        g["word"][0] = 0
        g["affix"] = np.stack([columns(bucket, dx[:, WORD_SIZE:], 1 << AFFIX_BITS) for bucket in affix])
        return g


def read_words(block: tb.Block) -> tuple[tb.Words, np.ndarray, np.ndarray]:
    """Words of the block without case, their hashes and their affixes.

    The hash leaves out what is not a letter or digit at a word's ends.
    """
    words = tb.words(block)
    data = tb.LOWER[block.data]
    start, end = words.start.copy(), words.end.copy()
    for _ in range(2):
        start += PUNCTUATION[data[start]] & (end - start > 1)
        end -= PUNCTUATION[data[end - 1]] & (end - start > 1)
    bare = words._replace(start=start, end=end)
    return words, tb.span_hashes(data, start, end), tb.affixes(data, bare, AFFIX_BYTES, AFFIX_BITS)


PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def fit(texts: list[str], labels: np.ndarray, seed: int = 3) -> Network | None:
    """Train on whole texts; None unless both labels occur."""
    if len(set(labels)) < 2:
        return None
    labels = np.asarray(labels, np.float32)
    block = tb.block_of(texts)
    words, hashes, affix = read_words(block)
    if not len(hashes):
        return None
    hash_of, number = np.unique(hashes, return_inverse=True)
    once = np.unique(number * len(texts) + words.row)
    net = Network(hash_of[np.bincount(once // len(texts)) >= MIN_DOCUMENTS], seed)
    word = net.known(hashes)
    start, size, row = windows(np.bincount(words.row, minlength=len(texts)))
    g = np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    steps = 0

    def learn(chosen: np.ndarray, rate: float, batch: int = 1024, least_steps: int = 1) -> None:
        """Steps over the chosen windows, again and again where they are few."""
        nonlocal steps
        y = labels[row[chosen]]
        heavy = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
        parts = max(1, len(chosen) // batch)
        for part in (p for _ in range(-(-least_steps // parts)) for p in np.array_split(g.permutation(len(chosen)), parts)):
            steps += 1
            i = chosen[part]
            slopes = net.slopes(word, affix, start[i], size[i], y[part], heavy[part])
            for k, (m, v) in moments.items():
                slope = slopes[k] + (1e-5 * net.p[k] if k in ("word", "affix") else 0)
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                net.p[k] -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-7)

    learn(np.arange(len(start)), 0.02, least_steps=40)
    for k in range(12):
        score = scores(net, word, affix, start, size)
        order = np.lexsort((-score, row))
        worst = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        second = order[np.flatnonzero(np.diff(row[order], prepend=-1))[:-1] + 1]
        harmless = second[(labels[row[second]] == 0) & (score[second] > 0.2)]
        learn(np.concatenate([worst, harmless]), 0.01 if k < 8 else 0.004, 256, least_steps=8)
    return net


def scores(net: Network, word: np.ndarray, affix: np.ndarray, start: np.ndarray, size: np.ndarray,
           at_once: int = 512) -> np.ndarray:
    """Probability of every window, so many at once that their inputs stay in the processor's cache."""
    out = [np.zeros(0)]
    for i in range(0, len(start), at_once):
        first, n = start[i: i + at_once], size[i: i + at_once]
        part = slice(first[0], (first + n).max())
        out.append(net.run(net.inputs(word[part], affix[:, part])[1], first - first[0], n))
    return np.concatenate(out)


def worst_windows(net: Network | None, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest window score, and the first word of that window."""
    score, place = np.zeros(block.rows), np.zeros(block.rows, np.int64)
    if net is None or not len(block.data):
        return score, place
    words, hashes, affix = read_words(block)
    if not len(hashes):
        return score, place
    per_row = np.bincount(words.row, minlength=block.rows)
    start, size, row = windows(per_row)
    each = scores(net, net.known(hashes), affix, start, size)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    score[row[first]] = np.maximum.reduceat(each, first)
    at = np.flatnonzero(each >= score[row])[::-1]
    place[row[at]] = start[at] - (np.cumsum(per_row) - per_row)[row[at]]
    return score, place


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """row_no, doc_id, score (0 to 1), predicted (0 or 1) and worst_word for every document.

    worst_word is where the worst window begins, in words. `labels` (doc_id,
    toxic) are the rows to learn from.
    """
    sample = (labelled_sample(docs, labels.filter("toxic = 1"), "toxic", per_label)
              .union(labelled_sample(docs, labels.filter("toxic = 0"), "toxic", per_label))
              .toPandas().sort_values(["doc_id", "text", "label"]))
    net = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), sample["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch):
                value, place = worst_windows(net.value, block)
                rows = batch.select(["row_no", "doc_id"]).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(value), pa.array((value >= THRESHOLD).astype(np.int32)), pa.array(place)],
                    ["row_no", "doc_id", "score", "predicted", "worst_word"])

    return numbered(docs.select("doc_id", "text")).mapInArrow(
        score, f"row_no long, doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int, worst_word long")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network doesn't call toxic."""
    return without_rows(docs, score_toxicity(docs, labels).filter(F.col("predicted") == 1))

"""Quality rules: counts that fail a text outright, and a trained verdict.

A logistic regression over hashed word and character n-grams learns from
documents labelled good or bad. Part of the labelled rows is kept from the fit
and calibrates its scores to probabilities. Texts are scored in Arrow batches
against a fixed threshold.

The model learns from at most `TRAINING_ROWS` labelled documents, whole texts.
N-grams count with their share in the text, and less in short texts, where a
few odd words prove little. Null and empty texts have no words and fail. Without both labels
among the training rows, the verdict is the rules' alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm import textbytes as tb
from shopflow.llm.tables import labelled_sample

TRAINING_ROWS = 4000
BUCKETS = 1 << 16
MIN_PROBABILITY = 0.5
PRIOR_GRAMS = 200
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
CONTINUES = (np.arange(256) & 0xC0) == 0x80


def rule_counts(block: tb.Block, words: tb.Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    n = block.rows
    return {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": tb.per_row(words.solid & ~CONTINUES[block.data], block.offsets),
        "n_symbols": tb.per_row(SYMBOL[block.data], block.offsets),
        "n_dup_lines": repeated_lines(block, words),
        "n_repeat_words": np.bincount(words.row, weights=in_repeated_windows(words.row, hashes), minlength=n),
    }


def repeated_lines(block: tb.Block, words: tb.Words) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    start = start[start < len(block.data)]
    end = np.append(start[1:], len(block.data))
    end = end - (block.data[end - 1] == 10)
    solid = np.concatenate(([0], np.cumsum(words.solid, dtype=np.int64)))
    full = solid[end] > solid[start]
    start, end = start[full], end[full]
    row = np.searchsorted(block.offsets, start, "right") - 1
    line = np.unique(np.stack([row.astype(np.uint64), tb.span_hashes(block.data, start, end)]), axis=1)
    return np.bincount(row, minlength=block.rows) - np.bincount(line[0].astype(np.int64), minlength=block.rows)


def in_repeated_windows(row: np.ndarray, hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Which words lie in a window of `size` words that its text has twice or more."""
    inside = np.zeros(len(hashes), bool)
    if len(hashes) < size:
        return inside
    window = tb.mix(tb.runs_of(hashes, size) + tb.mix(row[: len(row) - size + 1].astype(np.uint64)))
    whole = row[size - 1:] == row[: len(row) - size + 1]
    ordered = np.sort(window[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
        found = (twice[at] == window) & whole
        for i in range(size):
            inside[i: len(found) + i] |= found
    return inside


def features(block: tb.Block, words: tb.Words, hashes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of words, word pairs and 4-byte runs, and the text that each belongs to."""
    shift = np.uint64(64 - 15)
    data = tb.LOWER[block.data].astype(np.uint32)
    row_of_byte = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    pair = tb.runs_of(hashes, 2)
    together = words.row[1:] == words.row[:-1]
    runs = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    runs = ((runs * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)
    inside = row_of_byte[3:] == row_of_byte[:-3]
    word = np.concatenate([hashes >> shift, pair[together] >> shift]).astype(np.int64)
    return ([word, runs[inside] + BUCKETS // 2],
            [np.concatenate([words.row, words.row[1:][together]]), row_of_byte[3:][inside]])


class QualityModel:
    """Weights by bucket, a bias and the calibration of the raw score."""

    def __init__(self, weights: np.ndarray, slope: float, shift: float):
        self.weights, self.slope, self.shift = weights, slope, shift

    def raw(self, block: tb.Block, words: tb.Words, hashes: np.ndarray) -> np.ndarray:
        total = np.zeros(block.rows)
        for bucket, row in zip(*features(block, words, hashes)):
            total += tb.sums(self.weights[bucket], row, block.rows) / (PRIOR_GRAMS + np.bincount(row, minlength=block.rows))
        return total

    def probability(self, *text) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(*text) + self.shift, -30, 30)))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through scores x and labels y."""
    a, b = 1.0, 0.0
    n1, n0 = y.sum(), len(y) - y.sum()
    goal = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w, e = p * (1 - p) + 1e-9, p - goal
        h = np.array([[(w * x * x).sum() + 1e-6, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.linalg.solve(h, [(e * x).sum(), e.sum()])
    return float(a), float(b)


def _parts(texts: list[str], at_once: int = 200) -> Iterator[tuple[int, tb.Block, tb.Words, np.ndarray]]:
    """The training texts in small blocks, so that their features take little memory."""
    for first in range(0, len(texts), at_once):
        block = tb.block_of(texts[first: first + at_once])
        words = tb.words(block)
        yield first, block, words, tb.span_hashes(tb.LOWER[block.data], words.start, words.end)


def fit(texts: list[str], labels: np.ndarray, steps: int = 60, calibrate: float = 0.25,
        decay: float = 1e-4) -> QualityModel | None:
    """Logistic regression by full-batch Adam; the last quarter of the rows calibrates it."""
    labels = np.asarray(labels, float)
    held = np.arange(len(texts)) >= len(texts) * (1 - calibrate)
    if any(len(set(labels[part])) < 2 for part in (held, ~held)):
        return None
    rows, buckets, shares = [], [], []
    for first, *part in _parts(texts):
        for bucket, row in zip(*features(*part)):
            cell, n = np.unique(row.astype(np.int64) * BUCKETS + bucket, return_counts=True)
            of = cell // BUCKETS
            rows.append((first + of).astype(np.int32)), buckets.append((cell % BUCKETS).astype(np.int32))
            shares.append((n / (PRIOR_GRAMS + np.bincount(row, minlength=part[0].rows)[of])).astype(np.float32))
    row, bucket, share = (np.concatenate([x.pop(0) for _ in range(len(x))]) for x in (rows, buckets, shares))
    train = ~held[row]
    row, bucket, share = row[train], bucket[train], share[train]
    size = np.bincount(row, weights=share ** 2, minlength=len(texts)).mean() ** 0.5
    share = share / max(size, 1e-9)
    balance = np.where(labels == 1, 0.5 / labels[~held].mean(), 0.5 / (1 - labels[~held].mean())) * ~held
    w, bias = np.zeros(BUCKETS), 0.0
    m, v = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights=w[bucket] * share, minlength=len(texts)) + bias, -30, 30)))
        e = (p - labels) * balance / (~held).sum()
        g = np.append(np.bincount(bucket, weights=e[row] * share, minlength=BUCKETS) + decay * w, e.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        step = 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    model = QualityModel(w / max(size, 1e-9), 1.0, 0.0)
    raw = np.concatenate([model.raw(*part) for _, *part in _parts(texts)])
    model.slope, model.shift = _fit_line(raw[held], labels[held])
    return model


def assess_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rules' counts, the calibrated probability of good quality and the verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, probability.
    """
    sample = labelled_sample(docs, labels, "quality", training_rows).toPandas().sort_values(["doc_id", "text"])
    sample = sample.sample(frac=1, random_state=5)
    model = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), sample["label"].to_numpy()))

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch):
                words = tb.words(block)
                counts = rule_counts(block, words, tb.span_hashes(block.data, words.start, words.end))
                n, repeated = counts["n_words"], counts["n_repeat_words"]
                failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
                good = np.ones(block.rows)
                if model.value is not None:
                    good = model.value.probability(
                        block, words, tb.span_hashes(tb.LOWER[block.data], words.start, words.end))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows),
                     *(pa.array(c.astype(np.int64)) for c in counts.values()),
                     pa.array(failed), pa.array(~failed & (good >= min_probability)), pa.array(good)],
                    ["doc_id", *counts, "base_failed", "kept", "probability"])

    return docs.select("doc_id", "text").mapInArrow(
        assess, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, word_chars long, n_symbols long, "
                "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, probability double")

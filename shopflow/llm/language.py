"""Language identification of code-switched text, word by word.

A linear-chain conditional random field labels each word with a language.
Affixes, character n-grams and per-language word lists speak for a label;
learned transitions say how readily writers switch. Forward-backward gives
every word its label probabilities, and a document's language is the one with
the largest sum over its words.

The field learns from at most `per_language` documents of each language, whole
texts. Their words are spliced into sequences that switch language every few
words, so that transitions can be learned. Null texts and texts without a
letter are 'und' with score 0; so is everything if no row has a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb

PER_LANGUAGE = 200
UNDETERMINED = "und"
AFFIX_BYTES = 3
GRAM_BYTES = 3
BITS = 16
BLOCK_BYTES = 8 << 20

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 256)]] = True


class Features(NamedTuple):
    affix: np.ndarray       # 2 * AFFIX_BYTES buckets x words
    gram: np.ndarray        # buckets of the n-grams inside words
    gram_word: np.ndarray   # and the word of each
    word: np.ndarray        # bucket of the whole word, for the word lists


def word_features(data: np.ndarray, words: tb.Words) -> Features:
    """Hashed features of each word of lower-cased text."""
    size = words.end - words.start
    spread, shift = np.uint32(2654435761), np.uint32(32 - BITS)
    grams = np.maximum(size - GRAM_BYTES + 1, 0)
    word = np.repeat(np.arange(len(size)), grams)
    at = np.arange(len(word)) + (words.start - np.cumsum(grams) + grams)[word]
    gram = np.zeros(len(word), np.uint32)
    for i in range(GRAM_BYTES):
        gram = gram << np.uint32(8) | data[at + i]
    whole = tb.span_hashes(data, words.start, words.end) >> np.uint64(64 - BITS)
    return Features(tb.affixes(data, words, AFFIX_BYTES, BITS), ((gram * spread) >> shift).astype(np.int32), word, whole.astype(np.int32))


class Steps(NamedTuple):
    """Words in the order of their place in their sequence: firsts, then seconds."""
    slot: np.ndarray      # of each word
    begin: np.ndarray     # first slot of each place; the end
    previous: np.ndarray  # slot of the word before, for slots from begin[1] on


def steps_of(row: np.ndarray) -> Steps:
    """`row`: the sequence of each word, ascending."""
    length = np.bincount(row)
    first = np.cumsum(length) - length
    order = np.argsort(-length, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    active = len(length) - np.searchsorted(np.sort(length), np.arange(length.max()), "right")
    begin = np.concatenate(([0], np.cumsum(active)))
    place = np.arange(len(row)) - first[row]
    slot = begin[place] + rank[row]
    later = np.arange(begin[1], begin[-1])
    return Steps(slot, begin, later - np.repeat(active[:-1], active[1:]))


class Field:
    """The field's weights; `labels` are the languages in order."""

    def __init__(self, labels: list[str]):
        n = len(labels)
        self.labels = labels
        self.affix = np.zeros((2 * AFFIX_BYTES, 1 << BITS, n), np.float32)
        self.gram = np.zeros((1 << BITS, n), np.float32)
        self.listed = np.zeros((1 << BITS, n), np.float32)
        self.lists = np.zeros((n, n), np.float32)
        self.bias = np.zeros(n, np.float32)
        self.switch = np.zeros((n, n), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.affix, self.gram, self.lists, self.bias, self.switch]

    def emissions(self, f: Features) -> np.ndarray:
        out = self.listed.take(f.word, axis=0) @ self.lists + self.bias
        for weights, bucket in zip(self.affix, f.affix):
            out += weights.take(bucket, axis=0)
        if len(f.gram):
            first = np.flatnonzero(np.diff(f.gram_word, prepend=-1))
            out[f.gram_word[first]] += np.add.reduceat(self.gram.take(f.gram, axis=0), first)
        return out

    def marginals(self, emissions: np.ndarray, steps: Steps, learning: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Label probabilities of each slot; for learning, also all expected transitions."""
        begin, switch = steps.begin, np.exp(self.switch)
        local = np.empty_like(emissions)
        local[steps.slot] = np.exp(emissions - emissions.max(1, keepdims=True))
        ahead, back = np.empty_like(local), np.ones_like(local)
        now = local[: begin[1]]
        for t in range(len(begin) - 1):
            if t:
                now = (now[: begin[t + 1] - begin[t]] @ switch) * local[begin[t]: begin[t + 1]]
            now = now / now.sum(1, keepdims=True)
            ahead[begin[t]: begin[t + 1]] = now
        to = switch.T.copy()
        for t in range(len(begin) - 3, -1, -1):
            after = slice(begin[t + 1], begin[t + 2])
            value = (local[after] * back[after]) @ to
            back[begin[t]: begin[t] + len(value)] = value / value.sum(1, keepdims=True)
        both = ahead * back
        both /= both.sum(1, keepdims=True)
        if not learning:
            return both, None
        pairs = ahead[steps.previous][:, :, None] * switch * (local * back)[begin[1]:][:, None, :]
        return both, (pairs / np.maximum(pairs.sum((1, 2), keepdims=True), 1e-30)).sum(0)


def spliced(sequence_words: int, label: np.ndarray, generator: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """An order of the words that switches documents every 4 to 24 words, and each word's sequence."""
    cuts = np.cumsum(generator.integers(4, 25, len(label) // 4 + 2))
    run = np.searchsorted(cuts, np.arange(len(label)), "right")
    order = np.argsort(generator.permutation(run.max() + 1)[run], kind="stable")
    return order, np.arange(len(label)) // sequence_words


def fit(texts: list[str], languages: list[str], rounds: int = 20, sequence_words: int = 96) -> Field | None:
    """Maximum likelihood by Adam over all sequences at once."""
    labels = sorted(set(languages))
    if not labels:
        return None
    field = Field(labels)
    block = tb.block_of(texts)
    words = tb.words(block)
    if len(labels) == 1 or not len(words.start):
        return field
    data = tb.LOWER[block.data]
    f = word_features(data, words)
    y = np.array([labels.index(x) for x in languages])[words.row]
    n = len(labels)
    seen = np.bincount(f.word * n + y, minlength=(1 << BITS) * n).reshape(-1, n)
    field.listed[:] = seen >= 3
    order, sequence = spliced(sequence_words, y, np.random.default_rng(11))
    steps = steps_of(sequence)
    target = np.zeros((len(y), n), np.float32)
    target[np.arange(len(y)), y] = 1
    pairs = np.zeros((n, n))
    together = sequence[1:] == sequence[:-1]
    np.add.at(pairs, (y[order][:-1][together], y[order][1:][together]), 1)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in field.parameters()]
    for t in range(1, rounds + 1):
        both, expected = field.marginals(field.emissions(f)[order], steps, learning=True)
        error = np.empty_like(target)
        error[order] = both[steps.slot]
        error = (error - target) / len(y)
        columns = range(n)
        slope = [
            np.stack([np.stack([np.bincount(bucket, weights=error[:, k], minlength=1 << BITS) for k in columns], 1)
                      for bucket in f.affix]),
            np.stack([np.bincount(f.gram, weights=error[f.gram_word, k], minlength=1 << BITS) for k in columns], 1),
            field.listed[f.word].T @ error, error.sum(0), (expected - pairs) / len(y)]
        for p, g, (m, v) in zip(field.parameters(), slope, moments):
            g = g + 1e-7 * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-7)
    return field


def languages_of(field: Field | None, block: tb.Block) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    names, score = np.full(block.rows, UNDETERMINED, object), np.zeros(block.rows)
    words = tb.words(block)
    if field is None or not len(words.start):
        return names.tolist(), score
    steps = steps_of(np.cumsum(np.diff(words.row, prepend=words.row[0]) > 0))
    data = tb.LOWER[block.data]
    both, _ = field.marginals(field.emissions(word_features(data, words)), steps)
    lettered = np.logical_or.reduceat(LETTER[block.data], words.start)
    label = both[steps.slot] * np.where(lettered, 1.0, 1e-6)[:, None]
    mass = np.stack([np.bincount(words.row, weights=label[:, k], minlength=block.rows) for k in range(len(field.labels))], 1)
    total = mass.sum(1)
    has = np.bincount(words.row, weights=lettered, minlength=block.rows) > 0
    ascii_letter = tb.per_row(LETTER[block.data] & (block.data < 128), block.offsets) > 0
    for r in np.flatnonzero((total > 0) & ~ascii_letter):  # other bytes may be letters or signs
        has[r] = any(c.isalpha() for c in block.data[block.offsets[r]: block.offsets[r + 1]].tobytes().decode("utf-8", "replace"))
    best = mass.argmax(1)
    names[has] = np.array(field.labels, object)[best[has]]
    score[has] = np.minimum(1.0, mass[has, best[has]] / total[has])
    return names.tolist(), score


def identify_languages(docs: DataFrame, learn_from: Column | None = None, per_language: int = PER_LANGUAGE) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    Rows where `learn_from` holds and `lang` is set may be learned from; the
    prediction itself sees the text only.
    """
    rows = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                       & (F.lit(True) if learn_from is None else learn_from))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = rows.select("doc_id", "lang").withColumn("_n", place).filter(F.col("_n") <= per_language).drop("_n").distinct()
    sample = (rows.select("doc_id", "lang", "text").filter(F.col("text").isNotNull())
              .join(F.broadcast(picked), ["doc_id", "lang"]).toPandas().sort_values(["doc_id", "lang", "text"]))
    field = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), sample["lang"].tolist()))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch, limit=BLOCK_BYTES):
                names, score = languages_of(field.value, block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows), pa.array(names, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")

"""Language-model scores by context-tree weighting.

The next byte is predicted bit by bit, so that each context holds a binary
tree of 255 counters. Every counter estimates its bit in the manner of
Krichevsky and Trofimov, and a context's estimate is mixed with those of its
extensions by how well each explains the whole corpus. The result is one
probability for each context and next byte, and a code length for each text.

The corpus is counted by Spark: runs of `DEPTH` bytes and the next one, over
whole texts, with a mark before and after each. Every context that occurs has a
node, so the model grows with the corpus. Tasks mix the subtrees of contexts of
`SPLIT` bytes, and the few shorter contexts are mixed in one place. The chances
of common runs are sent to the tasks that score texts, all others are joined.
`ContextTree` holds a model in memory, for small corpora.

Beside it stands a word model with add-one smoothing. Counts of words with at
least 1/`FREQUENT` of all tokens are sent to the tasks, all others are joined.

Null texts count as empty; they hold the end mark alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb
from shopflow.llm.tables import numbered, stored

DEPTH = 5
NODES = 1 << 16
FREQUENT = 1 << 20  # at most so many words, of 16 bytes each, are sent to the tasks
SPLIT = 3
SUBTREE_ROWS = 1 << 16
SLOT_BITS = 22
MARK = 0xFF  # never part of UTF-8
END_WORD = 0
BLOCK_BYTES = 1 << 20  # each byte takes about 60 while it is counted or scored


def marked(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """The texts with DEPTH marks around each, and the places of all bytes and end marks."""
    n = len(block.data)
    out = np.full(n + DEPTH * (block.rows + 1), MARK, np.uint8)
    at = np.arange(n) + np.repeat(DEPTH * np.arange(1, block.rows + 1), np.diff(block.offsets))
    out[at] = block.data
    predicted = np.ones(len(out), bool)
    first = block.offsets + DEPTH * np.arange(block.rows + 1)  # the marks before each text
    for i in range(DEPTH):
        predicted[first + i] = i == 0
    predicted[0] = False
    return out, np.flatnonzero(predicted)


def word_hashes(block: tb.Block) -> tuple[tb.Words, np.ndarray]:
    words = tb.words(block)
    return words, tb.span_hashes(tb.LOWER[block.data], words.start, words.end).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch, limit=BLOCK_BYTES):
            data, at = marked(block)
            gram = data[at].astype(np.int64)
            for i in range(1, DEPTH + 1):
                gram |= data[at - i].astype(np.int64) << (8 * i)
            for of_words, values in ((False, gram), (True, word_hashes(block)[1])):
                key, n = np.unique(values, return_counts=True)
                if of_words:
                    key, n = np.append(key, END_WORD), np.append(n, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), of_words)), pa.array(key), pa.array(n.astype(np.int64))],
                    ["of_words", "key", "n"])


def count_corpus(docs: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """How often each run of DEPTH + 1 bytes and each word occurs: of_words, key, n.

    Runs that only `others` hold are listed with a count of 0.
    """
    columns = "of_words boolean, key long, n long"
    counted = docs.select("text").mapInArrow(_count, columns)
    if others is not None:
        listed = others.select("text").mapInArrow(_count, columns).filter(~F.col("of_words"))
        counted = counted.union(listed.withColumn("n", F.lit(0).cast("long")))
    return stored(counted.groupBy("of_words", "key").agg(F.sum("n").alias("n")), "corpus-counts")


def contexts(grams: DataFrame, nodes: int = NODES) -> DataFrame:
    """depth, context and the next bytes with their counts, for contexts that get a node."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels = F.array(*[F.struct(F.lit(d).alias("depth"),
                                F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * d) - 1)).alias("context"))
                       for d in range(DEPTH + 1)])
    return (grams.select(F.explode(levels).alias("c"), F.col("key").bitwiseAND(F.lit(255)).alias("next"), "n")
            .groupBy("c.depth", "c.context", "next").agg(F.sum("n").alias("n"))
            .groupBy("depth", "context").agg(F.sum("n").alias("total"), F.collect_list("next").alias("next"),
                                             F.collect_list("n").alias("n"))
            .filter(F.col("total") * nodes >= total))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by seven."""
    low = np.zeros_like(x)
    for i in range(7):
        low += np.log(x + i)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - low


def halves() -> Iterator[tuple[int, int, int]]:
    """The byte ranges [low, middle) and [middle, high) that each of the 255 counters tells apart."""
    for bits in range(8):
        width = 256 >> bits
        for low in range(0, 256, width):
            yield low, low + width // 2, low + width


class ContextTree:
    """`child`: node by node and preceding byte, 0 for none; `log10`: node by next byte."""

    def __init__(self, depth: np.ndarray, context: np.ndarray, counts: np.ndarray):
        """Contexts in ascending order of depth, the empty one first."""
        n = len(depth) + 1  # node 0 stands for none
        number = {(int(d), int(c)): i for i, (d, c) in enumerate(zip(depth, context), 1)}
        self.child = np.zeros((n, 256), np.int32)
        parent = np.zeros(n, np.int64)
        for (d, c), i in number.items():
            if d:
                parent[i] = number[d - 1, c & ((1 << 8 * (d - 1)) - 1)]
                self.child[parent[i], c >> 8 * (d - 1)] = i
        first = np.searchsorted(depth, np.arange(DEPTH + 2)) + 1
        levels = [slice(i, j) for i, j in zip(first, first[1:])]
        sums = np.zeros((n, 257))
        np.cumsum(counts, 1, out=sums[1:, 1:])
        self.log10 = np.zeros((n, 256), np.float32)
        for low, middle, high in halves():
            own = sums[:, middle] - sums[:, low], sums[:, high] - sums[:, middle]
            self.log10[:, low:middle] += np.log10(1 - (one := self._mixed(levels, parent, *own)))[:, None]
            self.log10[:, middle:high] += np.log10(one)[:, None]

    @staticmethod
    def _mixed(levels: list[slice], parent: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Each node's chance that one counter's bit is 1, mixed over the way from the empty context."""
        n = len(parent)
        rest = [c - np.bincount(parent[2:], weights=c[2:], minlength=n) for c in (zeros, ones)]

        def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return log_gamma(a + 0.5) + log_gamma(b + 0.5) - np.log(np.pi) - log_gamma(a + b + 1)

        alone, below = estimate(zeros, ones), estimate(*rest)
        keep = np.ones(n)
        for level in reversed(levels):
            mixed = alone[level]
            if level != levels[-1]:
                mixed = np.logaddexp(alone[level], below[level]) - np.log(2)
                keep[level] = np.exp(alone[level] - np.log(2) - mixed)
            below += np.bincount(parent[level], weights=mixed, minlength=n)
        single, other = ((b + 0.5) / (a + b + 1) for a, b in ((zeros, ones), rest))
        got, left = np.zeros(n), np.ones(n)
        for level in levels:
            up = parent[level]
            got[level] = got[up] + left[up] * keep[level] * single[level]
            left[level] = left[up] * (1 - keep[level])
        return got + left * other

    def scores(self, block: tb.Block) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        data, at = marked(block)
        node = np.ones(len(at), np.int64)
        best = node
        for i in range(1, DEPTH + 1):
            node = self.child.ravel().take(node * 256 + data[at - i])
            best = np.where(node > 0, node, best)
        each = self.log10.ravel().take(best * 256 + data[at]).astype(float)
        return np.add.reduceat(each, block.offsets[:-1] + np.arange(block.rows))


def fit(grams: DataFrame, nodes: int = NODES) -> ContextTree:
    rows = sorted(contexts(grams, nodes).collect(), key=lambda r: (r["depth"], r["context"]))
    counts = np.zeros((max(1, len(rows)), 256))
    for i, r in enumerate(rows):
        counts[i, r["next"]] = r["n"]
    return ContextTree(np.array([r["depth"] for r in rows] or [0]), np.array([r["context"] for r in rows] or [0]), counts)


class Level(NamedTuple):
    """Counters of the contexts of one depth; `up` leads to them from those one byte longer."""

    up: np.ndarray
    context: np.ndarray
    counter: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray
    keep: np.ndarray


def rise(context: np.ndarray, counter: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
         below: np.ndarray | None, depths: int) -> list[Level]:
    """So many depths from the given contexts (nearest byte first) towards the empty one.

    `below` is how well their extensions explain the corpus, None at full depth.
    """
    levels = []
    for _ in range(depths):
        _, first, up = np.unique(context << 8 | counter, return_index=True, return_inverse=True)
        context, counter = context[first], counter[first]
        zeros, ones = (np.bincount(up, weights=x, minlength=len(first)).astype(float) for x in (zeros, ones))
        mixed = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)
        keep = np.ones(len(first))
        if below is not None:
            alone = mixed - np.log(2)
            mixed = np.logaddexp(alone, np.bincount(up, weights=below, minlength=len(first)) - np.log(2))
            keep = np.exp(alone - mixed)
        levels.append(Level(up, context, counter, zeros, ones, mixed, keep))
        context, below = context >> 8, mixed
    return levels


def sink(levels: list[Level], got: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of a 1 gathered on the way back, and the weight left to longer contexts."""
    for x in reversed(levels):
        got = got + left * x.keep * (x.ones + 0.5) / (x.zeros + x.ones + 1)
        left = left * (1 - x.keep)
        got, left = got[x.up], left[x.up]
    return got, left


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[Level]]]:
    """Runs, their counts, their bits and levels, for whole subtrees at a time, from ordered batches."""
    def levels(run: np.ndarray, n: np.ndarray):
        bit = np.arange(8)
        last = (run & 255)[:, None]
        one = (last >> (7 - bit) & 1).ravel()
        every = np.repeat(n, 8)
        return run, n, one, rise(np.repeat(run >> 8, 8), (1 << bit | last >> (8 - bit)).ravel(),
                                 every * (1 - one), every * one, None, DEPTH - SPLIT + 1)

    waiting, size = [], 0
    for batch in batches:
        waiting.append(np.stack([batch.column("run").to_numpy(), batch.column("n").to_numpy()]))
        size += batch.num_rows
        if size >= SUBTREE_ROWS:
            rows = np.concatenate(waiting, 1)
            tree = rows[0] >> 8 * (DEPTH + 1 - SPLIT)
            end = np.searchsorted(tree, tree[-1])
            if end:
                yield levels(*rows[:, :end])
            waiting, size = [rows[:, end:]], 0
    if waiting and (rows := np.concatenate(waiting, 1)).size:
        yield levels(*rows)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, _, levels in _subtrees(batches):
        x = levels[-1]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (x.context >> 8, x.counter, x.zeros, x.ones, x.mixed)],
                                         ["context", "counter", "zeros", "ones", "mixed"])


def run_chances(grams: DataFrame) -> DataFrame:
    """run (nearest byte first, the next one last), n and log10 of the next byte's chance, for all `grams` (key, n).

    Each key comes once. Runs with a count of 0 get a chance without adding to the model.
    """
    run = F.col("key").bitwiseAND(255)
    for i in range(1, DEPTH + 1):
        run = run + F.shiftleft(F.shiftright("key", 8 * i).bitwiseAND(255), 8 * (DEPTH + 1 - i))
    ordered = grams.select(run.alias("run"), "n").repartition(F.shiftright("run", 8 * (DEPTH + 1 - SPLIT))).sortWithinPartitions("run")
    short = (ordered.mapInArrow(_summaries, "context long, counter long, zeros double, ones double, mixed double")
             .groupBy("context", "counter").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "mixed")])
             .orderBy("context", "counter").toArrow())
    context, counter, zeros, ones, mixed = (c.to_numpy() for c in short.columns)
    levels = rise(context, counter, zeros, ones, mixed, SPLIT)
    top = len(levels[-1].keep)
    above = grams.sparkSession.sparkContext.broadcast((context << 8 | counter, *sink(levels, np.zeros(top), np.ones(top))))

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, got, left = above.value
        for run, n, one, levels in _subtrees(batches):
            at = np.searchsorted(key, levels[-1].context >> 8 << 8 | levels[-1].counter)
            chance, _ = sink(levels, got[at], left[at])
            logs = np.log10(np.where(one == 1, chance, 1 - chance)).reshape(-1, 8).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(n), pa.array(logs.astype(np.float32))], ["run", "n", "log10"])

    return stored(ordered.mapInArrow(chances, "run long, n long, log10 float"), "run-chances")


def slot(run: np.ndarray, bits: int) -> np.ndarray:
    return (run.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def common_runs(chances: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Run and log10 by slot; the most common run of each slot has it."""
    total = chances.agg(F.sum("n")).first()[0] or 0
    rows = chances.filter((F.col("n") > 0) & (F.col("n") * (1 << bits) >= total)).toArrow()
    run, n, log10 = (c.to_numpy() for c in rows.columns)
    order = np.argsort(n, kind="stable")
    held, logs = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
    at = slot(run[order], bits)
    held[at], logs[at] = run[order], log10[order]
    return held, logs


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Scores of all documents by models of those where `held_out` is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word
    model), score (context tree, log10) and bits_per_byte.
    """
    counts = count_corpus(docs.filter(~held_out), others=docs.filter(F.coalesce(held_out, F.lit(True))))
    words = counts.filter("of_words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = words.filter((F.col("n") * frequent >= tokens) | (F.col("key") == END_WORD))
    key, n = (c.to_numpy() for c in often.select("key", "n").orderBy("key").toArrow().columns)
    if not len(key):
        key, n = np.array([END_WORD]), np.array([0])
    chances = run_chances(counts.filter(~F.col("of_words")))
    model = docs.sparkSession.sparkContext.broadcast((common_runs(chances, slot_bits), key, n))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (held, log10), key, n = model.value
        for batch in batches:
            for block in tb.blocks(batch, limit=BLOCK_BYTES):
                found, hashes = word_hashes(block)
                at = np.minimum(np.searchsorted(key, hashes), len(key) - 1)
                known = key[at] == hashes
                row = found.row
                end = int(n[key == END_WORD].sum())
                sums = [np.bincount(row, minlength=block.rows) + 1,
                        np.bincount(row, weights=known & (n[at] > 0), minlength=block.rows).astype(np.int64) + (end > 0)]
                logs = np.bincount(row, weights=np.where(known, np.log10(n[at] + 1.0), 0), minlength=block.rows) + np.log10(end + 1)
                rare = np.concatenate(([0], np.cumsum(np.bincount(row, weights=~known, minlength=block.rows)))).astype(np.int32)
                data, place = marked(block)
                run = data[place].astype(np.int64)
                for i in range(1, DEPTH + 1):
                    run |= data[place - i].astype(np.int64) << 8 * (DEPTH + 1 - i)
                in_slot = slot(run, slot_bits)
                common = held.take(in_slot) == run
                first = block.offsets + np.arange(block.rows + 1)
                score = np.add.reduceat(np.where(common, log10.take(in_slot), 0).astype(float), first[:-1])
                rare_runs = np.concatenate(([0], np.cumsum(~common)))[first].astype(np.int32)
                own = batch.select(["row_no", "doc_id", "held_out"]).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *map(pa.array, sums), pa.array(logs), pa.array(score),
                     pa.array(np.diff(block.offsets)), pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known])),
                     pa.ListArray.from_arrays(pa.array(rare_runs), pa.array(run[~common]))],
                    ["row_no", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "n_bytes", "rare", "rare_runs"])

    scored = stored(
        numbered(docs.select("doc_id", "text", held_out.alias("held_out"))).mapInArrow(
            score, f"row_no long, doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, "
                   "logs double, score double, n_bytes long, rare array<long>, rare_runs array<long>"), "scored")
    joined = (scored.select("row_no", F.explode("rare").alias("key"))
              .join(words.filter(F.col("n") * frequent < tokens).select("key", "n"), "key")
              .groupBy("row_no").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    of_runs = (scored.select("row_no", F.explode("rare_runs").alias("run")).join(chances.select("run", "log10"), "run")
               .groupBy("row_no").agg(F.sum("log10").alias("more_score")))
    nothing = F.lit(0)
    whole = (scored.drop("rare", "rare_runs").join(joined, "row_no", "left").join(of_runs, "row_no", "left")
             .withColumn("score", F.col("score") + F.coalesce("more_score", nothing)))
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", nothing)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", nothing)
         - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"), "score",
        (F.col("score") * F.lit(-np.log2(10).item()) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))

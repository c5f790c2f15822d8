"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of `MIN_BYTES` bytes that also starts elsewhere
goes, be it in another document or in the same one. Matches never cross
documents.

Suffixes of a large corpus can't be sorted in one place, so equal strings are
first brought together. Of the ANCHOR-byte strings inside each window of
MIN_BYTES bytes, the one with the smallest hash is its *anchor*. Equal windows
have the same anchor at the same place, and anchors that occur once need no
further look. For each other anchor, the bytes around its occurrences form a
small collection of texts, aligned at the anchor.

The Burrows-Wheeler transform of such a collection is built column by column:
each round puts one more symbol before every text, read from a sequential
file, and appends the new suffixes' order, as preceding symbols and common
prefixes with their neighbours, to others. As the texts are aligned, a symbol
counts as another in each column. New suffixes therefore sort behind all
earlier ones and earlier runs never move. A common prefix of MIN_BYTES marks a
repeated window.

Surroundings that are equal throughout are counted and sorted only once, so
copies cost little. An anchor with more than `most` different surroundings, as
at the ends of very common passages, is lengthened to whole windows, whose
counts Spark adds up in parallel.

Null texts count as empty. Anchors are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb
from shopflow.llm.tables import numbered, stored

MIN_BYTES = 400
ANCHOR = 200
AROUND = MIN_BYTES - ANCHOR
GROUP = 20_000
OUTSIDE = 0xFF  # stands for what lies outside a text; never part of UTF-8
PLACE_BITS = 31

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a fixed odd number and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        base, n = 0x9E3779B97F4A7C15, max(n, tb.BLOCK_BYTES + 2)
        factors = np.ones(n, np.uint64)
        made = []
        for factors[1:] in (base, pow(base, -1, 1 << 64)):
            made.append(np.cumprod(factors, dtype=np.uint64))
        _powers = tuple(made)
    return _powers


def anchors(block: tb.Block) -> tuple[np.ndarray, ...]:
    """Hash, hash of the surroundings, row and place of each anchor in the block."""
    n, offsets = len(block.data), block.offsets
    if n < MIN_BYTES:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32))
    power, inverse = powers(n + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((block.data + np.uint64(1)) * power[:n], dtype=np.uint64)))
    hashed = tb.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashed & ~low) | np.arange(len(hashed), dtype=np.uint64)
    width = 1
    while 2 * width <= AROUND + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (AROUND + 1 - width)], least[AROUND + 1 - width:])
    windows = np.maximum(0, np.diff(offsets) - MIN_BYTES + 1)
    row = np.repeat(np.arange(block.rows), windows)
    at = np.arange(len(row)) + (offsets[:-1] - np.cumsum(windows) + windows)[row]
    place = (least[at] & low).astype(np.int64)
    new = np.diff(place, prepend=-1) != 0
    place, row = place[new], row[new]
    begin, end = np.maximum(place - AROUND, offsets[row]), np.minimum(place + MIN_BYTES, offsets[row + 1])
    around = tb.mix((sums[end] - sums[begin]) * inverse[begin] + (place - begin).astype(np.uint64) * np.uint64(1 << 32)
                    + (end - begin).astype(np.uint64))
    return hashed[place].view(np.int64), around.view(np.int64), row, (place - offsets[row]).astype(np.int32)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        number = batch.column("row_no").to_numpy()
        for block in tb.blocks(batch):
            anchor, around, row, place = anchors(block)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, around, number[block.first + row], place))],
                                             ["anchor", "around", "row_no", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out what lies around the wanted anchors, nearest bytes first on either side."""
    blank = bytes([OUTSIDE]) * AROUND
    for batch in batches:
        out: list[tuple] = []
        for text, wanted in zip(batch.column("text").cast(pa.large_binary()), batch.column("wanted").to_pylist()):
            data = text.as_py()
            for w in wanted:
                at = w["place"]
                out.append((w["anchor"], w["around"], (data[max(0, at - AROUND): at][::-1] + blank)[:AROUND],
                            (data[at + ANCHOR: at + MIN_BYTES] + blank)[:AROUND]))
        columns = list(zip(*out)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.binary())],
                                         ["anchor", "around", "before", "after"])


def insert_columns(anchor: np.ndarray, before: np.ndarray, after: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Build the transform of the texts before + anchor + after, a column a round.

    `before` and `after` hold a text's bytes in a row, nearest to the anchor
    first. Once the anchor is in, each round yields the number of bytes before
    it, the texts in suffix order and the length of each one's common prefix
    with the one above.
    """
    n, around = after.shape
    with tempfile.TemporaryFile() as symbols, tempfile.TemporaryFile() as transform, tempfile.TemporaryFile() as prefixes:
        symbols.write(np.ascontiguousarray(after.T[::-1]).tobytes())
        symbols.write(np.ascontiguousarray(before.T).tobytes())
        symbols.seek(0)
        order, common = np.arange(n), np.zeros(n + 1, np.int16)
        for k in range(2 * around + 1):
            if k == around:
                symbol, size = anchor[order], ANCHOR
            else:
                symbol, size = np.frombuffer(symbols.read(n), np.uint8)[order], 1
                transform.write(symbol.tobytes())
            moved = np.argsort(symbol, kind="stable")
            symbol = symbol[moved]
            # the prefix shared with the new neighbour above is the least on the way from one to the other
            spans = np.stack([moved[:-1] + 1, moved[1:] + 1], 1)
            same = symbol[1:] == symbol[:-1]
            least = np.zeros(n - 1, np.int16)
            if same.any():
                least[same] = np.minimum.reduceat(common, spans[same].ravel())[::2] + size
            order = order[moved]
            common = np.concatenate(([0], least, [0])).astype(np.int16)
            prefixes.write(common[:n].tobytes())
            if k >= around:
                yield k - around, order, common[:n]


def repeated_windows(anchor: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest and most bytes before the anchor among each text's repeated windows; 1 and 0 for none."""
    n = len(anchor)
    least, most = np.full(n, MIN_BYTES), np.full(n, -1)
    if n > 1:
        for k, order, common in insert_columns(anchor, before, after):
            long = common >= MIN_BYTES
            found = np.union1d(order[long], order[np.flatnonzero(long) - 1])
            inside = after[found, AROUND - k - 1] != OUTSIDE if k < AROUND else np.ones(len(found), bool)
            if k:
                inside &= before[found, k - 1] != OUTSIDE
            found = found[inside]
            least[found] = np.minimum(least[found], k)
            most[found] = k
    return np.where(most < 0, 1, least), np.maximum(most, 0)


def _sort_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by anchor; whole anchors are sorted together, about GROUP texts at once."""
    waiting: list[pa.RecordBatch] = []

    def solve(rows: pa.Table) -> pa.RecordBatch:
        anchor, around = rows["anchor"].to_numpy(), rows["around"].to_numpy()
        sides = [np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(-1, AROUND) for c in ("before", "after")]
        least, most = repeated_windows(anchor, *sides)
        found = most >= least
        return pa.RecordBatch.from_arrays([*map(pa.array, (anchor[found], around[found], least[found], most[found]))],
                                          ["anchor", "around", "least", "most"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= GROUP:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            anchor = rows["anchor"].to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if last:
                yield solve(rows.slice(0, last))
            waiting = rows.slice(last).to_batches()
    if waiting:
        yield solve(pa.Table.from_batches(waiting).combine_chunks())


def _whole_windows(texts: DataFrame) -> DataFrame:
    """The same findings for anchors with very many surroundings, by counting each window."""
    k = F.col("k")
    inside = (((k == 0) | (F.expr("substring(before, k, 1)") != F.lit(bytes([OUTSIDE]))))
              & ((k == AROUND) | (F.expr(f"substring(after, {AROUND} - k, 1)") != F.lit(bytes([OUTSIDE])))))
    windows = (texts.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(AROUND)))).filter(inside)
               .select("anchor", "around", "k", F.xxhash64(
                   "anchor", "k", F.expr("substring(before, 1, k)"), F.expr(f"substring(after, 1, {AROUND} - k)")).alias("window")))
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    return (windows.join(twice, "window").groupBy("anchor", "around")
            .agg(F.min("k").cast("long").alias("least"), F.max("k").cast("long").alias("most")))


def repeated_spans(docs: DataFrame, most: int = 100_000) -> DataFrame:
    """row_no and the byte ranges (`spans`: begin, end) to remove from it, overlaps included.

    `docs` has row_no and text. Rows without such a range are left out.
    """
    found = stored(docs.select("row_no", "text").mapInArrow(
        _find_anchors, "anchor long, around long, row_no long, place int"), "anchors")
    often = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("lo"), F.max("around").alias("hi"))
             .filter("n > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("differ")))
    shared = stored(found.join(often, "anchor"), "shared-anchors")
    texts = shared.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.first("differ").alias("differ"), F.min(F.struct("row_no", "place")).alias("one"))
    wanted = (texts.filter("differ").select("one.row_no", F.struct("anchor", "around", "one.place").alias("w"))
              .groupBy("row_no").agg(F.collect_list("w").alias("wanted")))
    around = stored(docs.select("row_no", "text").join(wanted, "row_no").select("text", "wanted").mapInArrow(
        _surroundings, "anchor long, around long, before binary, after binary"), "surroundings")
    crowded = around.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > most).select("anchor")
    few = (around.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
           .mapInArrow(_sort_collections, "anchor long, around long, least long, most long"))
    partly = few.unionByName(_whole_windows(around.join(crowded, "anchor", "left_semi")))
    wholly = texts.filter("n > 1").select("anchor", "around", F.lit(0).cast("long").alias("least"),
                                          F.lit(AROUND).cast("long").alias("most"))
    marks = partly.unionByName(wholly).groupBy("anchor", "around").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    begin = F.greatest(F.lit(0), F.col("place") - F.col("most"))
    return (shared.join(marks, ["anchor", "around"])
            .select("row_no", F.struct(begin.alias("begin"), (F.col("place") - F.col("least") + MIN_BYTES).alias("end")).alias("s"))
            .groupBy("row_no").agg(F.collect_list("s").alias("spans")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
            data, kept, runs, at = text.as_py() or b"", [], 0, 0
            merged: list[list[int]] = []
            for s in sorted((x["begin"], x["end"]) for x in spans.as_py() or ()):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append([*s])
            for begin, end in merged:
                kept.append(data[at:begin])
                runs, at = runs + 1, end
            rest = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "replace")))
        size, removed, runs, sha, rest = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(sha, pa.string()), pa.array(rest, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, most: int = 100_000) -> DataFrame:
    """Every document without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept_text. Where a cut splits a character, kept_text has a replacement
    character; the hash is of the bytes.
    """
    rows = numbered(docs.select("doc_id", "text"))
    return rows.join(repeated_spans(rows, most), "row_no", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, "
                 "kept_sha256 string, kept_text string")

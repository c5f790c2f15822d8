"""Near-duplicate documents by HyperMinHash sketches.

Two texts are linked where at least `PERCENT` percent of their distinct
shingles of a few words, without case, are shared. Linked documents form groups,
of which one stays.

A sketch deals a text's shingle hashes out to `REGISTERS` buckets and stores of
each bucket's least hash the number of leading zeros and a few bits that
follow. Buckets that stay empty take the least of all shingles under a hash of
their own, so short texts are sketched as well as long ones. Texts that agree
in one of the bands of `BAND` registers are candidates; the share of equal
registers, less those equal by chance, estimates their similarity, and what
may reach the limit is confirmed on the full sets.

Texts with the same words are compared once. In each band, every text is first
compared with the band's first one alone. Only texts of one band that end up in
different groups are then compared with each other, until their groups are
linked. Bands with more than `CROWD` texts are cut into blocks, and each pair of
blocks is a task's work of its own, save pairs within one group.

Null texts and texts without words are linked with nothing. Shingles are
compared by 50-bit hashes. Two texts at the very limit are missed with a chance
below one in ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb
from shopflow.llm.tables import numbered, stored, without_rows
from shopflow.operators.customers import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: Share of registers with different least hashes that look equal, times 2^MANTISSA_BITS.
BY_CHANCE = 0.1699
#: Estimates have a standard deviation of 0.035 at the limit; four of them are allowed for.
MIN_ESTIMATE = 0.66
CROWD = 5000
WHOLE = -1  # side of texts that are compared with all others of their task
GROUP_TEXTS = 500
HASH_BITS = 64 - tb.ROW_BITS


def shingles(block: tb.Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct shingles, ascending, and a hash of each text's words."""
    words = tb.words(block)
    hashes, row = tb.span_hashes(tb.LOWER[block.data], words.start, words.end), words.row
    n = np.bincount(row, minlength=block.rows)
    text = np.zeros(block.rows, np.uint64)
    if len(row):
        first = np.cumsum(n) - n
        place = np.arange(len(row)) - first[row]
        text[n > 0] = tb.mix(np.add.reduceat(hashes * tb.keys(int(n.max()))[place], first[n > 0]) + n[n > 0].astype(np.uint64))
    runs = tb.runs_of(hashes, size)
    whole = row[len(row) - len(runs):] == row[: len(runs)]
    short = np.flatnonzero((n > 0) & (n < size))
    at, value = np.concatenate([row[: len(runs)][whole], short]), np.concatenate([runs[whole], text[short]])
    both = np.sort(at.astype(np.uint64) << np.uint64(HASH_BITS) | value >> np.uint64(tb.ROW_BITS))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]]
    return (both >> np.uint64(HASH_BITS)).astype(np.int64), both & np.uint64((1 << HASH_BITS) - 1), text


def _compressed(least: np.ndarray, bits: int) -> np.ndarray:
    """Leading zeros and the bits after the first one of hashes of so many bits; never 0."""
    fraction, exponent = np.frexp((least | np.uint64(1)).astype(np.float64))
    return ((bits - exponent) << MANTISSA_BITS) + ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64) + 1


def sketches(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """The registers of each text; all 0 for one without shingles."""
    rest = HASH_BITS - (REGISTERS.bit_length() - 1)
    bucket = row * REGISTERS + (hashes >> np.uint64(rest)).astype(np.int64)
    least = np.flatnonzero(np.diff(bucket, prepend=-1))  # hashes ascend within each text
    out = np.zeros(rows * REGISTERS, np.uint16)
    out[bucket[least]] = _compressed(hashes[least] & np.uint64((1 << rest) - 1), rest)
    n = np.bincount(row, minlength=rows)
    before = np.cumsum(n) - n
    empty = np.flatnonzero((out == 0) & np.repeat(n > 0, REGISTERS))
    for part in np.array_split(empty, 1 + int(n[empty // REGISTERS].sum()) // (1 << 21)):
        if len(part):
            size = n[part // REGISTERS]
            first = np.cumsum(size) - size
            of = np.arange(int(size.sum())) + np.repeat(before[part // REGISTERS] - first, size)
            again = tb.mix(hashes[of] + np.repeat(tb.keys(REGISTERS)[part % REGISTERS], size))
            out[part] = _compressed(np.minimum.reduceat(again, first) >> np.uint64(14), 50)
    return out.reshape(rows, REGISTERS)


def estimate(equal: np.ndarray) -> np.ndarray:
    """Similarity from the number of equal registers, less those equal by chance."""
    chance = REGISTERS * BY_CHANCE / (1 << MANTISSA_BITS)
    return (equal - chance) / (REGISTERS - chance)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch):
            row, hashes, text = shingles(block, size)
            registers = sketches(row, hashes, block.rows)
            own = batch.select(["row_no", "doc_id"]).slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(text.view(np.int64)), pa.array(np.bincount(row, minlength=block.rows)),
                 pa.array([r.tobytes() for r in registers], pa.binary())],
                ["row_no", "doc_id", "words", "n_shingles", "registers"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            equal = (_matrix(batch.column("left")) == _matrix(batch.column("right"))).sum(1)
            yield batch.select(["a", "b"]).filter(pa.array(estimate(equal) >= MIN_ESTIMATE))


def by_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one band after the other, from batches that are ordered by band."""
    waiting: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        edges = [0, *np.flatnonzero(np.diff(waiting["band"].to_numpy())) + 1]
        for begin, end in zip(edges, edges[1:]):
            yield waiting.slice(begin, end - begin)
        waiting = waiting.slice(edges[-1])
    if waiting is not None:
        yield waiting


def _candidates(rows: pa.Table, group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of a band, later ones of other groups that are likely similar.

    Texts that agree in several bands are candidates in the first of them
    alone. Of two blocks, only texts on different sides are compared. `group`
    may change meanwhile.
    """
    registers, at, side = _matrix(rows["registers"]), rows["at"][0].as_py(), rows["side"].to_numpy()
    for i in range(len(group) - 1):
        far = np.flatnonzero((group[i + 1:] != group[i]) & ((side[i] == WHOLE) | (side[i + 1:] != side[i]))) + i + 1
        if len(far):
            equal = registers[far] == registers[i]
            likely = estimate(equal.sum(1)) >= MIN_ESTIMATE
            far, agree = far[likely], equal[likely].reshape(-1, REGISTERS // BAND, BAND).all(2)
            own = agree.argmax(1) == at
            if own.any():
                yield i, far[own]


def _with_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the texts that are likely similar to one of another group."""
    for rows in by_band(batches):
        wanted = np.zeros(len(rows), bool)
        for i, others in _candidates(rows, rows["group"].to_numpy()):
            wanted[i] = wanted[others] = True
        if wanted.any():
            yield from rows.filter(pa.array(wanted)).combine_chunks().to_batches()


def _link_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Compare candidates of different groups in full until their groups are linked."""
    for rows in by_band(batches):
        sets: list[np.ndarray] = []
        for batch in rows.to_batches():
            for block in tb.blocks(batch):
                row, hashes, _ = shingles(block, size)
                sets += np.split(hashes, np.searchsorted(row, np.arange(1, block.rows)))
        node, group, links = rows["node"].to_numpy(), rows["group"].to_numpy().copy(), []
        for i, others in _candidates(rows, group):
            for j in others:
                if group[i] != group[j] and similar(sets[i], sets[j]):
                    links.append(sorted((int(node[i]), int(node[j]))))
                    group[group == group[j]] = group[i]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Do two sets of ascending hashes reach the limit?"""
    if not len(one) or not len(other) or PERCENT * max(len(one), len(other)) > 100 * min(len(one), len(other)):
        return False
    shared = int((one[np.minimum(np.searchsorted(one, other), len(one) - 1)] == other).sum())
    return 100 * shared >= PERCENT * (len(one) + len(other) - shared)


def _confirm(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Compare each text with the leading one that comes before it."""
    leader = np.zeros(0, np.uint64)
    for batch in batches:
        leads, found = batch.column("leads").to_pylist(), np.zeros(batch.num_rows, bool)
        for block in tb.blocks(batch):
            row, hashes, _ = shingles(block, size)
            cut = np.searchsorted(row, np.arange(block.rows + 1))
            for i in range(block.rows):
                own = hashes[cut[i]: cut[i + 1]]
                if leads[block.first + i]:
                    leader = own
                else:
                    found[block.first + i] = similar(leader, own)
        yield batch.select(["a", "b"]).filter(pa.array(found))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs (a, b) whose texts (node, text) are similar enough.

    A text with very many partners is copied once for each GROUP_TEXTS of them.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("parts"))
    members = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    roles = (members.select(F.col("b").alias("node"), "a", "b", "part", F.lit(False).alias("leads"))
             .unionByName(members.select("a", "part").distinct().select(
                 F.col("a").alias("node"), "a", F.col("a").alias("b"), "part", F.lit(True).alias("leads"))))
    return stored(roles.join(texts, "node").repartition("a", "part")
                  .sortWithinPartitions("a", "part", F.desc("leads"))
                  .select("a", "b", "leads", "text").mapInArrow(partial(_confirm, size=size), "a long, b long"), "links")


def _bands() -> Column:
    width = 2 * BAND
    return F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width))
                     for i in range(REGISTERS // BAND)])


def groups_of(links: DataFrame) -> DataFrame:
    """node and the least node that its links lead to, for all linked nodes."""
    held = links.select(F.col("b").alias("node"), F.col("a").alias("key")).union(links.select("a", "a")).distinct()
    return connected_components(held.select("node"), held, "node", "key").withColumnRenamed("label", "group")


def in_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Texts (band, node, group and others) once for each pair of blocks they belong to, with their `side`.

    Blocks hold about `size` texts of a band. Groups above that have blocks of
    their own, which are never paired with each other; all others share theirs.
    `band` becomes the key of the pair.
    """
    counts = texts.groupBy("band", "group").agg(F.count("*").alias("n"))
    owners = stored(counts.withColumn("owner", F.when(F.col("n") > size, F.col("group")).otherwise(-1))
                    .groupBy("band", "owner").agg(F.ceil(F.sum("n") / size).alias("parts")), "block-counts")
    blocks = owners.select("band", F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("part"), "owner").select(
        "band", F.struct("owner", F.col("part").cast("long").alias("part")).alias("one"))
    pairs = (blocks.join(blocks.withColumnRenamed("one", "two"), "band")
             .filter("one = two and one.owner = -1 or one < two and (one.owner != two.owner or one.owner = -1)")
             .withColumn("pair", F.xxhash64("band", "one", "two")))
    sides = (pairs.select("band", "pair", F.col("one").alias("block"), F.expr(f"if(one = two, {WHOLE}, 0)").alias("side"))
             .unionByName(pairs.filter("one != two").select("band", "pair", F.col("two").alias("block"), F.lit(1).alias("side"))))
    own = owners.filter("owner != -1").select("band", F.col("owner").alias("group"), F.col("parts").alias("own"))
    common = owners.filter("owner = -1").select("band", F.col("parts").alias("common"))
    placed = (texts.join(own, ["band", "group"], "left").join(common, "band", "left")
              .withColumn("block", F.struct(
                  F.when(F.col("own").isNotNull(), F.col("group")).otherwise(-1).alias("owner"),
                  (F.pmod(F.xxhash64("node"), F.coalesce("own", "common")) + 1).alias("part"))))
    return (placed.join(sides, ["band", "block"]).withColumn("band", F.col("pair"))
            .select(*texts.columns, "side"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of every document.

    Returns row_no, doc_id, n_shingles, component_id (the group's smallest
    id), kept (has that id) and first (true for one row of each group).
    """
    rows = numbered(docs.select("doc_id", "text"))
    sketched = stored(rows.mapInArrow(
        partial(_sketch, size=shingle_words), f"row_no long, doc_id {dict(docs.dtypes)['doc_id']}, words long, n_shingles long, registers binary"), "sketches")
    filled = sketched.filter("n_shingles > 0")
    classes = stored(filled.groupBy("words").agg(
        F.min("row_no").alias("node"), F.first("registers").alias("registers"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")).alias("best")), "word-classes")
    sketch = classes.select("node", "registers")
    bands = sketch.select("node", F.posexplode(_bands()).alias("at", "band"))
    shared = stored(bands.join(bands.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n"))
                               .filter("n > 1"), "band"), "shared-bands")
    texts = stored(rows.join(shared.select(F.col("node").alias("row_no")).distinct(), "row_no")
                   .select(F.col("row_no").alias("node"), "text"), "candidate-texts")
    stars = shared.filter("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    likely = (stars.join(sketch.toDF("a", "left"), "a").join(sketch.toDF("b", "right"), "b")
              .mapInArrow(_likely, "a long, b long"))
    links = confirmed(likely, texts, shingle_words)
    placed = shared.join(groups_of(links), "node", "left").withColumn("group", F.coalesce("group", "node"))
    split = placed.groupBy("band").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).filter("lo != hi")
    apart = stored(placed.join(split.select("band"), "band").select("band", "at", "node", "group", "n"), "bands-apart")
    tasks = (apart.filter(F.col("n") <= CROWD).withColumn("side", F.lit(WHOLE))
             .unionByName(in_blocks(apart.filter(F.col("n") > CROWD), CROWD // 2)).drop("n").join(sketch, "node"))
    row = "band long, at int, side int, node long, group long, registers binary"
    across = stored(tasks.select("band", "at", "side", "node", "group", "registers")
                    .repartition("band").sortWithinPartitions("band").mapInArrow(_with_candidates, row), "candidates")
    more = stored(across.join(texts, "node").repartition("band").sortWithinPartitions("band")
                  .mapInArrow(partial(_link_groups, size=shingle_words), "a long, b long"), "links-across")
    groups = groups_of(links.unionByName(more))
    members = classes.join(groups, "node", "left").select("words", F.coalesce("group", "node").alias("group"), "best")
    chosen = members.groupBy("group").agg(F.min("best").alias("best"))
    best = members.select("words", "group").join(chosen, "group").select("words", "best")
    grouped = filled.join(best, "words")
    alone = sketched.filter("n_shingles = 0").withColumn("best", F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    columns = ["row_no", "doc_id", "n_shingles", F.col("best.doc_id").alias("component_id"),
               F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
               (F.col("row_no") == F.col("best.row_no")).alias("first")]
    return grouped.select(*columns).union(alone.select(*columns))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without all but one of each group."""
    return without_rows(docs, near_duplicates(docs).filter(~F.col("first")))

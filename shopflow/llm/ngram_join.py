"""Documents linked by the n-grams they share, joined along prefix trees.

Each text is the set of its shingles of a few words, in one order for all texts:
rare ones first. Two sets that reach the limit of `PERCENT` percent share one of
their first fifth, so sets meet under the shingles they begin with and nowhere
else. What meets is put into a trie. A set goes down the trie once for all others: what
it has in common with a path counts for every set below, and a subtree is left
as soon as the rest of the sets is too short to reach the limit.

Only texts that may be similar are put into tries. Their bitmaps, the parity of a
set's hashes in as many places as it has hashes or more, must not differ in more places than
the limit allows, which loses no link. Of the sets that meet under a shingle, all are
first compared with a shortest one, then those that this left apart with each
other. What is connected in this way forms a cluster. A cluster's texts are dealt out to tries
of about `TRIE_SETS` sets; groups that are still apart then meet in pairs of such parts.

Texts with the same words are compared once. Null texts and texts without words
have no set and are linked with nothing. How rare a shingle is comes from
every `SAMPLED`th text; this changes the order and so the work, never the result.
Shingles are compared by 50-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb
from shopflow.llm.near_duplicates import WHOLE, by_band, groups_of, in_blocks, shingles
from shopflow.llm.tables import numbered, stored

SHINGLE_WORDS = 5
PERCENT = 80
MOST_BITS = 1 << 15
CROWD = 4000
TRIE_SETS = 1000
#: Bands of at most so many sets are compared together, about PAIRS pairs at a time.
FEW = 24
PAIRS = 1 << 15
SAMPLED = 64
#: Shingles that more of the sampled texts hold come last; at most MOST_KNOWN of them are told apart.
FREQUENT = 4
MOST_KNOWN = 1 << 19
LEVEL_BITS = 4
HASH_BITS = 64 - tb.ROW_BITS


def needed(one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray:
    """The least number of shared shingles with which sets of these sizes reach the limit."""
    return -(-PERCENT * (one + other) // (100 + PERCENT))


class Order:
    """Places shingles by how often the sample holds them, then by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        by = np.argsort(hashes)
        self.hashes = hashes[by].astype(np.uint64)
        self.level = np.minimum(np.log2(np.maximum(counts[by], 1)), (1 << LEVEL_BITS) - 1).astype(np.uint64)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes >> np.uint64(LEVEL_BITS)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            keys |= np.where(self.hashes[at] == hashes, self.level[at], 0).astype(np.uint64) << np.uint64(HASH_BITS - LEVEL_BITS)
        return keys


class Trie:
    """Ascending sets, stored along the paths that they share."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.branch, parts, last = [], [], np.zeros(0, np.uint64)
        for i in self.order:
            own, n = sets[i], min(len(sets[i]), len(last))
            differ = np.flatnonzero(own[:n] != last[:n])
            self.branch.append(int(differ[0]) if len(differ) else n)
            parts.append(own[self.branch[-1]:])
            last = own
        self.edges = np.concatenate(parts)
        self.ends = np.cumsum([len(p) for p in parts])

    def linked(self, probe: np.ndarray) -> list[int]:
        """The sets that reach the limit with `probe`, by their place in the list given."""
        at = np.searchsorted(probe, self.edges)
        shared = np.cumsum(probe[np.minimum(at, len(probe) - 1)] == self.edges)
        least, longest = needed(len(probe), self.sizes.min()), self.sizes.max()
        path = np.zeros(longest + 1, np.int64)  # shingles in common down to each depth of the present path
        found, left, begin = [], longest + 1, 0
        for i, branch, end in zip(self.order, self.branch, self.ends):
            if branch < left:
                left = longest + 1
                depth = np.arange(branch + 1, branch + 1 + end - begin)
                path[depth] = path[branch] + shared[begin:end] - (shared[begin - 1] if begin else 0)
                hopeless = path[depth] + np.minimum(longest - depth, len(probe) - at[begin:end]) < least
                if hopeless.any():
                    left = int(depth[hopeless.argmax()])
                elif path[self.sizes[i]] >= needed(len(probe), self.sizes[i]):
                    found.append(i)
            begin = end
        return found


def _sampled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.blocks(batch):
            yield pa.RecordBatch.from_arrays([pa.array(shingles(block, size)[1].view(np.int64))], ["hash"])


def frequencies(docs: DataFrame, size: int) -> Order:
    """How often a sample of the distinct texts holds the most frequent shingles."""
    some = docs.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).select("text").distinct()
    often = (some.mapInArrow(partial(_sampled, size=size), "hash long").groupBy("hash").count()
             .filter(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "hash").limit(MOST_KNOWN).toArrow())
    return Order(often["hash"].to_numpy(), often["count"].to_numpy())


def bitmaps(row: np.ndarray, hashes: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Of each set of n hashes, the parity of those in each of at least n places; a power of two, 64 to MOST_BITS."""
    bits = 1 << np.clip(np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64), 6, MOST_BITS.bit_length() - 1)
    ends = np.cumsum(bits)
    places = (ends - bits)[row] + (hashes % bits[row].astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(places, minlength=int(bits.sum())).astype(np.uint8) & 1).tobytes()
    return [packed[(e - k) // 8: e // 8] for e, k in zip(ends.tolist(), bits.tolist())]


def _begin(batches: Iterator[pa.RecordBatch], order: Order, size: int) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles, its bitmap and the shingles under which it meets others."""
    for batch in batches:
        for block in tb.blocks(batch):
            row, hashes, text = shingles(block, size)
            n = np.bincount(row, minlength=block.rows)
            both = np.sort(row.astype(np.uint64) << np.uint64(HASH_BITS) | order.keys(hashes))
            place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
            first = both[place <= (n - needed_of(n))[row]] & np.uint64((1 << HASH_BITS) - 1)
            offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, n - needed_of(n) + 1, 0))]).astype(np.int32)
            own = batch.select(["row_no", "doc_id"]).slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(text.view(np.int64)), pa.array(n), pa.array(bitmaps(row, hashes, n), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(first.view(np.int64)))],
                ["row_no", "doc_id", "words", "n_shingles", "bitmap", "begins"])


def needed_of(n: np.ndarray) -> np.ndarray:
    """What a set of n shingles shares with any other that reaches the limit, at least."""
    return -(-PERCENT * n // 100)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that meet one of a similar size under a shingle, with the shortest that could reach the limit with them.

    Rows come by shingle and size. Only the last row and the present lead are remembered.
    """
    held, met, lead = np.zeros((3, 0), np.int64), False, (None, 0, 0)
    for batch in chain(batches, [None]):
        rows = np.concatenate([held, [batch[c].to_numpy() for c in ("shingle", "n", "node")]], 1) if batch else held
        if not rows.shape[1]:
            continue
        shingle, n, node = rows
        near = np.concatenate([[met], (shingle[1:] == shingle[:-1]) & (PERCENT * n[1:] <= 100 * n[:-1]), [False]])
        ready = len(node) - (batch is not None)
        kept = np.flatnonzero((near[:-1] | near[1:])[:ready])
        leads = []
        for key, size, own in zip(shingle[kept].tolist(), n[kept].tolist(), node[kept].tolist()):
            if key != lead[0] or PERCENT * size > 100 * lead[1]:
                lead = (key, size, own)
            leads.append(lead[2])
        held, met = rows[:, ready:], bool(near[ready])
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:, kept]), pa.array(leads, pa.int64())], ["shingle", "n", "node", "lead"])


def may_reach(one: np.ndarray, others: np.ndarray, size: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Could sets with these bitmaps and sizes reach the limit?"""
    apart = np.bitwise_count(one ^ others).sum(-1, dtype=np.int64)
    return size + sizes - apart >= 2 * needed(size, sizes)


def _words(maps: list[bytes], length: int) -> np.ndarray:
    """Bitmaps of `length` bytes or twice as many as rows of that length.

    Halves add up without carry, as if there had been half as many places.
    """
    out = np.empty((len(maps), length // 8), np.uint64)
    long = np.array([len(m) > length for m in maps], bool)
    out[~long] = np.frombuffer(b"".join(m for m in maps if len(m) == length), np.uint64).reshape(-1, length // 8)
    halves = np.frombuffer(b"".join(m for m in maps if len(m) > length), np.uint64).reshape(-1, 2, length // 8)
    out[long] = halves[:, 0] ^ halves[:, 1]
    return out


def fits(left: pa.Array, right: pa.Array, m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For pairs of sets, with their bitmaps and sizes: could they reach the limit?"""
    out = PERCENT * np.maximum(m, n) <= 100 * np.minimum(m, n)
    shorter = np.minimum(*(pc.binary_length(x).to_numpy() for x in (left, right)))
    for length in np.unique(shorter[out]):  # sizes as close as that never differ in length by more than twice
        at = np.flatnonzero(out & (shorter == length))
        one, other = (_words(x.take(pa.array(at)).to_pylist(), length) for x in (left, right))
        out[at] = may_reach(one, other, m[at], n[at])
    return out


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.select(["a", "b"]).filter(pa.array(
                fits(batch["left"], batch["right"], batch["m"].to_numpy(), batch["n"].to_numpy())))


def _whole_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that no band crosses, from batches that are ordered by band."""
    waiting: pa.Table | None = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            band = rows["band"].to_numpy()
            cut = int(np.flatnonzero(band == band[-1])[0])
            waiting = rows.slice(cut)
            if cut:
                yield rows.slice(0, cut)
    if waiting is not None:
        yield waiting


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that meet under a shingle and could reach the limit, enough of them to connect their groups."""
    for rows in _whole_bands(batches):
        rows = rows.combine_chunks()
        band, node, group, n = (rows[c].to_numpy() for c in ("band", "node", "group", "n"))
        edges = [0, *np.flatnonzero(np.diff(band)) + 1, len(band)]
        few = np.repeat(np.diff(edges) <= FEW, np.diff(edges))
        bitmap = rows["bitmap"].combine_chunks()
        for step in range(1, FEW):
            at = np.flatnonzero((band[step:] == band[:-step]) & (group[step:] != group[:-step]) & few[step:])
            at = at[PERCENT * np.maximum(n[at], n[at + step]) <= 100 * np.minimum(n[at], n[at + step])]
            for part in np.array_split(at, 1 + len(at) // PAIRS):
                if len(part):
                    found = part[fits(bitmap.take(pa.array(part)), bitmap.take(pa.array(part + step)), n[part], n[part + step])]
                    yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(node[found + step])], ["a", "b"])
        for first, end in zip(edges, edges[1:]):
            if end - first > FEW:
                pairs = _connected(rows.slice(first, end - first))
                yield pa.RecordBatch.from_arrays([pa.array(np.array([p[i] for p in pairs], np.int64)) for i in (0, 1)], ["a", "b"])


def _connected(band: pa.Table) -> list[tuple[int, int]]:
    """As many pairs of one band that could reach the limit as it takes to connect their groups."""
    lengths = pc.binary_length(band["bitmap"]).to_numpy()
    all_groups, edges = np.unique(band["group"].to_numpy(), return_inverse=True)[1], []
    for length in np.unique(lengths):
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        rows, own = band.take(pa.array(at)), lengths[at] == length
        bits = _words(rows["bitmap"].to_pylist(), length)
        n, side, node = (rows[c].to_numpy() for c in ("n", "side", "node"))
        for i in range(len(node) - 1):
            group = all_groups[at]
            far = np.flatnonzero((group[i + 1:] != group[i]) & (own[i] | own[i + 1:])
                                 & ((side[i] == WHOLE) | (side[i + 1:] != side[i]))
                                 & (PERCENT * np.maximum(n[i], n[i + 1:]) <= 100 * np.minimum(n[i], n[i + 1:]))) + i + 1
            far = far[may_reach(bits[i], bits[far], n[i], n[far])]
            if len(far):
                edges += [(node[i], node[j]) for j in far[np.unique(group[far], return_index=True)[1]]]
                all_groups[np.isin(all_groups, group[far])] = group[i]
    return edges


def _join(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Links between the groups of each band's texts, found by sending sets down a trie of all.

    A set of the smallest group goes next, until all that haven't gone belong to one group.
    """
    for rows in by_band(batches):
        sets: list[np.ndarray] = []
        for batch in rows.combine_chunks().to_batches():
            for block in tb.blocks(batch):
                row, hashes, _ = shingles(block, size)
                sets += np.split(hashes, np.searchsorted(row, np.arange(1, block.rows)))
        node, group, links = rows["node"].to_numpy(), rows["group"].to_numpy().copy(), []
        waiting, trie = np.ones(len(node), bool), Trie(sets)
        while True:
            left, at, count = np.unique(group[waiting], return_index=True, return_counts=True)
            if len(left) < 2:
                break
            i = int(np.flatnonzero(waiting)[at[count.argmin()]])
            waiting[i] = False
            for j in trie.linked(sets[i]):
                if group[j] != group[i]:
                    links.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.int64)) for x in zip(*links)], ["a", "b"])


def _joined(tasks: DataFrame, texts: DataFrame, size: int, label: str) -> DataFrame:
    return stored(tasks.select("band", "node", "group").join(texts, "node").repartition("band").sortWithinPartitions("band")
                  .mapInArrow(partial(_join, size=size), "a long, b long"), label)


def ngram_join(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles (size of its set) and component_id (smallest id its links lead to) of every document."""
    rows = numbered(docs.select("doc_id", "text"))
    begun = stored(rows.mapInArrow(partial(_begin, order=frequencies(docs, shingle_words), size=shingle_words),
                                   f"row_no long, doc_id {dict(docs.dtypes)['doc_id']}, words long, n_shingles long, "
                                   "bitmap binary, begins array<long>"), "sets")
    classes = stored(begun.filter("n_shingles > 0").groupBy("words").agg(
        F.min(F.struct("row_no", "n_shingles", "bitmap", "begins")).alias("one"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("best")), "word-classes")
    sets = classes.select(F.col("one.row_no").alias("node"), F.col("one.n_shingles").alias("n"), "one.bitmap", "one.begins")
    met = stored(sets.select(F.explode("begins").alias("shingle"), "n", "node").repartition("shingle")
                 .sortWithinPartitions("shingle", "n", "node").mapInArrow(_meet, "shingle long, n long, node long, lead long"), "met")
    marks = sets.select("node", "n", "bitmap")
    stars = met.filter("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    likely = stored(stars.join(marks.toDF("a", "m", "left"), "a").join(marks.toDF("b", "n", "right"), "b")
                    .select("a", "b", "m", "n", "left", "right").mapInArrow(_likely, "a long, b long"), "likely")
    placed = met.select(F.col("shingle").alias("band"), "node").join(groups_of(likely), "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    split = placed.groupBy("band").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.count("*").alias("many")).filter("lo != hi")
    apart = stored(placed.join(split.select("band", "many"), "band"), "apart")
    tasks = (apart.filter(F.col("many") <= CROWD).drop("many").withColumn("side", F.lit(WHOLE))
             .unionByName(in_blocks(apart.filter(F.col("many") > CROWD).drop("many"), CROWD // 2)))
    across = stored(tasks.join(marks, "node").select("band", "side", "node", "group", "n", "bitmap")
                    .repartition("band").sortWithinPartitions("band").mapInArrow(_across, "a long, b long"), "across")
    clusters = stored(groups_of(likely.unionByName(across).distinct()).select("node", F.col("group").alias("cluster")), "clusters")
    texts = stored(rows.join(clusters.select(F.col("node").alias("row_no")), "row_no").select(F.col("row_no").alias("node"), "text"),
                   "cluster-texts")
    parts = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / TRIE_SETS).alias("parts"))
    dealt = clusters.join(parts, "cluster").withColumn("band", F.xxhash64("cluster", F.pmod(F.xxhash64("node"), "parts")))
    links = _joined(dealt.withColumn("group", F.col("node")), texts, shingle_words, "links")
    open_ = (dealt.filter("parts > 1").select(F.col("cluster").alias("band"), "node").join(groups_of(links), "node", "left")
             .withColumn("group", F.coalesce("group", "node")))
    links = links.unionByName(_joined(in_blocks(stored(open_, "dealt-clusters"), TRIE_SETS // 2), texts, shingle_words, "more-links"))
    member = F.coalesce("group", F.col("one.row_no"))
    grouped = classes.join(groups_of(links).withColumnRenamed("node", "at"), F.col("one.row_no") == F.col("at"), "left").select(
        "words", member.alias("group"), "best")
    least = grouped.groupBy("group").agg(F.min("best").alias("least"))
    component = grouped.select("words", "group").join(least, "group").select("words", F.col("least.doc_id").alias("component_id"))
    return (begun.filter("n_shingles > 0").join(component, "words").select("doc_id", "n_shingles", "component_id")
            .unionAll(begun.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))

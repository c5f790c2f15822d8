"""Ranked search over documents that scores equal documents once.

Only the words of the queries matter to a score, and how long a document is. Each
document is therefore cut down to its bag: how often it holds each query word,
and a length factor. Documents with equal bags form a class. Classes are scored,
their best is kept for each query, and only the winners are expanded to documents.

A term is a run of ASCII letters, digits and characters beyond ASCII, A to Z in
lower case. Its weight is floor(1000 ln((2N + 2) / (2 df + 1))), and a query's
score the sum over its terms, repeats included, of weight * (10^9 tf div
(1000 tf + 8 m)), with m = 25 + 75 n N div L: n terms in the document, N documents
with terms, L terms in all. Scores are exact integers.

Null texts have no terms and null queries find nothing. Equal scores are ordered
by document id, nulls last. Queries are handled in blocks of at most
`BLOCK_TERMS` terms and `BLOCK_QUERIES` queries, so that what the tasks get of them stays
small however many there are. Terms are told apart by 64-bit hashes; of a
billion, one may be taken for one of 4,000 query terms with a chance below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm import textbytes as tb
from shopflow.llm.tables import numbered, stored

BLOCK_TERMS = 1 << 14
BLOCK_QUERIES = 1 << 8
SCORED_ROWS = 1 << 9
#: Above this, sums of scores are no longer exact in floating point.
EXACT = 1 << 53

IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each term of the texts."""
    found = tb.words(block, IS_TERM)
    return found.row, tb.span_hashes(tb.LOWER[block.data], found.start, found.end)


def _bags(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's number of terms and its bag: pairs of a known term's place and count."""
    for batch in batches:
        for block in tb.blocks(batch):
            row, hashes = terms(block)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(len(row), bool)
            pair, tf = np.unique(row[hit] * len(known) + at[hit], return_counts=True)
            bag = np.stack([pair % max(len(known), 1), tf], 1).astype("<i4")
            cut = np.searchsorted(pair, np.arange(block.rows + 1) * len(known)) if len(known) else np.zeros(block.rows + 1, int)
            own = batch.select(["doc_id"]).slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(np.bincount(row, minlength=block.rows)),
                 pa.array([bag[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())], ["doc_id", "n", "bag"])


def _frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many of the documents hold each known term."""
    df = np.zeros(size, np.int64)
    for batch in batches:
        for bag, members in zip(batch["bag"].to_pylist(), batch["members"].to_pylist()):
            df[np.frombuffer(bag, "<i4")[::2]] += members
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(df)], ["term", "df"])


def matrix(queries: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Weight of each known term (rows) in each query, times how often the query has it."""
    out = np.zeros((len(weights), len(queries)), np.int64)
    for q, at in enumerate(queries):
        np.add.at(out[:, q], at, 1)
    out *= weights[:, None]
    return out.astype(np.float64) if out.sum(0).max(initial=0) * 10**6 < EXACT else out


def _best(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best classes for each query among all rows of the task."""
    queries = wanted.shape[1]
    best = np.zeros((3, 0), np.int64)  # query, score and class of the best so far
    least, order = np.zeros((0,), object), lambda i: (i is None, i or 0)
    for batch in batches:
        for first in range(0, batch.num_rows, SCORED_ROWS):
            part = batch.slice(first, SCORED_ROWS)
            bags = [np.frombuffer(b, "<i4").reshape(-1, 2).astype(np.int64) for b in part["bag"].to_pylist()]
            row = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
            at, tf = np.concatenate(bags).T
            used, at = np.unique(at, return_inverse=True)
            parts = np.zeros((len(bags), len(used)), wanted.dtype)
            parts[row, at] = 10**9 * tf // (1000 * tf + 8 * part["m"].to_numpy()[row])
            scores = (parts @ wanted[used]).astype(np.int64)
            limit = np.partition(scores, max(len(bags) - k, 0), axis=0)[max(len(bags) - k, 0)]
            cls, query = np.nonzero((scores >= np.maximum(limit, 1)))
            best = np.concatenate([best, [query, scores[cls, query], part["class"].to_numpy()[cls]]], 1)
            least = np.concatenate([least, np.array([*part["least"].to_pylist(), None], object)[cls]])
            rank = sorted(range(len(least)), key=lambda i: (best[0, i], -best[1, i], order(least[i])))
            place = np.arange(len(rank)) - np.searchsorted(best[0, rank], best[0, rank])
            keep = np.array(rank, int)[place < k]
            best, least = best[:, keep], least[keep]
    yield pa.RecordBatch.from_arrays([*map(pa.array, best)], ["query", "score", "class"])


def _search(docs: DataFrame, ids: list, queries: list[np.ndarray], known: np.ndarray, k: int, id_type: str) -> DataFrame:
    """The k best documents for one block of queries, given as places of their terms in `known`."""
    bags = stored(docs.mapInArrow(partial(_bags, known=known), f"doc_id {dict(docs.dtypes)['doc_id']}, n long, bag binary"), "bags")
    total = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 0
    m = F.lit(25) + F.expr(f"75 * n * {n_docs}L div {max(n_terms, 1)}L")
    classes = stored(numbered(bags.filter("length(bag) > 0").withColumn("m", m).groupBy("bag", "m").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("least")), "class"), "bag-classes")
    df = np.zeros(len(known), np.int64)
    counted = classes.select("bag", "members").mapInArrow(partial(_frequencies, size=len(known)), "term long, df long")
    for term, n in counted.groupBy("term").agg(F.sum("df")).toArrow().to_pandas().itertuples(index=False):
        df[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    found = classes.select("class", "bag", "m", "least").mapInArrow(
        partial(_best, wanted=matrix(queries, weights), k=k), "query long, score long, class long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("least"))
    won = stored(found.join(classes.select("class", "bag", "m", "least"), "class")
                 .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k), "winning-classes")
    each = Window.partitionBy("bag", "m").orderBy(F.asc_nulls_last("doc_id"))
    members = (bags.withColumn("m", m).join(won.select("bag", "m").distinct(), ["bag", "m"], "left_semi")
               .withColumn("_n", F.row_number().over(each)).filter(F.col("_n") <= k).select("bag", "m", "doc_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = docs.sparkSession.createDataFrame([*enumerate(ids)], f"query long, item_id {id_type}")
    return (won.select("query", "score", "bag", "m").join(members, ["bag", "m"])
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .join(names, "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best of all documents (doc_id, text)
    for each query (item_id, text), less where fewer score above 0."""
    id_type, found, block = dict(queries.dtypes)["item_id"], [], []
    held = 0

    def finish() -> None:
        known = np.unique(np.concatenate([h for _, h in block]))
        found.append(_search(docs.select("doc_id", "text"), [i for i, _ in block],
                             [np.searchsorted(known, h) for _, h in block], known, k, id_type))

    for item, text in queries.select("item_id", "text").toLocalIterator():
        _, hashes = terms(tb.block_of([text or ""]))
        if block and (held + len(hashes) > BLOCK_TERMS or len(block) == BLOCK_QUERIES):
            finish()
            block, held = [], 0
        block.append((item, hashes))
        held += len(hashes)
    if block:
        finish()
    empty = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id {dict(docs.dtypes)['doc_id']}, score long")
    return reduce(DataFrame.unionAll, found, empty) if len(found) != 1 else found[0]

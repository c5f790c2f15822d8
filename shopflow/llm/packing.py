"""Packing of tokenised documents into training sequences of fixed length.

Texts become token ids, each document ending with a separator. A document
longer than a sequence is cut into full pieces behind a shorter first piece.
Pieces are then packed by the sum-of-squares rule: with N(g) the number of
open sequences that have g tokens left, a piece goes where the sum of N(g)^2
becomes smallest. That keeps gaps of all sizes at hand, so most sequences get
filled exactly.

Pieces are packed in groups of bounded size, dealt out at random; each group
leaves a few unfilled sequences, which are few against those it fills. Each group
is packed in two orders, both with the longest pieces first, and keeps the better one. Null texts are
empty documents and hold the separator alone; equal rows are packed separately.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_PIECES = 100_000

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Token ids of a text by a byte-level BPE vocabulary given as JSON text.

    The merges run in tiktoken, several times as fast as the tokenizers
    library and with the same ids; a text that it refuses goes to the latter.
    """
    import tiktoken
    import tokenizers

    model = json.loads(tokenizer_json)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    exact = tokenizers.Tokenizer.from_str(tokenizer_json)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except BaseException as error:  # the Rust library panics where its pattern runs out of stack
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return exact.encode(text, add_special_tokens=False).ids

    return encode


def pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.select("doc_id").schema[0].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    arrow_id = to_arrow_type(id_type)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        for batch in batches:
            out = []
            for i, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), SEPARATOR], "<u4")
                head = len(ids) % sequence_tokens
                edges = [*([0] if head else []), *range(head, len(ids) + 1, sequence_tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    out.append((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)).cast(arrow_id), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long")


def long_first(lengths: np.ndarray, size: int) -> np.ndarray:
    """Pieces above half a sequence by falling length, then the others as they come."""
    return np.argsort(np.where(2 * lengths > size, -lengths, 0), kind="stable")


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed in the given order.

    Moving a sequence from gap g to g - s changes the sum of squares by
    2 N(g-s) - 2 N(g) + 2; filling it by 1 - 2 N(g); opening one by
    2 N(size-s) + 1. The smallest change wins, of equal ones the smallest gap.
    """
    open_now = np.zeros(size + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    number, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, s in enumerate(lengths.tolist()):
        if s < size:
            there = open_now[s:size]
            change = np.where(there > 0, 2 * (open_now[: size - s] - there) + 2, never)
            if there[0]:
                change[0] = 1 - 2 * there[0]
            gap = int(change.argmin())
            if change[gap] <= 2 * open_now[size - s] + 1:
                gap += s
                open_now[gap] -= 1
                bin_ = waiting[gap].pop()
                number[i], offset[i] = bin_, size - gap
                if gap > s:
                    open_now[gap - s] += 1
                    waiting[gap - s].append(bin_)
                continue
            open_now[size - s] += 1
            waiting[size - s].append(made)
        number[i], made = made, made + 1
    return number, offset


def fewest(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, sequence number and offset of the pieces, in the order of two that fills fewer sequences.

    Which one does depends on the lengths: all by falling length, or only those above half a sequence.
    """
    orders = [np.argsort(-lengths, kind="stable"), long_first(lengths, size)]
    return min(((order, *place(lengths[order], size)) for order in orders), key=lambda x: x[1].max(initial=0))


def pack(pieces_: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with sequence_id and offset (their place in that sequence)."""
    table = stored(pieces_, "pieces")
    groups = max(1, -(-table.count() // group_pieces))

    def fill(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns("_group").sort_by([(c, "ascending") for c in ("ids_crc32", "doc_id", "piece")])
        order, number, offset = fewest(group["length"].to_numpy(), sequence_tokens)
        group = group.take(pa.array(order))
        return (group.append_column("sequence_id", pa.array(number + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{n}` {t}" for n, t in table.dtypes) + ", sequence_id long, offset long"
    return (table.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("_group").applyInArrow(fill, schema))

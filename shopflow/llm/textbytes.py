"""Array operations on the UTF-8 bytes of Arrow text columns.

A *block* is a run of rows of a record batch whose texts hold about a given
number of bytes, and at most 2^ROW_BITS rows (one longer text forms a block alone). Words are maximal runs
of bytes other than space and tab to carriage return; they never cross rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
ROW_BITS = 14

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    first: int            # row of the batch that the block begins with
    data: np.ndarray      # bytes of the texts, one after the other
    offsets: np.ndarray   # where each text begins, and the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray       # row within the block
    solid: np.ndarray     # for each byte: does it belong to a word


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The batch's texts in blocks; a null text is an empty one."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n, first + (1 << ROW_BITS))
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def block_of(texts: list[str]) -> Block:
    """All texts as one block, however many."""
    data = [t.encode() for t in texts]
    return Block(0, np.frombuffer(b"".join(data), np.uint8), np.concatenate(([0], np.cumsum([len(d) for d in data]))).astype(np.int64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_keys = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def keys(n: int) -> np.ndarray:
    """The first n numbers of a fixed pseudo-random series of odd integers."""
    global _keys
    if len(_keys) < n:
        _keys = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _keys[:n]


def words(block: Block, part_of_word: np.ndarray = ~IS_SPACE) -> Words:
    """The maximal runs of bytes for which the table `part_of_word` is true."""
    solid = part_of_word[block.data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = np.flatnonzero(np.diff(block.offsets))
    at, to = block.offsets[full], block.offsets[full + 1] - 1
    begins[at], ends[to] = solid[at], solid[to]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(block.offsets, start, "right") - 1, solid)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the ascending, separate, non-empty spans."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    values = data[place + np.repeat(start, size)].astype(np.uint64) + np.uint64(1)
    values *= keys(int(size.max()))[place]
    return mix(np.add.reduceat(values, first) + size.astype(np.uint64))


def affixes(data: np.ndarray, words: Words, most: int, bits: int) -> np.ndarray:
    """Buckets of each word's first 1 to `most` bytes, then of its last; a row for each length."""
    size = words.end - words.start
    out = np.zeros((2 * most, len(size)), np.int32)
    padded = np.concatenate([data, np.zeros(most, np.uint8)])
    for side in range(2):
        seen = np.full(len(size), side + 1, np.uint32)
        for i in range(most):
            at = words.start + i if side == 0 else words.end - 1 - i
            seen = seen * np.uint32(16777619) + np.where(size > i, padded[at], 0) + np.uint32(1)
            out[side * most + i] = (seen * np.uint32(2654435761)) >> np.uint32(32 - bits)
    return out


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n neighbouring entries; one entry less for each n above 1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    k = keys(64 + n)[64:]
    out = hashes[: len(hashes) - n + 1] * k[0]
    for i in range(1, n):
        out += hashes[i: len(hashes) - n + 1 + i] * k[i]
    return mix(out)


def sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum of `values` for each row, as floats."""
    return np.bincount(row, weights=values, minlength=rows)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each row's bytes."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]

"""Vectorised word and n-gram hashing over Arrow string columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers and handled in
blocks of about a megabyte, so a task holds a few arrays of that size however
long its partition is. One text is never cut: a text longer than a block forms
a block of its own.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D).
Hashes have 64 bits; among a billion distinct items the chance of any collision
is about 3 %, and one collision changes one count by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** n modulo 2 ** 64; kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts: their bytes and where each begins (one more offset than texts).

    ``first`` is the index of the first text in its column.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block: byte range, text index within the block, and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    counts: np.ndarray  # words per text


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string column into blocks of whole texts; nulls are empty texts."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        if chunk.null_count:
            chunk = chunk.fill_null("")
        width = np.int64 if pa.types.is_large_string(chunk.type) else np.int32
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, width)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range [start, end)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    h = (sums[end] - sums[start]) * _power_table(_INVERSE, len(data))[start]
    return mix(h ^ (end - start).astype(np.uint64))


def words(block: Block, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Splits a block into words, lower-casing A-Z first if asked.

    ``between`` tells for each of the 256 byte values whether it separates words.
    """
    data = _LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[block.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    bounds = np.searchsorted(start, block.offsets)
    counts = np.diff(bounds)
    return Words(start, end, np.repeat(np.arange(len(block)), counts), range_hashes(data, start, end), counts)


def ngrams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, and the index of each run's first word."""
    if len(w.hash) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(w.text[: len(w.text) - n + 1] == w.text[n - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + w.hash[first + k]
    return mix(total), first


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of every text, as sorted (text index, hash) arrays.

    A text of fewer than n words has one shingle, its whole word sequence; a
    text without words has none.
    """
    h, first = ngrams(w, n)
    text = w.text[first]
    short = np.flatnonzero((w.counts > 0) & (w.counts < n))
    if len(short):
        begin = np.cumsum(w.counts) - w.counts
        total = w.counts[short].astype(np.uint64)
        for k in range(n - 1):
            has = w.counts[short] > k
            total[has] = total[has] * np.uint64(_BASE) + w.hash[begin[short[has]] + k]
        h, text = np.concatenate([h, mix(total)]), np.concatenate([text, short])
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[new], h[new]


def struct_udf(fields: dict[str, str], work: Callable[[pa.Array], list[pa.Array]]):
    """An Arrow UDF from one string column to a struct with these names and types.

    ``work`` maps each batch of texts to the fields' arrays. Spark keeps the
    other columns of the row on the JVM side, and never evaluates the function
    twice for a filter on its result.
    """

    @F.arrow_udf("struct<" + ",".join(f"{name}:{kind}" for name, kind in fields.items()) + ">")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.StructArray.from_arrays(work(batch), names=list(fields))

    return run.asNondeterministic()


def with_fields(df: DataFrame, fields: Column, names: list[str]) -> DataFrame:
    """Adds the fields of a struct as columns; columns of the same name are replaced."""
    packed = f"_{'_'.join(names)}"
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.withColumn(packed, fields).select(*kept, *[F.col(f"`{packed}`.{n}").alias(n) for n in names])

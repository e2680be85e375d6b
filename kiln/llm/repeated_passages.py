"""Removes passages of words that occur more than once in a corpus, by recompression.

A word goes if it lies in a window of ``LENGTH`` words that also starts anywhere
else, in the same text or another. Texts are rewritten in rounds: first every run
of one word becomes a symbol, then, round by round, neighbouring symbols become
pairs. A symbol's name decides whether it is a left or a right half in a round,
and a pair's name follows from its halves. So all tasks name alike, and equal
passages turn into equal symbols, but for a few at their edges. For each symbol
the rewriting keeps track of the words that it depends on. If they all lie in a
window, the same symbol stands in every copy of that window.

Each window is represented by one such symbol, and neighbouring windows with the
same one form a stretch. Two global counts over the corpus follow:

- Symbols that occur once reveal that nothing around them is repeated. Where a
  symbol occurs again with the whole stretch around it, that verifies all of the
  stretch's windows.
- Where symbols agree but their stretches only do so in part, at the edges of a
  repeated passage or beside an edit, the windows are counted one by one.

Each task settles what is repeated within a batch of texts by itself, and sends
one entry for each symbol of the batch at most. However many texts share a
passage, what meets in one task grows with the number of batches only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import Words, blocks, mix, range_hashes, words
from kiln.session import read_table, run_dir

LENGTH = 35
BUCKET_ROWS = 400_000

_INDEX_BITS = np.uint64(31)
_ENTRY = np.dtype([("symbol", "<u8"), ("stretch", "<u8"), ("row", "<i8"), ("first", "<i4"), ("windows", "<i4"), ("open", "?")])
_REPEATED, _OPEN = -1, -2  # in place of a bucket: windows found to be repeated, and windows to be counted one by one


@dataclass
class Symbols:
    """The symbols of a block: their names, texts, and the words [left, right) that each depends on."""

    name: np.ndarray
    text: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _widened(s: Symbols, first: np.ndarray, last: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a symbol depends on together with its neighbours; at an end of the text, on that end."""
    left = np.append(0, s.left[:-1])[first]
    right = np.append(s.right[1:], 0)[last]
    at_start = np.append(True, s.text[1:] != s.text[:-1])[first]
    at_end = np.append(s.text[1:] != s.text[:-1], True)[last]
    return np.where(at_start, edges[s.text[first]] - 1, left), np.where(at_end, edges[s.text[last] + 1] + 1, right)


def name_runs(s: Symbols, edges: np.ndarray) -> Symbols:
    """Every run of equal symbols becomes one, named after the symbol and the run's length."""
    first = np.flatnonzero(np.append(True, (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])))
    size = np.diff(np.append(first, len(s.name)))
    left, right = _widened(s, first, first + size - 1, edges)
    return Symbols(mix(s.name[first] + size.astype(np.uint64)), s.text[first], left, right)


def name_pairs(s: Symbols, edges: np.ndarray, turn: int) -> Symbols:
    """Every left half followed by a right half becomes one symbol; others stay as they are."""
    is_left = (mix(s.name ^ np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    starts = np.append(is_left[:-1] & ~is_left[1:] & (s.text[1:] == s.text[:-1]), False)
    kept = np.flatnonzero(~np.append(False, starts[:-1]))
    paired = starts[kept]
    second = np.minimum(kept + 1, len(s.name) - 1)
    name = np.where(paired, mix(s.name[kept] * np.uint64(3) + s.name[second]), s.name[kept])
    # A left half that stays alone depends on what follows it, a right half on what comes before.
    left, right = _widened(s, kept, kept, edges)
    left = np.where(paired | is_left[kept], s.left[kept], left)
    right = np.where(paired, s.right[second], np.where(is_left[kept], right, s.right[kept]))
    return Symbols(name, s.text[kept], left, right)


def recompress(w: Words, length: int) -> Symbols:
    """Rewrites texts for as many rounds as symbols still depend on clearly less than ``length`` words."""
    at = np.arange(len(w.hash))
    edges = np.append(0, np.cumsum(w.counts))
    s = name_runs(Symbols(w.hash, w.text, at, at + 1), edges)
    for turn in range(1 + int(math.log(max(length / 10, 1), 4 / 3))):
        s = name_pairs(s, edges, turn)
    return s


def stretches(w: Words, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with the same symbol: (text, first window, windows, symbol, hash of all words they cover).

    A window's symbol is the one with the smallest hash of those that depend on
    no word outside it. A window without any is represented by all its words.
    """
    first = np.flatnonzero(w.text[: max(len(w.text) - length + 1, 0)] == w.text[length - 1 :]) if len(w.text) >= length else np.empty(0, np.int64)
    if not len(first):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    s = recompress(w, length)
    low, high = np.searchsorted(s.left, first), np.searchsorted(s.right, first + length, "right")
    # The index in the low bits makes the first of equal symbols the smallest.
    least = [mix(s.name) >> _INDEX_BITS << _INDEX_BITS | np.arange(len(s.name)).astype(np.uint64)]
    while 1 << len(least) <= max(int((high - low).max()), 0):
        step = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1], np.append(least[-1][step:], np.full(min(step, len(s.name)), np.iinfo(np.uint64).max))))
    has = high > low
    level = np.zeros(len(first), np.int64)
    level[has] = np.log2((high - low)[has]).astype(np.int64)
    table, last = np.stack(least), np.maximum(high - (1 << level), 0)
    chosen = np.minimum(table[level, np.minimum(low, len(s.name) - 1)], table[level, last])
    chosen = np.where(has, (chosen & np.uint64((1 << 31) - 1)).astype(np.int64), -1 - first)
    begins = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (np.diff(first) > 1)))
    count = np.diff(np.append(begins, len(first)))
    start, chosen = first[begins], chosen[begins]
    end = start + count - 1 + length
    alone, chosen = chosen < 0, np.maximum(chosen, 0)
    left, right = np.where(alone, start, s.left[chosen]), np.where(alone, end, s.right[chosen])
    whole = range_hashes(w.hash, start, end) ^ mix((left - start).astype(np.uint64))
    return w.text[start], start - (np.cumsum(w.counts) - w.counts)[w.text[start]], count, range_hashes(w.hash, left, right), whole


def settle(entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compares stretches with one symbol: (repeated, still open, one entry for each symbol).

    Equal stretches are repeated. Where a symbol has different ones, their
    windows are open; one of each kind is enough to count them, and none is
    opened twice.
    """
    entry = entry[np.lexsort((entry["first"], entry["row"], entry["stretch"], entry["symbol"]))]
    new_symbol = np.append(True, entry["symbol"][1:] != entry["symbol"][:-1])[: len(entry)]
    new_stretch = new_symbol | np.append(True, entry["stretch"][1:] != entry["stretch"][:-1])[: len(entry)]
    kind, symbol = np.cumsum(new_stretch) - 1, np.cumsum(new_symbol) - 1
    differs = new_stretch & (np.bincount(symbol[new_stretch], minlength=1)[symbol] > 1)
    is_open = differs & ~entry["open"]
    entry["open"] |= differs
    return entry[np.bincount(kind, minlength=1)[kind] > 1], entry[is_open], entry[new_symbol]


def _packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    full = {k: e for k, e in parts.items() if len(e)}
    return pa.RecordBatch.from_arrays([pa.array(list(full), pa.int32()), pa.array([e.tobytes() for e in full.values()], pa.binary())], names=["bucket", "entries"])


def _find(texts: DataFrame, entries_of: Callable[[pa.RecordBatch], np.ndarray], n_buckets: int, path: str) -> DataFrame:
    """Settles the entries of all texts, within their batches first: (bucket, entries) of repeated and open windows."""
    spark = texts.sparkSession

    def within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, still_open, entry = settle(entries_of(batch))
            bucket = (entry["symbol"] % np.uint64(n_buckets)).astype(np.int64)
            entry = entry[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
            yield _packed({_REPEATED: repeated, _OPEN: still_open} | {k: entry[a:b] for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends))})

    def among_batches(table: pa.Table) -> pa.Table:
        repeated, still_open, _ = settle(np.concatenate([np.frombuffer(e.as_buffer(), _ENTRY) for e in table.column("entries")]))
        return pa.Table.from_batches([_packed({_REPEATED: repeated, _OPEN: still_open})])

    kind = "bucket int, entries binary"
    texts.mapInArrow(within_batches, kind).write.parquet(f"{path}-batches")
    batches = spark.read.parquet(f"{path}-batches")
    batches.where("bucket >= 0").groupBy("bucket").applyInArrow(among_batches, kind).write.parquet(f"{path}-corpus")
    return batches.where("bucket < 0").union(spark.read.parquet(f"{path}-corpus"))


def _places(found: DataFrame, bucket: int) -> DataFrame:
    """(row, places) of the windows in one of the two special buckets."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                entry = np.frombuffer(packed.as_buffer(), _ENTRY)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(entry[c])) for c in ("row", "first", "windows")], names=["row", "first", "windows"])

    rows = found.where(F.col("bucket") == bucket).select("entries").mapInArrow(unpack, "row long, first int, windows int")
    return rows.groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("places"))


def repeated_places(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, places) for all texts of (row, text) with repeated windows: runs of them by first window and number."""
    path = run_dir(texts.sparkSession, "repeated-passages")
    size = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    n_buckets = size // (50 * BUCKET_ROWS) + 1  # a stretch begins every ten words or so

    def by_symbol(batch: pa.RecordBatch) -> np.ndarray:
        row, found = batch.column(0).to_numpy(), [np.empty(0, _ENTRY)]
        for block in blocks(batch.column(1)):
            text, first, windows, symbol, stretch = stretches(words(block), length)
            entry = np.zeros(len(text), _ENTRY)
            entry["symbol"], entry["stretch"], entry["row"], entry["first"], entry["windows"] = symbol, stretch, row[text + block.first], first, windows
            found.append(entry)
        return np.concatenate(found)

    def one_by_one(batch: pa.RecordBatch) -> np.ndarray:
        row, places, found = batch.column(0).to_numpy(), batch.column(2), [np.empty(0, _ENTRY)]
        for block in blocks(batch.column(1)):
            w = words(block)
            held = places.slice(block.first, len(block))
            text = np.repeat(np.arange(len(block)), np.diff(held.offsets.to_numpy()))
            first, windows = (held.flatten().field(c).to_numpy() for c in ("first", "windows"))
            text, first = np.repeat(text, windows), np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            entry = np.zeros(len(text), _ENTRY)
            start = first + (np.cumsum(w.counts) - w.counts)[text]
            entry["symbol"], entry["stretch"] = range_hashes(w.hash, start, start + length), range_hashes(mix(w.hash), start, start + length)
            entry["row"], entry["first"], entry["windows"] = row[text + block.first], first, 1
            found.append(entry)
        return np.concatenate(found)

    found = _find(texts.select("row", "text"), by_symbol, n_buckets, f"{path}/stretches")
    rest = texts.join(_places(found, _OPEN), "row").select("row", "text", "places")
    single = _find(rest, one_by_one, n_buckets, f"{path}/windows")
    return _places(found.union(single), _REPEATED)


def remove_repeated(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Adds what is left of every text without the passages of ``length`` words or more that occur more than once.

    ``n_words``, ``n_removed`` of them, ``kept_sha256`` and ``kept_text``: the
    remaining words joined by single spaces. Words are runs of characters other
    than ASCII white space and are compared as they are. All windows are judged
    on the texts as given, so every copy of a passage goes, also within one
    text. Null and empty texts have no words. Rows that are equal are copies of
    each other. Input columns with the new names are replaced.
    """
    fields = {"n_words": "long", "n_removed": "long", "kept_sha256": "string", "kept_text": "string"}
    kept = [F.col(f"`{c}`") for c in df.columns if c not in fields or c == text]
    keyed = df.select(*kept, F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("_row"))
    long = keyed.where(F.octet_length(F.col(f"`{text}`")) >= 2 * length - 1).select(F.col("_row").alias("row"), F.col(f"`{text}`").alias("text"))
    places = repeated_places(long, length).toDF("_row", "_places")

    @F.arrow_udf("struct<" + ",".join(f"{name}:{kind}" for name, kind in fields.items()) + ">")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for content, found in zip(texts.to_pylist(), places.to_pylist()):
            every = (content or "").encode().split()
            left, at = [], 0
            for first, end in sorted((p["first"], p["first"] + p["windows"] - 1 + length) for p in found or ()):
                left += every[at:first]
                at = max(at, end)
            left += every[at:]
            rest = b" ".join(left)
            rows.append((len(every), len(every) - len(left), hashlib.sha256(rest).hexdigest(), rest.decode()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.string()) for i in range(4)], names=list(fields))

    done = keyed.join(places, "_row", "left").withColumn("_cut", cut.asNondeterministic()(F.col(f"`{text}`"), F.col("_places")))
    return done.select(*[F.col(f"`{c}`") for c in df.columns if c not in fields], *[F.col(f"_cut.{name}").alias(name) for name in fields])


def repeated_passages_job(spark, tables: str) -> DataFrame:
    """Words, removed words, and what is left of every document without its repeated passages."""
    return remove_repeated(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")

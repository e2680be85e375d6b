"""Removes long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else, in the same text or another. Suffixes are sorted column by column over
many texts at once, as in the multi-document construction of a Burrows-Wheeler
transform: each round puts one more symbol in front of every text, and updates
the order of the suffixes and the common prefixes of neighbours from those of
the round before. No round compares strings.

The texts of a corpus cannot be sorted in one place, so they are cut at anchors
first. The anchor of a window of ``length`` bytes is the string of half that length
in it with the smallest hash. Equal windows have equal anchors at equal places, so
only windows with a common anchor need to be sorted together, aligned at it.
Anchors that occur once are dropped before any text moves. Where everything
around an anchor is the same in two places, the whole stretch is repeated and
needs no sorting; only stretches that agree in part do. The sorted buckets pass
between tasks in Spark's shuffle files and are bounded in size: an anchor with
more than ``MOST_ALIGNED`` different surroundings has its windows counted one by
one instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.llm.text import Block, blocks, range_hashes
from kiln.session import read_table, run_dir

LENGTH = 400
MOST_ALIGNED = 20_000
BUCKET_ROWS = 400_000

_PLACE_BITS = np.uint64(31)
_ENTRY = np.dtype([("core", "<u8"), ("around", "<u8"), ("text_id", "<i8"), ("at", "<i4"), ("before", "<i2"), ("windows", "<i2")])


def anchors(block: Block, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The anchors of all windows of a block: (text index, place, first window, windows, core hash, hash of all they cover).

    Consecutive windows with the same anchor are one entry. Places are offsets in the block.
    """
    data, core = block.data, length // 2
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    starts = np.arange(len(data) - core + 1)
    grams = range_hashes(data, starts, starts + core)
    # The place in the low bits makes the first of equal grams the smallest.
    keys = (grams >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    span = length - core + 1
    padded = np.full(-(-len(keys) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    tiles = padded.reshape(-1, span)
    to_here = np.minimum.accumulate(tiles, axis=1).ravel()
    from_here = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    place = (np.minimum(from_here[:n], to_here[span - 1 : span - 1 + n]) & np.uint64((1 << 31) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:n]
    inside = np.flatnonzero(np.arange(n) + length <= block.offsets[text + 1])
    place, text = place[inside], text[inside]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(place)))
    begin, place = inside[first], place[first]
    return text[first], place, begin, windows, grams[place], range_hashes(data, begin, begin + windows - 1 + length)


def repeated_anchors(df: DataFrame, length: int = LENGTH) -> DataFrame:
    """Anchors of (text_id, text) that occur more than once, one row for each text and place.

    ``whole``: all the anchor's windows are repeated. ``aligned``: how many
    different surroundings the anchor has. ``sorted``: this row's surroundings
    take part in the sorting, for their own windows or as a copy for others.
    """
    n_buckets = max(1, int(df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 2 // (length - length // 2) // BUCKET_ROWS + 1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_id = batch.column(0).to_numpy()
            entries = [np.empty(0, _ENTRY)]
            for block in blocks(batch.column(1)):
                text, place, begin, windows, core, around = anchors(block, length)
                entry = np.empty(len(text), _ENTRY)
                entry["core"], entry["around"], entry["text_id"] = core, around, text_id[text + block.first]
                entry["at"], entry["before"], entry["windows"] = place - block.offsets[text], place - begin, windows
                entries.append(entry)
            entry = np.concatenate(entries)
            bucket = (entry["core"] % np.uint64(n_buckets)).astype(np.int64)
            entry = entry[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
            parts = [entry[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            full = [k for k, part in enumerate(parts) if part]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([parts[k] for k in full], pa.binary())], names=["bucket", "entries"])

    def judge(table: pa.Table) -> pa.Table:
        entry = np.concatenate([np.frombuffer(e.as_buffer(), _ENTRY) for e in table.column("entries")])
        shape = entry["around"] ^ (entry["before"].astype(np.uint64) << np.uint64(20)) ^ entry["windows"].astype(np.uint64)
        order = np.lexsort((entry["at"], entry["text_id"], shape, entry["core"]))
        entry, shape = entry[order], shape[order]
        new_core = np.append(True, entry["core"][1:] != entry["core"][:-1])
        new_shape = new_core | np.append(True, shape[1:] != shape[:-1])
        core, kind = np.cumsum(new_core) - 1, np.cumsum(new_shape) - 1
        shapes = np.bincount(core[new_shape])[core]  # different surroundings of the anchor
        whole = np.bincount(kind)[kind] > 1
        # Copies of a text have one text_id and give equal entries; one of them is enough from here on.
        again = ~new_shape & np.append(False, (entry["text_id"][1:] == entry["text_id"][:-1]) & (entry["at"][1:] == entry["at"][:-1]))
        kept = (whole | (shapes > 1)) & ~again
        columns = {"core": np.ascontiguousarray(entry["core"]).view(np.int64)}
        columns |= {name: np.ascontiguousarray(entry[name]).astype(np.int64) for name in ("text_id", "at", "before", "windows")}
        columns |= {"whole": whole, "aligned": shapes, "sorted": new_shape & (shapes > 1)}
        return pa.table({name: pa.array(c[kept]) for name, c in columns.items()})

    packed = df.select("text_id", "text").mapInArrow(emit, "bucket int, entries binary")
    return packed.groupBy("bucket").applyInArrow(judge, "core long, text_id long, at long, before long, windows long, whole boolean, aligned long, sorted boolean")


def repeated_windows(group: np.ndarray, rows: list[bytes], before: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which windows of aligned strings also start in another string of their group.

    ``before`` is where the anchor lies in each string. Returns a table of rows by
    window starts, counted from the string's first byte. Strings of a group that
    agree on ``length`` bytes do so at equal distances from the anchor.
    """
    size = np.array([len(r) for r in rows])
    left, width = int(before.max()), int((size - before).max() + before.max())
    symbols = np.zeros((width, len(rows)), np.int16)  # a column of symbols, one for each string, is a row here; 0 where a string has none
    for k, row in enumerate(rows):
        at = left - before[k]
        symbols[at : at + size[k], k] = np.frombuffer(row, np.uint8).astype(np.int16) + 1
    order = np.argsort(group, kind="stable")
    common = np.zeros(len(rows), np.int64)  # with the string before it in the order
    found = np.zeros((left + 1, len(rows)), bool)
    levels = max(1, int(np.ceil(np.log2(len(rows) + 1))))
    group = np.unique(group, return_inverse=True)[1].astype(np.int64)
    for column in range(width - 1, -1, -1):
        symbol = symbols[column][order]
        key = group[order] * 512 + symbol
        moved = np.argsort(key, kind="stable")
        same = np.append(False, key[moved][1:] == key[moved][:-1]) & (symbol[moved] > 0)
        # Neighbours with the same new symbol share one more than the least that held between their old places.
        least = [common]
        for level in range(levels):
            step = 1 << level
            if step >= len(common):
                break
            longer = least[-1].copy()
            longer[step:] = np.minimum(least[-1][step:], least[-1][:-step])
            least.append(longer)
        to, gap = moved[same], (moved - np.append(0, moved[:-1]))[same]
        level = np.log2(gap).astype(np.int64) if len(gap) else gap
        table = np.stack(least)
        between = np.minimum(table[level, to], table[level, to - gap + (1 << level)])
        common = np.zeros(len(rows), np.int64)
        common[same] = between + 1
        order = order[moved]
        if column <= left:
            hit = common >= length
            hit[:-1] |= hit[1:]
            found[column, order[hit]] = True
    return found


def _ranges(places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Runs of consecutive window starts as byte ranges."""
    cut = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.append(0, cut + 1)].tolist(), (places[np.append(cut, len(places) - 1)] + length).tolist()))


def _sort_bucket(table: pa.Table, length: int) -> pa.Table:
    """Sorts the strings of one bucket, a bounded number of whole anchors at a time."""
    core = table.column("core").to_numpy()
    order = np.argsort(core, kind="stable")
    cuts = np.flatnonzero(np.diff(core[order])) + 1
    text_id, begin, before, content = (table.column(c).combine_chunks().take(pa.array(order)) for c in ("text_id", "begin", "before", "content"))
    text_id, begin, before, content = text_id.to_numpy(), begin.to_numpy(), before.to_numpy(), content.to_pylist()
    out, at = [], 0
    while at < len(order):
        beyond = cuts[cuts > at]
        near = beyond[beyond <= at + 4096]
        to = int(near[-1] if len(near) else beyond[0] if len(beyond) else len(order))
        to = len(order) if len(order) - at <= 4096 else to
        found = repeated_windows(core[order][at:to], content[at:to], before[at:to], length)
        left = int(before[at:to].max())
        for k in np.flatnonzero(found.any(0)):
            places = np.flatnonzero(found[:, k]) - left + before[at + k] + begin[at + k]
            out += [(int(text_id[at + k]), a, b) for a, b in _ranges(places, length)]
        at = to
    return pa.table([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], names=["text_id", "start", "end"])


def repeated_ranges(df: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_id, ranges) for every text of (text_id, text) that holds repeated windows; ranges may overlap."""
    spark = df.sparkSession
    folder = run_dir(spark, "repeated-text")
    repeated_anchors(df, length).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    begin = F.col("at") - F.col("before")
    whole = found.where("whole").select("text_id", begin.alias("start"), (begin + F.col("windows") - 1 + length).alias("end"))

    # The surroundings that have to be sorted, cut out of their texts.
    places = found.where("sorted").select("text_id", F.struct("core", begin.alias("begin"), "before", "windows", "aligned").alias("place"))
    places = places.groupBy("text_id").agg(F.collect_list("place").alias("places"))
    cut = F.transform("places", lambda p: F.struct(p["core"].alias("core"), p["begin"].alias("begin"), p["before"].alias("before"), p["windows"].alias("windows"), p["aligned"].alias("aligned"), F.substring("bytes", (p["begin"] + 1).cast("int"), (p["windows"] + (length - 1)).cast("int")).alias("content")))
    texts = df.join(places, "text_id").select("text_id", F.encode("text", "UTF-8").alias("bytes"), "places")
    strings = texts.select("text_id", F.explode(cut).alias("s")).select("text_id", "s.*").dropDuplicates(["text_id", "core", "begin"])
    strings.write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    usual = strings.where(F.col("aligned") <= MOST_ALIGNED)
    n_buckets = usual.count() // MOST_ALIGNED + 1
    in_buckets = usual.withColumn("bucket", F.pmod(F.xxhash64("core"), F.lit(n_buckets)))
    partly = in_buckets.groupBy("bucket").applyInArrow(lambda table: _sort_bucket(table, length), "text_id long, start long, end long")

    # Anchors with very many surroundings: every window by itself, found again by its hash.
    each = strings.where(F.col("aligned") > MOST_ALIGNED).withColumn("k", F.explode(F.sequence(F.lit(0), (F.col("windows") - 1).cast("int"))))
    window = F.substring("content", F.col("k") + 1, F.lit(length))
    each = each.select("text_id", (F.col("begin") + F.col("k")).alias("start"), F.xxhash64(window).alias("h"), F.hash(window).alias("g"))
    again = each.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h", "g")
    single = each.join(again, ["h", "g"]).select("text_id", "start", (F.col("start") + length).alias("end"))
    return whole.union(partly).union(single).groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


_RESULT = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept_sha256": StringType(), "kept_text": StringType()}


def _cutter(with_text: bool):
    names = [name for name in _RESULT if with_text or name != "kept_text"]

    @F.arrow_udf(StructType([StructField(name, _RESULT[name]) for name in names]))
    def cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for content, found in zip(text.to_pylist(), ranges.to_pylist()):
            raw = (content or "").encode()
            kept, at, removed, spans = [], 0, 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                if start > at or not spans:
                    kept.append(raw[at:start])
                    removed, spans, at = removed + end - start, spans + 1, end
                elif end > at:
                    removed, at = removed + end - at, end
            kept.append(raw[at:])
            left = b"".join(kept)
            # A range may cut a character in two; what is left of it is no text.
            rows.append((len(raw), removed, spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if with_text else None))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(len(names))], names=names)

    return cut.asNondeterministic()


def remove_repeated(df: DataFrame, text: str = "text", length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Adds what is left of every text without its repeated strings of ``length`` bytes, and how much went.

    ``n_bytes`` of the text in UTF-8, ``n_removed`` of them, ``n_spans``
    (maximal removed runs), ``kept_sha256`` of the remaining bytes, and with
    ``with_text`` ``kept_text``. All strings are judged on the texts as given, so
    every copy of a repeated string goes. Null and empty texts have 0 bytes.
    Input columns with these names are replaced.
    """
    names = [name for name in _RESULT if with_text or name != "kept_text"]
    kept = [c for c in df.columns if c not in names or c == text]
    keyed = df.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(F.col(f"`{text}`")).alias("_text_id"))
    long = keyed.where(F.octet_length(F.col(f"`{text}`")) >= length).select(F.col("_text_id").alias("text_id"), F.col(f"`{text}`").alias("text"))
    ranges = repeated_ranges(long, length).withColumnRenamed("text_id", "_text_id").withColumnRenamed("ranges", "_ranges")
    done = keyed.join(ranges, "_text_id", "left").withColumn("_cut", _cutter(with_text)(F.col(f"`{text}`"), F.col("_ranges")))
    return done.select(*[F.col(f"`{c}`") for c in df.columns if c not in names], *[F.col(f"_cut.{name}").alias(name) for name in names])


def repeated_text_job(spark, tables: str) -> DataFrame:
    """Bytes, removed bytes and runs, the digest of the rest and the rest itself for every document."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated(documents).drop("text")

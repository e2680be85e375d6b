"""Near-duplicate groups by an exact Jaccard join over word shingles.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; groups are the connected components of the links.

The join filters by adaptive multi-match prefixes. Shingles have one global
order, rare ones first. Of a set of n shingles, any linked set shares at least
o = ceil(0.8 n); so among the first n - o + m shingles of both there are m in
common, and within a still shorter stretch if the sizes of a pair ask for a
larger overlap. A short prefix (m = 1) is cheap to index but lets texts with one shared passage
through; for a text whose prefix holds frequent shingles a longer one, with more
required matches, costs less. Every text picks the m with the least estimated
cost.

Equal sets are one node from the start. Of the texts that share a shingle, the
one with the most common content is the pivot: in a family of edited copies that
is the original or close to it. Each text is first compared with one pivot only,
which connects whole families; pairs are formed only between texts that are then
still in different groups. No link between groups is lost, and no family is
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kiln.llm.graph import components
from kiln.llm.text import blocks, mix, shingles, struct_udf, words
from kiln.operators.joins import join_busy
from kiln.session import read_table, run_dir

SHINGLE = 5
MOST_MATCHES = 4
VERIFY_COST = 20.0  # of one candidate, in index entries read
SKETCH_BITS = 20  # shingle frequencies are estimated in a table of this size
BUCKET_ROWS = 400_000
_SLICE = 1 << 12


def _sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, text index, shingle hash) for every block of a column."""
    for block in blocks(column):
        text, h = shingles(words(block, lower=True), SHINGLE)
        yield block.first, len(block), text, h


def _fingerprints(text: np.ndarray, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit fingerprint of every set; 0 for an empty one."""
    size = np.bincount(text, minlength=n)
    total = np.zeros(n, np.uint64)
    full = np.flatnonzero(size)
    if len(full):
        total[full] = np.add.reduceat(mix(h ^ np.uint64(0x5851F42D4C957F2D)), (np.cumsum(size) - size)[full])
    return size, np.where(size > 0, mix(total + size.astype(np.uint64)), np.uint64(0)).view(np.int64)


def shingle_sets(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, row, n_shingles, set_id) of every row; texts with equal sets have equal set_ids.

    ``row`` tells texts apart that share a doc_id.
    """

    def work(column: pa.Array) -> list[pa.Array]:
        found = [_fingerprints(owner, h, n) for _, n, owner, h in _sets(column)]
        return [pa.array(np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]).astype(np.int64)) for i in (0, 1)]

    made = struct_udf({"n_shingles": "long", "set_id": "long"}, work)(F.col(f"`{text}`"))
    return df.select(F.col(f"`{doc_id}`").alias("doc_id"), _row(doc_id, text), made.alias("s")).select("doc_id", "row", "s.*")


def _row(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("row")


def shingle_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """How many texts hold a shingle of each hash class: an upper estimate of a shingle's frequency.

    The table has a fixed size; every task adds up its own before it is shuffled in slices.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for _, _, _, h in _sets(batch.column(0)):
                table += np.bincount((h >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(table))
        parts = [table[at : at + _SLICE].astype(np.int32).tobytes() for at in range(0, len(table), _SLICE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[at] = total.get(at, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["slice", "counts"])

    kind = "slice int, counts binary"
    table = np.zeros(1 << SKETCH_BITS, np.int64)
    for row in df.select(F.col(f"`{text}`")).mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():
        table[row.slice * _SLICE : (row.slice + 1) * _SLICE] += np.frombuffer(row.counts, np.int64)
    return table


def prefixes(text: np.ndarray, h: np.ndarray, n_texts: int, frequency: np.ndarray) -> tuple[np.ndarray, ...]:
    """The adaptive prefix of every set: (text, shingle, place in the order) entries, and each text's required matches."""
    size = np.bincount(text, minlength=n_texts)
    often = frequency[(h >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    order = np.lexsort((h, often, text))
    text, h, often = text[order], h[order], often[order]
    begin = np.cumsum(size) - size
    needed = (4 * size + 4) // 5
    # Other shingles of the class make up the average; only what exceeds it points to candidates.
    read = np.concatenate([[0.0], np.cumsum(np.maximum(often - 1 - 2 * frequency.mean(), 0))])
    costs = []
    for m in range(1, MOST_MATCHES + 1):
        hits = read[begin + np.minimum(size - needed + m, size)] - read[begin]
        costs.append(np.where((m == 1) | (m <= needed), hits + m + VERIFY_COST * hits / m, np.inf))
    matches = np.argmin(costs, 0) + 1
    place = np.arange(len(text)) - begin[text]
    inside = place < (size - needed + matches)[text]
    return text[inside], h[inside], place[inside], matches


def commonness(text: np.ndarray, h: np.ndarray, n_texts: int, frequency: np.ndarray) -> np.ndarray:
    """How common the shingles of each text are on average, in thousandths of a power of two."""
    often = frequency[(h >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    excess = np.log2(1 + np.maximum(often - 1 - 2 * frequency.mean(), 0))
    return (1000 * np.bincount(text, excess, n_texts) / np.maximum(np.bincount(text, minlength=n_texts), 1)).astype(np.int32)


_ENTRY = np.dtype([("shingle", "<u8"), ("set_id", "<i8"), ("size", "<i4"), ("place", "<i4"), ("matches", "<i2"), ("common", "<i2")])


def shared_prefix_entries(df: DataFrame, text: str, frequency: np.ndarray) -> DataFrame:
    """Index entries (shingle, set_id, size, place, matches, pivot) of all prefix shingles that two sets or more share.

    Entries travel packed, one row for each task and hash bucket; the number of
    buckets follows the number of shingles. The pivot is the set with the most
    common content of all that share the shingle.
    """
    n_buckets = int(frequency.sum()) // (4 * BUCKET_ROWS) + 1
    shared = df.sparkSession.sparkContext.broadcast(frequency)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, owners = [], []
            for at, n, owner, h in _sets(batch.column(0)):
                size, set_id = _fingerprints(owner, h, n)
                common = np.minimum(commonness(owner, h, n, shared.value), 32_000)
                owner, h, place, matches = prefixes(owner, h, n, shared.value)
                entry = np.empty(len(h), _ENTRY)
                entry["shingle"], entry["set_id"], entry["size"], entry["matches"], entry["common"] = h, set_id[owner], size[owner], matches[owner], common[owner]
                entry["place"] = place
                entries.append(entry)
                owners.append(owner + at)
            entry = np.concatenate(entries or [np.empty(0, _ENTRY)])
            # Of texts with equal sets, one in a batch is enough.
            _, first, number = np.unique(entry["set_id"], return_index=True, return_inverse=True)
            text = np.concatenate(owners or [np.empty(0, np.int64)])
            entry = entry[text == text[first][number]]
            bucket = (entry["shingle"] % np.uint64(n_buckets)).astype(np.int64)
            entry = entry[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
            parts = [entry[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            full = [k for k, part in enumerate(parts) if part]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([parts[k] for k in full], pa.binary())], names=["bucket", "entries"])

    def keep_shared(table: pa.Table) -> pa.Table:
        entry = np.concatenate([np.frombuffer(e.as_buffer(), _ENTRY) for e in table.column("entries")])
        entry = entry[np.lexsort((entry["set_id"], entry["shingle"]))]
        token, set_id = entry["shingle"], entry["set_id"]
        new_token = np.concatenate([[True], token[1:] != token[:-1]])
        distinct = new_token | np.concatenate([[True], set_id[1:] != set_id[:-1]])
        entry, new_token = entry[distinct], new_token[distinct]
        group = np.cumsum(new_token) - 1
        best = np.lexsort((entry["set_id"], entry["common"], group))[np.append(np.flatnonzero(new_token)[1:], len(group)) - 1]
        pivot = entry["set_id"][best][group]
        kept = np.bincount(group)[group] > 1
        columns = [np.ascontiguousarray(c[kept]) for c in (entry["shingle"], entry["set_id"], entry["size"], entry["place"], entry["matches"].astype(np.int32), pivot)]
        columns[0] = columns[0].view(np.int64)
        return pa.table([pa.array(c) for c in columns], names=["shingle", "set_id", "size", "place", "matches", "pivot"])

    packed = df.select(F.col(f"`{text}`")).mapInArrow(emit, "bucket int, entries binary")
    return packed.groupBy("bucket").applyInArrow(keep_shared, "shingle long, set_id long, size int, place int, matches int, pivot long")


def common_shingles(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The size of the intersection of the shingle sets of each pair of texts."""
    keys = []
    for column in (left, right):
        parts = [(owner + first, h) for first, _, owner, h in _sets(column)]
        keys.append([np.concatenate([p[i] for p in parts] or [np.empty(0, np.int64)]) for i in (0, 1)])
    owner, h = (np.concatenate([keys[0][i], keys[1][i]]) for i in (0, 1))
    order = np.lexsort((h, owner))
    owner, h = owner[order], h[order]
    return np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (h[1:] == h[:-1])], minlength=len(left))


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(common_shingles(left, right), pa.int64())


def _similar_sizes(a: str, b: str):
    return 5 * F.least(a, b) >= 4 * F.greatest(a, b)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b, size_a, size_b) of sets whose similarity is 0.8 or more, counted exactly."""
    held = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    common = held.withColumn("common", _common.asNondeterministic()("text_a", "text_b"))
    return common.where(9 * F.col("common") >= 4 * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def group(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of a table of texts.

    ``component_id`` is the smallest doc_id that can be reached over links.
    Texts with fewer than five words have one shingle, all their words. Null
    texts and texts without words have none and are linked with nothing. Rows
    with one doc_id but different texts are judged as separate texts. Other
    columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(shingle_sets(df, doc_id, text), "sets")
    entries = stored(shared_prefix_entries(df, text, shingle_frequencies(df, text)), "entries")

    # One text of every set that shares a prefix shingle with another; no other text is needed again.
    of_set = stored(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("row").alias("row"), F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-sets")
    wanted = entries.select("set_id").distinct().join(of_set, "set_id").select("row", "set_id")
    texts = df.select(_row(doc_id, text), F.col(f"`{text}`").alias("text")).join(wanted, "row")
    texts = stored(texts.dropDuplicates(["row"]).select("set_id", "text"), "texts")

    # Each set meets the pivot with which it shares the most prefix shingles.
    sizes = entries.select("set_id", "size").distinct()
    to_pivot = entries.where("set_id <> pivot").groupBy("set_id", "size", "pivot").agg(F.count(F.lit(1)).alias("shared"))
    to_pivot = to_pivot.join(sizes.toDF("pivot", "pivot_size"), "pivot").where(_similar_sizes("size", "pivot_size"))
    to_pivot = to_pivot.groupBy(F.col("set_id").alias("b"), F.col("size").alias("size_b")).agg(F.max_by(F.struct("pivot", "pivot_size"), F.struct("shared", "pivot")).alias("best"))
    links = stored(_linked(to_pivot.select(F.col("best.pivot").alias("a"), "b", F.col("best.pivot_size").alias("size_a"), "size_b"), texts), "links-to-pivots")
    families = components(links)

    # What is left to compare: sets that share shingles but are not connected yet.
    grouped = entries.join(families.toDF("set_id", "family"), "set_id", "left").withColumn("family", F.coalesce("family", "set_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low <> high").select("shingle")
    side = grouped.join(mixed, "shingle").select("shingle", "set_id", "size", "place", "matches", "family")
    pairs = side.toDF("shingle", "a", "size_a", "place_a", "matches_a", "family_a")
    pairs = pairs.join(side.toDF("shingle", "b", "size_b", "place_b", "matches_b", "family_b"), "shingle")
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.col("family_a") != F.col("family_b")) & _similar_sizes("size_a", "size_b"))
    # A linked pair has ceil(4 (a + b) / 9) common shingles, so the first m of them stand early in both sets.
    least = F.least("matches_a", "matches_b")
    late = F.ceil(4 * (F.col("size_a") + F.col("size_b")) / 9) - least
    pairs = pairs.where((F.col("place_a") < F.col("size_a") - late) & (F.col("place_b") < F.col("size_b") - late))
    pairs = pairs.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"), F.first(least).alias("least"))
    others = stored(_linked(pairs.where("shared >= least").select("a", "b", "size_a", "size_b"), texts), "links-between-families")

    nodes = components(links.union(others)) if not others.isEmpty() else families
    # The smallest id of each group, by way of the distinct sets: neither a group nor the copies of a text meet in one task.
    placed = of_set.join(nodes.toDF("set_id", "node"), "set_id", "left").withColumn("node", F.coalesce("node", "set_id"))
    placed = stored(placed.select("set_id", "node", "first", "n"), "nodes-of-sets")
    smallest = stored(placed.groupBy("node").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("sets")), "groups")
    placed = stored(join_busy(placed, smallest, "node", "sets").select("set_id", "component_id", "n"), "groups-of-sets")
    grouped = join_busy(sets.where("n_shingles > 0"), placed, "set_id", "n").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone)


def near_duplicates_job(spark, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group(read_table(spark, tables, "documents"))

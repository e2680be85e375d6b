"""Ranked lexical search: the best documents of a whole corpus for each of many queries.

The score of a document is the inner product of two vectors over terms: how often
the query holds a term, and the document's impact there, which rises with the
term's rarity and its share of the text. Search follows LEMP. Impact vectors are
ordered by length, so neighbours form buckets of nearly equal length:

- By Cauchy-Schwarz no document of a bucket can score more than the query's
  length times the greatest length in it. A bucket below the score that a query
  needs for its list is left out at once, and the longest vectors go first to
  raise that score early.
- Inside a bucket only a query's heaviest coordinates are looked at first. The
  others are bounded by their greatest values in the bucket, and by the lengths
  that are left of query and document.
- What may still reach the list is scored exactly, in 64-bit integers.

Only terms of the queries have coordinates. Queries are taken in blocks of a
bounded size; each block takes one pass over the texts, in which every text
shrinks to its counts of these terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import Block, blocks, words
from kiln.operators.ranking import top_n
from kiln.session import read_table, run_dir

BLOCK_TEXT = 1 << 22  # bytes of query text in a block
LONGEST = 0.05  # share of the documents, those with the longest vectors, that is searched first
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SLACK = 1 + 1e-9  # bounds are doubles


class Queries:
    """A block of queries: its terms as sorted hashes, and for each query its terms and their counts."""

    def __init__(self, texts: list[str]):
        column = pa.array(texts, pa.string())
        found = [(w.text + block.first, w.hash) for block in blocks(column) for w in [words(block, True, _BETWEEN)]]
        owner = np.concatenate([f[0] for f in found] or [np.empty(0, np.int64)])
        self.terms, index = np.unique(np.concatenate([f[1] for f in found] or [np.empty(0, np.uint64)]), return_inverse=True)
        pairs, counts = np.unique(owner * max(len(self.terms), 1) + index, return_counts=True)
        owner, index = np.divmod(pairs, max(len(self.terms), 1))
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.vectors = [(index[a:b], counts[a:b].astype(np.int64)) for a, b in zip(bounds[:-1], bounds[1:])]
        self.lengths = np.array([math.sqrt(int((c * c).sum())) for _, c in self.vectors])


def _counts(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and its counts of the given terms as (ends, term, count)."""
    w = words(block, True, _BETWEEN)
    at = np.minimum(np.searchsorted(terms, w.hash), max(len(terms) - 1, 0))
    known = terms[at] == w.hash if len(terms) else np.zeros(len(w.hash), bool)
    pairs, counts = np.unique(w.text[known] * max(len(terms), 1) + at[known], return_counts=True)
    owner, term = np.divmod(pairs, max(len(terms), 1))
    return w.counts, np.searchsorted(owner, np.arange(len(block)), "right"), term, counts


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) of every row of (doc_id, text): its length in terms, and how often it holds which of the terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n, ends, term, counts = _counts(block, shared.value)
                offsets = pa.array(np.append(0, ends), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in (term, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(n, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


class Weights:
    """Impacts of terms in documents, from the statistics of the whole corpus."""

    def __init__(self, n_docs: int, n_terms: int, holders: np.ndarray):
        self.n_docs, self.n_terms = n_docs, n_terms
        self.rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)

    def impacts(self, n: pa.Array, terms: pa.ListArray, counts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors of a column of documents: (offsets, term, impact)."""
        offsets = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy(zero_copy_only=False))).astype(np.int64)
        term, tf = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
        # Plain integers: the product passes 64 bits in a very large corpus.
        by_length = np.array([25 + 75 * k * self.n_docs // max(self.n_terms, 1) for k in n.to_pylist()], np.int64)
        by_length = np.repeat(by_length, np.diff(offsets))
        return offsets, term, self.rarity[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * by_length))


def by_length(counted: DataFrame, weights: Weights) -> DataFrame:
    """Term counts with the ``length`` of the impact vector, in descending order of it, ranges dealt to tasks."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def length(n: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        offsets, _, impact = shared.value.impacts(n, terms, counts)
        owner = np.repeat(np.arange(len(n)), np.diff(offsets))
        return pa.array(np.sqrt(np.bincount(owner, impact.astype(np.float64) ** 2, len(n))) * _SLACK)

    order = [F.col("length").desc(), F.col("doc_id")]  # ids part the ranges where many vectors are equally long
    vectors = counted.where(F.size("terms") > 0).withColumn("length", length.asNondeterministic()("n", "terms", "counts"))
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order)


class Bucket:
    """Documents of nearly equal length, by document and by term."""

    def __init__(self, weights: Weights, batch: pa.RecordBatch):
        self.lengths = batch.column("length").to_numpy()
        self.offsets, self.term, self.impact = weights.impacts(*(batch.column(c) for c in ("n", "terms", "counts")))
        n_terms = len(weights.rarity)
        by_term = np.argsort(self.term, kind="stable")
        self.docs = np.repeat(np.arange(len(self.lengths)), np.diff(self.offsets))[by_term]
        self.postings = self.impact[by_term]
        self.begin = np.searchsorted(self.term[by_term], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.begin))
        if len(held):
            self.greatest[held] = np.maximum.reduceat(self.postings, self.begin[held])
        self.wanted = np.zeros(n_terms, np.int64)

    def search(self, terms: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, with their scores."""
        most = counts * self.greatest[terms]
        order = np.argsort(-most, kind="stable")
        others = most.sum() - np.cumsum(most[order])  # at most, from the terms behind each one
        none = np.empty(0, np.int64)
        if most.sum() < least:
            return none, none
        focus = order[: int(np.argmax(others < max(least // 3, 1))) + 1]
        left = others[len(focus) - 1]
        spans = [(self.begin[terms[k]], self.begin[terms[k] + 1], counts[k]) for k in focus]
        docs = np.concatenate([self.docs[a:b] for a, b, _ in spans])
        values = np.concatenate([self.postings[a:b] for a, b, _ in spans]).astype(np.float64)
        times = np.repeat([c for _, _, c in spans], [b - a for a, b, _ in spans])
        score = np.bincount(docs, values * times, len(self.lengths))
        rest = np.sqrt(np.maximum(self.lengths**2 - np.bincount(docs, values**2, len(self.lengths)), 0) * float((counts**2).sum() - (counts[focus] ** 2).sum()))
        near = np.flatnonzero((score + np.minimum(left, rest * _SLACK)) * _SLACK >= least)
        if not len(near):
            return none, none
        self.wanted[terms] = counts
        sizes = self.offsets[near + 1] - self.offsets[near]
        begin = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) - np.repeat(begin - self.offsets[near], sizes)
        exact = np.add.reduceat(self.wanted[self.term[entries]] * self.impact[entries], begin)
        self.wanted[terms] = 0
        enough = exact >= least
        return near[enough], exact[enough]


def best_of(vectors: DataFrame, queries: Queries, weights: Weights, least: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score) of all documents that can be among a query's k best with a score of ``least`` or more."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, least = shared.value
        best = np.zeros((len(least), k), np.int64)  # scores met so far, in ascending order
        least = least.copy()
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = Bucket(weights, batch)
            place = np.empty(batch.num_rows, np.int64)
            place[pc.sort_indices(batch.column("doc_id"), null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            rows = []
            for q in np.flatnonzero(queries.lengths * bucket.lengths.max() * _SLACK >= least):
                docs, scores = bucket.search(*queries.vectors[q], least[q])
                if len(docs):
                    first = np.lexsort((place[docs], -scores))[:k]
                    docs, scores = docs[first], scores[first]
                    best[q] = np.sort(np.append(best[q], scores))[-k:]
                    least[q] = max(least[q], best[q, 0])
                    rows.append((np.full(len(docs), q), docs, scores))
            if rows:
                q, docs, scores = (np.concatenate([r[i] for r in rows]) for i in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), batch.column("doc_id").take(pa.array(docs)), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    return vectors.mapInArrow(search, f"query int, doc_id {vectors.schema['doc_id'].dataType.simpleString()}, score long")


def query_blocks(items: DataFrame, size: int) -> Iterator[list[tuple]]:
    """The rows of (id, text) in blocks of bounded text size, one at a time."""
    block, held = [], 0
    for row in items.toLocalIterator():
        if block and held + len(row.text.encode()) > size:
            yield block
            block, held = [], 0
        block.append((row.item_id, row.text))
        held += len(row.text.encode()) + 64
    if block:
        yield block


def rank(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", block_text: int = BLOCK_TEXT) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest score above 0 for each item, fewer if there are fewer.

    Terms are runs of ASCII letters, ASCII digits and characters beyond ASCII,
    with A-Z lower-cased; nulls have none. Equal scores rank by ascending
    doc_id, a null first. Rows of documents that are equal rank one by one.
    Equal rows of items count once; rows with one item_id but different texts
    are ranked each by itself, as are rows without an item_id. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "search")
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    items = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")]

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    for number, block in enumerate(query_blocks(items.where("text IS NOT NULL").distinct(), block_text)):
        queries = Queries([t for _, t in block])
        counted = stored(term_counts(docs, queries.terms), f"{number}/counts")
        holders = np.zeros(len(queries.terms), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[row.term] = row["count"]
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = Weights(n_docs, n_terms, holders)
        vectors = stored(by_length(counted, weights), f"{number}/vectors")

        edge = (vectors.approxQuantile("length", [1 - LONGEST], 0.01) or [0.0])[0]
        least = np.ones(len(block), np.int64)
        first = stored(best_of(vectors.where(F.col("length") >= edge), queries, weights, least, k), f"{number}/longest")
        for row in top_n(first, ["query"], [F.col("score").desc(), F.col("doc_id")], k, "rank").where(F.col("rank") == k).toLocalIterator():
            least[row.query] = row.score
        others = best_of(vectors.where(F.col("length") < edge), queries, weights, least, k)
        ranked = top_n(first.union(others), ["query"], [F.col("score").desc(), F.col("doc_id")], k, "rank")
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)], f"query int, item_id {kind}")
        found.append(stored(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), f"{number}/ranked"))
    return reduce(DataFrame.union, found)


def search_job(spark, tables: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))

"""Quality rules: hard limits on a text's form and a hashed n-gram likelihood ratio.

The method compares two multinomials over hashed words and word pairs: one of
trusted target texts, one of the whole raw corpus. A text's score is the
average log ratio of its n-grams; a text whose n-grams are much rarer in the
target than in the corpus (tables of fragments, symbol noise, shouting,
stuttering) scores low. Every text is judged by the same fixed threshold, so a
decision does not depend on sampling or on the order of rows.

The corpus counts come from every document. Tasks add up their n-grams in a
hashed table before anything is shuffled. The table grows with the corpus, so
that different n-grams seldom share a bucket, up to ``MOST_BUCKETS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import SPACE, Block, Words, blocks, ngrams, range_hashes, struct_udf, with_fields, words
from kiln.session import read_table

LEAST_BUCKETS = 1 << 16
MOST_BUCKETS = 1 << 20
BUCKET_BYTES = 32  # of text for each bucket
_SLICE = 1 << 12
PRIOR = 16.0  # occurrences in the corpus that an n-gram needs to carry weight
LEAST_RATIO = -0.1  # average log ratio per n-gram that a kept text must reach
TRUSTED = 20_000  # most trusted texts that the target is estimated from
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

_SYMBOL = np.isin(np.arange(256), list(b"[#*$%&|<>]"[1:-1]))
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _buckets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every word and word pair, in a table of ``size`` buckets."""
    pairs, first = ngrams(w, 2)
    hashes = np.concatenate([w.hash, pairs])
    return (hashes % np.uint64(size)).astype(np.int64), np.concatenate([w.text, w.text[first]])


def fit(df: DataFrame, text: str = "text", trusted: str = "trusted") -> np.ndarray:
    """The log ratio of target to corpus probability of every bucket.

    ``trusted`` marks the rows of the target; null counts as false. Without any
    trusted text all ratios are 0, and no text is rejected for its score.
    """

    n_bytes = int(df.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0)
    size = min(max(1 << (n_bytes // BUCKET_BYTES).bit_length(), LEAST_BUCKETS), MOST_BUCKETS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, size), np.int64)  # of the corpus and of the target
        for batch in batches:
            flags = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                bucket, owner = _buckets(words(block), size)
                table[0] += np.bincount(bucket, minlength=size)
                table[1] += np.bincount(bucket[flags[owner + block.first]], minlength=size)
        parts = [table[:, at : at + _SLICE].astype(np.int32).tobytes() for at in range(0, size, _SLICE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[at] = total.get(at, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["slice", "counts"])

    kind = "slice int, counts binary"
    counted = df.select(F.col(f"`{text}`"), F.col(f"`{trusted}`").cast("boolean"))
    table = np.zeros((2, size))
    for row in counted.mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():  # one row for each slice
        table[:, row.slice * _SLICE : (row.slice + 1) * _SLICE] = np.frombuffer(row.counts, np.int64).reshape(2, -1)
    corpus, target = table
    if not target.any():
        return np.zeros(size, np.float32)
    # The same prior mass on both sides: an n-gram that is rare everywhere tells nothing.
    prior = PRIOR / corpus.sum()
    return (np.log(target / target.sum() + prior) - np.log(corpus / corpus.sum() + prior)).astype(np.float32)


def _form(block: Block, w: Words) -> list[np.ndarray]:
    """The figures of ``_FIGURES`` for every text of a block."""
    n, data = len(block), block.data
    owner = np.repeat(np.arange(n), np.diff(block.offsets))
    characters = ~SPACE[data] & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 0x0A)
    start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 0x0A)
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[worded], end[worded]
    line_text = owner[start]
    distinct = np.unique(np.stack([line_text.astype(np.uint64), range_hashes(data, start, end)]), axis=1)[0].astype(np.int64) if len(start) else line_text
    repeated_lines = np.bincount(line_text, minlength=n) - np.bincount(distinct, minlength=n)

    runs, first = ngrams(w, WINDOW)
    covered = np.zeros(len(w.hash) + 1, np.int64)
    if len(runs):
        order = np.lexsort((runs, w.text[first]))
        same = (runs[order][1:] == runs[order][:-1]) & (w.text[first][order][1:] == w.text[first][order][:-1])
        twice = np.zeros(len(runs), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(covered, first[twice], 1)
        np.add.at(covered, first[twice] + WINDOW, -1)
    repeated = w.text[np.cumsum(covered[:-1]) > 0]
    return [w.counts, np.bincount(owner[characters], minlength=n), np.bincount(owner[_SYMBOL[data]], minlength=n), repeated_lines, np.bincount(repeated, minlength=n)]


def judge(df: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Adds the form figures, ``ratio``, ``base_failed`` and ``kept`` to every row.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in 5-word runs found twice or more in the text);
    - ``ratio``: average log ratio of the text's n-grams, 0 without words;
    - ``base_failed``: fewer than 10 words, or over 20 % repeated words;
    - ``kept``: not failed, and ``ratio`` reaches the threshold.

    Null and empty texts have no words and fail. Input columns with these names
    are replaced.
    """

    shared = df.sparkSession.sparkContext.broadcast(ratios)

    def work(column: pa.Array) -> list[pa.Array]:
        ratios = shared.value
        figures, ratio = [[np.empty(0, np.int64)] for _ in _FIGURES], [np.empty(0)]
        for block in blocks(column):
            w = words(block)
            for out, values in zip(figures, _form(block, w)):
                out.append(values)
            bucket, owner = _buckets(w, len(ratios))
            total, n = np.bincount(owner, ratios[bucket], len(block)), np.bincount(owner, minlength=len(block))
            ratio.append(total / np.maximum(n, 1))
        return [*(pa.array(np.concatenate(x).astype(np.int64)) for x in figures), pa.array(np.concatenate(ratio))]

    fields = {**dict.fromkeys(_FIGURES, "long"), "ratio": "double"}
    df = with_fields(df, struct_udf(fields, work)(F.col(f"`{text}`")), list(fields))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def fit_to_labels(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fits the ratios with documents labelled as good quality for the target, ``TRUSTED`` of them at most."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED).withColumn("trusted", F.lit(True))
    return fit(documents.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left"))


def quality_job(spark, tables: str) -> DataFrame:
    """The figures and the verdict of every document."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    ratios = fit_to_labels(documents, read_table(spark, tables, "labels"))
    return judge(documents, ratios).drop("text")

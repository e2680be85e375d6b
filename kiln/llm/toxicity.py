"""Toxicity scores from subword-bag embeddings under a linear softmax.

Every word is the average of the vectors of its character n-grams (3 to 5
bytes, with word-boundary marks) and of the word itself, hashed to a fixed
table. A window of consecutive words is the average of its words, and a softmax
over two classes scores it; a text is as toxic as its most toxic window, so a
single insult counts as much in a long text as in a short one. Vectors and
softmax are trained together in numpy until the loss settles. A penalty on long
vectors keeps the model from learning single texts by their rare words. A
misspelt insult that no training text holds still shares most n-gram vectors
with the spelling that one did.

Training runs in one process and reads at most ``SAMPLE`` labelled texts, by
default; scoring reads every text in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import SPACE, Words, blocks, mix, struct_udf, with_fields, words
from kiln.session import read_table

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
WINDOW = 2  # an insult is a word or two; more words around it would dilute it
DIMENSIONS = 8
SAMPLE = 10_000
TOXIC_WEIGHT = 4.0  # of a toxic text in the loss, as toxic texts are rare
PENALTY = 1e-5
WARM_UP = 40  # steps on whole texts
SETTLING, SETTLED = 100, 0.003  # training ends when so many steps lower the mean loss by less than this
THRESHOLD = 0.3

_ASCII = np.arange(256)
# Letters and all bytes of non-ASCII characters form words; digits too, for spellings like "id10t".
_BETWEEN = SPACE | ((_ASCII < 128) & ~np.isin(_ASCII, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")))


@dataclass
class Model:
    """The trained softmax, folded into one number per bucket: a word's logit is their average."""

    weights: np.ndarray
    bias: float


def _subwords(data: np.ndarray, start: np.ndarray, end: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of each word, concatenated, and how many each word has."""
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length + 2)])
    text = np.full(offsets[-1], ord("<"), np.uint64)
    text[offsets[1:] - 1] = ord(">")
    inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(offsets[:-1] + 1, length) + inner] = data[np.repeat(start, length) + inner]
    owner = np.repeat(np.arange(len(start)), length + 2)
    found, owners = [whole % np.uint64(BUCKETS)], [np.arange(len(start))]
    for n in SIZES:
        if len(text) < n:
            continue
        value = np.full(len(text) - n + 1, n, np.uint64)
        for k in range(n):
            value = (value << np.uint64(8)) | text[k : len(text) - n + 1 + k]
        inside = owner[: len(value)] == owner[n - 1 :]
        found.append(mix(value[inside]) % np.uint64(BUCKETS))
        owners.append(owner[: len(value)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.bincount(owners, minlength=len(start))


def _distinct(column: pa.Array):
    """Every block's words, with each distinct word's subwords worked out once per block."""
    for block in blocks(column):
        w = words(block, lower=True, between=_BETWEEN)
        _, at, code = np.unique(w.hash, return_index=True, return_inverse=True)
        lowered = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data)
        yield block, w, code, w.hash[at], *_subwords(lowered, w.start[at], w.end[at], w.hash[at])


def _window_scores(w: Words, word_scores: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest window average of each text that has words: (text, average, first word of the window).

    A text shorter than a window is one window.
    """
    sums = np.concatenate([[0.0], np.cumsum(word_scores)])
    last = np.cumsum(w.counts)
    first = np.arange(len(word_scores))
    room = np.minimum(WINDOW, last[w.text] - first)
    whole = np.minimum(WINDOW, w.counts[w.text])
    value = np.where(room == whole, (sums[first + room] - sums[first]) / whole, -np.inf)
    has = np.flatnonzero(w.counts)
    begin = (last - w.counts)[has]
    best = np.maximum.reduceat(value, begin) if len(has) else np.empty(0)
    hit = np.flatnonzero(value == np.repeat(best, w.counts[has]))
    _, at = np.unique(w.text[hit], return_index=True)
    return has, best, hit[at]


def train(texts: list[str], toxic: np.ndarray, steps: int = 1_000, rate: float = 0.02, seed: int = 7) -> Model:
    """Trains subword vectors and the softmax together, by Adam; every step reads one block of texts.

    The first steps use the average of the whole text, which finds the telling
    words; later ones use each text's most toxic window, until the loss settles
    or ``steps`` are over. Toxic texts weigh more, so scores lie above the plain
    probability. Without both classes the model gives every text the share of
    toxic texts.
    """
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
    prior = float(np.log(share / (1 - share)))
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS), prior)
    batches = []
    for block, w, code, _, subwords, counts in _distinct(pa.array(texts, pa.string())):
        if len(code):
            # All batches stay in memory, so only what a step needs is kept, in 32 bits.
            code = code.astype(np.int32)
            w = Words(code, code, w.text.astype(np.int32), code, w.counts)
            batches.append((w, code, subwords.astype(np.int32), counts, np.cumsum(counts) - counts, toxic[block.first : block.first + len(block)] > 0))
    if not batches:
        return Model(np.zeros(BUCKETS), prior)

    random = np.random.default_rng(seed)
    parts = {"vectors": random.normal(0, 0.1, (DIMENSIONS, BUCKETS)), "softmax": random.normal(0, 0.5, DIMENSIONS), "bias": np.array([prior])}
    parts = {k: v.astype(np.float32) for k, v in parts.items()}
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parts.items()}
    losses: list[float] = []
    span = -(-SETTLING // len(batches)) * len(batches)  # whole passes over the texts
    for step in range(steps):
        if step >= WARM_UP + 2 * span and np.mean(losses[-2 * span : -span]) - np.mean(losses[-span:]) < SETTLED:
            break
        w, code, subwords, counts, begin, target = batches[step % len(batches)]
        vectors, softmax = parts["vectors"], parts["softmax"]
        # A word's logit is linear in its vector, so the vectors are folded before they are averaged.
        scores = np.add.reduceat((softmax @ vectors)[subwords], begin) / counts
        if step < WARM_UP:
            has = np.flatnonzero(w.counts)
            start, length = (np.cumsum(w.counts) - w.counts)[has], w.counts[has]
        else:
            has, _, start = _window_scores(w, scores[code], len(target))
            length = np.minimum(WINDOW, w.counts[has])
        picked = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        bag = np.repeat(np.arange(len(has)), length)
        logit = np.bincount(bag, scores[code[picked]]) / length + parts["bias"][0]
        weight = np.where(target[has], TOXIC_WEIGHT, 1.0)
        weight /= weight.sum()
        losses.append(float(weight @ np.logaddexp(0, np.where(target[has], -logit, logit))))
        error = (1 / (1 + np.exp(-logit)) - target[has]) * weight
        pull = np.bincount(code[picked], (error / length)[bag], minlength=len(counts))
        # Only the words of the picked windows pull on their subwords.
        pulled = np.flatnonzero(pull)
        size = counts[pulled]
        at = np.repeat(begin[pulled] - np.cumsum(size) + size, size) + np.arange(size.sum())
        pull = np.bincount(subwords[at], np.repeat(pull[pulled] / size, size), minlength=BUCKETS).astype(np.float32)
        gradient = {"softmax": vectors @ pull, "bias": np.array([error.sum()], np.float32), "vectors": softmax[:, None] * pull + np.float32(PENALTY) * vectors}
        for k, g in gradient.items():
            first, second = moment[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            parts[k] -= rate * (first / (1 - 0.9 ** (step + 1))) / (np.sqrt(second / (1 - 0.99 ** (step + 1))) + 1e-9)
    return Model((parts["softmax"] @ parts["vectors"]).astype(float), float(parts["bias"][0]))


def score_texts(model: Model, column: pa.Array) -> np.ndarray:
    """The score of every text, 0 to 1; a text without words gets the model's bias alone."""
    logits = np.zeros(len(column))
    for block, w, code, _, sub, n in _distinct(column):
        if len(code):
            scores = np.add.reduceat(model.weights[sub], np.cumsum(n) - n) / n
            has, best, _ = _window_scores(w, scores[code], len(block))
            logits[block.first + has] = best
    return 1 / (1 + np.exp(-(logits + model.bias)))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Trains on at most ``sample`` rows of (text, toxic 0/1), taken in the order of a hash of the text.

    Rows with a null label are left out; a null text counts as empty.
    """
    rows = labelled.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    rows = rows.orderBy(F.xxhash64("text"), "toxic").limit(sample).collect()
    texts, toxic = [r.text for r in rows], np.array([int(r.toxic) for r in rows], int)
    del rows
    return train(texts, toxic)


def score(df: DataFrame, model: Model, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``score`` (0 to 1, higher for more toxic texts) and ``predicted`` (1 from the threshold on).

    Null and empty texts get the model's bias alone. Equal texts get equal
    scores. Input columns with these two names are replaced.
    """

    def work(column: pa.Array) -> list[pa.Array]:
        value = score_texts(model, column)
        return [pa.array(value, pa.float64()), pa.array((value >= threshold).astype(np.int32))]

    return with_fields(df, struct_udf({"score": "double", "predicted": "int"}, work)(F.col(f"`{text}`")), ["score", "predicted"])


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the fold of documents that no training reads, by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def toxicity_job(spark, tables: str) -> DataFrame:
    """Scores every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out(F.col("doc_id"), 4, 2)).where("toxic IS NOT NULL")
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE)
    model = fit(documents.join(F.broadcast(chosen), "doc_id"))
    scored = score(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")

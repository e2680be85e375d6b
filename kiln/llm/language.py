"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of one fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, worked out by a forward pass over its bytes; a text's is the product
over its words. Piece probabilities are learned by expectation maximisation
over the same lattice, so no single segmentation is ever preferred.

Equal words share one lattice: a batch works out each distinct word once.
Words are lower-cased runs of letters of any length. Usual ones are worked out
side by side; one of over ``LONGEST_WORD`` bytes, such as a sentence in a script
without spaces, by itself. Only usual words take part in learning.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.text import blocks, mix, struct_udf, with_fields, words
from kiln.llm.toxicity import held_out
from kiln.session import read_table

SAMPLE = 1_000  # most training texts per language
LONGEST_WORD = 24  # bytes, with the space before it
UNKNOWN = "und"
_CHUNK = 1 << 15
_BYTES = np.arange(256)
_BETWEEN = (_BYTES < 128) & ~(((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)))


class Vocabulary:
    """Pieces of a rank file as a hash table that looks up many byte strings at once.

    A piece that begins with a space stands at the start of a word.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pieces = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
        pieces = sorted(p for p in pieces if not any(_BETWEEN[b] for b in p[p[:1] == b" " :]))
        pieces += [bytes([b]) for b in range(256) if bytes([b]) not in set(pieces)]
        self.size, self.longest = len(pieces), max(map(len, pieces))
        keys = np.array([self.key(p) for p in pieces], np.uint64)
        ids, self.levels = np.arange(len(pieces)), []
        while len(ids):  # pieces that meet in a slot move on to the next table
            shift = np.uint64(44 - 8 * len(self.levels))
            slot = ((keys[ids] >> shift) & np.uint64((1 << 20) - 1)).astype(np.int64)
            _, first = np.unique(slot, return_index=True)
            table = np.full(1 << 20, -1, np.int32)
            table[slot[first]] = ids[first]
            self.levels.append((shift, table))
            ids = np.delete(ids, first)
        self.keys = np.append(keys, 0)

    @staticmethod
    def key(piece: bytes) -> int:
        h = np.zeros(1, np.uint64)
        for byte in piece:
            h = Vocabulary.longer(h, np.array([byte]))
        return int(mix(h)[0])

    @staticmethod
    def longer(h: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return h * np.uint64(0x100000001B3) + byte.astype(np.uint64) + np.uint64(1)

    def find(self, h: np.ndarray) -> np.ndarray:
        """The piece of every hash, -1 where there is none."""
        keys, found = mix(h), np.full(len(h), -1, np.int32)
        for shift, table in self.levels:
            at = table[((keys >> shift) & np.uint64((1 << 20) - 1)).astype(np.int64)]
            found = np.where(self.keys[at] == keys, at, found)
        return found

    def lattice(self, text: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Every occurrence of a piece in the words: (from, to, words, pieces), by rising start.

        ``text`` has one word a row, padded; rows are sorted by falling length.
        """
        for start in range(text.shape[1]):
            h = np.zeros(len(text), np.uint64)
            for end in range(start + 1, min(start + self.longest, text.shape[1]) + 1):
                n = int(np.searchsorted(-length, -end, "right"))
                if not n:
                    break
                h = self.longer(h[:n], text[:n, end - 1])
                piece = self.find(h)
                hit = np.flatnonzero(piece >= 0)
                if len(hit):
                    yield start, end, hit, piece[hit]


@dataclass
class Model:
    vocabulary: Vocabulary
    languages: list[str]
    probability: np.ndarray  # piece by language


def _word_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Distinct usual words of a column, longest first, and every use of one.

    Returns padded bytes, lengths, for each use of a word its text and the
    word's row, and the long words with their texts. A space before each word
    marks its start.
    """
    texts, hashes, found, long = [], [], [], []
    for block in blocks(pc.utf8_lower(column)):
        w = words(block, between=_BETWEEN)
        usual = w.end - w.start < LONGEST_WORD
        for k in np.flatnonzero(~usual).tolist():
            long.append((int(w.text[k]) + block.first, np.append(np.uint8(0x20), block.data[w.start[k] : w.end[k]])))
        start, end, owner, h = (x[usual] for x in (w.start, w.end, w.text, w.hash))
        h, at, inverse = np.unique(h, return_index=True, return_inverse=True)
        padded = np.zeros((len(at), LONGEST_WORD), np.uint8)
        padded[:, 0] = 0x20
        length = (end - start)[at]
        inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        padded[np.repeat(np.arange(len(at)), length), inner + 1] = block.data[np.repeat(start[at], length) + inner]
        texts.append((owner + block.first, h[inverse]))
        hashes.append(h)
        found.append((padded, length + 1))
    if not texts:
        return np.zeros((0, LONGEST_WORD), np.uint8), *[np.empty(0, np.int64)] * 3, long
    h, at = np.unique(np.concatenate(hashes), return_index=True)
    text, length = np.concatenate([p for p, _ in found])[at], np.concatenate([n for _, n in found])[at]
    order = np.argsort(-length, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    owner = np.concatenate([t for t, _ in texts])
    word = rank[np.searchsorted(h, np.concatenate([x for _, x in texts]))]
    return text[order], length[order], owner, word, long


def long_word(model: Model, word: np.ndarray) -> np.ndarray:
    """The log probability of one word of any length in every language, summed over all its segmentations."""
    starts, sizes, pieces = [], [], []
    h = np.zeros(len(word), np.uint64)
    for size in range(1, min(model.vocabulary.longest, len(word)) + 1):
        h = model.vocabulary.longer(h[: len(word) - size + 1], word[size - 1 :])
        piece = model.vocabulary.find(h)
        hit = np.flatnonzero(piece >= 0)
        starts.append(hit)
        sizes.append(np.full(len(hit), size))
        pieces.append(piece[hit])
    start, size, piece = map(np.concatenate, (starts, sizes, pieces))
    order = np.argsort(start, kind="stable")
    bounds = np.searchsorted(start[order], np.arange(len(word) + 1)).tolist()
    ends, chance = (start + size)[order], model.probability[piece[order]]
    alpha, log = np.zeros((len(word) + 1, len(model.languages))), 0.0
    alpha[0] = 1
    for at in range(len(word)):
        most = alpha[at].max()
        if 0 < most < 1e-100:  # keeps the figures within the range of doubles
            alpha[at : at + model.vocabulary.longest + 1] /= most
            log += math.log(most)
        here = slice(bounds[at], bounds[at + 1])
        alpha[ends[here]] += alpha[at] * chance[here]  # each piece from here ends elsewhere
    return np.log(np.maximum(alpha[-1], 1e-300)) + log


def _forward(model: Model, text: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, list]:
    """Probability of every prefix of every word in every language, and the lattice."""
    alpha = np.zeros((text.shape[1] + 1, len(text), len(model.languages)))
    alpha[0] = 1
    edges = []
    for start, end, row, piece in model.vocabulary.lattice(text, length):
        alpha[end][row] += alpha[start][row] * model.probability[piece]
        edges.append((start, end, row, piece))
    return alpha, edges


def train(texts: list[str], languages: list[str], path: str, rounds: int = 3) -> Model:
    """Learns the piece probabilities of every language from labelled texts."""
    vocabulary, known = Vocabulary(path), sorted(set(languages))
    code = np.searchsorted(known, languages)
    text, length, owner, word, _ = _word_matrix(pa.array(texts, pa.string()))
    uses = np.bincount(word * len(known) + code[owner], minlength=len(text) * len(known)).reshape(len(text), -1).astype(float)
    model = Model(vocabulary, known, np.full((vocabulary.size, len(known)), 1 / vocabulary.size))
    for _ in range(rounds):
        expected = np.full((vocabulary.size, len(known)), 0.01)
        for at in range(0, len(text), _CHUNK):
            rows = slice(at, at + _CHUNK)
            alpha, edges = _forward(model, text[rows], length[rows])
            total = alpha[length[rows], np.arange(len(alpha[0]))]
            beta = np.zeros_like(alpha)
            beta[length[rows], np.arange(len(alpha[0]))] = uses[rows] / np.maximum(total, 1e-300)
            for start, end, row, piece in reversed(edges):
                through = model.probability[piece] * beta[end][row]
                beta[start][row] += through
                share = alpha[start][row] * through
                for k in range(len(known)):
                    expected[:, k] += np.bincount(piece, share[:, k], minlength=vocabulary.size)
        model.probability = expected / expected.sum(0)
    return model


def classify(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of every text (-1 without a letter) and its posterior probability."""
    text, length, owner, word, long = _word_matrix(column)
    logs = np.zeros((len(text), len(model.languages)))
    for at in range(0, len(text), _CHUNK):
        rows = slice(at, at + _CHUNK)
        alpha, _ = _forward(model, text[rows], length[rows])
        logs[rows] = np.log(np.maximum(alpha[length[rows], np.arange(len(alpha[0]))], 1e-300))
    total = np.stack([np.bincount(owner, logs[word, k], len(column)) for k in range(len(model.languages))], 1).astype(float)
    for i, content in long:
        total[i] += long_word(model, content)
    best = total.argmax(1)
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    # ASCII letters make a word; of the texts with other words only, those without any letter are told apart here.
    lettered = np.bincount(owner, (text[:, 1:] - np.uint8(97) < 26).any(1)[word], len(column)) > 0
    lettered[[i for i, content in long if (content[1:] - np.uint8(97) < 26).any()]] = True
    for i in np.flatnonzero(~lettered).tolist():
        lettered[i] = any(map(str.isalpha, column[i].as_py() or ""))
    return np.where(lettered, best, -1), np.where(lettered, score, 0.0)


def fit(labelled: DataFrame, path: str) -> Model:
    """Trains on rows of (text, lang) without null in either; the caller bounds their number."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").collect()
    rows.sort(key=lambda r: (r.lang, r.text))
    return train([r.text for r in rows], [r.lang for r in rows], path)


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (posterior probability) to every row.

    Null texts and texts without a letter are ``und`` with score 0; ties go to
    the language first in the alphabet. Input columns with these two names are
    replaced.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def work(column: pa.Array) -> list[pa.Array]:
        if not model.languages:
            return [pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))]
        best, score = classify(model, column)
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return with_fields(df, struct_udf({"lang_pred": "string", "score": "double"}, work)(F.col(f"`{text}`")), ["lang_pred", "score"])


def language_job(spark, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Predicts the language of every document; a fifth of the documents is held out from training."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 5, 0)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = documents.where(~out & F.col("lang").isNotNull()).select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("n") <= SAMPLE).select("doc_id").distinct()
    model = fit(documents.where(~out).join(F.broadcast(chosen), "doc_id", "left_semi"), path)
    return identify(documents.select("doc_id", "text"), model).select("doc_id", out.alias("held_out"), "lang_pred", "score")

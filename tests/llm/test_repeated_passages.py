"""Repeated passages against a count of all windows. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from kiln.llm import repeated_passages
from kiln.llm.text import blocks, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(documents, length=35):
    split = [(i, WORD.findall(t or "")) for i, t in documents]
    windows = Counter(tuple(w[p : p + length]) for _, w in split for p in range(len(w) - length + 1))
    for i, w in split:
        gone = {k for p in range(len(w) - length + 1) if windows[tuple(w[p : p + length])] > 1 for k in range(p, p + length)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        yield i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest(), left


@pytest.fixture(scope="module")
def documents():
    """Copies, edited copies, shared passages of 34 to 60 words, and texts that repeat themselves."""
    r = random.Random(3)

    def prose(n, size=500):
        return [f"w{r.randrange(size)}" for _ in range(n)]

    base = prose(300)
    texts = [None, "", " \n", "one", " ".join(base), " ".join(base), "  ".join(base[:200]) + " ", "x " * 500, "x\t" * 34, "a b " * 120, " ".join(prose(40) * 3)]
    for k in range(12):
        edited = list(base)
        for _ in range(k % 6 + 1):
            edited[r.randrange(len(edited))] = "edit"
        texts.append(" ".join(edited))
    for size in (34, 35, 36, 40, 60):
        passage = prose(size)
        texts += [" ".join(prose(r.randrange(50)) + passage + prose(r.randrange(50))) for _ in range(3)]
    texts += [" ".join(prose(100, 3)) for _ in range(5)] + [" ".join(prose(100)) for _ in range(5)]
    return list(enumerate(texts)) + [(None, texts[4]), (90, texts[-1]), (90, texts[-1]), (91, texts[-2])]


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_repeated_passages_go_everywhere(spark, documents, batch):
    frame = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, n_words string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = repeated_passages.remove_repeated(frame).drop("text").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = list(plain(documents))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert sum(e[2] > 0 for e in expected) > 20


def test_an_empty_table_stays_empty(spark):
    assert repeated_passages.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_windows_have_equal_symbols():
    r = random.Random(8)
    for turn in range(60):
        passage = [r.choice("abcdefgh" if turn % 2 else "ab") for _ in range(35)]
        texts = [" ".join([r.choice("abc") for _ in range(r.randrange(30))] + passage + [r.choice("abc") for _ in range(r.randrange(30))]) for _ in range(4)]
        at = [len(t.split()) for t in texts]
        symbols = []
        for block in blocks(pa.array(texts)):
            text, first, windows, symbol, _ = repeated_passages.stretches(words(block))
            for k, t in enumerate(texts):
                start = next(p for p in range(at[k] - 34) if t.split()[p : p + 35] == passage)
                symbols.append(symbol[(text == k) & (first <= start) & (start < first + windows)].tolist())
        assert len(symbols[0]) == 1 and all(s == symbols[0] for s in symbols)

"""Ranked search against scores worked out one by one. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from kiln.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(documents, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scored = []
        for i, tf in counts:
            m = 25 + 75 * tf.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in terms(text) if tf[t])
            if score:
                scored.append((-score, i is not None, i or 0, i))
        yield from ((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1))


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(11)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "ß3", "don", "naïve"]
    rare = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(r.choices(vocabulary, rare, k=r.choice([1, 5, 30, 200]))) for _ in range(300)]
    texts += [None, "", " .,;!", "Don't W1-W2_w3", "w1 " * 5000] + [texts[0]] * 40
    documents = list(enumerate(texts)) + [(None, texts[3]), (3, texts[3])]
    items = [(k, " ".join(r.choices(vocabulary, k=r.randint(1, 20)))) for k in range(25)]
    items += [(50, None), (51, "?!"), (52, "unseen words"), (53, "w1 w1 w2 unseen"), (54, texts[0]), (None, "naïve É"), (53, "w7")]
    return documents, items


def test_ranks_match_plain_scores(spark, corpus):
    documents, items = corpus
    docs = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(4)
    expected = sorted(plain_ranks(documents, items), key=repr)
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    assert sorted(map(tuple, search.rank(docs, queries).collect()), key=repr) == expected
    assert sorted(map(tuple, search.rank(docs, queries, block_text=300).collect()), key=repr) == expected


def test_empty_tables(spark, corpus):
    documents, items = corpus
    docs, queries = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert search.rank(docs.limit(0), queries).collect() == search.rank(docs, queries.limit(0)).collect() == []


def test_texts_are_counted_in_terms(spark, corpus):
    documents, items = corpus
    found = search.Queries([t or "" for _, t in items])
    counted = search.term_counts(spark.createDataFrame(documents, "doc_id long, text string"), found.terms)
    assert {r.doc_id: r.n for r in counted.collect() if r.doc_id is not None} == {i: len(terms(t)) for i, t in documents if i is not None}

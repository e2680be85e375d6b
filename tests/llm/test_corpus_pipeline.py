"""What every stage of the corpus pipeline keeps, drops and changes. All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from kiln.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(4, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Tables for the stages: labels and a benchmark of two items."""
    path = run_dir(spark, "pipeline-test")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    items = [(1, prose(900, 20)), (2, None), (3, "who was it")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts], SCHEMA).repartition(3)


def kept(df):
    return sorted((r.doc_id is not None, r.doc_id or 0) for r in df.select("doc_id").collect())


def ids(*found):
    return sorted((i is not None, i or 0) for i in found)


def test_quality_rules_drop_empty_and_repetitive_texts(spark, folder):
    texts = [(k, prose(k, 60)) for k in range(40)] + [(50, None), (51, ""), (52, "too short"), (53, "over and over again now " * 20), (39, prose(39, 60))]
    done = corpus_pipeline.keep_good(spark, table(spark, texts), folder)
    assert kept(done) == ids(*range(40), 39) and done.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_one_document_of_each_near_duplicate_group_stays(spark, folder):
    texts = [(7, prose(1, 80)), (3, prose(1, 80) + " end"), (5, prose(2, 80)), (8, None), (9, None), (None, "no id here"), (6, "")]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), folder)) == ids(3, 5, 8, 9, None, 6)


def test_passages_of_fifty_words_are_cut_from_every_document(spark, folder):
    passage = prose(5, 50)
    texts = [(k, f"{prose(10 + k, 30)} {passage} {prose(20 + k, 30)}") for k in range(3)] + [(4, prose(30, 80)), (5, None), (6, prose(31, 20)), (7, prose(31, 20))]
    done = {r.doc_id: r for r in corpus_pipeline.cut_repeated_text(spark, table(spark, texts), folder).collect()}
    for k in range(3):
        assert passage[20:-20] not in done[k].text and done[k].text.startswith(prose(10 + k, 29)) and done[k].n_chars == len(done[k].text)
    assert (done[4].text, done[5].text, done[6].text, done[5].n_chars) == (texts[3][1], None, prose(31, 20), None)


def test_documents_with_benchmark_items_go(spark, folder):
    texts = [(1, f"{prose(1, 9)} {prose(900, 20).upper()} {prose(2, 9)}"), (2, prose(3, 40)), (3, "So who was it?"), (4, None), (5, "")]
    assert kept(corpus_pipeline.drop_leaks(spark, table(spark, texts), folder)) == ids(2, 4, 5)


def test_tokens_decode_to_the_text(spark, folder):
    done = corpus_pipeline.encode(spark, table(spark, [(1, "Grün & blau\n"), (2, None), (2, None), (3, "")]), folder).collect()
    assert all(r.exact for r in done) and sorted((r.doc_id, r.n_tokens > 0) for r in done) == [(1, True), (2, False), (2, False), (3, False)]


def test_stages_pass_on_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).collect() == []

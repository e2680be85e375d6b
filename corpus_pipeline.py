"""Prepares raw documents for language-model training, in five stages.

Every stage reads what the one before it kept and is stored as Parquet before
the next begins, so that a lost executor repeats a part of one stage at most.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, decontaminate, near_duplicates, quality, repeated_text
from kiln.session import read_table, run_dir

PASSAGE_BYTES = 200  # 50 words are seldom shorter


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, null and empty texts among them.

    Equal texts stay or go together.
    """
    ratios = quality.fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    return quality.judge(docs, ratios).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id.

    Rows with one id stay or go together; rows without an id stay.
    """
    others = near_duplicates.group(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of some 50 words that occur more than once out of the texts; every document stays.

    All copies of a passage go, also those of repeated rows. Null texts stay null.
    """
    cut = repeated_text.remove_repeated(docs, length=PASSAGE_BYTES).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept_text")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item. Null and empty texts hold none; equal texts stay or go together."""
    found = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every document; ``exact`` says that they decode to the text.

    Null and empty texts have no tokens; repeated rows are encoded each.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks)
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents of a folder of tables through all stages."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Prepare a corpus for training: filter, remove duplicates, mix sources and pack sequences.

Each stage takes (spark, docs, folder of tables) and returns what the next one
reads. All but the last return documents with the columns they came with. Each
row is a document of its own, also if its doc_id is null or repeats.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from rolodex.llm.tables import read_table, with_row_key
from rolodex.runtime import stored


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that `judge` keeps. It reads a key of each row, in the order of doc_id, in place of doc_id."""
    keyed = with_row_key(docs, "_row")
    verdicts = judge(keyed.withColumn("doc_id", F.col("_row")).select(docs.columns))
    return keyed.join(verdicts.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _kept(docs, quality.judged)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of identical texts; null counts as smallest."""
    return _kept(docs, exact_duplicates.exact_duplicates)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates; null counts as smallest."""
    return _kept(docs, near_duplicates.near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences, with the word tokenizer of TOKENIZER_DIR."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near-duplicate removal", keep_one_of_similar_texts),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table, writing each result before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

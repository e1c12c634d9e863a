"""Prepares a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; the result is
written as Parquet and read again before the next one starts, so a lost
executor costs no more than the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_copies import drop_copies
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.piece_encoding import encode_documents
from ledgerline.llm.quality_rules import keep_good
from ledgerline.llm.source_mix import by_turns, repeat_documents
from ledgerline.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for prose."""
    return keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their shares of the words."""
    return repeat_documents(docs, by_turns([3, 1, 2]), 1.5)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its text as decoding gives it back."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [("quality rules", quality), ("exact dedup", exact_duplicates), ("near dedup", near_duplicates),
          ("source mix", mix), ("token encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

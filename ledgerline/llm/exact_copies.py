"""Exact de-duplication of texts that stays even when one text fills much of the corpus.

Equal texts are combined three times, each time comparing the whole text:
inside every map task, then among the tasks that share a salt, then over the
salts. A text repeated a billion times so costs one row per task in the first
shuffle and one row per salt in the second; no task ever sees its copies.

A null text counts as empty. Of equal texts, the row with the largest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

SALTS = 16


def _combine(rows: DataFrame, first: list[Column], again: list[Column]) -> DataFrame:
    """Group ``rows`` by their column ``text``, by salt and then over the salts."""
    salted = rows.groupBy("text", F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt")).agg(*first)
    return salted.groupBy("text").agg(*again)


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, copies included, saying which row of its group stays.

    Returns ``id_col``, ``keep_id`` (the largest id among the rows of the same
    text), ``group_size``, ``kept`` and ``text_sha256``. Null ids lose against
    any other; rows that repeat the winning id are all marked as kept, as the
    id cannot tell them apart (``drop_copies`` leaves one of them). An empty
    table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    groups = _combine(rows, [F.max("id").alias("keep_id"), F.count("*").alias("n")],
                      [F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")])
    # Only repeated texts need looking up. They are written so that the join
    # below reads two plain shuffles, whose hot partitions Spark can split.
    folder = new_work_dir(docs.sparkSession, "copies")
    (groups.where("group_size > 1").select(F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
     .write.parquet(folder))
    repeated = docs.sparkSession.read.parquet(folder)
    return (rows.select("id", F.sha2("text", 256).alias("text_sha256"))
            .join(repeated, F.col("text_sha256") == F.col("digest"), "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("digest").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    All columns come back unchanged. Among rows that share text and id, the
    one whose other values hash highest stays, so reruns agree.
    """
    others = [c for c in docs.columns if c != text_col]
    quoted = [F.col(f"`{c}`") for c in others]
    rows = docs.select(
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.struct(F.col(id_col).alias("id"), F.xxhash64(*quoted).alias("tie"),
                 F.col(text_col).isNotNull().alias("had_text")).alias("rank"),
        F.struct(*quoted).alias("row"))
    best = [F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")]
    kept = _combine(rows, best, best)
    return kept.select(*[F.when(F.col("rank.had_text"), F.col("text")).alias(c) if c == text_col
                         else F.col(f"row.`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return label_copies(spark.read.parquet(f"{tables}/documents.parquet"))

"""Counting tokens without keeping them.

Texts reach Python in Arrow batches, cut to a few megabytes each, and only
lengths go back. A text is split where no token can cross: before a space that
follows something other than white space. The tokenizer then sees each distinct
piece once, in calls balanced by bytes; most pieces of running text are words
that it has met before. The sum over a text's pieces is exactly the count for
the whole text, and a text of any length takes no more memory than its pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import Memo, slices

CALL_BYTES = 1 << 20
SAFE = re.compile(r"(?<=\S)(?= )")
NOT_ALL_SAFE = re.compile(r"\s |^ ")


def pieces(text: str) -> list[str]:
    """A text cut before every space that does not follow white space."""
    if NOT_ALL_SAFE.search(text):
        return SAFE.split(text)
    first, *others = text.split(" ")
    return [first, *[" " + word for word in others]]


@lru_cache(maxsize=2)
def _counter(model: bytes):
    """A function giving the token counts of a list of strings, and its memory of pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return (lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), Memo()


def lengths(texts: list[str | None], model: bytes) -> list[int]:
    """Token counts of some texts; null counts as empty."""
    count, known = _counter(model)
    known.trim()
    cut = [pieces(text) if text else [] for text in texts]
    new = list({piece for one in cut for piece in one if piece not in known})
    start = size = 0
    for end, piece in enumerate(new, 1):
        size += len(piece)
        if size >= CALL_BYTES or end == len(new):
            known.update(zip(new[start:end], count(new[start:end])))
            start, size = end, 0
    return [sum(map(known.__getitem__, one)) for one in cut]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``model_path`` is a tokenizer file in JSON that cuts words at spaces, as
    byte-level ones do. No special tokens are added; their strings inside a text
    count as the tokenizer takes them. Null and empty texts give 0. Repeated
    rows are counted alike, extra columns are left out.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            counts = pa.array(lengths(rows.column(2).to_pylist(), model.value), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), counts], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1024 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)

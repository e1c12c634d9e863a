"""Keeping the first row per key under an explicit order.

Which row is "first" is always stated by order columns, never left to the
storage order of a shuffle, so the result does not depend on how the input
is split. Spark plans ``row_number() == 1`` with a group limit applied on
both sides of the shuffle: each map task keeps only its best row per key
before anything crosses the network, so a key repeated millions of times
(a feed re-sending copies) reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key value: the first by ``order`` (nulls first).

    Rows with a null key form one group, as a keyed de-duplication would
    treat them; values are never combined across rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(window))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def dedup_by_priority(stacked: DataFrame) -> DataFrame:
    """One row per transaction id from the stacked feeds.

    The row with the smallest ``source_rank`` wins, then the smallest
    ``position`` (the database extract has no position; its repeats are
    identical copies, so their tie does not matter).
    """
    return first_per_key(stacked, "transaction_id",
                         [F.col("source_rank").asc(), F.col("position").asc_nulls_first()])


def dedup_lookup(accounts: DataFrame) -> DataFrame:
    """Account-to-owner lookup with one row per account id.

    The first row per id in the table's storage order wins (``_file`` and
    ``_row`` when the table was read with its row order); rows with a null
    account id are left out. Attaching owners through this lookup can never
    multiply transactions. Spark knows that of a grouping (not of a window), and
    leaves the join out where neither owner nor account is asked for.
    """
    order = ["_file", "_row"] if "_row" in accounts.columns else ["customer_id"]
    return (accounts.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.min_by("customer_id", F.struct(*order)).alias("customer_id")))

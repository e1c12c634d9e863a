"""Screening new transactions against their account's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .star_sql import FACT_CTE

UNUSUAL_TIMES = 50       # times the typical amount that a transaction must exceed
FEWEST_HISTORY_ROWS = 10


def typical_amounts(history: DataFrame) -> DataFrame:
    """``AccountID``, ``HistoryRows`` and ``TypicalAmount``: the lower median of an account's amounts without their sign.

    Rows are counted per account and amount first. The median is then found by
    running counts in two steps: among the amounts' first three digits (a few thousand
    rows per account at most), and among the amounts that begin like the median. So
    even the history of an account that takes part in a large share of all transactions is never
    ordered in one task. Rows with a null account or amount don't count.
    """
    digits = F.floor(F.col("amount") * 100).cast("long").cast("string")
    amounts = (history.where(F.col("AccountID").isNotNull() & F.col("Amount").isNotNull())
               .groupBy("AccountID", F.abs("Amount").alias("amount")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("range", F.struct(F.length(digits).alias("length"), F.substring(digits, 1, 3).alias("first"))))
    ranges = amounts.groupBy("AccountID", "range").agg(F.sum("n").alias("n"))
    account = Window.partitionBy("AccountID")
    running = account.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (ranges.withColumns({"HistoryRows": F.sum("n").over(account), "through": F.sum("n").over(running)})
              .withColumn("place", F.floor((F.col("HistoryRows") + 1) / 2))
              .where((F.col("through") >= F.col("place")) & (F.col("through") - F.col("n") < F.col("place")))
              .select("AccountID", "range", "HistoryRows", (F.col("place") - F.col("through") + F.col("n")).alias("place")))
    within = Window.partitionBy("AccountID").orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (amounts.join(middle, ["AccountID", "range"]).withColumn("through", F.sum("n").over(within))
            .where((F.col("through") >= F.col("place")) & (F.col("through") - F.col("n") < F.col("place")))
            .select("AccountID", "HistoryRows", F.col("amount").cast("decimal(18,2)").alias("TypicalAmount")))


def unusual_transactions(incoming: DataFrame, stored: DataFrame, times: int = UNUSUAL_TIMES,
                         fewest: int = FEWEST_HISTORY_ROWS) -> DataFrame:
    """Incoming transactions, not stored yet, of more than ``times`` their account's typical amount.

    Only stored transactions are history, and accounts with fewer than ``fewest`` of them are left out.
    """
    new = incoming.join(stored.select("TransactionID"), "TransactionID", "left_anti")
    # The amounts come out of a window by account. Joining on one more column makes Spark shuffle
    # them again below the join, so that a busy account's transactions can be split over tasks.
    place = F.xxhash64("AccountID")
    typical = typical_amounts(stored).where(F.col("HistoryRows") >= fewest).withColumn("_place", place)
    return (new.withColumn("_place", place).join(typical, ["AccountID", "_place"])
            .where(F.abs("Amount") > times * F.col("TypicalAmount"))
            .select("TransactionID", "AccountID", "TransactionDate", "Amount", "TypicalAmount", "HistoryRows"))


UNUSUAL_TRANSACTIONS_SQL = "WITH " + FACT_CTE + f""",
placed AS (
  SELECT AccountID, abs(Amount) AS amount, count(*) OVER (PARTITION BY AccountID) AS n,
         row_number() OVER (PARTITION BY AccountID ORDER BY abs(Amount)) AS place
  FROM wh_transaction
),
typical AS (
  SELECT AccountID, amount AS TypicalAmount, n AS HistoryRows FROM placed
  WHERE place = (n + 1) // 2 AND n >= {FEWEST_HISTORY_ROWS}
)
SELECT l.TransactionID, l.AccountID, l.TransactionDate, l.Amount, t.TypicalAmount, t.HistoryRows
FROM loadable l JOIN typical t USING (AccountID)
WHERE abs(l.Amount) > {UNUSUAL_TIMES} * t.TypicalAmount
  AND l.TransactionID NOT IN (SELECT TransactionID FROM wh_transaction)
"""

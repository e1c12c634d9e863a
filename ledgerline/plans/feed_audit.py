"""Audits of the raw transaction feeds before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import feed_date_invalid
from ..sources.feeds import FEED_RANK

FEED_NAMES = {rank: name for name, rank in FEED_RANK.items()}


def _differs(col: Column) -> Column:
    """At least two distinct values among a group's rows, null counting as one."""
    some_null = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return (F.min(col) != F.max(col)) | some_null


def feed_conflicts(stacked: DataFrame) -> DataFrame:
    """Every transaction id reported by more than one row, with the fields that disagree.

    Distinctness is tested with min/max comparisons, so the whole audit is a
    single hash aggregation (no per-column distinct expansion).
    """
    rank = F.col("source_rank")
    kind = F.upper(F.trim(F.col("transaction_type")))
    grouped = stacked.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.max((rank == 0).cast("int")) + F.max((rank == 1).cast("int"))
         + F.max((rank == 2).cast("int"))).cast("int").alias("n_sources"),
        F.coalesce(_differs(F.col("amount")), F.lit(False)).alias("amount_differs"),
        F.coalesce(_differs(F.col("transaction_date")), F.lit(False)).alias("date_differs"),
        F.coalesce(_differs(F.col("account_id")), F.lit(False)).alias("account_differs"),
        F.coalesce(_differs(F.col("branch_id")), F.lit(False)).alias("branch_differs"),
        F.coalesce(_differs(kind), F.lit(False)).alias("type_differs"),
    )
    return grouped.where(F.col("n_rows") > 1)


def invalid_feed_dates(txn_csv: DataFrame, txn_sheet: DataFrame) -> DataFrame:
    """Feed rows whose date text is present but unreadable, winners and losers alike."""
    def bad(df: DataFrame, source: str, position: str) -> DataFrame:
        text = F.col("transaction_date").cast("string")
        return df.where(feed_date_invalid(text)).select(
            F.lit(source).alias("source"), F.col(position).cast("long").alias("position"),
            F.col("transaction_id").cast("long").alias("transaction_id"),
            text.alias("transaction_date"))

    return bad(txn_csv, "txn_csv", "line_no").unionByName(bad(txn_sheet, "txn_sheet", "row_no"))


def feed_quality_summary(stacked: DataFrame, accounts: DataFrame) -> DataFrame:
    """One profile row per feed: repeats, missing and unreadable values, orphans, losers.

    ``stacked`` carries the parse flags of ``union_feeds``. One grouping by
    transaction id counts everything but the orphans. Those are
    counted per (feed, account) before the anti join, so the settlement
    account's many rows cross the shuffle as one row per map task. An empty
    feed has a row of zeros.
    """
    rank = F.col("source_rank")
    conditions = {"TotalRows": F.lit(True), "MissingDates": F.col("date_missing"),
                  "InvalidDates": F.col("date_invalid"), "MissingAmounts": F.col("amount_missing"),
                  "InvalidAmounts": F.col("amount_invalid"),
                  "NullAccounts": F.col("account_id").isNull()}
    per_id = stacked.groupBy("transaction_id").agg(
        F.min("source_rank").alias("winner"),
        *[F.count_if((rank == feed) & condition).alias(f"{name}{feed}")
          for feed in FEED_NAMES for name, condition in conditions.items()])
    profiles = per_id.agg(*[
        F.struct(F.lit(feed).alias("source_rank"), F.lit(source).alias("Source"),
                 F.count_if(F.col(f"TotalRows{feed}") > 0).alias("DistinctIds"),
                 F.count_if(F.col("winner") == feed).alias("winners"),
                 *[F.coalesce(F.sum(f"{name}{feed}"), F.lit(0)).alias(name) for name in conditions])
        .alias(source) for feed, source in FEED_NAMES.items()])
    feeds = profiles.select(F.inline(F.array(*FEED_NAMES.values())))

    account_keys = accounts.select(F.col("account_id")).where(F.col("account_id").isNotNull())
    orphans = (stacked.where(F.col("account_id").isNotNull())
               .groupBy("source_rank", "account_id").agg(F.count(F.lit(1)).alias("_n"))
               .join(account_keys, "account_id", "left_anti")
               .groupBy("source_rank").agg(F.sum("_n").alias("OrphanRows")))
    return feeds.join(orphans, "source_rank", "left").select(
        "Source", "TotalRows", "DistinctIds", "MissingDates", "InvalidDates", "MissingAmounts",
        "InvalidAmounts", "NullAccounts",
        F.coalesce("OrphanRows", F.lit(0)).alias("OrphanRows"),
        (F.col("TotalRows") - F.col("winners")).alias("LosingRows"))


def late_resends(stacked: DataFrame, stored: DataFrame, period_start) -> DataFrame:
    """Late feed rows per feed and month, and how many re-send stored transactions.

    A row is late when its parsed date is before ``period_start``. Per feed
    (``Source``) and month of the row's date: ``LateRows``; ``ResentRows``,
    late rows whose id is already stored; ``ChangedAmount`` and
    ``ChangedDate``, re-sent rows whose amount or date differs from the
    stored row (nulls compare equal). Stored ids are unique, so the join
    never multiplies rows.
    """
    late = stacked.where(F.col("transaction_date") < F.lit(period_start).cast("date"))
    old = stored.select(F.col("TransactionID").alias("transaction_id"),
                        F.col("Amount").alias("_old_amount"),
                        F.col("TransactionDate").alias("_old_date"),
                        F.lit(True).alias("_stored"))
    joined = late.join(old, "transaction_id", "left")
    resent = F.coalesce(F.col("_stored"), F.lit(False))
    names = F.create_map(*[x for rank, name in sorted(FEED_NAMES.items())
                           for x in (F.lit(rank), F.lit(name))])
    return (joined.groupBy(names[F.col("source_rank")].alias("Source"),
                           F.trunc("transaction_date", "month").alias("Month"))
            .agg(F.count(F.lit(1)).alias("LateRows"),
                 F.count_if(resent).alias("ResentRows"),
                 F.count_if(resent & ~F.col("amount").eqNullSafe(F.col("_old_amount")))
                 .alias("ChangedAmount"),
                 F.count_if(resent & ~F.col("transaction_date").eqNullSafe(F.col("_old_date")))
                 .alias("ChangedDate")))

"""Feed audits on hand-made feed rows with planted problems."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import feed_audit, star
from ledgerline.plans.reports import daily_distinct_accounts
from ledgerline.sources.feeds import type_sheet_feed

from .edge_data import edge_sources


def test_invalid_feed_dates_lists_every_bad_row(spark):
    src = edge_sources(spark)
    csv = src["txn_csv"].withColumn(
        "transaction_date",
        F.when(F.col("line_no") == 3, F.lit("31-02-2024"))
        .when(F.col("line_no") == 4, F.lit("  "))
        .otherwise(F.col("transaction_date")))
    sheet = src["txn_sheet"].withColumn(
        "transaction_date",
        F.when(F.col("row_no") == 2, F.lit("01-21-2024")).otherwise(F.col("transaction_date")))
    got = sorted(tuple(r) for r in feed_audit.invalid_feed_dates(csv, sheet).collect())
    assert got == [("txn_csv", 3, 3, "31-02-2024"), ("txn_sheet", 2, 4, "01-21-2024")]


def test_feed_conflicts_compare_values_and_nulls(spark):
    src = edge_sources(spark)
    sheet = src["txn_sheet"].unionByName(spark.createDataFrame(
        [(2, 100, "02-03-2024", "50.25", " PAYMENT ", 1, 9),
         (6, None, "03-03-2024", "3", "transfer", 2, 10)], src["txn_sheet"].schema))
    stacked = star.stack_feeds(src["txn_db"], src["txn_csv"], sheet)
    rows = {r["transaction_id"]: r for r in feed_audit.feed_conflicts(stacked).collect()}
    # id 2: database 50.25 Payment, CSV 999 Deposit, sheet 50.25 ' PAYMENT '
    assert (rows[2]["n_rows"], rows[2]["n_sources"]) == (3, 3)
    assert rows[2]["amount_differs"] and rows[2]["type_differs"]
    assert not rows[2]["date_differs"] and not rows[2]["account_differs"]
    # id 3: two CSV lines on different days with different amounts
    assert rows[3]["date_differs"] and rows[3]["amount_differs"]
    assert rows[3]["n_sources"] == 1 and not rows[3]["type_differs"]
    # id 6: one row has no account, the other does; types differ only in case
    assert rows[6]["account_differs"] and not rows[6]["type_differs"]
    assert 4 not in rows and 1 in rows


def test_feed_quality_summary_counts(spark):
    src = edge_sources(spark)
    stacked = star.stack_feeds(src["txn_db"], src["txn_csv"], src["txn_sheet"])
    got = {r["Source"]: tuple(r)[1:] for r in
           feed_audit.feed_quality_summary(stacked, src["bank_account"]).collect()}
    # TotalRows, DistinctIds, MissingDates, InvalidDates, MissingAmounts,
    # InvalidAmounts, NullAccounts, OrphanRows, LosingRows
    assert got["txn_db"] == (3, 3, 0, 0, 0, 0, 0, 1, 0)
    assert got["txn_csv"] == (4, 3, 0, 0, 0, 0, 0, 0, 3)
    assert got["txn_sheet"] == (3, 3, 0, 0, 0, 1, 0, 0, 1)


def test_an_empty_feed_has_its_row(spark):
    src = edge_sources(spark)
    stacked = star.stack_feeds(src["txn_db"], src["txn_csv"], src["txn_sheet"].limit(0))
    got = {r["Source"]: tuple(r)[1:] for r in
           feed_audit.feed_quality_summary(stacked, src["bank_account"]).collect()}
    assert len(got) == 3 and got["txn_sheet"] == (0,) * 9


def test_a_sheet_amount_beyond_the_column_is_flagged(spark):
    rows = spark.createDataFrame(
        [(1, 100, "02-03-2024", amount, "Deposit", 1, n) for n, amount in enumerate([1e20, 5.0, None, float("nan")])],
        "transaction_id long, account_id long, transaction_date string, amount double, transaction_type string, branch_id long, row_no long")
    typed = type_sheet_feed(rows).orderBy("row_no").collect()
    assert [(r["amount_invalid"], r["amount_missing"]) for r in typed] == [
        (True, False), (False, False), (False, True), (False, True)]


def test_distinct_accounts_of_small_days_are_close(spark):
    fact = spark.range(60 * 80).select(
        F.date_add(F.lit("2024-01-01"), (F.col("id") / 80).cast("int")).alias("TransactionDate"),
        (F.col("id") * 7919 % 100_003).alias("AccountID"))
    for row in daily_distinct_accounts(fact).collect():
        assert row["TotalTransactions"] == 80 and abs(row["ApproxAccounts"] - 80) <= 1

"""Reports over the warehouse tables.

Every report aggregates before it joins: per-account or per-day totals are
computed with partial (map-side) aggregation, so the settlement account or
the digital-channel branch, however hot, leaves each map task as one row.
Money totals are DECIMAL(38,2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import contains_like, equals_ignoring_case_rtrim, upper_text
from ..schema import TOTAL

DateLike = dt.date | str | None


def _date_lit(value: DateLike) -> Column:
    return F.lit(value).cast("date") if value is not None else F.lit(None).cast("date")


def _gross_total(col: str = "Amount") -> Column:
    return F.sum(col).cast(TOTAL)


def is_deposit(col: Column) -> Column:
    """Deposits credit an account; every other type (null included) debits it."""
    return F.coalesce(equals_ignoring_case_rtrim(col, "DEPOSIT"), F.lit(False))


def signed_amount(fact: DataFrame) -> Column:
    return F.when(is_deposit(F.col("TransactionType")), F.col("Amount")) \
        .otherwise(-F.col("Amount"))


def is_active(col: Column) -> Column:
    """Status means active whatever its case or trailing spaces."""
    return F.coalesce(equals_ignoring_case_rtrim(col, "ACTIVE"), F.lit(False))


def filter_date_range(fact: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Fact rows dated within ``[start, end]``; a reversed or null range is empty.

    The range is a plain comparison on the stored column, so it reaches the
    Parquet scan as a pushed filter.
    """
    return fact.where(F.col("TransactionDate").between(_date_lit(start), _date_lit(end)))


def daily_transactions(fact: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Number and gross total of transactions per day in ``[start, end]``.

    Withdrawals add to the total like deposits; days without rows are absent.
    """
    return daily_totals(filter_date_range(fact, start, end))


def daily_totals(fact: DataFrame) -> DataFrame:
    """Number and gross total of the given transactions per day, by date."""
    return (fact.groupBy(F.col("TransactionDate").alias("Date"))
            .agg(F.count("TransactionID").alias("TotalTransactions"),
                 _gross_total().alias("TotalAmount"))
            .orderBy("Date"))


def date_bounds(fact: DataFrame) -> DataFrame:
    """Earliest and latest transaction date (both null for an empty table)."""
    return fact.agg(F.min("TransactionDate").alias("MinDate"),
                    F.max("TransactionDate").alias("MaxDate"))


def earliest_transactions(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest rows, ties broken by transaction id (a top-k, not a sort)."""
    return fact.orderBy(F.col("TransactionDate").asc_nulls_last(),
                        F.col("TransactionID").asc_nulls_last()).limit(k)


def net_movement(fact: DataFrame) -> DataFrame:
    """Net movement per account: deposits add, every other transaction subtracts."""
    return (fact.where(F.col("AccountID").isNotNull())
            .groupBy("AccountID")
            .agg(F.sum(signed_amount(fact)).cast(TOTAL).alias("NetMovement")))


def customer_names(customers: DataFrame) -> DataFrame:
    """Customer id and the upper-cased name, as the customer dimension stores it."""
    if "CustomerName" in customers.columns:
        return customers.select("CustomerID", "CustomerName")
    return customers.select(F.col("customer_id").alias("CustomerID"),
                            upper_text(F.col("customer_name")).alias("CustomerName"))


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose status means active, under warehouse names."""
    if "AccountID" not in accounts.columns:
        from .star import dim_account
        accounts = dim_account(accounts)
    return accounts.where(is_active(F.col("Status")))


def _with_current_balance(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Accounts with CurrentBalance = Balance + net movement (0 when idle).

    The transactions are summed before anything is joined, so only one row per
    account meets the accounts, however busy one of them is.
    """
    return (accounts.join(net_movement(fact), "AccountID", "left")
            .withColumn("CurrentBalance",
                        (F.col("Balance") + F.coalesce(F.col("NetMovement"), F.lit(0)))
                        .cast(TOTAL)))


def balance_per_customer(accounts: DataFrame, customers: DataFrame, fact: DataFrame,
                         customer_name: str | None) -> DataFrame:
    """Opening and current balance of each active account of matching customers.

    ``customer_name`` is searched in the upper-cased customer name ignoring
    case, with ``%`` and ``_`` as wildcards. One row per account, ordered by
    account type ignoring case; the account id is not returned.
    """
    names = customer_names(customers).where(contains_like(F.col("CustomerName"), customer_name))
    selected = active_accounts(accounts).join(names, "CustomerID", "inner")
    return (_with_current_balance(selected, fact)
            .select("CustomerName", "AccountType", "Balance", "CurrentBalance")
            .orderBy(F.upper(F.col("AccountType"))))


def current_balance_all(accounts: DataFrame, customers: DataFrame,
                        fact: DataFrame) -> DataFrame:
    """Current balance of every active account that has an owner."""
    selected = active_accounts(accounts).join(customer_names(customers), "CustomerID", "inner")
    return (_with_current_balance(selected, fact)
            .select("AccountID", "CustomerID", "CustomerName", "AccountType", "Balance",
                    "CurrentBalance"))


def filter_name_like(customers: DataFrame, search: str | None) -> DataFrame:
    """Customers whose name contains ``search`` ignoring case (``%``/``_`` wildcards)."""
    return (customers.where(contains_like(F.col("customer_name"), search))
            .select("customer_id", "customer_name"))


def filter_active(accounts: DataFrame) -> DataFrame:
    """Accounts whose status means active, all columns as stored."""
    return accounts.where(is_active(F.col("status")))


def join_account_customer(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each account with its owner's upper-cased name; ownerless accounts are left out."""
    from .star import dim_account
    return (dim_account(accounts).join(customer_names(customers), "CustomerID", "inner")
            .select("AccountID", "CustomerID", "CustomerName", "AccountType", "Balance",
                    "Status"))


def daily_distinct_accounts(fact: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Per day: exact row count and a HyperLogLog estimate of distinct accounts.

    The sketch is merged map-side, so a day's cost does not depend on how
    many rows one account contributes. It lists small sets as they are, so
    days with few accounts are counted almost exactly.
    """
    return (fact.where(F.col("TransactionDate").isNotNull())
            .groupBy(F.col("TransactionDate").alias("Date"))
            .agg(F.count(F.lit(1)).alias("TotalTransactions"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("AccountID", lg_buckets)), F.lit(0))
                 .alias("ApproxAccounts")))


def branch_daily_volume(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch and day: count and gross amount, with the branch name."""
    volume = (fact.groupBy("BranchID", F.col("TransactionDate").alias("Date"))
              .agg(F.count(F.lit(1)).alias("TotalTransactions"),
                   _gross_total().alias("TotalAmount")))
    names = branches.select(F.col("branch_id").alias("BranchID"),
                            F.col("branch_name").alias("BranchName"))
    return (volume.join(names, "BranchID", "left")
            .select("BranchID", "Date", "BranchName", "TotalTransactions", "TotalAmount"))


def daily_transactions_by_type(fact: DataFrame) -> DataFrame:
    """Per day and unified type (trimmed, upper-cased): count and gross amount."""
    return (fact.where(F.col("TransactionDate").isNotNull())
            .groupBy(F.col("TransactionDate").alias("Date"),
                     F.upper(F.trim(F.col("TransactionType"))).alias("TransactionType"))
            .agg(F.count(F.lit(1)).alias("TotalTransactions"),
                 _gross_total().alias("TotalAmount")))


def top_accounts_by_volume(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most transactions, ranked 1..n.

    Accounts are aggregated map-side first; only the top ``n`` rows reach the
    final ranking, which runs over those few rows.
    """
    per_account = (fact.where(F.col("AccountID").isNotNull())
                   .groupBy("AccountID")
                   .agg(F.count(F.lit(1)).alias("TotalTransactions"),
                        _gross_total().alias("TotalAmount")))
    top = per_account.orderBy(F.col("TotalTransactions").desc(),
                              F.col("AccountID").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("TotalTransactions").desc(),
                                              F.col("AccountID").asc()))
    return top.select(rank.cast("int").alias("Rank"), "AccountID", "TotalTransactions",
                      "TotalAmount")


def customer_activity(customers: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer: accounts held, active accounts, stored transactions and their total.

    Ownership comes from the account table. Transactions are aggregated per
    account first (map-side partial aggregation, so a hot account is one row
    per task), then rolled up per owner; every customer is kept, with zero
    counts when idle.
    """
    if "AccountID" not in accounts.columns:
        from .star import dim_account
        accounts = dim_account(accounts)
    per_account = (fact.where(F.col("AccountID").isNotNull()).groupBy("AccountID")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("Amount").alias("_amount"),
                        F.max("TransactionDate").alias("_last")))
    owned = (accounts.where(F.col("CustomerID").isNotNull())
             .join(per_account, "AccountID", "left")
             .groupBy("CustomerID")
             .agg(F.count(F.lit(1)).alias("Accounts"),
                  F.count_if(is_active(F.col("Status"))).alias("ActiveAccounts"),
                  F.coalesce(F.sum("_n"), F.lit(0)).alias("Transactions"),
                  F.sum("_amount").cast(TOTAL).alias("GrossAmount"),
                  F.max("_last").alias("LastTransactionDate")))
    return (customer_names(customers).join(owned, "CustomerID", "left")
            .select("CustomerID", "CustomerName",
                    F.coalesce("Accounts", F.lit(0)).cast("long").alias("Accounts"),
                    F.coalesce("ActiveAccounts", F.lit(0)).cast("long").alias("ActiveAccounts"),
                    F.coalesce("Transactions", F.lit(0)).cast("long").alias("Transactions"),
                    "GrossAmount", "LastTransactionDate"))


def monthly_statement(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Per account and month with stored transactions: credits, debits and closing balance.

    Transactions are first summed per (account, month) with map-side partial
    aggregation, so the running balance is a window over at most one row per
    month of each account, however busy the account. The closing balance is
    the opening balance plus all net movement up to and including the month
    (null when the opening balance is null).
    """
    if "AccountID" not in accounts.columns:
        from .star import dim_account
        accounts = dim_account(accounts)
    deposit = is_deposit(F.col("TransactionType"))
    monthly = (fact.where(F.col("AccountID").isNotNull() & F.col("TransactionDate").isNotNull())
               .groupBy("AccountID", F.trunc("TransactionDate", "month").alias("Month"))
               .agg(F.count(F.lit(1)).alias("Transactions"),
                    F.coalesce(F.sum(F.when(deposit, F.col("Amount"))), F.lit(0))
                    .cast(TOTAL).alias("Credits"),
                    F.coalesce(F.sum(F.when(~deposit, F.col("Amount"))), F.lit(0))
                    .cast(TOTAL).alias("Debits")))
    running = Window.partitionBy("AccountID").orderBy("Month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    opening = accounts.select("AccountID", "Balance")
    return (monthly.join(opening, "AccountID", "left")
            .withColumn("ClosingBalance",
                        (F.col("Balance") + F.sum(F.col("Credits") - F.col("Debits"))
                         .over(running)).cast(TOTAL))
            .select("AccountID", "Month", "Transactions", "Credits", "Debits",
                    "ClosingBalance"))

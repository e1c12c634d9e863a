"""Building the star schema: three dimensions and the transaction fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import upper_text
from ..operators.dedup import dedup_by_priority, dedup_lookup
from ..operators.joins import attach_owner, join_hierarchy
from ..schema import (DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, FACT_BUILD_COLUMNS,
                      FACT_TRANSACTION)
from ..sources.feeds import conform_db_feed, type_csv_feed, type_sheet_feed, union_feeds

ACCOUNT_RENAMES = {
    "account_id": "AccountID",
    "customer_id": "CustomerID",
    "account_type": "AccountType",
    "balance": "Balance",
    "date_opened": "DateOpened",
    "status": "Status",
}

# The branch address is called location in the operational table.
BRANCH_RENAMES = {
    "branch_id": "BranchID",
    "branch_name": "BranchName",
    "branch_location": "BranchAddress",
}

CUSTOMER_COLUMNS = {
    "customer_id": "CustomerID",
    "customer_name": "CustomerName",
    "address": "Address",
    "city_name": "CityName",
    "state_name": "StateName",
    "age": "Age",
    "gender": "Gender",
    "email": "Email",
}

# Customer text that is stored upper-cased; the e-mail keeps its case.
CUSTOMER_UPPER = ("customer_name", "address", "city_name", "state_name", "gender")

# Marks fact rows whose account is among this run's accounts; not stored in the warehouse.
ACCOUNT_KNOWN = "AccountKnown"

FACT_RENAMES = {
    "transaction_id": "TransactionID",
    "account_id": "AccountID",
    "customer_id": "CustomerID",
    "branch_id": "BranchID",
    "transaction_date": "TransactionDate",
    "amount": "Amount",
    "transaction_type": "TransactionType",
}


def dim_customer(customers: DataFrame, cities: DataFrame, states: DataFrame,
                 null_safe: bool = False) -> DataFrame:
    """Customer dimension: city and state names attached, text upper-cased.

    White space is kept exactly; age and e-mail are unchanged.
    """
    flat = join_hierarchy(customers, cities, states, null_safe=null_safe)
    return flat.select(*[
        (upper_text(F.col(src)) if src in CUSTOMER_UPPER else F.col(src))
        .cast(DIM_CUSTOMER.schema[dst].dataType).alias(dst)
        for src, dst in CUSTOMER_COLUMNS.items()
    ])


def dim_account(accounts: DataFrame) -> DataFrame:
    """Account dimension: the account table under warehouse names, values as they are."""
    return accounts.select(*[F.col(src).alias(dst) for src, dst in ACCOUNT_RENAMES.items()])


def dim_branch(branches: DataFrame) -> DataFrame:
    """Branch dimension: the branch table under warehouse names, values as they are."""
    return branches.select(*[F.col(src).alias(dst) for src, dst in BRANCH_RENAMES.items()])


def stack_feeds(txn_db: DataFrame, txn_csv: DataFrame, txn_sheet: DataFrame) -> DataFrame:
    """The three raw feeds typed and stacked (every row, with parse flags).

    Typing is a projection in the scan tasks; the merge's one shuffle comes
    after, in the de-duplication window.
    """
    return union_feeds(conform_db_feed(txn_db), type_csv_feed(txn_csv), type_sheet_feed(txn_sheet))


def guard_feed_values(stacked: DataFrame) -> DataFrame:
    """Fail the job on a feed date that does not parse, in any row.

    The check is a filter that every row passes before the de-duplication
    shuffle, losers included. Unlike a guarded column, a filter is evaluated
    even by consumers that never read the date, such as a row count.
    """
    message = F.concat(
        F.lit("unreadable transaction date in feed rank "), F.col("source_rank").cast("string"),
        F.lit(" position "), F.coalesce(F.col("position").cast("string"), F.lit("-")),
        F.lit(" transaction "), F.coalesce(F.col("transaction_id").cast("string"), F.lit("null")))
    return stacked.where(F.when(F.col("date_invalid"), F.raise_error(message).cast("boolean"))
                         .otherwise(F.lit(True)))


def fact_from_winners(winners: DataFrame, lookup: DataFrame, strict: bool = True) -> DataFrame:
    """Fact rows from de-duplicated feed rows and the account lookup.

    ``AccountKnown`` tells whether the lookup has the row's account, so that
    orphans can be told apart later without joining the accounts again.
    With ``strict`` a winner whose amount does not parse fails the job; a
    losing row's bad amount is harmless because it never reaches this step.
    """
    rows = winners
    if strict:
        message = F.concat(F.lit("unreadable amount for transaction "),
                           F.col("transaction_id").cast("string"))
        # A filter, as for dates: consumers that never read the amount must fail too.
        rows = rows.where(F.when(F.col("amount_invalid"), F.raise_error(message).cast("boolean"))
                          .otherwise(F.lit(True)))
    fact = attach_owner(rows, lookup)
    return fact.select(*[
        F.col(src).cast(FACT_TRANSACTION.schema[dst].dataType).alias(dst)
        for src, dst in FACT_RENAMES.items()
    ], F.col("account_known").alias(ACCOUNT_KNOWN)).select(*FACT_BUILD_COLUMNS, ACCOUNT_KNOWN)


def flagged_fact(txn_db: DataFrame, txn_csv: DataFrame, txn_sheet: DataFrame,
                 accounts: DataFrame, strict: bool = True) -> DataFrame:
    """Transaction fact with ``AccountKnown``: one row per transaction id by source priority.

    Feeds are typed, stacked and de-duplicated (database, then CSV, then
    spreadsheet; then the earlier row), and the owner is attached from the
    account lookup. Orphan rows are kept with a null CustomerID.
    """
    stacked = stack_feeds(txn_db, txn_csv, txn_sheet)
    if strict:
        stacked = guard_feed_values(stacked)
    winners = dedup_by_priority(stacked)
    return fact_from_winners(winners, dedup_lookup(accounts), strict=strict)


def fact_transaction(txn_db: DataFrame, txn_csv: DataFrame, txn_sheet: DataFrame,
                     accounts: DataFrame, strict: bool = True) -> DataFrame:
    """The transaction fact (see ``flagged_fact``) with the warehouse's columns only."""
    return flagged_fact(txn_db, txn_csv, txn_sheet, accounts, strict).select(*FACT_BUILD_COLUMNS)


def split_orphans(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, quarantined): rows of a flagged fact whose account is, or is not, known.

    A row without an account is neither (it fails the fact checks instead).
    """
    known = F.col(ACCOUNT_KNOWN)
    return (fact.where(known).drop(ACCOUNT_KNOWN),
            fact.where(~known & F.col("AccountID").isNotNull()).drop(ACCOUNT_KNOWN))


@dataclass
class StarSchema:
    """The four built tables, lazy until written or checked; the fact is flagged."""

    dim_customer: DataFrame
    dim_account: DataFrame
    dim_branch: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            DIM_CUSTOMER.name: self.dim_customer,
            DIM_ACCOUNT.name: self.dim_account,
            DIM_BRANCH.name: self.dim_branch,
            FACT_TRANSACTION.name: self.fact.select(*FACT_BUILD_COLUMNS),
        }


def build_star_schema(sources: dict[str, DataFrame], strict: bool = True) -> StarSchema:
    """Transform a bundle of raw sources into the four star-schema tables."""
    return StarSchema(
        dim_customer=dim_customer(sources["bank_customer"], sources["bank_city"],
                                  sources["bank_state"]),
        dim_account=dim_account(sources["bank_account"]),
        dim_branch=dim_branch(sources["bank_branch"]),
        fact=flagged_fact(sources["txn_db"], sources["txn_csv"], sources["txn_sheet"],
                          sources["bank_account"], strict=strict),
    )


def table_sizes(star: StarSchema) -> DataFrame:
    """One row per built table: its row and column counts, in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("TotalRows")).select(
            F.lit(name).alias("TableName"), "TotalRows",
            F.lit(len(df.columns)).cast("int").alias("TotalColumns"))
        for name, df in star.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Typing the three transaction feeds into one layout.

Each feed arrives in its own shape: the database extract in PascalCase with
timestamps, the CSV export as text, the spreadsheet with numeric cells and
date text. These functions take the feed as read (from Parquet, CSV files,
decoded workbooks or JDBC) and return typed columns plus flags for values
that do not parse, so that a bad value is reported instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import (amount_from_double, amount_text_invalid,
                                 amount_text_missing, parse_amount_text)
from ..functions.dates import feed_date_invalid, is_missing_text, parse_feed_date
from ..schema import BIGINT, MONEY

# Rank of each feed in de-duplication: the database beats the CSV export,
# which beats the spreadsheet.
FEED_RANK = {"txn_db": 0, "txn_csv": 1, "txn_sheet": 2}

# Database extract column names and the feed layout's names for them.
DB_FEED_RENAMES = {
    "TransactionID": "transaction_id",
    "AccountID": "account_id",
    "TransactionDate": "transaction_date",
    "Amount": "amount",
    "TransactionType": "transaction_type",
    "BranchID": "branch_id",
}

FEED_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount",
                "transaction_type", "branch_id"]


def _as_bigint(df: DataFrame, name: str) -> Column:
    """An id column as BIGINT; text ids are trimmed first."""
    if dict(df.dtypes)[name] == "string":
        return F.trim(F.col(name)).try_cast(BIGINT).alias(name)
    return F.col(name).cast(BIGINT).alias(name)


def conform_db_feed(df: DataFrame) -> DataFrame:
    """Database extract in the feed layout: snake_case names, date without time.

    Names already in snake_case are accepted as they are. The date is the
    calendar date of the timestamp as written (no time-zone shift).
    """
    renamed = df.withColumnsRenamed({k: v for k, v in DB_FEED_RENAMES.items()
                                     if k in df.columns})
    date_type = dict(renamed.dtypes)["transaction_date"]
    if date_type == "timestamp":
        # A zoned timestamp: render it in the session zone it was written in.
        date_col = F.to_date(F.date_format("transaction_date", "yyyy-MM-dd"))
    else:
        date_col = F.col("transaction_date").cast("date")
    return renamed.select(
        _as_bigint(renamed, "transaction_id"),
        _as_bigint(renamed, "account_id"),
        date_col.alias("transaction_date"),
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("transaction_type").cast("string").alias("transaction_type"),
        _as_bigint(renamed, "branch_id"),
    )


def type_csv_feed(raw: DataFrame, position: str = "line_no") -> DataFrame:
    """CSV feed with every field typed and flags for unreadable values.

    Dates follow the declared day-first and ISO layouts; amounts accept plain
    decimal numbers, rounded half away from zero to cents, and read missing
    tokens (``NA``, ``N/A``, ``null``, empty, blank) as null.
    """
    return raw.select(
        _as_bigint(raw, position).alias(position),
        _as_bigint(raw, "transaction_id"),
        _as_bigint(raw, "account_id"),
        parse_feed_date(F.col("transaction_date")).alias("transaction_date"),
        parse_amount_text(F.col("amount").cast("string")).alias("amount"),
        F.col("transaction_type"),
        _as_bigint(raw, "branch_id"),
        feed_date_invalid(F.col("transaction_date")).alias("date_invalid"),
        amount_text_invalid(F.col("amount").cast("string")).alias("amount_invalid"),
        is_missing_text(F.col("transaction_date")).alias("date_missing"),
        amount_text_missing(F.col("amount").cast("string")).alias("amount_missing"),
    )


def type_sheet_feed(raw: DataFrame, position: str = "row_no") -> DataFrame:
    """Spreadsheet feed with every field typed and a flag for unreadable dates.

    The amount is the numeric cell (NaN is missing); a cell that holds text
    is read as a plain number when it is one.
    """
    amount_type = dict(raw.dtypes)["amount"]
    if amount_type == "string":
        amount = parse_amount_text(F.col("amount"))
        amount_invalid = amount_text_invalid(F.col("amount"))
        amount_missing = amount_text_missing(F.col("amount"))
    else:
        amount = amount_from_double(F.col("amount").cast("double"))
        amount_missing = F.col("amount").isNull() | F.isnan(F.col("amount").cast("double"))
        amount_invalid = ~amount_missing & amount.isNull()  # too large for an amount
    return raw.select(
        _as_bigint(raw, position).alias(position),
        _as_bigint(raw, "transaction_id"),
        _as_bigint(raw, "account_id"),
        parse_feed_date(F.col("transaction_date").cast("string")).alias("transaction_date"),
        amount.alias("amount"),
        F.col("transaction_type"),
        _as_bigint(raw, "branch_id"),
        feed_date_invalid(F.col("transaction_date").cast("string")).alias("date_invalid"),
        amount_invalid.alias("amount_invalid"),
        is_missing_text(F.col("transaction_date").cast("string")).alias("date_missing"),
        amount_missing.alias("amount_missing"),
    )


FLAG_COLUMNS = ["date_invalid", "amount_invalid", "date_missing", "amount_missing"]


def union_feeds(db: DataFrame, csv: DataFrame, sheet: DataFrame,
                keep_flags: bool = True) -> DataFrame:
    """Stack the three typed feeds by column name with rank and position.

    ``db`` is conformed (``conform_db_feed``), ``csv`` and ``sheet`` are typed
    (``type_csv_feed``, ``type_sheet_feed``). Every row is kept. With
    ``keep_flags`` the parse flags travel along (``date_invalid``,
    ``amount_invalid``, ``date_missing``, ``amount_missing``) for checks
    further down; the database extract is typed at the source, so only its
    nulls are missing values.
    """
    def flag(df: DataFrame, name: str) -> Column:
        if name in df.columns:
            return F.col(name)
        if name == "date_missing":
            return F.col("transaction_date").isNull()
        if name == "amount_missing":
            return F.col("amount").isNull()
        return F.lit(False)

    def shaped(df: DataFrame, rank: int, position: Column) -> DataFrame:
        flags = [flag(df, n).alias(n) for n in FLAG_COLUMNS] if keep_flags else []
        return df.select(
            F.lit(rank).cast("int").alias("source_rank"),
            position.cast(BIGINT).alias("position"),
            *FEED_COLUMNS, *flags)

    return (shaped(db, FEED_RANK["txn_db"], F.lit(None))
            .unionByName(shaped(csv, FEED_RANK["txn_csv"], F.col("line_no")))
            .unionByName(shaped(sheet, FEED_RANK["txn_sheet"], F.col("row_no"))))


# Columns each feed's files must carry (positions may be derived).
FEED_FILE_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount",
                     "transaction_type", "branch_id"]


def read_csv_feed(spark, path) -> DataFrame:
    """The CSV feed read from CSV files and typed, every line kept.

    Files are read with a header and every field as text, bound by header
    name; ``line_no`` is taken from the files or derived from their order.
    Output: line_no, the six feed columns typed, ``date_invalid`` and
    ``amount_invalid``.
    """
    from .csv_feed import read_csv_text
    raw = read_csv_text(spark, path, FEED_FILE_COLUMNS, position="line_no")
    return type_csv_feed(raw).drop("date_missing", "amount_missing")


def read_sheet_feed(spark, path) -> DataFrame:
    """The spreadsheet feed decoded from many workbooks (first sheet each) and typed.

    Output: row_no, the six feed columns typed and ``date_invalid``.
    """
    from .workbook import decode_workbooks
    raw = decode_workbooks(spark, path, FEED_FILE_COLUMNS)
    return type_sheet_feed(raw).drop("amount_invalid", "date_missing", "amount_missing")


def read_db_feed(spark, url: str, table: str, num_partitions: int,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """The database extract read over JDBC in parallel key ranges, in the feed layout."""
    from .jdbc import read_table_in_ranges
    raw = read_table_in_ranges(spark, url, table, "TransactionID", num_partitions, properties,
                               options={"preferTimestampNTZ": "true"})
    return conform_db_feed(raw)

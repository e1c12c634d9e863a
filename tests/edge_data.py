"""A small hand-made bank, built in the tests, with the awkward cases planted.

Three customers (one in an unknown city), five accounts (statuses in mixed
case, one closed, one with no balance), and the same transactions reported
by the three feeds with conflicts: a CSV row that loses to the database, a
repeated CSV id where the earlier line wins, an orphan database row that
wins over a valid CSV row, a null type, and a spreadsheet row whose amount
is junk but which loses anyway. All names and values are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import SOURCE_SCHEMAS

SHEET_TEXT_SCHEMA = ("transaction_id bigint, account_id bigint, transaction_date string, "
                     "amount string, transaction_type string, branch_id bigint, row_no bigint")


def edge_sources(spark: SparkSession) -> dict[str, DataFrame]:
    ts = dt.datetime
    s = SOURCE_SCHEMAS
    return {
        "bank_state": spark.createDataFrame([(1, "north")], s["bank_state"]),
        "bank_city": spark.createDataFrame([(10, "alder", 1), (11, "birch", 9)], s["bank_city"]),
        "bank_branch": spark.createDataFrame([(1, "Main", "Dock Rd"), (2, "East", None)],
                                             s["bank_branch"]),
        "bank_customer": spark.createDataFrame([
            (1, "Mira Holt", "1 elm st", 10, 30, "female", "Mira@example.com"),
            (2, "Tomir Vale", None, 11, 41, "male", None),
            (3, "Jo Park", "3 oak st", 99, None, None, "jo@example.com"),
        ], s["bank_customer"]),
        "bank_account": spark.createDataFrame([
            (100, 1, "saving", Decimal("1000.00"), dt.date(2020, 1, 1), "active"),
            (101, 1, "saving", Decimal("1000.00"), dt.date(2020, 1, 1), "ACTIVE "),
            (102, 2, "checking", Decimal("50.00"), dt.date(2021, 6, 1), "Active"),
            (103, 2, "saving", Decimal("7.00"), dt.date(2021, 6, 1), "closed"),
            (104, 3, "saving", None, dt.date(2022, 2, 2), "active"),
        ], s["bank_account"]),
        "txn_db": spark.createDataFrame([
            (1, 100, ts(2024, 3, 1, 23, 59, 59), Decimal("200.00"), "Deposit", 1),
            (2, 100, ts(2024, 3, 2, 0, 0, 0), Decimal("50.25"), "Payment", 1),
            (5, 999, ts(2024, 3, 2, 9, 0, 0), Decimal("1.00"), "Deposit", 1),
        ], s["txn_db"]),
        "txn_csv": spark.createDataFrame([
            (2, 100, "02-03-2024 10:00:00", "999", "Deposit", 1, 1),
            (3, 102, "02-03-2024 11:00:00", "10", "deposit", 2, 2),
            (3, 102, "01-03-2024 08:00:00", "8", "Deposit", 2, 3),
            (5, 100, "02-03-2024 12:00:00", "77", "Deposit", 1, 4),
        ], s["txn_csv"]),
        "txn_sheet": spark.createDataFrame([
            (4, 102, "03-03-2024", "5", None, 2, 2),
            (6, 103, "03-03-2024", "3", "Transfer", 2, 3),
            (1, 100, "03-03-2024", "junk", "Deposit", 1, 4),
        ], SHEET_TEXT_SCHEMA),
    }

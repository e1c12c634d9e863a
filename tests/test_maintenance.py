"""Loads between full loads: what switches together, failures and repeated runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import star
from ledgerline.schema import SOURCE_SCHEMAS

from .edge_data import edge_sources

DAY = dt.datetime(2025, 1, 10, 12)


def accounts(spark, *rows):
    return spark.createDataFrame([(i, owner, "saving", Decimal(balance), None, "active", changed) for i, owner, balance, changed in rows],
                                 SOURCE_SCHEMAS["bank_account_next"])


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame([(1,), (2,)], "customer_id long")


def stored(warehouse):
    return {r["AccountID"]: r["Balance"] for r in warehouse.read("DimAccount").collect()}, warehouse.store.newest_pointer("DimAccount")


def test_versions_after_a_load(spark, tables, duck):
    rows = {(r["TableName"], r["StateNo"]): r for r in jobs.warehouse_versions(spark, tables).collect()}
    assert len(rows) == 8 and all(r["IsCurrent"] == (number == 2) for (_, number), r in rows.items())
    assert all(rows[name, 1]["SwitchedAt"] <= rows[name, 2]["SwitchedAt"] for name, _ in rows)
    assert [rows[name, 1]["TotalRows"] for name in ("DimBranch", "DimCustomer", "DimAccount")] == [0, 0, 0]
    assert all(r["RewrittenMonths"] == [] for key, r in rows.items() if key != ("FactTransaction", 2))
    from ledgerline.plans.star_sql import FACT_CTE

    months = duck.execute("WITH " + FACT_CTE + """ SELECT DISTINCT strftime(d, '%Y-%m') FROM (SELECT TransactionDate AS d FROM loadable
        UNION ALL SELECT TransactionDate FROM wh_transaction WHERE TransactionID IN (SELECT TransactionID FROM loadable)) ORDER BY 1""").fetchall()
    assert rows["FactTransaction", 2]["RewrittenMonths"] == [m for m, in months]


def test_unreadable_winning_amounts_fail_counts_too(spark):
    src = edge_sources(spark)
    src["txn_csv"] = src["txn_csv"].withColumn("amount", F.lit("12,x"))
    with pytest.raises(Exception, match="unreadable amount"):
        star.table_sizes(star.build_star_schema(src)).collect()

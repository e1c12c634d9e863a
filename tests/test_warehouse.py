"""Upserts, loads, reruns, refused loads and restarts of a stopped load."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.operators.dedup import dedup_lookup
from ledgerline.operators.joins import attach_owner
from ledgerline.operators.quality import ValidationError


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[df.columns.index(key)])


class Stop(RuntimeError):
    """Raised by a test hook to stop a load part-way."""


def test_creating_tables_describes_them(spark, tables):
    rows = jobs.create_warehouse(spark, tables).collect()
    by_column = {(r["TableName"], r["ColumnName"]): r for r in rows}
    assert len(by_column) == len(rows) == 24
    branch = by_column["FactTransaction", "BranchID"]
    assert (branch["Position"], branch["ReferencesTable"], branch["Created"]) == (7, "DimBranch", False)
    assert branch["TotalRows"] == spark.read.parquet(f"{tables}/wh_transaction.parquet").count()
    name = by_column["DimCustomer", "CustomerName"]
    assert tuple(name)[3:] == ("string", 255, False, True, None, True, 0)


def test_owners_are_joined_without_shuffling_a_hash(spark):
    rows = spark.createDataFrame([(1, 100), (2, 101), (3, None)], "transaction_id long, account_id long")
    lookup = dedup_lookup(spark.createDataFrame([(100, 7), (100, 8), (None, 9)], "account_id long, customer_id long"))
    joined = attach_owner(rows, lookup)
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 100, 7, True), (2, 101, None, False), (3, None, None, False)]
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and "xxhash64" not in plan.split("Join LeftOuter", 1)[1].split("\n", 1)[1]

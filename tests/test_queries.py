"""Every table-reading job against DuckDB statements of its result, on the smallest tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs


def test_approx_distinct_accounts_is_close(spark, tables, duck):
    got = {r["Date"]: (r["TotalTransactions"], r["ApproxAccounts"])
           for r in jobs.approx_distinct_accounts_per_day(spark, tables).collect()}
    exact = {d: (n, k) for d, n, k in duck.execute(
        "SELECT TransactionDate, count(*), count(DISTINCT AccountID) FROM wh_transaction "
        "WHERE TransactionDate IS NOT NULL GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    for day, (n, k) in exact.items():
        rows, estimate = got[day]
        assert rows == n
        limit = 0.02 if k <= 100 else 0.10
        assert abs(estimate - k) <= limit * k, day


def test_top_accounts_ranks(spark, tables):
    rows = jobs.top_accounts_by_volume(spark, tables).collect()
    assert [r["Rank"] for r in rows] == list(range(1, len(rows) + 1))
    counts = [r["TotalTransactions"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_checks_fail_on_tables_with_ownerless_accounts(spark):
    import os

    from ledgerline.operators.quality import ValidationError

    from .conftest import data_root

    odd = os.path.join(data_root(), "odd")
    with pytest.raises(ValidationError, match="not_null CustomerID"):
        jobs.check_dim_account(spark, odd)
    with pytest.raises(ValidationError, match="DimAccount.CustomerID"):
        jobs.check_not_null(spark, odd)
    assert jobs.check_dim_branch(spark, odd).count() == 3

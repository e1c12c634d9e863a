"""Properties: de-duplication matches a brute-force choice and ignores partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.dedup import dedup_by_priority

ROW = st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(1, 50)),
                st.integers(1, 6), st.integers(-5, 5))


def _brute_force(rows):
    best = {}
    for rank, position, tid, value in rows:
        key = (rank, -1 if position is None else position, value)
        if tid not in best or key < best[tid][0]:
            best[tid] = (key, (rank, position, tid, value))
    return sorted(v[1] for v in best.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_dedup_is_a_stable_choice(spark, rows, parts):
    # Positions are unique within a feed, as line and row numbers are.
    seen, unique = set(), []
    for rank, position, tid, value in rows:
        if position is not None and (rank, position) in seen:
            continue
        if position is None and rank != 0:
            continue
        if position is not None and rank == 0:
            position = None
        seen.add((rank, position))
        unique.append((rank, position, tid, value))
    if not unique:
        return
    db_rows = {}
    for rank, position, tid, value in unique:
        if rank == 0:
            db_rows.setdefault(tid, value)
    unique = [(r, p, t, db_rows[t] if r == 0 else v) for r, p, t, v in unique]
    df = spark.createDataFrame(unique, "source_rank int, position long, "
                                       "transaction_id long, value int").repartition(parts)
    got = sorted(tuple(r) for r in dedup_by_priority(df).select(
        "source_rank", "position", "transaction_id", "value").collect())
    assert got == _brute_force(unique)


UPSERT_ROW = st.tuples(st.integers(1, 8), st.one_of(st.none(), st.text("ab", max_size=2)),
                       st.one_of(st.none(), st.integers(0, 3)))


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 40), st.one_of(st.none(), st.integers(1, 6)),
                               st.integers(1, 4), st.integers(0, 900)),
                     max_size=25, unique_by=lambda r: r[0]),
       known=st.sets(st.integers(1, 6), max_size=6))
def test_split_and_daily_totals_are_whole(spark, rows, known):
    import datetime as dt

    from ledgerline.plans.reports import daily_transactions
    from ledgerline.plans.star import split_orphans
    fact = spark.createDataFrame(
        [(t, a, None, 1, dt.date(2024, 1, d), None if c == 0 else c, "Deposit", a in known)
         for t, a, d, c in rows],
        "TransactionID long, AccountID long, CustomerID long, BranchID long, "
        "TransactionDate date, Amount long, TransactionType string, AccountKnown boolean")
    loadable, orphans = split_orphans(fact)
    kept = {r["TransactionID"] for r in loadable.collect()}
    set_aside = {r["TransactionID"] for r in orphans.collect()}
    with_account = {t for t, a, _, _ in rows if a is not None}
    assert kept | set_aside == with_account and not kept & set_aside
    assert kept == {t for t, a, _, _ in rows if a in known}
    totals = daily_transactions(fact, "2024-01-01", "2024-01-31").collect()
    assert sum(r["TotalTransactions"] for r in totals) == len(rows)
    amounts = [c for _, _, _, c in rows if c != 0]
    total_amount = sum(r["TotalAmount"] or 0 for r in totals)
    assert total_amount == sum(amounts)


def test_fact_counts_equal_those_of_a_grouping(spark):
    from ledgerline.operators.quality import fact_profile, table_profile
    rows = spark.createDataFrame([(1, None), (1, 5), (1, None), (2, 7), (None, 1), (None, None)], "TransactionID long, Amount int")
    conditions = {"no_amount": F.col("Amount").isNull()}
    got = fact_profile(rows, conditions).first().asDict()
    assert got == table_profile(rows, "TransactionID", conditions).first().asDict()
    assert got == {"rows": 6, "null_keys": 2, "duplicate_rows": 3, "duplicate_non_null_rows": 2, "no_amount": 3}

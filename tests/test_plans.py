"""Physical plans: filters reach the scan, no Python in the hot path, joins stay keyed."""

from __future__ import annotations

from ledgerline import jobs
from ledgerline.operators import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_pushes_its_range_to_the_scan(spark, tables):
    fact = jobs.read_source(spark, tables, "wh_transaction")
    df = jobs.reports.daily_transactions(fact, "2024-01-01", "2024-03-31")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(TransactionDate), GreaterThanOrEqual(TransactionDate" \
        in plan
    assert "ReadSchema: struct<TransactionID:bigint,TransactionDate:date,Amount:decimal(18,2)>" \
        in plan


def test_fact_build_runs_without_python(spark, tables):
    plan = _plan(jobs.fact_transaction(spark, tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroups"):
        assert python_node not in plan
    assert "RoundRobinPartitioning" not in plan  # feeds are not shuffled before they are parsed
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_aggregate_before_joining(spark, tables):
    plan = _plan(jobs.balance_per_customer(spark, tables))
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(jobs.agg_signed_sum(spark, tables))
    assert ("ReadSchema: struct<AccountID:bigint,Amount:decimal(18,2),"
            "TransactionType:string>") in plan


def test_repeated_ids_collapse_before_the_shuffle(spark, tables):
    plan = _plan(jobs.fact_transaction(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_a_hot_account_is_split_over_tasks(spark, tables):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = jobs.fact_transaction(spark, tables)
        fact.collect()
        assert "skew=true" in _plan(fact)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_the_fact_check_neither_groups_ids_nor_joins_accounts(spark, tables):
    plan = _plan(quality.check_fact_transaction(jobs.fact_transaction(spark, tables)))
    assert "keys=[TransactionID" not in plan and "keys=[transaction_id" not in plan
    assert "Join" not in plan


def test_unique_key_counts_do_not_group_the_ids_of_the_fact(spark, tables):
    plan = _plan(quality.pk_duplicate_counts({"FactTransaction": (jobs.fact_transaction(spark, tables), "TransactionID")}))
    assert "keys=[TransactionID" not in plan and "keys=[transaction_id" not in plan


def test_constraints_do_not_group_the_ids_of_the_fact(spark, tables):
    plan = _plan(quality.constraint_violations({"FactTransaction": jobs.fact_transaction(spark, tables)}))
    assert "keys=[TransactionID" not in plan and "keys=[transaction_id" not in plan

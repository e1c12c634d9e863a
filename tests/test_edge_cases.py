"""The star-schema build, checks and reports on the small hand-made bank."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audit, quality
from ledgerline.operators.joins import join_hierarchy
from ledgerline.plans import reports, star
from ledgerline.plans.star import split_orphans

from .edge_data import edge_sources


@pytest.fixture()
def src(spark):
    return edge_sources(spark)


@pytest.fixture()
def built(src):
    return star.build_star_schema(src)


def test_dim_customer_places_and_case(built):
    rows = {r["CustomerID"]: r for r in built.dim_customer.collect()}
    assert (rows[1]["CityName"], rows[1]["StateName"]) == ("ALDER", "NORTH")
    assert (rows[2]["CityName"], rows[2]["StateName"]) == ("BIRCH", None)
    assert (rows[3]["CityName"], rows[3]["StateName"]) == (None, None)
    assert rows[1]["Email"] == "Mira@example.com"
    assert rows[1]["CustomerName"] == "MIRA HOLT"


def test_upper_case_of_sharp_s(spark):
    df = spark.createDataFrame([(1, "straße", None, None, None, None, None)],
                               "customer_id long, customer_name string, address string, "
                               "city_id long, age int, gender string, email string")
    empty_city = spark.createDataFrame([], "city_id long, city_name string, state_id long")
    empty_state = spark.createDataFrame([], "state_id long, state_name string")
    assert star.dim_customer(df, empty_city, empty_state).first()["CustomerName"] == "STRASSE"


def test_fact_priority_and_orphans(built, src):
    fact = {r["TransactionID"]: r for r in built.fact.collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5, 6]
    assert fact[1]["TransactionDate"] == dt.date(2024, 3, 1)  # the time is dropped
    assert fact[2]["Amount"] == Decimal("50.25")  # database beats CSV
    assert fact[3]["TransactionDate"] == dt.date(2024, 3, 2)  # day first; earlier line wins
    assert fact[3]["TransactionType"] == "deposit"
    assert fact[5]["AccountID"] == 999 and fact[5]["CustomerID"] is None  # orphan wins
    assert fact[4]["TransactionType"] is None
    loadable, orphans = split_orphans(built.fact)
    assert sorted(r["TransactionID"] for r in loadable.collect()) == [1, 2, 3, 4, 6]
    assert [r["TransactionID"] for r in orphans.collect()] == [5]


def test_a_bad_date_on_a_losing_row_fails_the_build(spark, src):
    csv = src["txn_csv"].withColumn(
        "transaction_date",
        F.when(F.col("line_no") == 3, F.lit("31-02-2024")).otherwise(F.col("transaction_date")))
    fact = star.fact_transaction(src["txn_db"], csv, src["txn_sheet"], src["bank_account"])
    for consume in (fact.collect, fact.count):
        with pytest.raises(Exception, match="unreadable transaction date"):
            consume()


def test_a_missing_amount_reads_as_null_and_fails_the_fact_check(spark, src):
    csv = src["txn_csv"].withColumn(
        "amount", F.when(F.col("line_no") == 2, F.lit("NA")).otherwise(F.col("amount")))
    fact = star.fact_transaction(src["txn_db"], csv, src["txn_sheet"], src["bank_account"])
    assert fact.where("TransactionID = 3").first()["Amount"] is None
    with pytest.raises(quality.ValidationError, match="Amount"):
        quality.raise_first_failure(quality.check_fact_transaction(fact), "FactTransaction")


def test_daily_report(built, src):
    loadable, _ = split_orphans(built.fact)
    got = [tuple(r) for r in reports.daily_transactions(
        loadable, dt.date(2024, 3, 1), dt.date(2024, 3, 3)).collect()]
    assert got == [(dt.date(2024, 3, 1), 1, Decimal("200.00")),
                   (dt.date(2024, 3, 2), 2, Decimal("60.25")),
                   (dt.date(2024, 3, 3), 2, Decimal("8.00"))]
    assert reports.daily_transactions(loadable, "2024-03-03", "2024-03-01").count() == 0
    assert reports.daily_transactions(loadable, None, "2024-03-03").count() == 0


def _balances(built, src, search):
    accounts = star.dim_account(src["bank_account"])
    loadable, _ = split_orphans(built.fact)
    return [tuple(r) for r in reports.balance_per_customer(
        accounts, src["bank_customer"], loadable, search).collect()]


def test_balance_report(built, src):
    got = _balances(built, src, "mir")
    assert got[0] == ("TOMIR VALE", "checking", Decimal("50.00"), Decimal("55.00"))
    assert sorted(got[1:]) == [("MIRA HOLT", "saving", Decimal("1000.00"), Decimal("1000.00")),
                               ("MIRA HOLT", "saving", Decimal("1000.00"), Decimal("1149.75"))]
    assert _balances(built, src, "j_ p") == [("JO PARK", "saving", None, None)]
    assert len(_balances(built, src, "")) == 4
    assert _balances(built, src, None) == []


def test_checks_find_planted_faults(spark, src, built):
    no_email = built.dim_customer.drop("Email")
    report = quality.check_dim_customer(no_email)
    assert report.where("check_name = 'required_columns'").first()["violations"] == 1

    branches = src["bank_branch"].unionByName(
        spark.createDataFrame([(1, "Main", "Dock Rd"), (1, "Main", "Dock Rd")],
                              src["bank_branch"].schema))
    dim = star.dim_branch(branches)
    assert quality.check_dim_branch(dim).where(
        "check_name = 'pk_unique'").first()["violations"] == 2
    dup = audit.duplicate_keys({"DimBranch": (dim, "BranchID")}).collect()
    assert [(r["KeyValue"], r["TotalDuplicate"]) for r in dup] == [(1, 3)]

    cities = src["bank_city"].unionByName(src["bank_city"].where("city_id = 10"))
    repeated = star.dim_customer(src["bank_customer"], cities, src["bank_state"])
    with pytest.raises(quality.ValidationError, match="pk_unique"):
        quality.raise_first_failure(quality.check_dim_customer(repeated), "DimCustomer")

    accounts = src["bank_account"].unionByName(src["bank_account"].where("account_id = 100"))
    fact = star.fact_transaction(src["txn_db"], src["txn_csv"], src["txn_sheet"], accounts)
    assert fact.count() == 6  # the lookup never multiplies transactions
    with pytest.raises(quality.ValidationError, match="pk_unique"):
        quality.raise_first_failure(quality.check_dim_account(star.dim_account(accounts)),
                                    "DimAccount")


def test_null_keys_do_not_match_unless_asked(spark, src):
    cities = src["bank_city"].unionByName(
        spark.createDataFrame([(None, "nowhere", 1)], src["bank_city"].schema))
    customers = src["bank_customer"].withColumn(
        "city_id", F.when(F.col("customer_id") == 3, F.lit(None)).otherwise(F.col("city_id")))
    plain = {r["customer_id"]: r["city_name"]
             for r in join_hierarchy(customers, cities, src["bank_state"]).collect()}
    safe = {r["customer_id"]: r["city_name"] for r in join_hierarchy(
        customers, cities, src["bank_state"], null_safe=True).collect()}
    assert plain[3] is None and safe[3] == "nowhere"


def test_branch_name_constraints(spark, src):
    long_name = "x" * 256
    branches = spark.createDataFrame([(1, None, "a"), (2, long_name, None)],
                                     src["bank_branch"].schema)
    dim = star.dim_branch(branches)
    report = quality.check_dim_branch(dim).collect()
    assert all(r["violations"] == 0 for r in report)
    violations = {(r["constraint_name"], r["column_name"]): r["violations"]
                  for r in quality.constraint_violations({"DimBranch": dim}).collect()}
    assert violations[("not_null", "BranchName")] == 1
    assert violations[("max_length", "BranchName")] == 1


def test_foreign_key_report_ignores_nulls(spark, src, built):
    fact = built.fact.withColumn(
        "AccountID", F.when(F.col("TransactionID") == 4, F.lit(None))
        .otherwise(F.col("AccountID")))
    missing = quality.foreign_key_violations(fact, src["bank_account"], src["bank_branch"])
    assert [tuple(r) for r in missing.collect()] == [("AccountID", 999)]
    orphans = audit.orphan_fact_accounts(fact, star.dim_account(src["bank_account"]))
    assert sorted(r["TransactionID"] for r in orphans.collect()) == [4, 5]

"""Reports over a handful of made-up accounts and transactions, with the rows they must give."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.plans import reports, sql_reports

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def bank(spark):
    customers = spark.createDataFrame([(1, "ADA LIND"), (2, "BO_EK"), (3, "IDLE")],
                                      "CustomerID long, CustomerName string")
    accounts = spark.createDataFrame(
        [(10, 1, "saving", D(100), "active"), (11, 1, "Checking", D(5), "closed"),
         (20, 2, "saving", None, "ACTIVE "), (30, None, "saving", D(7), "active")],
        "AccountID long, CustomerID long, AccountType string, Balance decimal(18,2), Status string")
    fact = spark.createDataFrame(
        [(1, 10, JAN, D("10.50"), "Deposit", 1), (2, 10, JAN, D("0.25"), "withdrawal", 1),
         (3, 10, FEB, D(4), None, 2), (4, 11, FEB, D(1), " deposit", 9),
         (5, 20, FEB, None, "DEPOSIT ", 2), (6, None, None, D(8), "Deposit", None)],
        "TransactionID long, AccountID long, TransactionDate date, Amount decimal(18,2), "
        "TransactionType string, BranchID long")
    return customers, accounts, fact


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_current_balances(bank):
    customers, accounts, fact = bank
    assert rows(reports.current_balance_all(accounts, customers, fact)) == [
        (10, 1, "ADA LIND", "saving", D(100), D("106.25")), (20, 2, "BO_EK", "saving", None, None)]


def test_the_sql_balance_agrees(spark, bank):
    customers, accounts, fact = bank
    sql_reports.register_warehouse_views(fact, accounts, customers)
    sql_reports.register_report_functions(spark)
    for search, want in [("lind", [("ADA LIND", "saving", D(100), D("106.25"))]),
                         ("o_e", [("BO_EK", "saving", None, None)]), ("x'", []), (None, [])]:
        assert rows(sql_reports.call_balance_per_customer(spark, search)) == want
        assert rows(reports.balance_per_customer(accounts, customers, fact, search)) == want


def test_customer_activity(bank):
    assert rows(reports.customer_activity(*bank)) == [
        (1, "ADA LIND", 2, 1, 4, D("15.75"), FEB), (2, "BO_EK", 1, 1, 1, None, FEB),
        (3, "IDLE", 0, 0, 0, None, None)]


def test_monthly_statement(bank):
    _, accounts, fact = bank
    january = dt.date(2024, 1, 1)
    assert rows(reports.monthly_statement(accounts, fact)) == [
        (10, january, 2, D("10.50"), D("0.25"), D("110.25")),
        (10, FEB, 1, D(0), D(4), D("106.25")),
        (11, FEB, 1, D(0), D(1), D(4)),  # leading blanks make another type than a deposit
        (20, FEB, 1, D(0), D(0), None)]


def test_daily_volumes(spark, bank):
    _, _, fact = bank
    branches = spark.createDataFrame([(1, "North"), (2, "South")], "branch_id long, branch_name string")
    assert rows(reports.branch_daily_volume(fact, branches)) == sorted([
        (1, JAN, "North", 2, D("10.75")), (2, FEB, "South", 2, D(4)), (9, FEB, None, 1, D(1)),
        (None, None, None, 1, D(8))], key=repr)
    assert rows(reports.daily_transactions_by_type(fact)) == sorted([
        (JAN, "DEPOSIT", 1, D("10.50")), (JAN, "WITHDRAWAL", 1, D("0.25")), (FEB, None, 1, D(4)),
        (FEB, "DEPOSIT", 2, D(1))], key=repr)

"""The two reports as SQL table functions, callable by name with parameters.

Analysts call ``daily_transaction(start_date, end_date)`` and
``balance_per_customer(customer_name)`` from SQL and add their own ORDER BY.
Parameters are bound as values (named markers such as ``:start``), never
pasted into SQL text, so a quote in a name cannot change the query.
Registering again replaces the earlier definitions.

The functions read the views ``FactTransaction``, ``DimAccount`` and
``DimCustomer``; ``register_warehouse_views`` points those names at a
warehouse's current tables (or at any frames with the warehouse columns).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DAILY_FUNCTION = "daily_transaction"
BALANCE_FUNCTION = "balance_per_customer"

# Number and gross total of transactions per day within [start_date, end_date].
DAILY_TRANSACTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION daily_transaction(start_date DATE, end_date DATE)
RETURNS TABLE (Date DATE, TotalTransactions BIGINT, TotalAmount DECIMAL(38,2))
RETURN
  SELECT TransactionDate AS Date,
         COUNT(TransactionID) AS TotalTransactions,
         CAST(SUM(Amount) AS DECIMAL(38,2)) AS TotalAmount
  FROM FactTransaction
  WHERE TransactionDate BETWEEN start_date AND end_date
  GROUP BY TransactionDate
"""

# Opening and current balance of active accounts whose owner's name contains
# the search text (ignoring case; % and _ are wildcards, backslash is literal).
# Transactions are summed per account before they meet the selected accounts.
BALANCE_PER_CUSTOMER_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION balance_per_customer(customer_name STRING)
RETURNS TABLE (CustomerName STRING, AccountType STRING, Balance DECIMAL(18,2),
               CurrentBalance DECIMAL(38,2))
RETURN
  WITH selected AS (
    SELECT da.AccountID, dc.CustomerName, da.AccountType, da.Balance
    FROM DimAccount da
    JOIN DimCustomer dc ON da.CustomerID = dc.CustomerID
    WHERE dc.CustomerName ILIKE concat('%', replace(customer_name, '\\', '\\\\'), '%')
      AND upper(rtrim(da.Status)) = 'ACTIVE'
  ),
  movement AS (
    SELECT ft.AccountID,
           SUM(CASE WHEN upper(rtrim(ft.TransactionType)) = 'DEPOSIT' THEN ft.Amount
                    ELSE -ft.Amount END) AS NetMovement
    FROM FactTransaction ft
    GROUP BY ft.AccountID
  )
  SELECT s.CustomerName, s.AccountType, s.Balance,
         CAST(s.Balance + COALESCE(m.NetMovement, 0) AS DECIMAL(38,2)) AS CurrentBalance
  FROM selected s LEFT JOIN movement m ON s.AccountID = m.AccountID
"""


def register_warehouse_views(fact: DataFrame, accounts: DataFrame,
                             customers: DataFrame) -> None:
    """Name the tables the report functions read."""
    fact.createOrReplaceTempView("FactTransaction")
    accounts.createOrReplaceTempView("DimAccount")
    customers.createOrReplaceTempView("DimCustomer")


def register_report_functions(spark: SparkSession) -> None:
    """Create (or replace) both report functions in the session."""
    spark.sql(DAILY_TRANSACTION_SQL)
    spark.sql(BALANCE_PER_CUSTOMER_SQL)


def call_daily_transaction(spark: SparkSession, start: dt.date | str | None,
                           end: dt.date | str | None) -> DataFrame:
    """Call the daily report from SQL with bound parameters, ordered by date."""
    return spark.sql(
        "SELECT * FROM daily_transaction(CAST(:start AS DATE), CAST(:end AS DATE)) ORDER BY Date",
        args={"start": start, "end": end})


def call_balance_per_customer(spark: SparkSession, customer_name: str | None) -> DataFrame:
    """Call the balance report from SQL with a bound name, ordered by account type."""
    return spark.sql(
        "SELECT * FROM balance_per_customer(CAST(:name AS STRING)) "
        "ORDER BY upper(AccountType)",
        args={"name": customer_name})

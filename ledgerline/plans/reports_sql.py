"""SQL statements of what the report jobs return, for cross-checking in DuckDB.

Each constant is a self-contained DuckDB query over the stored fact
(``wh_transaction``) and the master tables, registered as views under their
table names, with the jobs' default parameters written in.
"""

DAILY_TRANSACTIONS_SQL = """
WITH bounds AS (SELECT min(TransactionDate) AS lo, max(TransactionDate) AS hi
                FROM wh_transaction)
SELECT TransactionDate AS Date, count(TransactionID) AS TotalTransactions,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS TotalAmount
FROM wh_transaction, bounds
WHERE TransactionDate BETWEEN bounds.lo AND bounds.hi
GROUP BY TransactionDate ORDER BY Date"""

REPORTS_FROM_SQL_SQL = """
SELECT TransactionDate AS Date, count(TransactionID) AS TotalTransactions,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS TotalAmount
FROM wh_transaction
WHERE TransactionDate BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY TransactionDate ORDER BY Date"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM wh_transaction
WHERE TransactionDate BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""

AGG_DATE_BOUNDS_SQL = """
SELECT min(TransactionDate) AS MinDate, max(TransactionDate) AS MaxDate FROM wh_transaction"""

TOP_K_EARLIEST_SQL = """
SELECT * FROM wh_transaction ORDER BY TransactionDate, TransactionID LIMIT 10"""

AGG_SIGNED_SUM_SQL = """
SELECT AccountID,
       CAST(sum(CASE WHEN upper(rtrim(TransactionType)) = 'DEPOSIT' THEN Amount
                     ELSE -Amount END) AS DECIMAL(38,2)) AS NetMovement
FROM wh_transaction WHERE AccountID IS NOT NULL GROUP BY AccountID"""

_MOVEMENT = """movement AS (
  SELECT AccountID,
         sum(CASE WHEN upper(rtrim(TransactionType)) = 'DEPOSIT' THEN Amount
                  ELSE -Amount END) AS NetMovement
  FROM wh_transaction GROUP BY AccountID
)"""

BALANCE_PER_CUSTOMER_SQL = f"""
WITH {_MOVEMENT}
SELECT replace(upper(c.customer_name), 'ẞ', 'SS') AS CustomerName,
       a.account_type AS AccountType, a.balance AS Balance,
       CAST(a.balance + coalesce(m.NetMovement, 0) AS DECIMAL(38,2)) AS CurrentBalance
FROM bank_account a
JOIN bank_customer c ON a.customer_id = c.customer_id
LEFT JOIN movement m ON m.AccountID = a.account_id
WHERE upper(rtrim(a.status)) = 'ACTIVE'
  AND c.customer_name ILIKE '%ka%'
ORDER BY upper(a.account_type)"""

CURRENT_BALANCE_ALL_SQL = f"""
WITH {_MOVEMENT}
SELECT a.account_id AS AccountID, a.customer_id AS CustomerID,
       replace(upper(c.customer_name), 'ẞ', 'SS') AS CustomerName,
       a.account_type AS AccountType, a.balance AS Balance,
       CAST(a.balance + coalesce(m.NetMovement, 0) AS DECIMAL(38,2)) AS CurrentBalance
FROM bank_account a
JOIN bank_customer c ON a.customer_id = c.customer_id
LEFT JOIN movement m ON m.AccountID = a.account_id
WHERE upper(rtrim(a.status)) = 'ACTIVE'"""

FILTER_NAME_LIKE_SQL = """
SELECT customer_id, customer_name FROM bank_customer WHERE customer_name ILIKE '%ka%'"""

FILTER_ACTIVE_SQL = """
SELECT * FROM bank_account WHERE upper(rtrim(status)) = 'ACTIVE'"""

JOIN_ACCOUNT_CUSTOMER_SQL = """
SELECT a.account_id AS AccountID, a.customer_id AS CustomerID,
       replace(upper(c.customer_name), 'ẞ', 'SS') AS CustomerName,
       a.account_type AS AccountType, a.balance AS Balance, a.status AS Status
FROM bank_account a JOIN bank_customer c ON a.customer_id = c.customer_id"""

BRANCH_DAILY_VOLUME_SQL = """
SELECT f.BranchID, f.TransactionDate AS Date, b.branch_name AS BranchName,
       count(*) AS TotalTransactions, CAST(sum(f.Amount) AS DECIMAL(38,2)) AS TotalAmount
FROM wh_transaction f LEFT JOIN bank_branch b ON f.BranchID = b.branch_id
GROUP BY f.BranchID, f.TransactionDate, b.branch_name"""

DAILY_TRANSACTIONS_BY_TYPE_SQL = """
SELECT TransactionDate AS Date, upper(trim(TransactionType)) AS TransactionType,
       count(*) AS TotalTransactions, CAST(sum(Amount) AS DECIMAL(38,2)) AS TotalAmount
FROM wh_transaction WHERE TransactionDate IS NOT NULL
GROUP BY 1, 2"""

TOP_ACCOUNTS_BY_VOLUME_SQL = """
WITH per_account AS (
  SELECT AccountID, count(*) AS TotalTransactions,
         CAST(sum(Amount) AS DECIMAL(38,2)) AS TotalAmount
  FROM wh_transaction WHERE AccountID IS NOT NULL GROUP BY AccountID
)
SELECT CAST(row_number() OVER (ORDER BY TotalTransactions DESC, AccountID) AS INTEGER) AS Rank,
       AccountID, TotalTransactions, TotalAmount
FROM per_account ORDER BY TotalTransactions DESC, AccountID LIMIT 20"""

CUSTOMER_ACTIVITY_SQL = """
WITH per_account AS (
  SELECT AccountID, count(*) AS n, sum(Amount) AS amount, max(TransactionDate) AS last
  FROM wh_transaction WHERE AccountID IS NOT NULL GROUP BY AccountID
),
owned AS (
  SELECT a.customer_id, count(*) AS accounts,
         count(*) FILTER (WHERE upper(rtrim(a.status)) = 'ACTIVE') AS active,
         coalesce(sum(p.n), 0) AS n, sum(p.amount) AS amount, max(p.last) AS last
  FROM bank_account a LEFT JOIN per_account p ON p.AccountID = a.account_id
  WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id
)
SELECT c.customer_id AS CustomerID, replace(upper(c.customer_name), 'ẞ', 'SS') AS CustomerName,
       coalesce(o.accounts, 0) AS Accounts, coalesce(o.active, 0) AS ActiveAccounts,
       coalesce(o.n, 0) AS Transactions, CAST(o.amount AS DECIMAL(38,2)) AS GrossAmount,
       o.last AS LastTransactionDate
FROM bank_customer c LEFT JOIN owned o ON o.customer_id = c.customer_id"""

MONTHLY_STATEMENT_SQL = """
WITH monthly AS (
  SELECT AccountID, CAST(date_trunc('month', TransactionDate) AS DATE) AS Month,
         count(*) AS Transactions,
         CAST(coalesce(sum(Amount) FILTER (WHERE upper(rtrim(TransactionType)) = 'DEPOSIT'), 0)
              AS DECIMAL(38,2)) AS Credits,
         CAST(coalesce(sum(Amount) FILTER (WHERE TransactionType IS NULL
                                           OR upper(rtrim(TransactionType)) <> 'DEPOSIT'), 0)
              AS DECIMAL(38,2)) AS Debits
  FROM wh_transaction
  WHERE AccountID IS NOT NULL AND TransactionDate IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.AccountID, m.Month, m.Transactions, m.Credits, m.Debits,
       CAST(a.balance + sum(m.Credits - m.Debits) OVER (
              PARTITION BY m.AccountID ORDER BY m.Month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS ClosingBalance
FROM monthly m LEFT JOIN bank_account a ON a.account_id = m.AccountID"""

"""SQL statements of what the audit and check jobs return, for cross-checking in DuckDB.

The warehouse "as given" is the dimensions built from the master tables and
``wh_transaction`` as the fact; checks of the built fact restate its build
(see ``ledgerline.plans.star_sql``).
"""

from ..plans.star_sql import FACT_CTE, WINNERS_CTE

TABLE_ROW_COUNTS_SQL = """
SELECT 'DimBranch' AS TableName, count(*) AS TotalRows FROM bank_branch
UNION ALL SELECT 'DimCustomer', count(*) FROM bank_customer
UNION ALL SELECT 'DimAccount', count(*) FROM bank_account
UNION ALL SELECT 'FactTransaction', count(*) FROM wh_transaction"""

DUPLICATE_KEYS_SQL = """
SELECT 'bank_branch' AS TableName, branch_id AS KeyValue, count(*) AS TotalDuplicate
FROM bank_branch GROUP BY branch_id HAVING count(*) > 1
UNION ALL SELECT 'bank_customer', customer_id, count(*) FROM bank_customer
  GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'bank_account', account_id, count(*) FROM bank_account
  GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'wh_transaction', TransactionID, count(*) FROM wh_transaction
  GROUP BY TransactionID HAVING count(*) > 1
UNION ALL SELECT 'txn_db', TransactionID, count(*) FROM txn_db
  GROUP BY TransactionID HAVING count(*) > 1
UNION ALL SELECT 'txn_csv', transaction_id, count(*) FROM txn_csv
  GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'txn_sheet', transaction_id, count(*) FROM txn_sheet
  GROUP BY transaction_id HAVING count(*) > 1"""

ORPHAN_ACCOUNTS_SQL = """
SELECT a.account_id AS AccountID, a.customer_id AS CustomerID, a.account_type AS AccountType,
       a.balance AS Balance, a.date_opened AS DateOpened, a.status AS Status
FROM bank_account a LEFT JOIN bank_customer c ON a.customer_id = c.customer_id
WHERE c.customer_id IS NULL"""

WAREHOUSE_AUDIT_SQL = """
SELECT 'row_count' AS audit_name, 'DimBranch' AS table_name, '*' AS column_name,
       count(*) AS result FROM bank_branch
UNION ALL SELECT 'row_count', 'DimCustomer', '*', count(*) FROM bank_customer
UNION ALL SELECT 'row_count', 'DimAccount', '*', count(*) FROM bank_account
UNION ALL SELECT 'row_count', 'FactTransaction', '*', count(*) FROM wh_transaction
UNION ALL SELECT 'duplicate_keys', 'DimBranch', 'BranchID', count(*) FROM
  (SELECT branch_id FROM bank_branch GROUP BY branch_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_keys', 'DimCustomer', 'CustomerID', count(*) FROM
  (SELECT customer_id FROM bank_customer GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_keys', 'DimAccount', 'AccountID', count(*) FROM
  (SELECT account_id FROM bank_account GROUP BY account_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_keys', 'FactTransaction', 'TransactionID', count(*) FROM
  (SELECT TransactionID FROM wh_transaction GROUP BY TransactionID HAVING count(*) > 1)
UNION ALL SELECT 'orphan_rows', 'DimAccount', 'CustomerID', count(*)
  FROM bank_account a LEFT JOIN bank_customer c ON a.customer_id = c.customer_id
  WHERE c.customer_id IS NULL
UNION ALL SELECT 'orphan_rows', 'FactTransaction', 'AccountID', count(*)
  FROM wh_transaction f LEFT JOIN bank_account a ON f.AccountID = a.account_id
  WHERE a.account_id IS NULL
UNION ALL SELECT 'orphan_rows', 'FactTransaction', 'BranchID', count(*)
  FROM wh_transaction f LEFT JOIN bank_branch b ON f.BranchID = b.branch_id
  WHERE b.branch_id IS NULL"""

CHECK_PK_NOT_NULL_SQL = "WITH " + FACT_CTE + """
SELECT 'DimCustomer' AS table_name, 'CustomerID' AS key_column,
       count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM bank_customer
UNION ALL SELECT 'DimAccount', 'AccountID', count(*) FILTER (WHERE account_id IS NULL)
  FROM bank_account
UNION ALL SELECT 'DimBranch', 'BranchID', count(*) FILTER (WHERE branch_id IS NULL)
  FROM bank_branch
UNION ALL SELECT 'FactTransaction', 'TransactionID',
  count(*) FILTER (WHERE TransactionID IS NULL) FROM fact"""

CHECK_PK_UNIQUE_SQL = "WITH " + FACT_CTE + """
SELECT 'DimCustomer' AS table_name, 'CustomerID' AS key_column,
       count(*) - count(DISTINCT customer_id)
         - (CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END)
         AS violations
FROM bank_customer
UNION ALL SELECT 'DimAccount', 'AccountID', count(*) - count(DISTINCT account_id)
  - (CASE WHEN count(*) FILTER (WHERE account_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM bank_account
UNION ALL SELECT 'DimBranch', 'BranchID', count(*) - count(DISTINCT branch_id)
  - (CASE WHEN count(*) FILTER (WHERE branch_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM bank_branch
UNION ALL SELECT 'FactTransaction', 'TransactionID', count(*) - count(DISTINCT TransactionID)
  - (CASE WHEN count(*) FILTER (WHERE TransactionID IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM fact
UNION ALL SELECT 'txn_db', 'TransactionID', count(*) - count(DISTINCT TransactionID)
  - (CASE WHEN count(*) FILTER (WHERE TransactionID IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM txn_db
UNION ALL SELECT 'txn_csv', 'transaction_id', count(*) - count(DISTINCT transaction_id)
  - (CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM txn_csv
UNION ALL SELECT 'txn_sheet', 'transaction_id', count(*) - count(DISTINCT transaction_id)
  - (CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM txn_sheet"""

CHECK_NOT_NULL_SQL = "WITH " + FACT_CTE + """
SELECT 'DimAccount' AS table_name, 'CustomerID' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'FactTransaction', 'AccountID', count(*) FILTER (WHERE AccountID IS NULL)
  FROM fact
UNION ALL SELECT 'FactTransaction', 'BranchID', count(*) FILTER (WHERE BranchID IS NULL)
  FROM fact
UNION ALL SELECT 'FactTransaction', 'TransactionDate',
  count(*) FILTER (WHERE TransactionDate IS NULL) FROM fact
UNION ALL SELECT 'FactTransaction', 'Amount', count(*) FILTER (WHERE Amount IS NULL)
  FROM fact"""

CHECK_FOREIGN_KEY_SQL = "WITH " + FACT_CTE + """
SELECT DISTINCT 'AccountID' AS column_name, AccountID AS missing_value FROM fact
WHERE AccountID IS NOT NULL
  AND AccountID NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'BranchID', BranchID FROM fact
WHERE BranchID IS NOT NULL
  AND BranchID NOT IN (SELECT branch_id FROM bank_branch WHERE branch_id IS NOT NULL)"""

CHECK_DIM_CUSTOMER_SQL = """
SELECT 'required_columns' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       0 AS violations
UNION ALL SELECT 'pk_not_null', 'CustomerID', count(*) FILTER (WHERE customer_id IS NULL)
  FROM bank_customer
UNION ALL SELECT 'pk_unique', 'CustomerID', count(*) - count(DISTINCT customer_id)
  - (CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM bank_customer c LEFT JOIN bank_city ci ON c.city_id = ci.city_id
  LEFT JOIN bank_state s ON ci.state_id = s.state_id"""

CHECK_DIM_ACCOUNT_SQL = """
SELECT 'required_columns' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       0 AS violations
UNION ALL SELECT 'pk_not_null', 'AccountID', count(*) FILTER (WHERE account_id IS NULL)
  FROM bank_account
UNION ALL SELECT 'pk_unique', 'AccountID', count(*) - count(DISTINCT account_id)
  - (CASE WHEN count(*) FILTER (WHERE account_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM bank_account
UNION ALL SELECT 'not_null', 'CustomerID', count(*) FILTER (WHERE customer_id IS NULL)
  FROM bank_account"""

CHECK_DIM_BRANCH_SQL = """
SELECT 'required_columns' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       0 AS violations
UNION ALL SELECT 'pk_not_null', 'BranchID', count(*) FILTER (WHERE branch_id IS NULL)
  FROM bank_branch
UNION ALL SELECT 'pk_unique', 'BranchID', count(*) - count(DISTINCT branch_id)
  - (CASE WHEN count(*) FILTER (WHERE branch_id IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM bank_branch"""

CHECK_FACT_TRANSACTION_SQL = "WITH " + FACT_CTE + """
SELECT 1 AS ordinal, 'required_columns' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       0 AS violations
UNION ALL SELECT 2, 'pk_not_null', 'TransactionID',
  count(*) FILTER (WHERE TransactionID IS NULL) FROM fact
UNION ALL SELECT 3, 'pk_unique', 'TransactionID', count(*) - count(DISTINCT TransactionID)
  - (CASE WHEN count(*) FILTER (WHERE TransactionID IS NULL) > 0 THEN 1 ELSE 0 END) FROM fact
UNION ALL SELECT 4, 'not_null', 'AccountID', count(*) FILTER (WHERE AccountID IS NULL)
  FROM fact
UNION ALL SELECT 5, 'not_null', 'BranchID', count(*) FILTER (WHERE BranchID IS NULL)
  FROM fact
UNION ALL SELECT 6, 'not_null', 'TransactionDate',
  count(*) FILTER (WHERE TransactionDate IS NULL) FROM fact
UNION ALL SELECT 7, 'not_null', 'Amount', count(*) FILTER (WHERE Amount IS NULL) FROM fact"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('DimCustomer', 'CustomerID', true), ('DimCustomer', 'CustomerName', true),
  ('DimCustomer', 'Address', true), ('DimCustomer', 'CityName', true),
  ('DimCustomer', 'StateName', true), ('DimCustomer', 'Age', true),
  ('DimCustomer', 'Gender', true), ('DimCustomer', 'Email', true),
  ('DimAccount', 'AccountID', true), ('DimAccount', 'CustomerID', true),
  ('DimAccount', 'AccountType', true), ('DimAccount', 'Balance', true),
  ('DimAccount', 'DateOpened', true), ('DimAccount', 'Status', true),
  ('DimBranch', 'BranchID', true), ('DimBranch', 'BranchName', true),
  ('DimBranch', 'BranchAddress', true),
  ('FactTransaction', 'TransactionID', true), ('FactTransaction', 'AccountID', true),
  ('FactTransaction', 'TransactionDate', true), ('FactTransaction', 'Amount', true),
  ('FactTransaction', 'TransactionType', true), ('FactTransaction', 'BranchID', true)
) AS t(table_name, column_name, present)"""

CHECK_TABLE_CONSTRAINTS_SQL = "WITH " + FACT_CTE + """,
dim_customer AS (
  SELECT c.customer_id AS CustomerID, c.customer_name AS CustomerName, c.address AS Address,
         ci.city_name AS CityName, s.state_name AS StateName, c.gender AS Gender,
         c.email AS Email
  FROM bank_customer c LEFT JOIN bank_city ci ON c.city_id = ci.city_id
  LEFT JOIN bank_state s ON ci.state_id = s.state_id
)
SELECT 'DimBranch' AS table_name, 'primary_key' AS constraint_name, 'BranchID' AS column_name,
       count(*) - count(DISTINCT branch_id) AS violations FROM bank_branch
UNION ALL SELECT 'DimBranch', 'not_null', 'BranchName',
  count(*) FILTER (WHERE branch_name IS NULL) FROM bank_branch
UNION ALL SELECT 'DimBranch', 'max_length', 'BranchName',
  count(*) FILTER (WHERE length(branch_name) > 255) FROM bank_branch
UNION ALL SELECT 'DimBranch', 'max_length', 'BranchAddress',
  count(*) FILTER (WHERE length(branch_location) > 500) FROM bank_branch
UNION ALL SELECT 'DimCustomer', 'primary_key', 'CustomerID',
  count(*) - count(DISTINCT CustomerID) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'not_null', 'CustomerName',
  count(*) FILTER (WHERE CustomerName IS NULL) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'max_length', 'CustomerName',
  count(*) FILTER (WHERE length(upper(CustomerName)) > 255) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'max_length', 'Address',
  count(*) FILTER (WHERE length(upper(Address)) > 500) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'max_length', 'CityName',
  count(*) FILTER (WHERE length(upper(CityName)) > 255) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'max_length', 'StateName',
  count(*) FILTER (WHERE length(upper(StateName)) > 255) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'max_length', 'Gender',
  count(*) FILTER (WHERE length(upper(Gender)) > 50) FROM dim_customer
UNION ALL SELECT 'DimCustomer', 'max_length', 'Email',
  count(*) FILTER (WHERE length(Email) > 255) FROM dim_customer
UNION ALL SELECT 'DimAccount', 'primary_key', 'AccountID',
  count(*) - count(DISTINCT account_id) FROM bank_account
UNION ALL SELECT 'DimAccount', 'max_length', 'AccountType',
  count(*) FILTER (WHERE length(account_type) > 100) FROM bank_account
UNION ALL SELECT 'DimAccount', 'max_length', 'Status',
  count(*) FILTER (WHERE length(status) > 50) FROM bank_account
UNION ALL SELECT 'DimAccount', 'numeric_range', 'Balance',
  count(*) FILTER (WHERE abs(balance) >= 10000000000000000) FROM bank_account
UNION ALL SELECT 'DimAccount', 'foreign_key', 'CustomerID',
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
                   (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL))
  FROM bank_account
UNION ALL SELECT 'FactTransaction', 'primary_key', 'TransactionID',
  count(*) - count(DISTINCT TransactionID) FROM loadable
UNION ALL SELECT 'FactTransaction', 'max_length', 'TransactionType',
  count(*) FILTER (WHERE length(TransactionType) > 100) FROM loadable
UNION ALL SELECT 'FactTransaction', 'numeric_range', 'Amount',
  count(*) FILTER (WHERE abs(Amount) >= 10000000000000000) FROM loadable
UNION ALL SELECT 'FactTransaction', 'foreign_key', 'AccountID',
  count(*) FILTER (WHERE AccountID IS NOT NULL AND AccountID NOT IN
                   (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL))
  FROM loadable
UNION ALL SELECT 'FactTransaction', 'foreign_key', 'BranchID',
  count(*) FILTER (WHERE BranchID IS NOT NULL AND BranchID NOT IN
                   (SELECT branch_id FROM bank_branch WHERE branch_id IS NOT NULL))
  FROM loadable"""

FEED_QUALITY_SUMMARY_SQL = "WITH " + WINNERS_CTE + """,
flags AS (
  SELECT 0 AS source_rank, TransactionID AS transaction_id, AccountID AS account_id,
         TransactionDate IS NULL AS date_missing, false AS date_invalid,
         Amount IS NULL AS amount_missing, false AS amount_invalid
  FROM txn_db
  UNION ALL
  SELECT 1, c.transaction_id, c.account_id,
         (trim(c.transaction_date) = '' OR c.transaction_date IS NULL), t.date_invalid,
         (c.amount IS NULL OR trim(c.amount) = '' OR lower(trim(c.amount)) IN ('na', 'n/a', 'null')),
         t.amount_invalid
  FROM txn_csv c JOIN typed_csv t ON c.line_no = t.line_no
  UNION ALL
  SELECT 2, s.transaction_id, s.account_id,
         (trim(s.transaction_date) = '' OR s.transaction_date IS NULL), t.date_invalid,
         (s.amount IS NULL OR isnan(s.amount)), false
  FROM txn_sheet s JOIN typed_sheet t ON s.row_no = t.row_no
),
won AS (SELECT source_rank, count(*) AS n FROM winners GROUP BY source_rank)
SELECT CASE f.source_rank WHEN 0 THEN 'txn_db' WHEN 1 THEN 'txn_csv' ELSE 'txn_sheet' END
         AS Source,
       count(*) AS TotalRows, count(DISTINCT f.transaction_id) AS DistinctIds,
       count(*) FILTER (WHERE date_missing) AS MissingDates,
       count(*) FILTER (WHERE date_invalid) AS InvalidDates,
       count(*) FILTER (WHERE amount_missing) AS MissingAmounts,
       count(*) FILTER (WHERE amount_invalid) AS InvalidAmounts,
       count(*) FILTER (WHERE account_id IS NULL) AS NullAccounts,
       count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN
                        (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL))
         AS OrphanRows,
       count(*) - max(coalesce(w.n, 0)) AS LosingRows
FROM flags f LEFT JOIN won w ON f.source_rank = w.source_rank
GROUP BY f.source_rank"""


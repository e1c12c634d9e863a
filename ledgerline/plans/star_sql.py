"""SQL statements of what the star-schema jobs return, for cross-checking in DuckDB.

Each constant is one self-contained DuckDB query over the raw tables,
registered as views under their table names. They restate the rules of
``star`` and ``warehouse`` in plain SQL so that an independent engine can
confirm the Spark jobs' results row for row.
"""

# A time of day after a day-first date: " H:mm" or " H:mm:ss".
_CLOCK = r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"

# Calendar date of a feed's date text (``t``, already trimmed), or null.
_DATE_OF_TEXT = rf"""CASE
    WHEN regexp_matches(t, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}{_CLOCK}$')
      OR regexp_matches(t, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_CLOCK}$')
      OR regexp_matches(t, '^[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}{_CLOCK}$')
    THEN CAST(try_strptime(
           regexp_extract(t, '^([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{4}})', 3) || '-' ||
           lpad(regexp_extract(t, '^([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{4}})', 2), 2, '0')
           || '-' ||
           lpad(regexp_extract(t, '^([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{4}})', 1), 2, '0'),
           '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$')
    THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE)
  END"""

# Decimal amount of a CSV amount text (``a``, already trimmed), or null.
_AMOUNT_OF_TEXT = r"""CASE
    WHEN a IS NULL OR a = '' OR lower(a) IN ('na', 'n/a', 'null') THEN NULL
    WHEN regexp_matches(a, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    THEN TRY_CAST(a AS DECIMAL(18,2))
  END"""

# The three feeds typed and stacked, with parse flags.
STACKED_FEEDS_CTE = f"""
csv_text AS (
  SELECT *, trim(transaction_date) AS t, trim(amount) AS a FROM txn_csv
),
sheet_text AS (
  SELECT *, trim(transaction_date) AS t FROM txn_sheet
),
typed_csv AS (
  SELECT line_no, transaction_id, account_id, {_DATE_OF_TEXT} AS transaction_date,
         {_AMOUNT_OF_TEXT} AS amount, transaction_type, branch_id,
         (t IS NOT NULL AND t <> '' AND ({_DATE_OF_TEXT}) IS NULL) AS date_invalid,
         (a IS NOT NULL AND a <> '' AND lower(a) NOT IN ('na', 'n/a', 'null')
          AND ({_AMOUNT_OF_TEXT}) IS NULL) AS amount_invalid
  FROM csv_text
),
typed_sheet AS (
  SELECT row_no, transaction_id, account_id, {_DATE_OF_TEXT} AS transaction_date,
         CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
              ELSE TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) END AS amount,
         transaction_type, branch_id,
         (t IS NOT NULL AND t <> '' AND ({_DATE_OF_TEXT}) IS NULL) AS date_invalid
  FROM sheet_text
),
stacked AS (
  SELECT 0 AS source_rank, CAST(NULL AS BIGINT) AS position, TransactionID AS transaction_id,
         AccountID AS account_id, CAST(TransactionDate AS DATE) AS transaction_date,
         CAST(Amount AS DECIMAL(18,2)) AS amount, TransactionType AS transaction_type,
         BranchID AS branch_id
  FROM txn_db
  UNION ALL
  SELECT 1, line_no, transaction_id, account_id, transaction_date, amount, transaction_type,
         branch_id
  FROM typed_csv
  UNION ALL
  SELECT 2, row_no, transaction_id, account_id, transaction_date, amount, transaction_type,
         branch_id
  FROM typed_sheet
)"""

WINNERS_CTE = STACKED_FEEDS_CTE + """,
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY source_rank, position NULLS FIRST) AS rn
    FROM stacked) WHERE rn = 1
)"""

FACT_CTE = WINNERS_CTE + """,
lookup AS (
  SELECT account_id, min(customer_id) AS customer_id FROM bank_account
  WHERE account_id IS NOT NULL GROUP BY account_id
),
fact AS (
  SELECT w.transaction_id AS TransactionID, w.account_id AS AccountID,
         l.customer_id AS CustomerID, w.branch_id AS BranchID,
         w.transaction_date AS TransactionDate, w.amount AS Amount,
         w.transaction_type AS TransactionType
  FROM winners w LEFT JOIN lookup l ON w.account_id = l.account_id
),
loadable AS (
  SELECT * FROM fact WHERE AccountID IN (SELECT account_id FROM bank_account)
)"""

SCAN_CSV_FEED_SQL = "WITH " + STACKED_FEEDS_CTE + """
SELECT line_no, transaction_id, account_id, transaction_date, amount, transaction_type,
       branch_id, date_invalid, amount_invalid
FROM typed_csv"""

SCAN_SHEET_FEED_SQL = "WITH " + STACKED_FEEDS_CTE + """
SELECT row_no, transaction_id, account_id, transaction_date, amount, transaction_type,
       branch_id, date_invalid
FROM typed_sheet"""

SCAN_DB_FEED_SQL = """
SELECT TransactionID AS transaction_id, AccountID AS account_id,
       CAST(TransactionDate AS DATE) AS transaction_date, Amount AS amount,
       TransactionType AS transaction_type, BranchID AS branch_id
FROM txn_db"""

UNION_SOURCES_SQL = "WITH " + STACKED_FEEDS_CTE + "\nSELECT * FROM stacked"

DEDUP_BY_PRIORITY_SQL = "WITH " + WINNERS_CTE + """
SELECT transaction_id, source_rank, position, account_id, transaction_date, amount,
       transaction_type, branch_id
FROM winners"""

FACT_TRANSACTION_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"

JOIN_SEMI_VALID_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM loadable"

QUARANTINE_ORPHANS_SQL = "WITH " + FACT_CTE + """
SELECT * FROM fact
WHERE AccountID IS NOT NULL AND AccountID NOT IN (SELECT account_id FROM bank_account
                                                  WHERE account_id IS NOT NULL)"""

ORPHAN_FACT_ACCOUNTS_SQL = "WITH " + FACT_CTE + """
SELECT f.* FROM fact f LEFT JOIN bank_account a ON f.AccountID = a.account_id
WHERE a.account_id IS NULL"""

ORPHAN_FACT_BRANCHES_SQL = "WITH " + FACT_CTE + """
SELECT f.* FROM fact f LEFT JOIN bank_branch b ON f.BranchID = b.branch_id
WHERE b.branch_id IS NULL"""

DEDUP_LOOKUP_SQL = """
SELECT account_id, customer_id FROM bank_account WHERE account_id IS NOT NULL"""

JOIN_HIERARCHY_SQL = """
SELECT c.*, ci.city_name, s.state_name
FROM bank_customer c
LEFT JOIN bank_city ci ON c.city_id = ci.city_id
LEFT JOIN bank_state s ON ci.state_id = s.state_id"""

# DuckDB upper-cases the German sharp s to its capital form; Spark and the
# Unicode full case mapping give "SS".
DIM_CUSTOMER_SQL = """
SELECT c.customer_id AS CustomerID,
       replace(upper(c.customer_name), 'ẞ', 'SS') AS CustomerName,
       replace(upper(c.address), 'ẞ', 'SS') AS Address,
       replace(upper(ci.city_name), 'ẞ', 'SS') AS CityName,
       replace(upper(s.state_name), 'ẞ', 'SS') AS StateName,
       c.age AS Age, replace(upper(c.gender), 'ẞ', 'SS') AS Gender, c.email AS Email
FROM bank_customer c
LEFT JOIN bank_city ci ON c.city_id = ci.city_id
LEFT JOIN bank_state s ON ci.state_id = s.state_id"""

DIM_ACCOUNT_SQL = """
SELECT account_id AS AccountID, customer_id AS CustomerID, account_type AS AccountType,
       balance AS Balance, date_opened AS DateOpened, status AS Status
FROM bank_account"""

DIM_BRANCH_SQL = """
SELECT branch_id AS BranchID, branch_name AS BranchName, branch_location AS BranchAddress
FROM bank_branch"""

BUILD_STAR_SCHEMA_SQL = "WITH " + FACT_CTE + """
SELECT 'DimCustomer' AS TableName, (SELECT count(*) FROM bank_customer) AS TotalRows,
       8 AS TotalColumns
UNION ALL SELECT 'DimAccount', (SELECT count(*) FROM bank_account), 6
UNION ALL SELECT 'DimBranch', (SELECT count(*) FROM bank_branch), 3
UNION ALL SELECT 'FactTransaction', (SELECT count(*) FROM fact), 7"""

EXTRACT_SOURCES_SQL = """
SELECT 'bank_state' AS Source, count(*) AS TotalRows, 2 AS TotalColumns FROM bank_state
UNION ALL SELECT 'bank_city', count(*), 3 FROM bank_city
UNION ALL SELECT 'bank_customer', count(*), 7 FROM bank_customer
UNION ALL SELECT 'bank_account', count(*), 6 FROM bank_account
UNION ALL SELECT 'bank_branch', count(*), 3 FROM bank_branch
UNION ALL SELECT 'txn_db', count(*), 6 FROM txn_db
UNION ALL SELECT 'txn_csv', count(*), 7 FROM txn_csv
UNION ALL SELECT 'txn_sheet', count(*), 7 FROM txn_sheet"""

# The fact after a full load into a warehouse whose fact started as
# wh_transaction: loadable rows replace or join the stored ones.
RUN_ETL_SQL = "WITH " + FACT_CTE + """
SELECT TransactionID, AccountID, CustomerID, TransactionDate, Amount, TransactionType, BranchID
FROM loadable
UNION ALL
SELECT * FROM wh_transaction
WHERE TransactionID NOT IN (SELECT TransactionID FROM loadable)"""

DAILY_TRANSACTIONS_AFTER_LOAD_SQL = "WITH " + FACT_CTE + """,
after_load AS (
  SELECT TransactionID, TransactionDate, Amount FROM loadable
  UNION ALL
  SELECT TransactionID, TransactionDate, Amount FROM wh_transaction
  WHERE TransactionID NOT IN (SELECT TransactionID FROM loadable)
)
SELECT TransactionDate AS Date, count(TransactionID) AS TotalTransactions,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS TotalAmount
FROM after_load
WHERE TransactionDate BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
GROUP BY TransactionDate ORDER BY Date"""

LOAD_WAREHOUSE_SQL = "WITH " + FACT_CTE + """,
quarantined AS (
  SELECT count(*) AS n FROM fact
  WHERE AccountID IS NOT NULL
    AND AccountID NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)
),
fact_updates AS (
  SELECT count(*) AS n FROM loadable
  WHERE TransactionID IN (SELECT TransactionID FROM wh_transaction)
)
SELECT 'DimBranch' AS TableName, count(*) AS IncomingRows, 0 AS QuarantinedRows,
       count(*) AS InsertedRows, 0 AS UpdatedRows, count(*) AS TotalRows FROM bank_branch
UNION ALL
SELECT 'DimCustomer', count(*), 0, count(*), 0, count(*) FROM bank_customer
UNION ALL
SELECT 'DimAccount', count(*), 0, count(*), 0, count(*) FROM bank_account
UNION ALL
SELECT 'FactTransaction',
       (SELECT count(*) FROM fact),
       (SELECT n FROM quarantined),
       (SELECT count(*) FROM loadable) - (SELECT n FROM fact_updates),
       (SELECT n FROM fact_updates),
       (SELECT count(*) FROM wh_transaction) + (SELECT count(*) FROM loadable)
         - (SELECT n FROM fact_updates)"""

UPSERT_BY_KEY_SQL = """
WITH src AS (
  SELECT DISTINCT TransactionID, AccountID, CAST(TransactionDate AS DATE) AS TransactionDate,
         Amount, TransactionType, BranchID
  FROM txn_db
)
SELECT s.TransactionID, s.AccountID, w.CustomerID, s.TransactionDate, s.Amount,
       s.TransactionType, s.BranchID
FROM src s LEFT JOIN wh_transaction w ON s.TransactionID = w.TransactionID
UNION ALL
SELECT * FROM wh_transaction WHERE TransactionID NOT IN (SELECT TransactionID FROM src)"""

SINK_REPLACE_SQL = DIM_BRANCH_SQL

FACT_CHANGES_SQL = "WITH " + FACT_CTE + """
SELECT w.TransactionID, w.Amount AS OldAmount, l.Amount AS NewAmount,
       w.TransactionDate AS OldTransactionDate, l.TransactionDate AS NewTransactionDate,
       concat_ws(',',
         CASE WHEN w.AccountID IS DISTINCT FROM l.AccountID THEN 'AccountID' END,
         CASE WHEN w.CustomerID IS DISTINCT FROM l.CustomerID THEN 'CustomerID' END,
         CASE WHEN w.TransactionDate IS DISTINCT FROM l.TransactionDate
              THEN 'TransactionDate' END,
         CASE WHEN w.Amount IS DISTINCT FROM l.Amount THEN 'Amount' END,
         CASE WHEN w.TransactionType IS DISTINCT FROM l.TransactionType
              THEN 'TransactionType' END,
         CASE WHEN w.BranchID IS DISTINCT FROM l.BranchID THEN 'BranchID' END
       ) AS ChangedColumns
FROM wh_transaction w JOIN loadable l ON w.TransactionID = l.TransactionID
WHERE w.AccountID IS DISTINCT FROM l.AccountID
   OR w.CustomerID IS DISTINCT FROM l.CustomerID
   OR w.TransactionDate IS DISTINCT FROM l.TransactionDate
   OR w.Amount IS DISTINCT FROM l.Amount
   OR w.TransactionType IS DISTINCT FROM l.TransactionType
   OR w.BranchID IS DISTINCT FROM l.BranchID"""

FEED_CONFLICTS_SQL = "WITH " + STACKED_FEEDS_CTE + """
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT source_rank) AS n_sources,
       (count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END)) > 1
         AS amount_differs,
       (count(DISTINCT transaction_date)
        + max(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END)) > 1 AS date_differs,
       (count(DISTINCT account_id) + max(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END)) > 1
         AS account_differs,
       (count(DISTINCT branch_id) + max(CASE WHEN branch_id IS NULL THEN 1 ELSE 0 END)) > 1
         AS branch_differs,
       (count(DISTINCT upper(trim(transaction_type)))
        + max(CASE WHEN transaction_type IS NULL THEN 1 ELSE 0 END)) > 1 AS type_differs
FROM stacked GROUP BY transaction_id HAVING count(*) > 1"""

INVALID_FEED_DATES_SQL = "WITH " + STACKED_FEEDS_CTE + """
SELECT 'txn_csv' AS source, c.line_no AS position, c.transaction_id, c.transaction_date
FROM txn_csv c JOIN typed_csv t ON c.line_no = t.line_no WHERE t.date_invalid
UNION ALL
SELECT 'txn_sheet', s.row_no, s.transaction_id, s.transaction_date
FROM txn_sheet s JOIN typed_sheet t ON s.row_no = t.row_no WHERE t.date_invalid"""

TABLE_SHAPES_SQL = "WITH " + FACT_CTE + """
SELECT 'source' AS Kind, 'bank_state' AS TableName, count(*) AS TotalRows, 2 AS TotalColumns
FROM bank_state
UNION ALL SELECT 'source', 'bank_city', count(*), 3 FROM bank_city
UNION ALL SELECT 'source', 'bank_customer', count(*), 7 FROM bank_customer
UNION ALL SELECT 'source', 'bank_account', count(*), 6 FROM bank_account
UNION ALL SELECT 'source', 'bank_branch', count(*), 3 FROM bank_branch
UNION ALL SELECT 'source', 'txn_db', count(*), 6 FROM txn_db
UNION ALL SELECT 'source', 'txn_csv', count(*), 7 FROM txn_csv
UNION ALL SELECT 'source', 'txn_sheet', count(*), 7 FROM txn_sheet
UNION ALL SELECT 'built', 'DimCustomer', count(*), 8 FROM bank_customer
UNION ALL SELECT 'built', 'DimAccount', count(*), 6 FROM bank_account
UNION ALL SELECT 'built', 'DimBranch', count(*), 3 FROM bank_branch
UNION ALL SELECT 'built', 'FactTransaction', count(*), 7 FROM fact"""

LATE_RESENDS_SQL = "WITH " + STACKED_FEEDS_CTE + """
SELECT CASE s.source_rank WHEN 0 THEN 'txn_db' WHEN 1 THEN 'txn_csv' ELSE 'txn_sheet' END
         AS Source,
       CAST(date_trunc('month', s.transaction_date) AS DATE) AS Month,
       count(*) AS LateRows,
       count(w.TransactionID) AS ResentRows,
       count(*) FILTER (WHERE w.TransactionID IS NOT NULL
                        AND s.amount IS DISTINCT FROM w.Amount) AS ChangedAmount,
       count(*) FILTER (WHERE w.TransactionID IS NOT NULL
                        AND s.transaction_date IS DISTINCT FROM w.TransactionDate) AS ChangedDate
FROM stacked s LEFT JOIN wh_transaction w ON s.transaction_id = w.TransactionID
WHERE s.transaction_date < DATE '2024-07-01'
GROUP BY 1, 2"""

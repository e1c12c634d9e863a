"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the tables it needs with their declared schemas from
``root`` (``<root>/<table>.parquet``) and returns a lazy DataFrame; nothing is
collected unless a job must decide something (a date range, a failed check).
Jobs that write (loads, quarantine, staging) write under the session's shared
folder (``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import audit, quality
from .operators.dedup import dedup_by_priority as _dedup_by_priority
from .operators.dedup import dedup_lookup as _dedup_lookup
from .operators.joins import join_hierarchy as _join_hierarchy
from .operators.joins import rows_without_parent
from .operators.linking import linked_customers as _linked_customers
from .operators.upsert import changed_rows
from .plans import feed_audit, maintenance, reports, screening, star
from .plans.sql_reports import (call_daily_transaction, register_report_functions,
                                register_warehouse_views)
from .plans.versioned import VersionedTables
from .plans.warehouse import (TableLoad, Warehouse, distinct_db_rows, load_report,
                              load_star_schema, read_quarantine, upsert_table,
                              write_quarantine)
from .schema import FACT_BUILD_COLUMNS
from .session import new_work_dir
from .sources.feeds import conform_db_feed, type_csv_feed, type_sheet_feed
from .sources.tables import extract_sources as _extract_sources
from .sources.tables import read_source, source_shapes, table_path

log = logging.getLogger(__name__)

# Report parameters used when a job is run without its own.
DEFAULT_SEARCH = "ka"
QUARTER_START = dt.date(2024, 1, 1)
QUARTER_END = dt.date(2024, 3, 31)
HALF_YEAR_START = dt.date(2024, 7, 1)
HALF_YEAR_END = dt.date(2024, 12, 31)
# When the account table was read for the last full load, and when it is read again.
ACCOUNTS_READ = "2025-01-01"
ACCOUNTS_READ_AGAIN = "2025-02-01"

UNION_COLUMNS = ["source_rank", "position", "transaction_id", "account_id",
                 "transaction_date", "amount", "transaction_type", "branch_id"]


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]


def _stacked(spark: SparkSession, root: str) -> DataFrame:
    db, csv, sheet = _read(spark, root, "txn_db", "txn_csv", "txn_sheet")
    return star.stack_feeds(db, csv, sheet)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return _flagged_fact(spark, root).select(*FACT_BUILD_COLUMNS)


def _flagged_fact(spark: SparkSession, root: str) -> DataFrame:
    db, csv, sheet = _read(spark, root, "txn_db", "txn_csv", "txn_sheet")
    accounts = read_source(spark, root, "bank_account", with_row_order=True)
    return star.flagged_fact(db, csv, sheet, accounts)


def _star(spark: SparkSession, root: str) -> star.StarSchema:
    sources = _extract_sources(spark, root)
    sources["bank_account"] = read_source(spark, root, "bank_account", with_row_order=True)
    built = star.build_star_schema(sources)
    return built


def _warehouse_as_given(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    branch, customer, account, city, state, wh = _read(
        spark, root, "bank_branch", "bank_customer", "bank_account", "bank_city", "bank_state",
        "wh_transaction")
    return {
        "DimBranch": star.dim_branch(branch),
        "DimCustomer": star.dim_customer(customer, city, state),
        "DimAccount": star.dim_account(account),
        "FactTransaction": wh,
    }


# ---------------------------------------------------------------- sources


def extract_sources(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the eight raw sources (fails on a missing one)."""
    return source_shapes(spark, _extract_sources(spark, root))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """The three feeds stacked in one typed layout, every row kept."""
    return _stacked(spark, root).select(*UNION_COLUMNS)


def scan_db_feed_table(spark: SparkSession, root: str) -> DataFrame:
    """The database extract conformed to the feed layout (from its Parquet copy)."""
    return conform_db_feed(read_source(spark, root, "txn_db"))


def scan_csv_feed_table(spark: SparkSession, root: str) -> DataFrame:
    """The CSV feed typed with parse flags (from its Parquet copy)."""
    return type_csv_feed(read_source(spark, root, "txn_csv")).drop("date_missing",
                                                                   "amount_missing")


def scan_sheet_feed_table(spark: SparkSession, root: str) -> DataFrame:
    """The spreadsheet feed typed with a date flag (from its Parquet copy)."""
    return type_sheet_feed(read_source(spark, root, "txn_sheet")).drop(
        "amount_invalid", "date_missing", "amount_missing")


# ---------------------------------------------------------------- star schema


def dedup_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id: database, then CSV, then spreadsheet, then earlier row."""
    winners = _dedup_by_priority(_stacked(spark, root))
    return winners.select("transaction_id", "source_rank", "position", "account_id",
                          "transaction_date", "amount", "transaction_type", "branch_id")


def dedup_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Account-to-owner lookup, one row per account id (first in table order)."""
    return _dedup_lookup(read_source(spark, root, "bank_account", with_row_order=True))


def join_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Customers with raw city and state names, unknown places kept as null."""
    customer, city, state = _read(spark, root, "bank_customer", "bank_city", "bank_state")
    return _join_hierarchy(customer, city, state)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    customer, city, state = _read(spark, root, "bank_customer", "bank_city", "bank_state")
    return star.dim_customer(customer, city, state)


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_account(read_source(spark, root, "bank_account"))


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_branch(read_source(spark, root, "bank_branch"))


def fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact built from the three feeds, orphans still in it."""
    return _fact(spark, root)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the four built star-schema tables."""
    return star.table_sizes(_star(spark, root))


def join_semi_valid(spark: SparkSession, root: str) -> DataFrame:
    """Built fact rows whose account exists in this run's account table."""
    loadable, _ = star.split_orphans(_flagged_fact(spark, root))
    return loadable


def orphan_fact_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Built fact rows whose account is null or unknown."""
    return (_flagged_fact(spark, root).where(~F.col(star.ACCOUNT_KNOWN))
            .select(*FACT_BUILD_COLUMNS))


def orphan_fact_branches(spark: SparkSession, root: str) -> DataFrame:
    """Built fact rows whose branch is null or unknown."""
    branches = read_source(spark, root, "bank_branch")
    return rows_without_parent(_fact(spark, root), "BranchID", branches, "branch_id",
                               include_null=True)


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows whose owner is null or not a customer."""
    account, customer = _read(spark, root, "bank_account", "bank_customer")
    return audit.orphan_accounts(
        star.dim_account(account),
        customer.select(F.col("customer_id").alias("CustomerID")))


# ---------------------------------------------------------------- audits


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.table_row_counts(_warehouse_as_given(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values in the warehouse tables and raw feeds, with their counts."""
    branch, customer, account, wh, db, csv, sheet = _read(
        spark, root, "bank_branch", "bank_customer", "bank_account", "wh_transaction",
        "txn_db", "txn_csv", "txn_sheet")
    return audit.duplicate_keys({
        "bank_branch": (branch, "branch_id"),
        "bank_customer": (customer, "customer_id"),
        "bank_account": (account, "account_id"),
        "wh_transaction": (wh, "TransactionID"),
        "txn_db": (db, "TransactionID"),
        "txn_csv": (csv, "transaction_id"),
        "txn_sheet": (sheet, "transaction_id"),
    })


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse_as_given(spark, root)
    return audit.warehouse_audit(wh["DimBranch"], wh["DimCustomer"], wh["DimAccount"],
                                 wh["FactTransaction"])


def top_k_earliest(spark: SparkSession, root: str) -> DataFrame:
    """The ten earliest stored transactions (ties by id)."""
    return reports.earliest_transactions(read_source(spark, root, "wh_transaction"), 10)


def agg_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_bounds(read_source(spark, root, "wh_transaction"))


def feed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return feed_audit.feed_conflicts(_stacked(spark, root))


def invalid_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    csv, sheet = _read(spark, root, "txn_csv", "txn_sheet")
    return feed_audit.invalid_feed_dates(csv, sheet)


def late_resends(spark: SparkSession, root: str) -> DataFrame:
    """Late feed rows (before the second half of 2024) per feed and month, and re-sends."""
    stored = read_source(spark, root, "wh_transaction")
    return feed_audit.late_resends(_stacked(spark, root), stored, HALF_YEAR_START)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the eight raw sources and the four built tables."""
    raw = source_shapes(spark, _extract_sources(spark, root)).select(
        F.lit("source").alias("Kind"), F.col("Source").alias("TableName"), "TotalRows",
        "TotalColumns")
    built = star.table_sizes(_star(spark, root)).select(
        F.lit("built").alias("Kind"), "TableName", "TotalRows", "TotalColumns")
    return raw.unionByName(built)


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    accounts = read_source(spark, root, "bank_account")
    return feed_audit.feed_quality_summary(_stacked(spark, root), accounts)


# ---------------------------------------------------------------- checks


def _settled(report: DataFrame, failed) -> DataFrame:
    """Evaluate a small check report once; raise if ``failed(rows)`` names a failure.

    The report is a handful of counts, so it is collected and handed back as
    a DataFrame of the same rows.
    """
    rows = report.collect()
    message = failed(rows)
    if message:
        raise quality.ValidationError(message)
    return report.sparkSession.createDataFrame(rows, report.schema)


def _first_nonzero(rows, label, count="violations"):
    for r in rows:
        if r[count] is not None and r[count] > 0:
            return f"{label(r)} failed with {r[count]} violations"
    return None


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns of the four built tables; fails naming every missing one."""
    from .schema import WAREHOUSE_TABLES
    built = _star(spark, root).tables()
    report = quality.required_columns_report(
        spark, {name: (df, WAREHOUSE_TABLES[name].required) for name, df in built.items()})
    return _settled(report, lambda rows: (
        "missing required columns: " + ", ".join(
            f"{r['table_name']}.{r['column_name']}" for r in rows if not r["present"])
        if any(not r["present"] for r in rows) else None))


def check_pk_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null keys per built table; fails when any table has one."""
    from .schema import WAREHOUSE_TABLES
    built = _star(spark, root).tables()
    report = quality.pk_null_counts(
        {name: (df, WAREHOUSE_TABLES[name].key) for name, df in built.items()})
    return _settled(report, lambda rows: _first_nonzero(
        rows, lambda r: f"{r['table_name']}: null {r['key_column']}"))


def check_pk_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys per built table and raw feed; fails on a built table's repeats."""
    from .schema import WAREHOUSE_TABLES
    built = _star(spark, root).tables()
    tables = {name: (df, WAREHOUSE_TABLES[name].key) for name, df in built.items()}
    db, csv, sheet = _read(spark, root, "txn_db", "txn_csv", "txn_sheet")
    tables.update({"txn_db": (db, "TransactionID"), "txn_csv": (csv, "transaction_id"),
                   "txn_sheet": (sheet, "transaction_id")})
    report = quality.pk_duplicate_counts(tables)
    return _settled(report, lambda rows: _first_nonzero(
        [r for r in rows if r["table_name"] in WAREHOUSE_TABLES],
        lambda r: f"{r['table_name']}: repeated {r['key_column']}"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in mandatory columns; fails on the first column that has any."""
    account = star.dim_account(read_source(spark, root, "bank_account"))
    fact = _fact(spark, root)
    report = quality.not_null_counts(
        [("DimAccount", account, "CustomerID")]
        + [("FactTransaction", fact, c) for c in quality.FACT_MANDATORY])
    return _settled(report, lambda rows: _first_nonzero(
        rows, lambda r: f"{r['table_name']}.{r['column_name']} not null"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact account and branch ids without a parent (a warning, never a failure)."""
    accounts, branches = _read(spark, root, "bank_account", "bank_branch")
    return quality.foreign_key_violations(_fact(spark, root), accounts, branches)


def _table_checks(report: DataFrame, table: str, keep_ordinal: bool) -> DataFrame:
    settled = _settled(report, lambda rows: _first_nonzero(
        sorted(rows, key=lambda r: r["ordinal"]),
        lambda r: f"{table}: check {r['check_name']}"
                  + (f" {r['column_name']}" if r["column_name"] else "")))
    return settled if keep_ordinal else settled.drop("ordinal")


def check_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _table_checks(quality.check_dim_customer(dim_customer(spark, root)),
                         "DimCustomer", False)


def check_dim_account(spark: SparkSession, root: str) -> DataFrame:
    return _table_checks(quality.check_dim_account(dim_account(spark, root)),
                         "DimAccount", False)


def check_dim_branch(spark: SparkSession, root: str) -> DataFrame:
    return _table_checks(quality.check_dim_branch(dim_branch(spark, root)), "DimBranch", False)


def check_fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    return _table_checks(quality.check_fact_transaction(_fact(spark, root)),
                         "FactTransaction", True)


def check_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse constraint violations of the tables a load would write."""
    built = _star(spark, root)
    loadable, _ = star.split_orphans(built.fact)
    return quality.constraint_violations({
        "DimBranch": built.dim_branch, "DimCustomer": built.dim_customer,
        "DimAccount": built.dim_account, "FactTransaction": loadable})


# ---------------------------------------------------------------- reports


def daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Daily report over the stored fact, for its whole date range."""
    fact = read_source(spark, root, "wh_transaction")
    return reports.daily_totals(fact.where(F.col("TransactionDate").isNotNull()))


def balance_per_customer(spark: SparkSession, root: str) -> DataFrame:
    customer, account, wh = _read(spark, root, "bank_customer", "bank_account",
                                  "wh_transaction")
    return reports.balance_per_customer(account, customer, wh, DEFAULT_SEARCH)


def agg_signed_sum(spark: SparkSession, root: str) -> DataFrame:
    return reports.net_movement(read_source(spark, root, "wh_transaction"))


def current_balance_all(spark: SparkSession, root: str) -> DataFrame:
    customer, account, wh = _read(spark, root, "bank_customer", "bank_account",
                                  "wh_transaction")
    return reports.current_balance_all(account, customer, wh)


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_date_range(read_source(spark, root, "wh_transaction"),
                                     QUARTER_START, QUARTER_END)


def filter_name_like(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_name_like(read_source(spark, root, "bank_customer"), DEFAULT_SEARCH)


def filter_active(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_active(read_source(spark, root, "bank_account"))


def join_account_customer(spark: SparkSession, root: str) -> DataFrame:
    account, customer = _read(spark, root, "bank_account", "bank_customer")
    return reports.join_account_customer(account, customer)


def approx_distinct_accounts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_distinct_accounts(read_source(spark, root, "wh_transaction"))


def branch_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    wh, branch = _read(spark, root, "wh_transaction", "bank_branch")
    return reports.branch_daily_volume(wh, branch)


def daily_transactions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_transactions_by_type(read_source(spark, root, "wh_transaction"))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, active accounts and stored transactions per customer."""
    customer, account, wh = _read(spark, root, "bank_customer", "bank_account",
                                  "wh_transaction")
    return reports.customer_activity(customer, account, wh)


def monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month: credits, debits and the running closing balance."""
    account, wh = _read(spark, root, "bank_account", "wh_transaction")
    return reports.monthly_statement(account, wh)


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_accounts_by_volume(read_source(spark, root, "wh_transaction"), 20)


# ---------------------------------------------------------------- loading


def new_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A fresh warehouse in the shared folder whose fact starts as ``wh_transaction``.

    The dimensions start empty; the stored fact export is adopted as the
    fact's first version and only ever read.
    """
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.start_from("FactTransaction", table_path(root, "wh_transaction"))
    return warehouse


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create the absent warehouse tables and report every column of all four.

    Creating again is harmless: existing tables keep their rows.
    """
    warehouse = new_warehouse(spark, root)
    created = warehouse.create_tables()
    if warehouse.create_tables():
        raise RuntimeError("a second run created tables that the first had created")
    return warehouse.describe(created)


def run_etl_into(spark: SparkSession, root: str, warehouse: Warehouse,
                 run_id: str | None = None, on_step=None) -> list[TableLoad]:
    """Extract, build, validate, quarantine and upsert into ``warehouse``."""
    return load_star_schema(warehouse, _star(spark, root), run_id=run_id, on_step=on_step)


def run_etl(spark: SparkSession, root: str) -> DataFrame:
    """The full load into a fresh warehouse; returns the fact table afterwards."""
    warehouse = new_warehouse(spark, root)
    run_etl_into(spark, root, warehouse)
    return warehouse.read("FactTransaction")


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The full load, reporting what each table received."""
    warehouse = new_warehouse(spark, root)
    return load_report(spark, run_etl_into(spark, root, warehouse))


def daily_transactions_after_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily report for the second half of 2024 over the freshly loaded fact."""
    warehouse = new_warehouse(spark, root)
    run_etl_into(spark, root, warehouse)
    fact = warehouse.read_dates("FactTransaction", HALF_YEAR_START, HALF_YEAR_END)
    return reports.daily_transactions(fact, HALF_YEAR_START, HALF_YEAR_END)


def quarantine_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Write the built fact's orphan rows to a quarantine folder and return them."""
    _, orphans = star.split_orphans(_flagged_fact(spark, root))
    path = new_work_dir(spark, "quarantine")
    written = write_quarantine(orphans, path)
    log.info("quarantined %d fact rows into %s", written, path)
    return read_quarantine(spark, path)


def fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions this load will change, with old and new values."""
    loadable, _ = star.split_orphans(_flagged_fact(spark, root))
    return changed_rows(read_source(spark, root, "wh_transaction"), loadable)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the database extract into a copy-free warehouse fact and read it back."""
    warehouse = new_warehouse(spark, root)
    source = distinct_db_rows(read_source(spark, root, "txn_db"))
    upsert_table(warehouse, "FactTransaction", source)
    return warehouse.read("FactTransaction")


def sink_replace(spark: SparkSession, root: str) -> DataFrame:
    """Write the branch dimension to a staging table twice; the second replaces the first."""
    staging = VersionedTables(spark, new_work_dir(spark, "staging"))
    dim = star.dim_branch(read_source(spark, root, "bank_branch"))
    staging.replace("DimBranch", dim)
    return staging.replace("DimBranch", dim)


def reports_from_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register both SQL report functions (twice) and call the daily one for Q1 2024."""
    customer, account, wh = _read(spark, root, "bank_customer", "bank_account",
                                  "wh_transaction")
    register_warehouse_views(wh, star.dim_account(account), reports.customer_names(customer))
    register_report_functions(spark)
    register_report_functions(spark)
    return call_daily_transaction(spark, QUARTER_START, QUARTER_END)


def linked_customers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customers that share an email, or name and address, directly or through others."""
    return _linked_customers(read_source(spark, root, "bank_customer"))


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that this load adds and that are far larger than their account's typical one."""
    return screening.unusual_transactions(join_semi_valid(spark, root), read_source(spark, root, "wh_transaction"))


def _warehouse_with_accounts(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse whose account dimension holds the accounts of the last full load."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.start_with("DimAccount", dim_account(spark, root), {maintenance.READ_UP_TO: f"{ACCOUNTS_READ} 00:00:00"})
    return warehouse


def load_changed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account dimension after loading only what changed since the last full load."""
    warehouse = _warehouse_with_accounts(spark, root)
    accounts, customers = _read(spark, root, "bank_account_next", "bank_customer")
    maintenance.load_changed_accounts(warehouse, accounts, customers)
    return warehouse.read("DimAccount")


def reconcile_accounts(spark: SparkSession, root: str) -> DataFrame:
    """What an incremental load missed in the account dimension, which is then repaired."""
    warehouse = _warehouse_with_accounts(spark, root)
    accounts, customers = _read(spark, root, "bank_account_next", "bank_customer")
    maintenance.load_changed_accounts(warehouse, accounts, customers)
    return maintenance.reconcile_accounts(warehouse, accounts, customers)


def release_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Retry the quarantined transactions against the account table as it is a month later."""
    warehouse = new_warehouse(spark, root)
    _, orphans = star.split_orphans(_flagged_fact(spark, root))
    warehouse.set_aside(orphans)
    accounts, branches = _read(spark, root, "bank_account_next", "bank_branch")
    return maintenance.release_quarantine(warehouse, accounts, branches)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each account over two reads of the account table."""
    history = VersionedTables(spark, new_work_dir(spark, "history"))
    first, second = _read(spark, root, "bank_account", "bank_account_next")
    table = spark.createDataFrame([], star.dim_account(first).schema).selectExpr(
        "*", "cast(null as date) as ValidFrom", "cast(null as date) as ValidTo")
    for accounts, day in ((first, ACCOUNTS_READ), (second, ACCOUNTS_READ_AGAIN)):
        table = history.replace("AccountHistory", maintenance.next_account_versions(table, accounts, day))
    return table.select("AccountID", "ValidFrom", "ValidTo", F.col("ValidTo").isNull().alias("IsCurrent"),
                        "CustomerID", "AccountType", "Balance", "DateOpened", "Status")


def warehouse_versions(spark: SparkSession, root: str) -> DataFrame:
    """The states of all warehouse tables before and after one full load."""
    warehouse = new_warehouse(spark, root)
    warehouse.create_tables()
    run_etl_into(spark, root, warehouse)
    for table, folders in warehouse.leftovers().items():
        if folders:
            log.warning("%s: no state uses %s", table, folders)
    return warehouse.versions()

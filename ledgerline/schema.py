"""Declared schemas of the raw sources and definitions of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The raw sources as the operational systems deliver them. Position columns
# (line_no, row_no) record where a feed row sits in its file or sheet.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "bank_state": _schema(("state_id", BIGINT), ("state_name", STRING)),
    "bank_city": _schema(("city_id", BIGINT), ("city_name", STRING), ("state_id", BIGINT)),
    "bank_customer": _schema(
        ("customer_id", BIGINT), ("customer_name", STRING), ("address", STRING),
        ("city_id", BIGINT), ("age", INT), ("gender", STRING), ("email", STRING)),
    "bank_account": _schema(
        ("account_id", BIGINT), ("customer_id", BIGINT), ("account_type", STRING),
        ("balance", MONEY), ("date_opened", DATE), ("status", STRING)),
    # The account table as a later read finds it, with the time of each row's last change.
    "bank_account_next": _schema(
        ("account_id", BIGINT), ("customer_id", BIGINT), ("account_type", STRING),
        ("balance", MONEY), ("date_opened", DATE), ("status", STRING),
        ("last_changed", T.TimestampNTZType())),
    "bank_branch": _schema(
        ("branch_id", BIGINT), ("branch_name", STRING), ("branch_location", STRING)),
    "txn_db": _schema(
        ("TransactionID", BIGINT), ("AccountID", BIGINT),
        ("TransactionDate", T.TimestampNTZType()), ("Amount", MONEY),
        ("TransactionType", STRING), ("BranchID", BIGINT)),
    "txn_csv": _schema(
        ("transaction_id", BIGINT), ("account_id", BIGINT), ("transaction_date", STRING),
        ("amount", STRING), ("transaction_type", STRING), ("branch_id", BIGINT),
        ("line_no", BIGINT)),
    "txn_sheet": _schema(
        ("transaction_id", BIGINT), ("account_id", BIGINT), ("transaction_date", STRING),
        ("amount", T.DoubleType()), ("transaction_type", STRING), ("branch_id", BIGINT),
        ("row_no", BIGINT)),
    "wh_transaction": _schema(
        ("TransactionID", BIGINT), ("AccountID", BIGINT), ("CustomerID", BIGINT),
        ("TransactionDate", DATE), ("Amount", MONEY), ("TransactionType", STRING),
        ("BranchID", BIGINT)),
}

# Master tables and feeds in the order a load reads them.
MASTER_TABLES = ["bank_state", "bank_city", "bank_customer", "bank_account", "bank_branch"]
FEED_TABLES = ["txn_db", "txn_csv", "txn_sheet"]
RAW_SOURCES = MASTER_TABLES + FEED_TABLES


@dataclass(frozen=True)
class TableDefinition:
    """What the warehouse definition of one table enforces."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    decimal_columns: tuple[str, ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Warehouse definitions: keys, references, mandatory names, text lengths
# (VARCHAR sizes) and money columns stored as DECIMAL(18,2).
DIM_BRANCH = TableDefinition(
    name="DimBranch",
    schema=_schema(("BranchID", BIGINT), ("BranchName", STRING), ("BranchAddress", STRING)),
    key="BranchID",
    required=("BranchID", "BranchName", "BranchAddress"),
    not_null=("BranchName",),
    max_length={"BranchName": 255, "BranchAddress": 500},
)

DIM_CUSTOMER = TableDefinition(
    name="DimCustomer",
    schema=_schema(
        ("CustomerID", BIGINT), ("CustomerName", STRING), ("Address", STRING),
        ("CityName", STRING), ("StateName", STRING), ("Age", INT), ("Gender", STRING),
        ("Email", STRING)),
    key="CustomerID",
    required=("CustomerID", "CustomerName", "Address", "CityName", "StateName", "Age",
              "Gender", "Email"),
    not_null=("CustomerName",),
    max_length={"CustomerName": 255, "Address": 500, "CityName": 255, "StateName": 255,
                "Gender": 50, "Email": 255},
)

DIM_ACCOUNT = TableDefinition(
    name="DimAccount",
    schema=_schema(
        ("AccountID", BIGINT), ("CustomerID", BIGINT), ("AccountType", STRING),
        ("Balance", MONEY), ("DateOpened", DATE), ("Status", STRING)),
    key="AccountID",
    required=("AccountID", "CustomerID", "AccountType", "Balance", "DateOpened", "Status"),
    max_length={"AccountType": 100, "Status": 50},
    decimal_columns=("Balance",),
    foreign_keys={"CustomerID": ("DimCustomer", "CustomerID")},
)

FACT_TRANSACTION = TableDefinition(
    name="FactTransaction",
    schema=_schema(
        ("TransactionID", BIGINT), ("AccountID", BIGINT), ("CustomerID", BIGINT),
        ("TransactionDate", DATE), ("Amount", MONEY), ("TransactionType", STRING),
        ("BranchID", BIGINT)),
    key="TransactionID",
    required=("TransactionID", "AccountID", "TransactionDate", "Amount", "TransactionType",
              "BranchID"),
    max_length={"TransactionType": 100},
    decimal_columns=("Amount",),
    foreign_keys={"AccountID": ("DimAccount", "AccountID"),
                  "BranchID": ("DimBranch", "BranchID")},
)

WAREHOUSE_TABLES: dict[str, TableDefinition] = {
    c.name: c for c in (DIM_BRANCH, DIM_CUSTOMER, DIM_ACCOUNT, FACT_TRANSACTION)
}

# Dimensions first, so that references from later tables find their parents.
LOAD_ORDER = ["DimBranch", "DimCustomer", "DimAccount", "FactTransaction"]

# Column order of the built fact and of the quarantine file (branch fourth).
FACT_BUILD_COLUMNS = ["TransactionID", "AccountID", "CustomerID", "BranchID",
                      "TransactionDate", "Amount", "TransactionType"]

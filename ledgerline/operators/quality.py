"""Data-quality checks run before a load.

Each check returns a small DataFrame of violation counts, computed with as
few passes as possible: all column checks of a table share one aggregation,
and key checks group by the key once (null keys forming one group). A
separate ``raise_*`` helper turns a report into an error in the documented
order. Only counts and bounded samples ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import DIM_ACCOUNT, DIM_BRANCH, DIM_CUSTOMER, FACT_TRANSACTION, TableDefinition
from .joins import missing_parent_values


class ValidationError(ValueError):
    """A table failed a check that must pass before loading."""


# Mandatory non-key columns (besides the key) checked before a load.
FACT_MANDATORY = ("AccountID", "BranchID", "TransactionDate", "Amount")
ACCOUNT_MANDATORY = ("CustomerID",)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from ``df`` (exact, case-sensitive names)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def required_columns_report(spark: SparkSession,
                            tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per required column: table, column and whether it is present.

    Only schemas are inspected; no data is read.
    """
    rows = [(name, col, col in set(df.columns))
            for name, (df, required) in tables.items() for col in required]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def raise_missing_columns(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> None:
    missing = {name: missing_columns(df, req) for name, (df, req) in tables.items()}
    missing = {k: v for k, v in missing.items() if v}
    if missing:
        raise ValidationError(f"Missing required columns: {missing}")


def table_profile(df: DataFrame, key: str,
                  conditions: dict[str, Column] | None = None) -> DataFrame:
    """One row of counts from a single grouping of ``df`` by its key.

    ``rows``, ``null_keys``, ``duplicate_rows`` (repeats, all null keys as
    one value), ``duplicate_non_null_rows`` (repeats of non-null keys) and,
    for each named row condition, the number of rows meeting it. Counts are
    combined per key map-side, so the shuffle carries at most one row per key
    and task however the rows are skewed.
    """
    conditions = conditions or {}
    names = list(conditions)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(conditions[n], F.lit(False))).alias(f"_c{i}")
          for i, n in enumerate(names)])
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1)), F.lit(0))
        .cast("long").alias("duplicate_non_null_rows"),
        *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).cast("long").alias(n)
          for i, n in enumerate(names)])


def fact_profile(fact: DataFrame, conditions: dict[str, Column] | None = None) -> DataFrame:
    """The counts of ``table_profile`` for the built fact, whose ids hardly ever repeat.

    A grouping would hold every id of a task in memory, only to find one row for
    each. Numbering the rows of an id instead needs them sorted, which
    a freshly merged fact is already, and which can spill.
    """
    key = FACT_TRANSACTION.key
    conditions = conditions or {}
    names = {n: f"_c{i}" for i, n in enumerate(conditions)}
    rows = fact.select(key, *[cond.alias(names[n]) for n, cond in conditions.items()])
    earlier = Window.partitionBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = F.col("_nth") > 1
    return (rows.withColumn("_nth", F.count(F.lit(1)).over(earlier))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
                 F.count_if(repeated).alias("duplicate_rows"),
                 F.count_if(repeated & F.col(key).isNotNull()).alias("duplicate_non_null_rows"),
                 *[F.count_if(c).alias(n) for n, c in names.items()]))


def key_and_null_counts(df: DataFrame, table: str, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """Key counts plus ``null_<i>``, the nulls of each listed column (see ``table_profile``)."""
    nulls = {f"null_{i}": F.col(c).isNull() for i, c in enumerate(columns)}
    return fact_profile(df, nulls) if table == FACT_TRANSACTION.name else table_profile(df, key, nulls)


def column_conditions(definition: TableDefinition) -> dict[str, tuple[str, str, Column]]:
    """Per-row violations a table definition forbids besides its keys and references.

    Maps a condition name to (constraint, column, condition).
    """
    out: dict[str, tuple[str, str, Column]] = {}
    for col in definition.not_null:
        out[f"not_null__{col}"] = ("not_null", col, F.col(col).isNull())
    for col, n in definition.max_length.items():
        out[f"max_length__{col}"] = ("max_length", col, F.length(F.col(col)) > n)
    for col in definition.decimal_columns:
        out[f"numeric_range__{col}"] = (
            "numeric_range", col,
            F.abs(F.col(col).cast("decimal(38,2)")) >= F.lit(10 ** 16).cast("decimal(38,2)"))
    return out


def table_check_report(df: DataFrame, table: TableDefinition, not_null: Sequence[str] = ()) -> DataFrame:
    """Checks of one built table, in order: required columns, key, mandatory columns.

    Rows: ``('required_columns', null)``, ``('pk_not_null', key)``,
    ``('pk_unique', key)`` and one ``('not_null', c)`` per mandatory column,
    each with its number of violations and its ``ordinal`` (1, 2, ...).
    """
    spark = df.sparkSession
    key = table.key
    n_missing = len(missing_columns(df, table.required))
    checkable = [c for c in not_null if c in df.columns]
    names = ([("pk_not_null", key), ("pk_unique", key)]
             + [("not_null", c) for c in not_null])
    if key in df.columns:
        counts = key_and_null_counts(df, table.name, key, checkable)
        values = [F.col("null_keys"), F.col("duplicate_rows")] + [
            F.col(f"null_{checkable.index(c)}") if c in checkable else F.lit(None).cast("long")
            for c in not_null]
        entries = [
            F.struct(F.lit(i + 2).alias("ordinal"), F.lit(check).alias("check_name"),
                     F.lit(col).alias("column_name"), value.alias("violations"))
            for i, ((check, col), value) in enumerate(zip(names, values))]
        body = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    else:
        body = spark.createDataFrame(
            [(i + 2, check, col, None) for i, (check, col) in enumerate(names)],
            "ordinal int, check_name string, column_name string, violations bigint")
    head = spark.createDataFrame(
        [(1, "required_columns", None, n_missing)],
        "ordinal int, check_name string, column_name string, violations bigint")
    return head.unionByName(body).select(
        F.col("ordinal").cast("int"), "check_name", "column_name",
        F.col("violations").cast("long"))


def raise_first_failure(report: DataFrame, table: str) -> None:
    """Raise at the first check (by ordinal) with violations above zero."""
    for row in report.orderBy("ordinal").collect():
        if row["violations"] is not None and row["violations"] > 0:
            where = f" {row['column_name']}" if row["column_name"] else ""
            raise ValidationError(
                f"{table}: check {row['check_name']}{where} failed with "
                f"{row['violations']} violations")


def check_dim_customer(dim: DataFrame) -> DataFrame:
    return table_check_report(dim, DIM_CUSTOMER)


def check_dim_account(dim: DataFrame) -> DataFrame:
    return table_check_report(dim, DIM_ACCOUNT, ACCOUNT_MANDATORY)


def check_dim_branch(dim: DataFrame) -> DataFrame:
    return table_check_report(dim, DIM_BRANCH)


def check_fact_transaction(fact: DataFrame) -> DataFrame:
    return table_check_report(fact, FACT_TRANSACTION, FACT_MANDATORY)


def pk_null_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows with a null key per table, one Spark job for all tables."""
    parts = [df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("violations"))
             .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                     "violations")
             for name, (df, key) in tables.items()]
    return _union_all(parts)


def pk_duplicate_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows minus distinct keys per table (all null keys count as one value)."""
    parts = [key_and_null_counts(df, name, key)
             .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                     F.col("duplicate_rows").alias("violations"))
             for name, (df, key) in tables.items()]
    return _union_all(parts)


def not_null_counts(checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Null counts for (table, frame, column) triples, one aggregate per table."""
    by_table: dict[str, tuple[DataFrame, list[str]]] = {}
    for name, df, col in checks:
        by_table.setdefault(name, (df, []))[1].append(col)
    order = {(name, col): i for i, (name, _, col) in enumerate(checks)}
    parts = []
    for name, (df, cols) in by_table.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"c{i}")
                       for i, c in enumerate(cols)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(order[(name, c)]).alias("pos"), F.lit(name).alias("table_name"),
                     F.lit(c).alias("column_name"), F.col(f"c{i}").alias("violations"))
            for i, c in enumerate(cols)])).alias("e")).select("e.*"))
    return _union_all(parts).orderBy("pos").drop("pos")


def foreign_key_violations(fact: DataFrame, accounts: DataFrame,
                           branches: DataFrame) -> DataFrame:
    """Distinct non-null fact account and branch ids with no parent row."""
    acc = missing_parent_values(fact, "AccountID", accounts, "account_id" if
                                "account_id" in accounts.columns else "AccountID")
    br = missing_parent_values(fact, "BranchID", branches, "branch_id" if
                               "branch_id" in branches.columns else "BranchID")
    return (acc.select(F.lit("AccountID").alias("column_name"),
                       F.col("AccountID").alias("missing_value"))
            .unionByName(br.select(F.lit("BranchID").alias("column_name"),
                                   F.col("BranchID").alias("missing_value"))))


def orphan_row_count(rows: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Rows whose non-null ``column`` has no parent, pre-aggregated per value."""
    per_value = (rows.where(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("_n")))
    keys = parent_keys.toDF(column).where(F.col(column).isNotNull())
    return (per_value.join(keys, column, "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")))


def constraint_violations(tables: dict[str, DataFrame],
                          parents: dict[str, DataFrame] | None = None,
                          include_keys: bool = True) -> DataFrame:
    """Everything the warehouse definitions forbid, counted per constraint.

    ``tables`` maps warehouse names to the frames about to be written;
    ``parents`` optionally maps a parent table name to extra stored key
    values (one column) that references may also point to. Rows:
    primary_key, foreign_key, not_null, max_length and numeric_range counts,
    zero counts included. ``include_keys=False`` leaves out the key checks
    when they already ran (they cost a grouping per table).
    """
    definitions: list[TableDefinition] = [DIM_BRANCH, DIM_CUSTOMER, DIM_ACCOUNT, FACT_TRANSACTION]
    parts = []
    for c in definitions:
        if c.name not in tables:
            continue
        df = tables[c.name]
        if include_keys:
            parts.append(key_and_null_counts(df, c.name, c.key).select(
                F.lit(c.name).alias("table_name"),
                F.lit("primary_key").alias("constraint_name"),
                F.lit(c.key).alias("column_name"),
                (F.col("null_keys") + F.col("duplicate_non_null_rows")).alias("violations")))
        col_checks = (
            [("not_null", col, F.col(col).isNull()) for col in c.not_null]
            + [("max_length", col, F.length(F.col(col)) > n) for col, n in c.max_length.items()]
            + [("numeric_range", col, F.abs(F.col(col).cast("decimal(38,2)"))
                >= F.lit(10 ** 16).cast("decimal(38,2)")) for col in c.decimal_columns]
        )
        if col_checks:
            agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(f"v{i}")
                           for i, (_, _, cond) in enumerate(col_checks)])
            parts.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(c.name).alias("table_name"),
                         F.lit(kind).alias("constraint_name"),
                         F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
                for i, (kind, col, _) in enumerate(col_checks)])).alias("e")).select("e.*"))
        for col, (parent, parent_key) in c.foreign_keys.items():
            if parent not in tables:
                continue
            keys = tables[parent].select(parent_key)
            if parents and parent in parents:
                keys = keys.unionByName(parents[parent].toDF(parent_key))
            parts.append(orphan_row_count(df, col, keys).select(
                F.lit(c.name).alias("table_name"), F.lit("foreign_key").alias("constraint_name"),
                F.lit(col).alias("column_name"), "violations"))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Audits over warehouse tables and raw feeds: counts, repeated keys, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import rows_without_parent


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(TableName, TotalRows)`` row per table, counted in one Spark job."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("TotalRows")).select(
            F.lit(name).alias("TableName"), "TotalRows")
        for name, df in tables.items()])


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every key value seen in more than one row, with its number of rows.

    Null keys form one group of their own. Counting is a partial aggregation,
    so a key repeated many times costs one row per map task in the shuffle.
    """
    return _union_all([
        df.groupBy(F.col(key).cast("long").alias("KeyValue"))
        .agg(F.count(F.lit(1)).alias("TotalDuplicate"))
        .where(F.col("TotalDuplicate") > 1)
        .select(F.lit(name).alias("TableName"), "KeyValue", "TotalDuplicate")
        for name, (df, key) in tables.items()])


def orphan_accounts(dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Account rows whose CustomerID is null or has no customer row."""
    return rows_without_parent(dim_account, "CustomerID", dim_customer, "CustomerID",
                               include_null=True)


def orphan_fact_accounts(fact: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Fact rows whose AccountID is null or has no account row."""
    return rows_without_parent(fact, "AccountID", dim_account, "AccountID", include_null=True)


def orphan_fact_branches(fact: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Fact rows whose BranchID is null or has no branch row."""
    return rows_without_parent(fact, "BranchID", dim_branch, "BranchID", include_null=True)


def _orphan_count(rows: DataFrame, column: str, parents: DataFrame,
                  parent_column: str) -> DataFrame:
    """Rows whose ``column`` is null or has no parent, pre-aggregated per value."""
    per_value = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = parents.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (per_value.join(keys, column, "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("result")))


def warehouse_audit(dim_branch: DataFrame, dim_customer: DataFrame, dim_account: DataFrame,
                    fact: DataFrame) -> DataFrame:
    """The whole audit script as one number per audit.

    ``row_count`` per table; ``duplicate_keys`` per table (distinct key
    values occurring more than once, null keys forming one value);
    ``orphan_rows`` for account owners and for fact accounts and branches.
    """
    tables = {
        "DimBranch": (dim_branch, "BranchID"),
        "DimCustomer": (dim_customer, "CustomerID"),
        "DimAccount": (dim_account, "AccountID"),
        "FactTransaction": (fact, "TransactionID"),
    }
    parts = []
    for name, (df, key) in tables.items():
        # Rows and repeated keys come from one grouping by the key.
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.count_if(F.col("_n") > 1).alias("repeated"))
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(audit).alias("audit_name"), F.lit(name).alias("table_name"),
                     F.lit(column).alias("column_name"), F.col(value).cast("long").alias("result"))
            for audit, column, value in [("row_count", "*", "rows"),
                                         ("duplicate_keys", key, "repeated")]]))))
    for name, df, col, parent, parent_key in [
        ("DimAccount", dim_account, "CustomerID", dim_customer, "CustomerID"),
        ("FactTransaction", fact, "AccountID", dim_account, "AccountID"),
        ("FactTransaction", fact, "BranchID", dim_branch, "BranchID"),
    ]:
        parts.append(_orphan_count(df, col, parent, parent_key).select(
            F.lit("orphan_rows").alias("audit_name"), F.lit(name).alias("table_name"),
            F.lit(col).alias("column_name"), "result"))
    return _union_all(parts)

"""Reading the raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_SOURCES, SOURCE_SCHEMAS


class SourceError(RuntimeError):
    """A source is missing, unreadable or lacks a declared column."""


def conform_to_schema(df: DataFrame, schema: T.StructType, source: str,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns by name, casting only where types differ.

    Binding by name (never by position) keeps a reordered export correct; a
    missing declared column is an error rather than a column of nulls.
    Columns named in ``keep`` are passed through after the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"{source}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        col = F.col(f.name)
        if present[f.name] != f.dataType:
            col = col.cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols, *keep)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str,
                with_row_order: bool = False) -> DataFrame:
    """Read one raw source table stored as Parquet under ``root``.

    With ``with_row_order`` the table's storage order is kept as two extra
    columns, ``_file`` and ``_row``, for operators whose result depends on
    which row comes first.
    """
    path = table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        raise SourceError(f"{name}: cannot read {path}: {exc}") from exc
    if not with_row_order:
        return conform_to_schema(df, SOURCE_SCHEMAS[name], name)
    ordered = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    return conform_to_schema(ordered, SOURCE_SCHEMAS[name], name, keep=("_file", "_row"))


def extract_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All eight raw sources as lazy, schema-checked DataFrames."""
    return {name: read_source(spark, root, name) for name in RAW_SOURCES}


def source_shapes(spark: SparkSession, bundle: dict[str, DataFrame]) -> DataFrame:
    """One row per source: its row count and number of columns.

    The counts run as one Spark job over a union of per-source aggregates,
    so every source is scanned once, in parallel.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("TotalRows")).select(
            F.lit(name).alias("Source"), "TotalRows",
            F.lit(len(df.columns)).cast("int").alias("TotalColumns"))
        for name, df in bundle.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("ledgerline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerline-test-"))
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(tables):
    con = duckdb.connect()
    for path in glob.glob(f"{tables}/*.parquet"):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ledgerline-case-")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def _order(row):
    return tuple((x is None, "" if x is None else type(x).__name__, x if x is not None else 0)
                 for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order)


def assert_same_rows(df, duck, sql: str) -> None:
    """The DataFrame and the DuckDB query hold the same rows (as multisets) and columns."""
    result = duck.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = normalised(result.fetchall())
    actual = normalised(tuple(r) for r in df.collect())
    assert df.columns == expected_cols
    assert len(actual) == len(expected)
    assert actual == expected

"""Column expressions: feed dates, amounts and text searches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.amounts import (amount_from_double, amount_text_invalid,
                                          amount_text_missing, parse_amount_text)
from ledgerline.functions.dates import feed_date_invalid, parse_feed_date
from ledgerline.functions.text import contains_like, equals_ignoring_case_rtrim

DATE_CASES = [
    ("02-03-2024", dt.date(2024, 3, 2), False),
    ("2-3-2024 8:05", dt.date(2024, 3, 2), False),
    ("01-07-2024 01:41:20", dt.date(2024, 7, 1), False),
    ("02/03/2024 10:00", dt.date(2024, 3, 2), False),
    ("02.03.2024 10:00:00", dt.date(2024, 3, 2), False),
    ("2024-03-02", dt.date(2024, 3, 2), False),
    ("2024-03-02 00:00:00", dt.date(2024, 3, 2), False),
    ("  02-03-2024  ", dt.date(2024, 3, 2), False),
    ("29-02-2024", dt.date(2024, 2, 29), False),
    ("31-02-2024", None, True),
    ("29-02-2023", None, True),
    ("01-21-2024", None, True),
    ("02-03-24", None, True),
    ("02-03/2024", None, True),
    ("2024/03/02", None, True),
    ("02-03-2024 25:00", None, True),
    ("2024-03-02T10:00:00", None, True),
    ("yesterday", None, True),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
]


def test_feed_dates(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(DATE_CASES)],
                               "i int, t string")
    rows = df.select("i", parse_feed_date(F.col("t")).alias("d"),
                     feed_date_invalid(F.col("t")).alias("bad")).orderBy("i").collect()
    for (text, date, bad), row in zip(DATE_CASES, rows):
        assert (row["d"], row["bad"]) == (date, bad), text


AMOUNT_CASES = [
    ("1250000", Decimal("1250000.00"), False, False),
    ("250.05", Decimal("250.05"), False, False),
    ("1.005", Decimal("1.01"), False, False),
    ("-1.005", Decimal("-1.01"), False, False),
    ("+7", Decimal("7.00"), False, False),
    (".5", Decimal("0.50"), False, False),
    ("1e3", Decimal("1000.00"), False, False),
    (" 42.1 ", Decimal("42.10"), False, False),
    ("NA", None, False, True),
    ("n/a", None, False, True),
    ("N/A", None, False, True),
    ("null", None, False, True),
    ("NULL", None, False, True),
    ("", None, False, True),
    ("  ", None, False, True),
    (None, None, False, True),
    ("1,250.00", None, True, False),
    ("12.5.0", None, True, False),
    ("abc", None, True, False),
    ("1e30", None, True, False),
]


def test_amount_text(spark):
    df = spark.createDataFrame([(i, a) for i, (a, *_) in enumerate(AMOUNT_CASES)],
                               "i int, a string")
    rows = df.select("i", parse_amount_text(F.col("a")).alias("v"),
                     amount_text_invalid(F.col("a")).alias("bad"),
                     amount_text_missing(F.col("a")).alias("missing")).orderBy("i").collect()
    for (text, value, bad, missing), row in zip(AMOUNT_CASES, rows):
        assert (row["v"], row["bad"], row["missing"]) == (value, bad, missing), text


def test_amount_from_double(spark):
    values = [1234.565, 2.675, 20767.0, 0.1 + 0.2, None, float("nan"), -3.005]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r["v"] for r in df.select("i", amount_from_double(F.col("x")).alias("v"))
           .orderBy("i").collect()]
    assert got == [Decimal("1234.57"), Decimal("2.68"), Decimal("20767.00"), Decimal("0.30"),
                   None, None, Decimal("-3.01")]


@pytest.mark.parametrize("search, expected", [
    ("mir", {"MIRA HOLT", "TOMIR VALE"}),
    ("j_ p", {"JO PARK"}),
    ("%", {"MIRA HOLT", "TOMIR VALE", "JO PARK", "A[B]C", "BACK\\SLASH", "50% OFF"}),
    ("", {"MIRA HOLT", "TOMIR VALE", "JO PARK", "A[B]C", "BACK\\SLASH", "50% OFF"}),
    ("[b]", {"A[B]C"}),
    ("k\\s", {"BACK\\SLASH"}),
    ("0\\%", set()),
    (None, set()),
])
def test_contains_like(spark, search, expected):
    names = ["MIRA HOLT", "TOMIR VALE", "JO PARK", "A[B]C", "BACK\\SLASH", "50% OFF", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"] for r in df.where(contains_like(F.col("name"), search)).collect()}
    assert got == expected


def test_equals_ignoring_case_rtrim(spark):
    df = spark.createDataFrame([("active",), ("ACTIVE ",), ("Active",), (" active",),
                                ("closed",), (None,)], "s string")
    got = [r["s"] for r in df.where(equals_ignoring_case_rtrim(F.col("s"), "ACTIVE")).collect()]
    assert sorted(got) == sorted(["active", "ACTIVE ", "Active"])

"""Parsing of feed dates written as text.

The CSV and spreadsheet feeds write dates day first (``dd-MM-yyyy``, with
``/`` or ``.`` as separator, optionally with a time) or as ISO text. The
format is declared rather than guessed: anything else, impossible calendar
dates (31-02-2024) and month-first text (01-21-2024) do not parse. Only the
calendar date is kept. Everything is a JVM column expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date, one or two digit day and month, four-digit year, one
# separator used twice, optional " H:mm" or " H:mm:ss" with a valid clock time.
DAY_FIRST_PATTERN = (
    r"^(\d{1,2})([-/.])(\d{1,2})\2(\d{4})"
    r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?$"
)
# ISO date with an optional " HH:mm:ss" time, as a real date cell reads.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"


def _canonical(text: Column) -> Column:
    """``yyyy-MM-dd`` text for a recognised layout, else null."""
    day = F.regexp_extract(text, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(text, DAY_FIRST_PATTERN, 3)
    year = F.regexp_extract(text, DAY_FIRST_PATTERN, 4)
    return (
        F.when(text.rlike(DAY_FIRST_PATTERN),
               F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")))
        .when(text.rlike(ISO_PATTERN), F.substring(text, 1, 10))
    )


def is_missing_text(col: Column) -> Column:
    """True for null, empty or blank text."""
    return col.isNull() | (F.trim(col) == "")


def parse_feed_date(col: Column) -> Column:
    """Calendar date of a day-first or ISO date text; null when it does not parse."""
    canonical = _canonical(F.trim(col))
    return F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd")).cast("date")


def feed_date_invalid(col: Column) -> Column:
    """True when the text is present but is not a readable date."""
    return ~is_missing_text(col) & parse_feed_date(col).isNull()

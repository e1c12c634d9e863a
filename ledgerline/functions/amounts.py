"""Money amounts from the feeds, as DECIMAL(18,2) column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import MONEY

# Text the CSV export writes for a missing amount (compared ignoring case),
# besides empty and blank fields.
MISSING_AMOUNT_TOKENS = ("na", "n/a", "null")

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Thousands separators and other text are not numbers.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def amount_text_missing(col: Column) -> Column:
    text = F.lower(F.trim(col))
    return col.isNull() | (text == "") | text.isin(*MISSING_AMOUNT_TOKENS)


def parse_amount_text(col: Column) -> Column:
    """Decimal amount of a text field, rounded half away from zero to cents.

    Missing tokens, text that is not a plain number and numbers too large
    for DECIMAL(18,2) give null.
    """
    text = F.trim(col)
    return F.when(~amount_text_missing(col) & text.rlike(PLAIN_NUMBER_PATTERN),
                  text.try_cast(MONEY))


def amount_text_invalid(col: Column) -> Column:
    """True when an amount is present but does not parse."""
    return ~amount_text_missing(col) & parse_amount_text(col).isNull()


def amount_from_double(col: Column) -> Column:
    """Decimal amount of a numeric spreadsheet cell.

    The cell's shortest decimal form is rounded half away from zero to cents
    (a cast from double goes through that form); null and NaN give null.
    """
    return F.when(col.isNotNull() & ~F.isnan(col), col.try_cast(MONEY))

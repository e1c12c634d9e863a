"""Text comparisons the reports need.

The bank's names are stored upper-cased and its statuses and transaction
types arrive in mixed case with stray spaces, so searches ignore case and
equality ignores trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_text(col: Column) -> Column:
    """Upper case by full Unicode rules (``ß`` becomes ``SS``); null stays null."""
    return F.upper(col)


def equals_ignoring_case_rtrim(col: Column, value: str) -> Column:
    """``col`` without trailing spaces equals ``value`` ignoring case.

    Leading spaces are kept, so ``' Deposit'`` is not ``'DEPOSIT'``.
    """
    return F.upper(F.rtrim(col)) == F.lit(value.upper())


def like_pattern_for(search: str | None) -> str | None:
    """A LIKE pattern that finds ``search`` anywhere in a text.

    ``%`` and ``_`` in the search stay wildcards; a backslash is escaped so
    it matches itself, and brackets are literal in Spark's LIKE.
    """
    if search is None:
        return None
    return "%" + search.replace("\\", "\\\\") + "%"


def contains_like(col: Column, search: str | None) -> Column:
    """``col`` contains ``search`` ignoring case, with ``%``/``_`` wildcards.

    Empty search matches every non-null text; a null search matches nothing.
    The search is bound as a literal value, never pasted into SQL text.
    """
    pattern = like_pattern_for(search)
    if pattern is None:
        return F.lit(None).cast("boolean")
    return F.ilike(col, F.lit(pattern), F.lit("\\"))

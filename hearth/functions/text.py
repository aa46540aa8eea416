"""Text parsing expressions: stripping, plain decimals, digit-only integers, LIKE terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 2)

# A plain decimal: optional sign, digits with an optional fraction, nothing else.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DIGITS_PATTERN = r"^[0-9]+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_or_empty(c: Column) -> Column:
    """Strip white space and read NULL as the empty string, for change comparisons."""
    return strip(F.coalesce(c, F.lit("")))


def plain_decimal(c: Column) -> Column:
    """Trimmed text read as a decimal(18,2) when it is a plain number, else NULL."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast(PRICE_TYPE))


def is_plain_decimal(c: Column) -> Column:
    """True when the trimmed text is a plain number; NULL input gives false."""
    return F.coalesce(strip(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def digits_int(c: Column) -> Column:
    """The trimmed text as a long when it is made only of digits, else NULL."""
    s = strip(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast(T.LongType()))


def like_term(term: str) -> str:
    """A LIKE pattern matching ``term`` anywhere; ``%`` and ``_`` stay wildcards.

    Backslash is Spark's LIKE escape character, so a literal backslash is doubled.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_like(c: Column, term: str, ignore_case: bool = False) -> Column:
    """``c`` contains ``term`` with LIKE wildcards, optionally ignoring case."""
    pattern = like_term(term)
    return c.ilike(pattern) if ignore_case else c.like(pattern)


def nonempty(c: Column) -> Column:
    """Neither NULL nor the empty string."""
    return c.isNotNull() & (c != "")

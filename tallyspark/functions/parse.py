"""Lenient parsing of text fields into numbers.

Values are trimmed of surrounding spaces first. Text that is not a valid
value of the wanted type gives null instead of failing the job, which is
what a quarantine or a permissive load needs under ANSI SQL semantics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"[+-]?[0-9]+"
# An optionally signed decimal number: digits with an optional fraction,
# or a bare fraction.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _strip(value: Column) -> Column:
    return F.trim(value)


def is_integer_text(value: Column) -> Column:
    """Whole value (after trimming spaces) is an optionally signed integer."""
    return F.coalesce(_strip(value).rlike(f"\\A{INTEGER_PATTERN}\\z"), F.lit(False))


def is_decimal_text(value: Column) -> Column:
    """Whole value (after trimming spaces) is a plain decimal number."""
    return F.coalesce(_strip(value).rlike(f"\\A{DECIMAL_PATTERN}\\z"), F.lit(False))


def is_digits(value: Column) -> Column:
    """One or more ASCII digits and nothing else (no sign, no spaces)."""
    return F.coalesce(value.rlike("\\A[0-9]+\\z"), F.lit(False))


def to_long(value: Column) -> Column:
    """Integer text as bigint; anything else (or out of range) gives null."""
    return F.when(is_integer_text(value), _strip(value).try_cast("bigint"))


def to_int(value: Column) -> Column:
    """Integer text as int; anything else (or out of range) gives null."""
    return F.when(is_integer_text(value), _strip(value).try_cast("int"))


def to_decimal(value: Column, precision: int = 38, scale: int = 2) -> Column:
    """Decimal text as ``decimal(precision, scale)``; anything else gives null."""
    return F.when(is_decimal_text(value), _strip(value).try_cast(f"decimal({precision},{scale})"))

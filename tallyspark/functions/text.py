"""Column expressions for delimited text.

``split_fields`` follows the usual JVM string-split convention that the
landed files were produced for: a line is cut at every separator and
trailing empty fields are dropped, while leading and inner empty fields
stay. So an empty line is one empty field and a line made only of
separators has no fields at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    return re.escape(sep)


def split_fields(line: Column, sep: str) -> Column:
    """Fields of ``line`` cut at the literal separator ``sep``, trailing empties dropped."""
    pat = _literal_pattern(sep)
    trimmed = F.regexp_replace(line, f"(?:{pat})+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pat, -1))
    )


def field(fields: Column, index: int) -> Column:
    """0-based field of a split line; null when the line is shorter."""
    return F.get(fields, index)


def words(line: Column) -> Column:
    """Words of a line cut at single spaces (U+0020) after trailing spaces go.

    Leading and doubled spaces give the empty word, an empty line one empty
    word and a line of spaces none; other white space stays inside words.
    """
    return split_fields(line, " ")


def contains_text(value: Column, needle: str) -> Column:
    """Case-sensitive substring test."""
    return value.contains(F.lit(needle))


def equals_ignore_case(value: Column, other: str) -> Column:
    """Equality with letter case ignored; spaces still count."""
    return F.lower(value) == F.lower(F.lit(other))


def full_match(value: Column, pattern: str) -> Column:
    """True when ``pattern`` covers the whole value, first to last character.

    ``\\A`` and ``\\z`` anchor the match, so a trailing newline or extra text
    fails (``$`` would accept a final line break).
    """
    return value.rlike(f"\\A(?:{pattern})\\z")


def upper_unicode(value: Column) -> Column:
    """Upper case under Unicode rules, independent of the JVM locale."""
    return F.upper(value)


def replace_all(value: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` by ``new`` (plain text, no pattern)."""
    return F.replace(value, F.lit(old), F.lit(new))

"""Helpers for addressing columns whose names may hold spaces, dots or quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that survives spaces, dots and backticks in the name."""
    return F.col(quote(name))


def all_not_null(names: list[str]) -> Column:
    """True when none of the named columns is null (true for an empty list)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & col(name).isNotNull()
    return cond


def fresh_name(taken: list[str], stem: str) -> str:
    """A helper column name that collides with none of ``taken``."""
    lowered = {t.lower() for t in taken}
    candidate = f"__{stem}"
    i = 0
    while candidate.lower() in lowered:
        i += 1
        candidate = f"__{stem}_{i}"
    return candidate


def literal_rows(spark, rows: list[tuple], fields: list[tuple[str, str]]):
    """A small DataFrame of literal rows built inside the JVM.

    ``fields`` lists (name, SQL type) pairs. The rows become one array of
    structs that is exploded in place, so no Python worker is started and
    the table's size is that of the given list.
    """
    from pyspark.sql import functions as F

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))

"""Aggregations and reshaping.

Every aggregate here is a plain ``groupBy``/``agg`` so Spark combines
partial results inside each task before the shuffle: a key holding a large
share of the rows costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import col


def row_count(df: DataFrame, out: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of non-null values under the column's name.

    NaN is a value and counts.
    """
    names = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count(col(c)).alias(c) for c in names])


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: per column, its exact sum, 0 when it has no values."""
    return df.agg(*[F.coalesce(F.sum(col(c)), F.lit(0)).alias(c) for c in columns])


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key; null when a key has no non-null value."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.sum(col(value)).alias(out))


def count_by_key(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Number of rows per key (null is its own key)."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(out))


def min_max(df: DataFrame, value: str, low: str = "min", high: str = "max") -> DataFrame:
    """One row with the smallest and largest non-null value."""
    return df.agg(F.min(col(value)).alias(low), F.max(col(value)).alias(high))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct combination of ``columns`` once."""
    return df.select(*[col(c) for c in columns]).distinct()


def collect_by_key(
    df: DataFrame,
    key: str,
    value: str,
    list_column: str = "values",
    joined_column: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Per key, every value as a list sorted by code point (repeats kept).

    Optionally also the list joined into one string. The list is the
    result itself, so a key's values end in one row.
    """
    values = F.sort_array(F.collect_list(col(value)))
    out = df.groupBy(col(key)).agg(values.alias(list_column))
    if joined_column:
        out = out.withColumn(joined_column, F.array_join(F.col(list_column), sep))
    return out


def conditional_balance(
    df: DataFrame,
    key: str,
    kind: str,
    amount: str,
    plus: str,
    minus: str,
    out: str,
) -> DataFrame:
    """Per key, sum of ``amount`` for kind ``plus`` minus the sum for ``minus``.

    Other kinds and null amounts add 0; kinds compare exactly.
    """
    signed = (
        F.when(col(kind) == F.lit(plus), col(amount))
        .when(col(kind) == F.lit(minus), -col(amount))
    )
    total = F.sum(signed)
    return df.groupBy(col(key)).agg(
        F.coalesce(total, F.lit(0)).cast("decimal(38,2)").alias(out)
    )


def pivot_sums(
    df: DataFrame,
    key: str,
    pivot: str,
    values: Sequence[str],
    amount: str,
) -> DataFrame:
    """Per key, ``amount`` summed per pivot value, one column per listed value.

    The values are given, so Spark needs no extra pass to discover them;
    rows with other pivot values land in no column.
    """
    return df.groupBy(col(key)).agg(*[F.sum(F.when(col(pivot) == v, col(amount))).alias(v) for v in values])


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    columns: dict[str, str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Turn columns into (name, value) rows.

    ``columns`` maps each source column to the label written in
    ``name_column``. Null values stay as rows.
    """
    labelled = df.select(*[col(i) for i in ids], *[col(c).alias(label) for c, label in columns.items()])
    return labelled.unpivot(list(ids), list(columns.values()), name_column, value_column)


def transpose(
    measures: DataFrame,
    side_column: str,
    sides: Sequence[str],
    columns: Sequence[str],
    name_column: str = "Column_Name",
) -> DataFrame:
    """Turn one-row-per-side measures into one row per measured column.

    ``measures`` holds one row per side (named in ``side_column``) and one
    column per measure. The result has ``name_column`` and one text column
    per side; should two rows share a side, their texts are concatenated.
    Rows follow the order of ``columns``.
    """
    as_text = measures.select(col(side_column), *[col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([side_column], list(columns), name_column, "__value")
    wide = long.groupBy(name_column).pivot(side_column, list(sides)).agg(
        F.concat_ws("", F.sort_array(F.collect_list("__value")))
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col(name_column))
    return wide.orderBy(order).select(name_column, *sides)


def approx_distinct(value: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the number of distinct values (an aggregate)."""
    return F.approx_count_distinct(value, rsd=rsd)

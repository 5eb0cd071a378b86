"""Sorts, top-n, extremes with ties and set appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort by ``order``.

    A row id is appended as the last sort key: rows that tie on ``order``
    (even identical copies) then still spread over the range partitions, so
    one heavy value cannot pile into a single sort task.
    """
    return df.orderBy(*order, F.monotonically_increasing_id())


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-task top-n, no full sort."""
    return df.orderBy(*order).limit(n)


def union_by_position_sorted(top: DataFrame, bottom: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``bottom`` appended below ``top`` by column position, duplicates kept, then sorted."""
    return sort_rows(top.union(bottom), order)


def extreme_with_ties(
    df: DataFrame,
    value: str,
    carry: Sequence[str],
    highest: bool = True,
) -> DataFrame:
    """The highest (or lowest) non-null ``value`` with every row holding it.

    One row: ``value`` and, per ``carry`` column, the sorted list of that
    column over the tied rows. No row when every value is null.
    The extreme is found first (a one-row aggregate, broadcast back), so
    only the tied rows are collected.
    """
    agg = F.max if highest else F.min
    best = df.agg(agg(col(value)).alias("__best"))
    tied = df.join(F.broadcast(best), col(value) == F.col("__best"), "inner")
    return tied.groupBy(col(value)).agg(
        *[F.sort_array(F.collect_list(col(c))).alias(c) for c in carry]
    )


def smallest_distinct(df: DataFrame, value: str, k: int, rank_column: str = "rank") -> DataFrame:
    """The ``k`` smallest distinct non-null values with their rank (1 = smallest).

    Distinct values are combined inside each task first, then a top-k
    keeps only ``k`` candidates per task.
    """
    top = df.where(col(value).isNotNull()).select(col(value)).distinct().orderBy(col(value)).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(col(value))).alias(rank_column), col(value))

"""Projections, filters, conditional columns, row replication and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import col, fresh_name, literal_rows, quote

# Largest number of copies one generated array holds; more copies of a row
# are produced in two levels so no single array grows with the count.
_COPY_CHUNK = 4096

# A lookup table given as a Python mapping is shipped to every task; keep
# it to a size that is clearly safe to broadcast.
MAX_LOOKUP_ENTRIES = 100_000


def project_columns(
    df: DataFrame,
    keep: Sequence[str],
    rename: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Keep ``keep`` in order (renaming per ``rename``) and append constants.

    Every other column is dropped, so the scan reads only what is kept.
    """
    rename = dict(rename or {})
    exprs = [col(c).alias(rename.get(c, c)) for c in keep]
    exprs += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*exprs)


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows where ``condition`` is true; null counts as false."""
    return df.where(condition)


def label_by_rules(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First matching rule wins; without a default an unmatched row is null."""
    if not rules:
        return F.lit(default)
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, value in rules[1:]:
        expr = expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    """Each row ``copies`` times, values unchanged."""
    if copies < 0:
        raise ValueError("copies must be >= 0")
    n = fresh_name(df.columns, "copies")
    return replicate_by_column(df.withColumn(n, F.lit(copies).cast("bigint")), n).drop(n)


def replicate_by_column(df: DataFrame, count_column: str) -> DataFrame:
    """Each row as many times as its ``count_column`` says (0 or null: dropped).

    Rows wanted at most ``_COPY_CHUNK`` times are expanded in place. A row
    wanted more often (one group of copies may be a large share of a table)
    is first cut into pieces of at most ``_COPY_CHUNK`` copies, in two levels
    so no generated array grows with the count; the pieces are spread over
    the cluster before they are expanded, so no single task writes them all.
    """
    chunk = _COPY_CHUNK
    taken = df.columns
    piece, size, sub, rep = (fresh_name(taken, x) for x in ("piece", "piece_size", "sub", "rep"))
    cnt = F.col(count_column).cast("bigint")

    small = df.where((cnt > 0) & (cnt <= chunk))
    small = small.withColumn(rep, F.explode(F.sequence(F.lit(1).cast("bigint"), cnt))).drop(rep)

    def pieces(frame: DataFrame, total: Column, unit: int, name: str, out_size: str) -> DataFrame:
        ids = F.sequence(F.lit(0).cast("bigint"), F.floor((total - 1) / unit).cast("bigint"))
        frame = frame.withColumn(name, F.explode(ids))
        return frame.withColumn(out_size, F.least(F.lit(unit).cast("bigint"), total - F.col(name) * unit))

    hot = df.where(cnt > chunk)
    hot = pieces(hot, cnt, chunk * chunk, piece, size)
    hot = pieces(hot, F.col(size), chunk, sub, f"{size}_2")
    spread = hot.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = spread.withColumn(rep, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(f"{size}_2"))))
    spread = spread.drop(piece, size, sub, f"{size}_2", rep)
    return small.unionByName(spread)


def int_code(c: Column) -> Column:
    """Text code read as an integer after trimming surrounding white space.

    Null, empty or non-integer text gives null (so it joins nothing).
    """
    return F.trim(c).try_cast("int")


def join_on(
    left: DataFrame,
    right: DataFrame,
    condition: Column | str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Plain join; Spark picks the algorithm (broadcast when a side is small)."""
    return left.join(right, condition, how)


def join_using(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on same-named columns, each emitted once."""
    return left.join(right, keys, how)


def cross_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pairing of a left row with a right row (Cartesian product)."""
    return left.crossJoin(right)


def pair_with_parent(
    df: DataFrame,
    id_column: str,
    parent_column: str,
    carry: Sequence[str],
    prefix: str = "parent_",
) -> DataFrame:
    """Each row with columns of the row its ``parent_column`` names.

    Rows whose parent is null or names no row are left out.
    """
    parent_key = fresh_name(df.columns, "parent_key")
    parents = df.select(
        col(id_column).alias(parent_key),
        *[col(c).alias(f"{prefix}{c}") for c in carry],
    )
    return df.join(parents, col(parent_column) == F.col(parent_key), "inner").drop(parent_key)


def lookup(
    df: DataFrame,
    key: Column | str,
    mapping: Mapping[object, object] | Iterable[tuple[object, object]],
    out_column: str,
    key_type: str = "string",
    value_type: str = "string",
) -> DataFrame:
    """Enrich rows from a small dictionary shipped to every task.

    The dictionary comes from the caller's memory, so its size is known: up to
    MAX_LOOKUP_ENTRIES it is broadcast, a larger one is joined like any table.
    Unknown and null keys give null.
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    spark = df.sparkSession
    k = fresh_name(df.columns, "lookup_key")
    if len(pairs) <= MAX_LOOKUP_ENTRIES:
        table = F.broadcast(literal_rows(spark, pairs, [(k, key_type), (out_column, value_type)]))
    else:
        table = spark.createDataFrame(pairs, f"{quote(k)} {key_type}, {quote(out_column)} {value_type}")
    key_col = F.col(key) if isinstance(key, str) else key
    return df.join(table, key_col == F.col(k), "left").drop(k)


def newest_values(sides: list[DataFrame], key: str, time: str) -> DataFrame:
    """One row per ``key`` with the newest known value of every other column.

    ``sides`` have the same columns. Each column is settled by itself: the row with
    the latest ``time`` that holds a value gives it. At one time the earlier of
    ``sides`` goes before the later ones, then the largest value wins. ``time`` is the
    latest of all. Values are aggregated before they are shuffled, so a key may have
    any number of rows.
    """
    names = sides[0].columns
    rank = fresh_name(names, "rank")
    tagged = [df.select(*[col(c) for c in names], F.lit(-i).alias(rank)) for i, df in enumerate(sides)]
    rows = reduce(DataFrame.unionByName, tagged)
    newest = [F.max(F.when(col(c).isNotNull(), F.struct(col(time), F.col(rank), col(c).alias("value")))).getField("value").alias(c) for c in names if c not in (key, time)]
    return rows.groupBy(col(key)).agg(*newest, F.max(col(time)).alias(time)).select(*[col(c) for c in names])

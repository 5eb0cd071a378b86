"""Row positions and per-group sizes without unpartitioned windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col, fresh_name
from tallyspark.session import stored

# Lower bits of monotonically_increasing_id() hold the row's position
# within its partition; the upper bits hold the partition index.
_PARTITION_SHIFT = 33


def group_size_per_row(df: DataFrame, key: str, out: str) -> DataFrame:
    """Each row with the number of rows sharing its ``key`` (null is a group).

    Sizes are computed by a partial aggregate and joined back on the key
    (null-safe), rather than by a window that would buffer a whole group in
    one task; adaptive execution broadcasts the sizes when they are small
    and splits a heavy key otherwise.
    """
    k = fresh_name(df.columns, "size_key")
    sizes = df.groupBy(col(key).alias(k)).agg(F.count(F.lit(1)).alias(out))
    return df.join(sizes, col(key).eqNullSafe(F.col(k)), "left").drop(k)


def global_index(
    df: DataFrame,
    order: Sequence[str],
    out: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free 0-based position in ``order`` over the whole table.

    The table is range-partitioned on ``order`` and sorted within each
    partition; each row's position is its partition's offset (the rows in
    earlier partitions, from a per-partition count) plus its position in
    the partition. Only one row per partition crosses to a single task.

    Range bounds come from a sample, so two evaluations of the same plan may
    cut the table differently. The partitioned, tagged table is therefore
    written once to the shared checkpoint folder and both the counts and the
    positions are read from that one copy (this also keeps a lost executor
    from changing any position).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pid, rid = fresh_name(df.columns, "pid"), fresh_name(df.columns, "rid")
    ordered = stored(
        df.repartitionByRange(n, *[col(c) for c in order])
        .sortWithinPartitions(*[col(c) for c in order])
        .withColumn(pid, F.spark_partition_id())
        .withColumn(rid, F.monotonically_increasing_id()),
        "ordered",
    )
    counts = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: bounded by the partition count.
    offsets = counts.select(
        pid,
        F.coalesce(
            F.sum("__rows").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    within = F.col(rid) - F.shiftleft(F.col(pid).cast("bigint"), _PARTITION_SHIFT)
    return (
        ordered.join(F.broadcast(offsets), pid)
        .withColumn(out, (F.col("__offset") + within).cast("bigint"))
        .drop(pid, rid, "__offset")
    )

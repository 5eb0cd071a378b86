"""Session construction and shared scratch locations.

Jobs that need to write intermediate data (cut lineage, stage a landing
folder, keep a streaming checkpoint) place it under the folder the cluster
names in ``spark.checkpoint.dir``. That folder is meant to be shared storage
visible to every executor; a machine-local folder is only chosen when the
setting is absent (a local session, as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stored size up to which a table is sent whole to every executor for a join.
BROADCAST_BYTES = 64 * 1024 * 1024

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    app_name: str = "tallyspark",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one if unset.

    The cluster's ``spark.checkpoint.dir`` always wins. Only a local session
    gets a folder of its own; on a cluster a missing setting is an error, as
    executors could not read each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared checkpoint folder.

    Whatever is written there goes when the application ends.
    """
    location = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return location


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps then neither compute it again nor depend on the executors
    that did. Takes less room and time than ``checkpoint()``, which computes a
    table twice.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_join(df: DataFrame, label: str) -> DataFrame:
    """Store the small side of a join and have it broadcast if its files are small indeed.

    The large side then stays where it was read. Beyond BROADCAST_BYTES the join
    is left to Spark, with the same rows.
    """
    table = stored(df, label)
    small = input_bytes(df.sparkSession, table.inputFiles()) <= BROADCAST_BYTES
    return F.broadcast(table) if small else table


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at once in the jobs that run inside the block.

    Keeps long texts from filling the workers. The session's own setting holds again afterwards.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, from the file system's metadata."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = hadoop_path(p)
        total += int(path.getFileSystem(conf).getContentSummary(path).getLength())
    return total


def size_shuffles(
    spark: SparkSession,
    paths: list[str],
    bytes_per_partition: int = 128 * 1024 * 1024,
    minimum: int | None = None,
    maximum: int = 200_000,
) -> int:
    """Set ``spark.sql.shuffle.partitions`` for inputs of the given size.

    Aims at ``bytes_per_partition`` of input per shuffle partition (shuffled
    data is usually no larger than its input), never fewer than the cluster's
    default parallelism; adaptive execution still merges partitions that turn
    out small. Returns the number set.
    """
    floor = minimum if minimum is not None else spark.sparkContext.defaultParallelism
    wanted = -(-input_bytes(spark, paths) // bytes_per_partition)
    n = max(floor, min(maximum, wanted))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n

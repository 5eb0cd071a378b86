"""Keyed running totals over a landing folder that keeps receiving files.

A query reads new files as they land (Structured Streaming file source),
aggregates per key with Spark's checkpointed state store and, after every
micro-batch, writes the keys whose totals changed to
``<output>/batch_id=<n>/`` (Parquet). Re-running a micro-batch after a crash
rewrites the same folder, so the output stays exact; the checkpoint makes a
restarted query resume after the last completed micro-batch, so no file is
lost or counted twice.

The current table is the latest written total of each key
(:func:`current_totals`); :func:`compact_totals` folds the change log into
one snapshot when it grows long.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyspark.functions.parse import to_decimal, to_long
from tallyspark.functions.text import field, split_fields, words

BATCH_COLUMN = "batch_id"

# Keyed state can outgrow executor memory (one entry per order or word);
# RocksDB keeps it on local disk with only hot blocks in memory.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Size of the files taken together. Every micro-batch visits the whole state and reports on each part
#: of it, so their number must follow the amount of data and not the number of files.
BATCH_BYTES = 1 << 30


def landed_files(spark: SparkSession, files_per_batch: int | None = None) -> DataStreamReader:
    """A reader of arriving files that takes ``files_per_batch`` at a time, or ``BATCH_BYTES`` of them."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return spark.readStream.option("maxFilesPerTrigger", str(files_per_batch))


def _change_log_writer(output_path: str) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output_path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_keyed_totals(
    stream: DataFrame,
    keys: Sequence[str],
    totals: Sequence[Column],
    output_path: str,
    checkpoint_path: str,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query keeping ``totals`` per ``keys`` of ``stream`` up to date.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    new files as soon as possible). Unless the session names a state store
    provider, the RocksDB provider is used so the keyed state may exceed
    executor memory; a query must keep the provider it started with.
    """
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE_CONF, None) in (None, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    aggregated = stream.groupBy(*keys).agg(*totals)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_change_log_writer(output_path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_totals(spark: SparkSession, output_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest total of every key from the change log."""
    log = spark.read.parquet(output_path)
    latest = [F.max_by(F.col(v), F.col(BATCH_COLUMN)).alias(v) for v in values]
    return log.groupBy(*keys).agg(*latest)


def compact_totals(
    spark: SparkSession,
    output_path: str,
    snapshot_path: str,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Write the current totals as one snapshot table and return it."""
    current_totals(spark, output_path, keys, values).write.mode("overwrite").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)


# --- the three standing reports ---------------------------------------------


def ledger_balance_stream(
    spark: SparkSession,
    landing_path: str,
    schema: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Customer balance (credits minus debits) over ledger files as they land.

    Files are taken in arrival order, as :func:`landed_files` groups them; late
    entries simply come in a later file and still count.
    """
    entries = landed_files(spark, files_per_batch).schema(schema).parquet(landing_path)
    signed = F.when(F.col("entry_type") == "C", F.col("amt")).when(F.col("entry_type") == "D", -F.col("amt"))
    total = F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(38,2)").alias("total_remaining_amount")
    return start_keyed_totals(entries, ["cust"], [total], output_path, checkpoint_path)


def ledger_balance_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Current customer balances kept by :func:`ledger_balance_stream`."""
    return current_totals(spark, output_path, ["cust"], ["total_remaining_amount"])


def revenue_per_order_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Revenue per order over comma-separated order item files as they land.

    A line counts when field 1 is an integer order id and field 4 a decimal
    subtotal (surrounding spaces ignored); other lines are skipped.
    """
    lines = landed_files(spark, files_per_batch).text(landing_path)
    fields = split_fields(F.col("value"), ",")
    usable = lines.select(
        to_long(field(fields, 1)).alias("order_id"),
        to_decimal(field(fields, 4), 38, 10).alias("subtotal"),
    ).where(F.col("order_id").isNotNull() & F.col("subtotal").isNotNull())
    revenue = F.sum("subtotal").cast("decimal(38,10)").alias("revenue")
    return start_keyed_totals(usable, ["order_id"], [revenue], output_path, checkpoint_path)


def revenue_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Current revenue per order kept by :func:`revenue_per_order_stream`."""
    totals = current_totals(spark, output_path, ["order_id"], ["revenue"])
    return totals.withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))


def word_count_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running word frequencies over prose files as they land."""
    lines = landed_files(spark, files_per_batch).text(landing_path)
    tokens = lines.select(F.explode(words(F.col("value"))).alias("word"))
    return start_keyed_totals(
        tokens, ["word"], [F.count(F.lit(1)).alias("count")], output_path, checkpoint_path
    )


def word_count_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Current word frequencies kept by :func:`word_count_stream`."""
    return current_totals(spark, output_path, ["word"], ["count"])

"""Reports over the customer ledger (``ledger_entries``).

The ledger holds credits (``C``), debits (``D``) and reversals (``R``) per
customer account. Re-sent copies of an entry are kept: like the source
ledger, every report counts them each time. Entry types are compared
exactly, so lower-case or padded types match no rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import literal_rows
from tallyspark.operators import aggregate, layout, ordering, relational
from tallyspark.sinks.writers import write_compacted, write_rebalanced
from tallyspark.sources.files import read_parquet, read_table, with_source_file
from tallyspark.session import scratch_path, stored

TABLE = "ledger_entries"

# Names of the ledger entry types.
ENTRY_TYPE_NAMES = {"C": "credit", "D": "debit", "R": "reversal"}

# Entry types that get their own column in the per-customer pivot.
PIVOT_TYPES = ["C", "D", "R"]

# Daily batches that the lasting ledger table keeps in one folder.
PERIOD_BATCHES = 32

LARGE_DEBIT_THRESHOLD = "1000.00"


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ledger rows, re-sent copies included."""
    return aggregate.row_count(ledger(spark, data_dir), "n")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total booked amount per account, whatever the entry type."""
    return aggregate.sum_by_key(ledger(spark, data_dir), ["acct"], "amt", "total")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ledger rows per customer."""
    return aggregate.count_by_key(ledger(spark, data_dir), ["cust"], "n")


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest booked amount."""
    return aggregate.min_max(ledger(spark, data_dir), "amt", "min_amt", "max_amt")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and account pairs."""
    return aggregate.distinct_values(ledger(spark, data_dir), ["cust", "acct"])


def pivot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, amounts summed per entry type, one column per type."""
    return aggregate.pivot_sums(ledger(spark, data_dir), "cust", "entry_type", PIVOT_TYPES, "amt")


def join_broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry with the name of its type from a small shipped dictionary."""
    rows = ledger(spark, data_dir).select("entry_id", "entry_type")
    return relational.lookup(rows, "entry_type", ENTRY_TYPE_NAMES, "type_name")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry id, customer, amount and booking time with a constant source tag."""
    return relational.project_columns(
        ledger(spark, data_dir),
        ["entry_id", "cust", "amt", "entry_ts"],
        rename={"cust": "customer", "amt": "amount"},
        constants={"source": "ledger"},
    )


def filter_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large debits: type exactly ``D`` and amount above 1000.00."""
    cond = (F.col("entry_type") == "D") & (F.col("amt") > F.lit(LARGE_DEBIT_THRESHOLD).cast("decimal(18,2)"))
    return relational.filter_rows(ledger(spark, data_dir), cond)


def format_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry as one pipe-joined record of customer, account, type and amount.

    Null values are left out together with their separator; the amount is
    written in plain decimal form with two places.
    """
    df = ledger(spark, data_dir)
    amount = F.col("amt").cast("decimal(38,2)").cast("string")
    record = F.concat_ws("|", "cust", "acct", "entry_type", amount)
    return df.select("entry_id", record.alias("record"))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entries by amount descending (nulls last), then entry id."""
    return ordering.sort_rows(
        ledger(spark, data_dir), [F.col("amt").desc_nulls_last(), F.col("entry_id").asc()]
    )


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` entries in booking order."""
    return ordering.first_rows(ledger(spark, data_dir), [F.col("entry_ts"), F.col("entry_id")], n)


def customer_balance(entries: DataFrame) -> DataFrame:
    """Per customer, credits minus debits (exact), sorted by customer."""
    balance = aggregate.conditional_balance(
        entries, "cust", "entry_type", "amt", plus="C", minus="D", out="total_remaining_amount"
    )
    return balance.orderBy("cust")


def ledger_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, total credits minus total debits, sorted by customer."""
    return customer_balance(ledger(spark, data_dir))


def monthly_statement(entries: DataFrame) -> DataFrame:
    """Per customer and month with entries: opening balance, credits, debits, closing balance.

    The first month opens at 0, every other at the close of the month before.
    Entries are summed by month first, so the running balance goes over a
    customer's months, not over its entries.
    """
    def total(entry_type: str):
        return F.coalesce(F.sum(F.when(F.col("entry_type") == entry_type, F.col("amt"))), F.lit(0)).cast("decimal(38,2)")

    months = entries.groupBy("cust", F.trunc("entry_ts", "month").alias("month")).agg(
        total("C").alias("credits"), total("D").alias("debits")
    )
    so_far = Window.partitionBy("cust").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("credits") - F.col("debits")
    closing = F.sum(change).over(so_far)
    return months.select(
        "cust",
        "month",
        (closing - change).cast("decimal(38,2)").alias("opening_balance"),
        "credits",
        "debits",
        closing.cast("decimal(38,2)").alias("closing_balance"),
    )


def ledger_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every customer, carried forward from month to month."""
    return monthly_statement(ledger(spark, data_dir))


def load_batches(entries: DataFrame, path: str) -> DataFrame:
    """Add delivered entries to the lasting ledger table at ``path``; returns the table.

    An entry is added if the table does not hold its ``entry_id`` yet, so deliveries
    may be whole batches or parts of them, come in any order and again. Copies of an
    entry are equal and share its batch, which is never null; so only the batches of
    the delivery are looked through, and stored files are never written again.
    """
    spark = entries.sparkSession
    entries = entries.dropDuplicates(["entry_id"])
    entries = entries.withColumn("period", F.floor(F.col("batch_id") / PERIOD_BATCHES))
    table = spark.read.schema(entries.schema)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        periods = [r[0] for r in entries.select("period").distinct().collect()]  # about one a month
        known = table.parquet(path).where(F.col("period").isin(periods)).select("entry_id")
        entries = stored(entries.join(known, "entry_id", "left_anti").select(*entries.columns), "new-entries")
    entries.hint("rebalance", "period").write.mode("append").partitionBy("period").parquet(path)
    return table.parquet(path).drop("period")


def ledger_load_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the delivered entries into the lasting ledger table at ``path`` and return the table.

    Without ``path`` the table goes when the application ends.
    """
    return load_batches(ledger(spark, data_dir), path or scratch_path(spark, "ledger"))


def row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole numbers from 0, one for each ledger row, for instance to hand out new entry numbers.

    The range starts from a table of one literal row, its first number and its
    length, and an empty ledger gives an empty table of the same schema.
    """
    numbers = [("id", "bigint")]
    n = ledger(spark, data_dir).count()
    if not n:
        return literal_rows(spark, [], numbers)
    first, length = literal_rows(spark, [(0, n)], [("first", "bigint"), ("length", "bigint")]).first()
    return spark.range(first, first + length)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as stored, every column and row."""
    return ledger(spark, data_dir)


def cache_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger kept in executor memory (spilling to disk) for several queries."""
    kept = layout.keep(ledger(spark, data_dir))
    kept.count()
    return kept


def rebalance_table(spark: SparkSession, data_dir: str, files: int = 16, out: str | None = None) -> DataFrame:
    """Rewrite the ledger as ``files`` files of about equal size and read it back."""
    target = out or scratch_path(spark, "rebalanced")
    write_rebalanced(ledger(spark, data_dir), target, files)
    return read_parquet(spark, target)


def compact(spark: SparkSession, source_path: str, out: str, max_files: int = 4) -> DataFrame:
    """Rewrite a table stored in many small files into at most ``max_files`` files."""
    write_compacted(read_parquet(spark, source_path), out, max_files)
    return read_parquet(spark, out)


def file_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Per Parquet file under ``path``: its full location and its number of rows."""
    tagged = with_source_file(read_parquet(spark, path), "file_path")
    return tagged.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))


# --- the same reports stated in plain SQL over a ``ledger_entries`` table ----
# (DuckDB dialect; used to check the Spark plans above)

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM ledger_entries"
SUM_BY_ACCOUNT_SQL = "SELECT acct, CAST(sum(amt) AS DECIMAL(28,2)) AS total FROM ledger_entries GROUP BY acct"
ROWS_PER_CUSTOMER_SQL = "SELECT cust, CAST(count(*) AS BIGINT) AS n FROM ledger_entries GROUP BY cust"
AMOUNT_RANGE_SQL = "SELECT min(amt) AS min_amt, max(amt) AS max_amt FROM ledger_entries"
CUSTOMER_ACCOUNTS_SQL = "SELECT DISTINCT cust, acct FROM ledger_entries"
AMOUNT_BY_TYPE_SQL = """
SELECT cust,
       CAST(sum(amt) FILTER (WHERE entry_type = 'C') AS DECIMAL(28,2)) AS "C",
       CAST(sum(amt) FILTER (WHERE entry_type = 'D') AS DECIMAL(28,2)) AS "D",
       CAST(sum(amt) FILTER (WHERE entry_type = 'R') AS DECIMAL(28,2)) AS "R"
FROM ledger_entries GROUP BY cust
"""
TYPE_NAMES_SQL = """
SELECT entry_id, entry_type,
       CASE entry_type WHEN 'C' THEN 'credit' WHEN 'D' THEN 'debit' WHEN 'R' THEN 'reversal' END AS type_name
FROM ledger_entries
"""
PROJECTED_ENTRIES_SQL = """
SELECT entry_id, cust AS customer, amt AS amount, entry_ts, 'ledger' AS source FROM ledger_entries
"""
LARGE_DEBITS_SQL = "SELECT * FROM ledger_entries WHERE entry_type = 'D' AND amt > 1000.00"
ENTRY_RECORDS_SQL = """
SELECT entry_id, concat_ws('|', cust, acct, entry_type, CAST(amt AS VARCHAR)) AS record FROM ledger_entries
"""
ENTRIES_BY_AMOUNT_SQL = "SELECT * FROM ledger_entries ORDER BY amt DESC NULLS LAST, entry_id"
FIRST_ENTRIES_SQL = "SELECT * FROM ledger_entries ORDER BY entry_ts, entry_id LIMIT 100"
CUSTOMER_BALANCE_SQL = """
SELECT cust,
       CAST(coalesce(sum(CASE WHEN entry_type = 'C' THEN amt WHEN entry_type = 'D' THEN -amt END), 0)
            AS DECIMAL(38,2)) AS total_remaining_amount
FROM ledger_entries GROUP BY cust ORDER BY cust
"""
ALL_ENTRIES_SQL = "SELECT * FROM ledger_entries"
ENTRIES_ONCE_SQL = "SELECT DISTINCT * FROM ledger_entries"
ROW_NUMBERS_SQL = "SELECT unnest(range((SELECT count(*) FROM ledger_entries))) AS id"
MONTHLY_STATEMENT_SQL = """
WITH months AS (
  SELECT cust, CAST(date_trunc('month', entry_ts) AS DATE) AS month,
         coalesce(sum(amt) FILTER (WHERE entry_type = 'C'), 0) AS credits,
         coalesce(sum(amt) FILTER (WHERE entry_type = 'D'), 0) AS debits
  FROM ledger_entries GROUP BY ALL
)
SELECT cust, month,
       coalesce(sum(credits - debits) OVER (PARTITION BY cust ORDER BY month
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance,
       credits, debits,
       sum(credits - debits) OVER (PARTITION BY cust ORDER BY month) AS closing_balance
FROM months
"""

"""Ledger accounts after the fact: balances that late entries changed, and debits settled by credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.window import global_index
from tallyspark.session import stored_for_join
from tallyspark.sources.files import read_table

#: Day before the load of batch 1; each next batch is loaded a day later.
DAY_ZERO = "2024-12-31"
#: Neighbouring amounts that one task pairs up.
STRETCH = 100_000


def changed_balances(entries: DataFrame) -> DataFrame:
    """Customers' monthly balances that entries changed after the statement was issued.

    A statement is issued when the batch of the month's last day is loaded. Credits
    (``C``) count for a customer, debits (``D``) against, anything else and null
    amounts not at all. Returns ``cust``, ``month``, ``issued_balance`` and
    ``current_balance`` for months in which the customer has entries.

    An entry counts from the month it was booked in, but was first issued in the
    month it was loaded in, if that is later. Both are summed by month before the
    running balances are taken.
    """
    value = F.when(F.col("entry_type") == "C", F.col("amt")).when(F.col("entry_type") == "D", -F.col("amt"))
    booked = F.trunc("entry_ts", "month")
    loaded = F.trunc(F.date_add(F.lit(DAY_ZERO).cast("date"), F.col("batch_id")), "month")
    months = entries.groupBy("cust", booked.alias("booked"), F.greatest(booked, loaded).alias("issued")).agg(F.sum(value).alias("value"))
    value, none = F.coalesce("value", F.lit(0)), F.lit(0)
    events = F.array(
        F.struct(F.col("booked").alias("month"), value.alias("current"), none.alias("issued"), F.lit(True).alias("own")),
        F.struct(F.col("issued").alias("month"), none.alias("current"), value.alias("issued"), F.lit(False).alias("own")),
    )
    monthly = months.select("cust", F.inline(events)).groupBy("cust", "month")
    monthly = monthly.agg(F.sum("current").alias("current"), F.sum("issued").alias("issued"), F.bool_or("own").alias("own"))
    so_far = Window.partitionBy("cust").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = [F.sum(c).over(so_far).cast("decimal(38,2)").alias(f"{c}_balance") for c in ("issued", "current")]
    return monthly.select("cust", "month", *balances, "own").where("own AND issued_balance <> current_balance").drop("own")


def settle(entries: DataFrame) -> DataFrame:
    """Each customer's debits covered by their credits, oldest first.

    Only credits (``C``) and debits (``D``) above 0 take part; copies of an entry
    count once. Returns ``cust``, ``credit_entry_id``, ``debit_entry_id`` and
    ``amount`` for every credit and debit that share money. Money left over has a
    row with a null on the other side.

    All credits of a customer laid end to end make a line, and so do the debits. A
    stretch between two neighbouring ends on these lines belongs to one credit and
    one debit. Lines of large customers are cut by day and then by ``STRETCH``
    ends, so no task works through a whole customer.
    """
    rows = entries.where("entry_type IN ('C', 'D') AND amt > 0").groupBy("entry_id").agg(*[F.first(c).alias(c) for c in ("cust", "entry_type", "amt", "entry_ts")])
    rows = rows.withColumn("day", F.to_date("entry_ts"))
    line = ["cust", "entry_type"]
    days = rows.groupBy(*line, "day").agg(F.sum("amt").alias("sum"))
    earlier = Window.partitionBy(*line).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*line, "day", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    in_day = Window.partitionBy(*line, "day").orderBy("entry_ts", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("until", F.sum("amt").over(in_day)).join(days, [*line, "day"])
    end = (F.col("before") + F.col("until")).cast("decimal(38,2)")
    sides = {"credit": "C", "debit": "D"}
    ids = [F.max(F.when(F.col("entry_type") == kind, F.col("entry_id"))).alias(side) for side, kind in sides.items()]
    ends = placed.groupBy("cust", end.alias("end")).agg(*ids)

    ends = global_index(ends, ["cust", "end"], "place").withColumn("stretch", F.floor(F.col("place") / STRETCH))
    # Read backwards, as Spark keeps a running value from the first row on but starts anew for each row of a frame that runs to the last.
    here = Window.partitionBy("cust", "stretch").orderBy(F.desc("end"))
    onwards = here.rowsBetween(Window.unboundedPreceding, 0)
    near = ends.select("cust", "stretch", "end", F.lead("end").over(here).alias("start"), *[F.last(s, True).over(onwards).alias(s) for s in sides])
    # What lies beyond a stretch is known from one row for each.
    first = [F.min_by(s, F.when(F.col(s).isNotNull(), F.col("end"))).alias(s) for s in sides]
    stretches = ends.groupBy("cust", "stretch").agg(F.max("end").alias("last"), *first)
    along = Window.partitionBy("cust").orderBy(F.desc("stretch"))
    later = along.rowsBetween(Window.unboundedPreceding, -1)
    beyond = stretches.select("cust", "stretch", F.lead("last").over(along).alias("previous"), *[F.last(s, True).over(later).alias(f"next_{s}") for s in sides])
    both = near.join(stored_for_join(beyond, "stretches"), ["cust", "stretch"])
    return both.select(
        "cust",
        *[F.coalesce(s, f"next_{s}").alias(f"{s}_entry_id") for s in sides],
        (F.col("end") - F.coalesce("start", "previous", F.lit(0))).cast("decimal(18,2)").alias("amount"),
    )


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balances of the stored ledger that changed after their statement."""
    return changed_balances(read_table(spark, data_dir, "ledger_entries"))


def ledger_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which credit of the stored ledger covers which debit, and what is open."""
    return settle(read_table(spark, data_dir, "ledger_entries"))


# --- the same reports in plain SQL (DuckDB dialect), to check the Spark plans ---

CHANGED_BALANCES_SQL = """
WITH e AS (
  SELECT cust, CAST(date_trunc('month', entry_ts) AS DATE) AS booked, DATE '2024-12-31' + batch_id AS loaded,
         coalesce(CASE entry_type WHEN 'C' THEN amt WHEN 'D' THEN -amt END, 0) AS value
  FROM ledger_entries
), months AS (SELECT DISTINCT cust, booked AS month FROM e)
SELECT m.cust, m.month,
       CAST(coalesce(sum(value) FILTER (WHERE loaded < m.month + INTERVAL 1 MONTH), 0) AS DECIMAL(38,2)) AS issued_balance,
       CAST(sum(value) AS DECIMAL(38,2)) AS current_balance
FROM months m JOIN e ON e.cust = m.cust AND e.booked <= m.month
GROUP BY ALL HAVING issued_balance <> current_balance
"""
SETTLEMENT_SQL = """
WITH e AS (
  SELECT DISTINCT cust, entry_id, entry_type, amt, entry_ts FROM ledger_entries WHERE entry_type IN ('C', 'D') AND amt > 0
), line AS (
  SELECT *, sum(amt) OVER (PARTITION BY cust, entry_type ORDER BY entry_ts, entry_id) AS until FROM e
), ends AS (
  SELECT cust, until, max(entry_id) FILTER (WHERE entry_type = 'C') AS c, max(entry_id) FILTER (WHERE entry_type = 'D') AS d
  FROM line GROUP BY cust, until
)
SELECT cust, first_value(c IGNORE NULLS) OVER onwards AS credit_entry_id, first_value(d IGNORE NULLS) OVER onwards AS debit_entry_id,
       CAST(until - coalesce(lag(until) OVER (PARTITION BY cust ORDER BY until), 0) AS DECIMAL(18,2)) AS amount
FROM ends WINDOW onwards AS (PARTITION BY cust ORDER BY until ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

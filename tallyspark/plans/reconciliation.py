"""Reconciliation reports over the two customer-summary extracts.

``recon_source`` comes from the source system and ``recon_target`` from the
target warehouse; both describe one customer summary keyed by
``customer_id, customer_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import aggregate, ordering, reconcile, relational
from tallyspark.operators.relational import newest_values
from tallyspark.session import scratch_path
from tallyspark.sources import catalog
from tallyspark.sources.files import read_table

SOURCE_TABLE = "recon_source"
TARGET_TABLE = "recon_target"
KEYS = ["customer_id", "customer_name"]
AMOUNT_COLUMNS = ["total_sales", "revenue", "volume", "sales"]


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SOURCE_TABLE), read_table(spark, data_dir, TARGET_TABLE)


def recon_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both extracts, whole-row overlap and one-side-only rows."""
    return reconcile.record_summary(*_pair(spark, data_dir))


def recon_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared column: non-null values per side, agreeing by key and value, one side only."""
    return reconcile.column_counts(*_pair(spark, data_dir), keys=KEYS)


def recon_column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per amount column: control totals per side, over agreeing rows and one side only."""
    return reconcile.column_sums(*_pair(spark, data_dir), keys=KEYS, columns=AMOUNT_COLUMNS)


def recon_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source row with a match flag and the names of the columns that differ."""
    return reconcile.row_diff(*_pair(spark, data_dir), keys=KEYS)


def recon_matching_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows present in both extracts."""
    return reconcile.matching_rows(*_pair(spark, data_dir))


def recon_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus whole rows of each extract over the other, tagged with their side."""
    return reconcile.unmatched_rows(*_pair(spark, data_dir))


def recon_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, positions and types of both extracts side by side."""
    return reconcile.schema_comparison(*_pair(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one master row per customer to ``path``, with the newest known value of every column; returns it."""
    path = path or scratch_path(spark, "customer-master")
    master = newest_values(list(_pair(spark, data_dir)), "customer_id", "updated_at")
    master.write.mode("overwrite").parquet(path)
    return spark.read.schema(master.schema).parquet(path)


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null values of every target column, each under the column's own name."""
    return aggregate.non_null_counts(read_table(spark, data_dir, TARGET_TABLE))


def column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of each amount column of the source extract (0 when empty)."""
    return aggregate.column_totals(read_table(spark, data_dir, SOURCE_TABLE), AMOUNT_COLUMNS)


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source extract with missing numbers (null, NaN) replaced by zero."""
    return reconcile.fill_numeric_nulls(read_table(spark, data_dir, SOURCE_TABLE))


def transpose_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of both extracts laid out as one row per compared column."""
    source, target = _pair(spark, data_dir)
    compared = [c for c in source.columns if c not in KEYS]
    measures = aggregate.non_null_counts(source, compared).withColumn("side", F.lit("Source")).unionByName(
        aggregate.non_null_counts(target, compared).withColumn("side", F.lit("Target"))
    )
    return aggregate.transpose(measures, "side", ["Source", "Target"], compared)


def join_using_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target sales side by side for every pair of rows sharing the key."""
    source, target = _pair(spark, data_dir)
    s = source.select(*KEYS, F.col("total_sales").alias("source_total_sales"))
    t = target.select(*KEYS, F.col("total_sales").alias("target_total_sales"))
    return relational.join_using(s, t, KEYS, "inner")


def union_all_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows appended below source rows by position, sorted by customer."""
    source, target = _pair(spark, data_dir)
    return ordering.union_by_position_sorted(source, target, [F.col("customer_id")])


# Row count per category, run by SQL over the target registered as a view.
CATEGORY_COUNT_SQL = "SELECT category, count(*) AS n FROM recon_target_view GROUP BY category"


def sql_temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per category of the target, by SQL over a session view."""
    return catalog.sql_over_view(read_table(spark, data_dir, TARGET_TABLE), "recon_target_view", CATEGORY_COUNT_SQL)


# --- the same reports stated in plain SQL over ``recon_source`` and
# ``recon_target`` (DuckDB dialect), written with one join per measure as
# the definitions read, to check the single-shuffle Spark plans above ---

_COMPARED = ["category", "total_sales", "revenue", "volume", "sales", "discount_rate", "updated_at"]
_NUMERIC = ["total_sales", "revenue", "volume", "sales", "discount_rate"]
_ALL = ["customer_id", "customer_name"] + _COMPARED


def _filled(table: str) -> str:
    cols = []
    for c in _ALL:
        if c == "discount_rate":
            cols.append(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS {c}")
        elif c in _NUMERIC:
            cols.append(f"coalesce({c}, 0) AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


def _on(left: str, right: str, cols: list[str]) -> str:
    return " AND ".join(f"{left}.{c} = {right}.{c}" for c in cols)


RECORD_SUMMARY_SQL = f"""
WITH s AS ({_filled('recon_source')}), t AS ({_filled('recon_target')})
SELECT
  (SELECT count(*) FROM s) AS Source_Rec_Count,
  (SELECT count(*) FROM t) AS Target_Rec_Count,
  (SELECT count(*) FROM s JOIN t ON {_on('s', 't', _ALL)}) AS Overlap_Rec_Count,
  (SELECT count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_on('s', 't', _ALL)})) AS Source_Extra_Rec_Count,
  (SELECT count(*) FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_on('s', 't', _ALL)})) AS Target_Extra_Rec_Count
"""


def _per_column_sql(columns: list[str], measure: str, out_type: str) -> str:
    parts = []
    for c in columns:
        keys = _on("s", "t", KEYS + [c])
        m = (lambda side: f"count({side}.{c})") if measure == "count" else (lambda side: f"sum({side}.{c})")
        parts.append(
            f"""SELECT '{c}' AS Column_Name,
  CAST(coalesce((SELECT {m('s')} FROM recon_source s), 0) AS {out_type}) AS Source_Rec_Count,
  CAST(coalesce((SELECT {m('t')} FROM recon_target t), 0) AS {out_type}) AS Target_Rec_Count,
  CAST(coalesce((SELECT {m('s')} FROM recon_source s JOIN recon_target t ON {keys}), 0) AS {out_type}) AS Overlap_Rec_Count,
  CAST(coalesce((SELECT {m('s')} FROM recon_source s WHERE NOT EXISTS
       (SELECT 1 FROM recon_target t WHERE {keys})), 0) AS {out_type}) AS Source_Extra_Rec_Count,
  CAST(coalesce((SELECT {m('t')} FROM recon_target t WHERE NOT EXISTS
       (SELECT 1 FROM recon_source s WHERE {keys})), 0) AS {out_type}) AS Target_Extra_Rec_Count"""
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_COUNTS_SQL = _per_column_sql(_COMPARED, "count", "BIGINT")
COLUMN_SUMS_SQL = _per_column_sql(AMOUNT_COLUMNS, "sum", "DECIMAL(38,2)")

ROW_DIFF_SQL = f"""
SELECT s.*,
  CASE WHEN t.customer_id IS NOT NULL AND {' AND '.join(f's.{c} = t.{c}' for c in _COMPARED)}
       THEN 'Y' ELSE 'N' END AS MATCHING,
  concat_ws(',', {', '.join(f"CASE WHEN s.{c} <> t.{c} THEN '{c}' END" for c in _COMPARED)}) AS MissMatch_Column
FROM recon_source s LEFT JOIN recon_target t ON {_on('s', 't', KEYS)}
"""
MATCHING_ROWS_SQL = "SELECT * FROM recon_source INTERSECT SELECT * FROM recon_target"
UNMATCHED_ROWS_SQL = """
SELECT *, 'source' AS side FROM (SELECT * FROM recon_source EXCEPT ALL SELECT * FROM recon_target)
UNION ALL
SELECT *, 'target' AS side FROM (SELECT * FROM recon_target EXCEPT ALL SELECT * FROM recon_source)
"""
NON_NULL_COUNTS_SQL = "SELECT " + ", ".join(f"count({c}) AS {c}" for c in _ALL) + " FROM recon_target"
COLUMN_TOTALS_SQL = """
SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales
FROM recon_source
"""
FILLED_SOURCE_SQL = _filled("recon_source")
TRANSPOSED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS Column_Name, CAST((SELECT count({c}) FROM recon_source) AS VARCHAR) AS Source, "
    f"CAST((SELECT count({c}) FROM recon_target) AS VARCHAR) AS Target"
    for c in _COMPARED
)
SALES_SIDE_BY_SIDE_SQL = """
SELECT customer_id, customer_name, s.total_sales AS source_total_sales, t.total_sales AS target_total_sales
FROM recon_source s JOIN recon_target t USING (customer_id, customer_name)
"""
BOTH_EXTRACTS_SORTED_SQL = "SELECT * FROM recon_source UNION ALL SELECT * FROM recon_target ORDER BY customer_id"
ROWS_PER_CATEGORY_SQL = "SELECT category, count(*) AS n FROM recon_target GROUP BY category"


def recon_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, distinct keys, repeated keys and rows with a null key part."""
    return reconcile.key_profile(*_pair(spark, data_dir), keys=KEYS)


def recon_mismatch_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared column, the keyed source/target pairs whose values differ."""
    return reconcile.mismatch_by_column(*_pair(spark, data_dir), KEYS)


KEY_PROFILE_SQL = """
WITH k AS (
  SELECT 'source' AS side, customer_id, customer_name, count(*) AS n FROM recon_source GROUP BY ALL
  UNION ALL
  SELECT 'target', customer_id, customer_name, count(*) FROM recon_target GROUP BY ALL)
SELECT side,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND n > 1) AS BIGINT)
         AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL), 0) AS BIGINT) AS null_key_rows
FROM k GROUP BY side ORDER BY side
"""
MISMATCH_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS Column_Name, CAST(count(*) AS BIGINT) AS differing_pairs
FROM recon_source s JOIN recon_target t ON {_on('s', 't', KEYS)} WHERE s.{c} <> t.{c}"""
    for c in _COMPARED
)
_NEWEST = "first({c} ORDER BY {c} IS NULL, updated_at DESC, side, {c} DESC) AS {c}"
CUSTOMER_MASTER_SQL = f"""
SELECT customer_id, {", ".join(_NEWEST.format(c=c) for c in ["customer_name", "category", *AMOUNT_COLUMNS, "discount_rate"])},
       max(updated_at) AS updated_at
FROM (SELECT *, 0 AS side FROM recon_source UNION ALL SELECT *, 1 FROM recon_target) GROUP BY customer_id
"""

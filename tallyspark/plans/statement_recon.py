"""Reconciliation of the yearly customer statements of two systems.

``recon_wide_source`` and ``recon_wide_target`` hold one row per customer with 30
measures: monthly sales and fees, quarterly units, visits and points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reconcile
from tallyspark.session import scratch_path
from tallyspark.sources.files import read_table

KEYS = ["customer_id", "customer_name"]
MEASURES = [
    *[f"{kind}_{month:02d}" for kind in ("sales", "fees") for month in range(1, 13)],
    *[f"units_q{quarter}" for quarter in range(1, 5)],
    "visits",
    "points",
]


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "recon_wide_source"), read_table(spark, data_dir, "recon_wide_target")


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of every measure, reading each side once as no customer repeats."""
    return reconcile.column_sums(*_pair(spark, data_dir), keys=KEYS, unique_keys=True)


def repair_statements(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the changes that make the target equal to the source to ``path``; returns them."""
    path = path or scratch_path(spark, "statement-changes")
    changes = reconcile.repair_changes(*_pair(spark, data_dir), key="customer_id")
    changes.write.mode("overwrite").parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


# --- the same reports in plain SQL (DuckDB dialect), to check the Spark plans ---


def _per_measure(value: str, kind: str) -> str:
    """One row per measure; no customer repeats, so a row has one partner at most."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS Column_Name, s AS Source_Rec_Count, t AS Target_Rec_Count, o AS Overlap_Rec_Count,
       CAST(s - o AS {kind}) AS Source_Extra_Rec_Count, CAST(t - o AS {kind}) AS Target_Extra_Rec_Count
FROM (SELECT CAST(coalesce(sum({value.format(c)}), 0) AS {kind}) AS s FROM recon_wide_source),
     (SELECT CAST(coalesce(sum({value.format(c)}), 0) AS {kind}) AS t FROM recon_wide_target),
     (SELECT CAST(coalesce(sum({value.format(f"s.{c}")}), 0) AS {kind}) AS o
      FROM recon_wide_source s JOIN recon_wide_target t USING (customer_id, customer_name, {c}))"""
        for c in MEASURES
    )


STATEMENT_TOTALS_SQL = _per_measure("{}", "DECIMAL(38,4)")

_FILLED = "SELECT customer_id, customer_name, " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in MEASURES) + " FROM "
STATEMENT_COUNTS_SQL = f"""
SELECT '*' AS Column_Name, s AS Source_Rec_Count, t AS Target_Rec_Count, o AS Overlap_Rec_Count,
       s - o AS Source_Extra_Rec_Count, t - o AS Target_Extra_Rec_Count
FROM (SELECT count(*) AS s FROM recon_wide_source), (SELECT count(*) AS t FROM recon_wide_target),
     (SELECT count(*) AS o FROM ({_FILLED} recon_wide_source)
      JOIN ({_FILLED} recon_wide_target) USING (customer_id, customer_name, {", ".join(MEASURES)}))
UNION ALL
{_per_measure("CASE WHEN {} IS NOT NULL THEN 1 END", "BIGINT")}
"""

_EQUAL = " AND ".join(f"coalesce(s.{c} = t.{c}, false)" for c in MEASURES)
_DIFFERING = ", ".join(f"CASE WHEN s.{c} <> t.{c} THEN '{c}' END" for c in MEASURES)
STATEMENT_DIFF_SQL = f"""
SELECT s.*, CASE WHEN {_EQUAL} THEN 'Y' ELSE 'N' END AS MATCHING, concat_ws(',', {_DIFFERING}) AS MissMatch_Column
FROM recon_wide_source s LEFT JOIN recon_wide_target t
  ON s.customer_id = t.customer_id AND s.customer_name = t.customer_name
"""

_REST = ["customer_name", *MEASURES]
STATEMENT_CHANGES_SQL = f"""
SELECT CASE WHEN t.customer_id IS NULL THEN 'insert' WHEN s.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(s.customer_id, t.customer_id) AS customer_id, {", ".join(f"s.{c}" for c in _REST)}
FROM recon_wide_source s FULL JOIN recon_wide_target t ON s.customer_id = t.customer_id
WHERE s.customer_id IS NULL OR t.customer_id IS NULL OR {" OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in _REST)}
"""

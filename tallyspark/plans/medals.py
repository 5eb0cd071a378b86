"""Medal result reports, over the typed results table and over raw landed lines.

Country and sport are compared exactly unless a report says otherwise, so
``'Swimming'`` and ``'swimming'`` (or a country with a trailing space) are
different values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import equals_ignore_case, field, split_fields
from tallyspark.operators import aggregate
from tallyspark.operators.lines import record_rules
from tallyspark.session import scratch_path
from tallyspark.sinks.writers import key_value_line, write_csv, write_text_lines
from tallyspark.sources import catalog
from tallyspark.sources.files import read_delimited_schema, read_table, read_text

_log = logging.getLogger(__name__)

RECORDS = "medal_records"
LINES = "medal_lines"

# Declared schema of a medal results file.
MEDAL_DDL = (
    "name string, age int, country string, year string, closing_date string, sport string, "
    "gold_medals int, silver_medals int, bronze_medals int, total_medals int"
)
# Date layout of closing_date in the results files.
CLOSING_DATE_FORMAT = "MM/dd/yyyy"

# Raw line validation: tab-separated, at least 10 fields, the sport in field
# 5 (any case) and a digits-only medal total in field 9; field 2 is the country.
LINE_SEPARATOR = "\t"
MIN_FIELDS = 10
SPORT_FIELD = 5
COUNTRY_FIELD = 2
TOTAL_FIELD = 9
SWIMMING = "Swimming"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def totals_per_country(records: DataFrame) -> DataFrame:
    """Sum of total_medals per country (null is its own country)."""
    return aggregate.sum_by_key(records, ["country"], "total_medals", "total")


def medals_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total medals per country."""
    return totals_per_country(_records(spark, data_dir))


def medals_job(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a results file with the declared schema, share it, total per country.

    The results are registered as an application-wide view and the totals
    are computed by SQL over that view.
    """
    records = read_delimited_schema(spark, path, MEDAL_DDL, sep=sep, timestamp_format=CLOSING_DATE_FORMAT)
    view = catalog.share_view(records, "medal_results")
    return spark.sql(f"SELECT country, sum(total_medals) AS total FROM {view} GROUP BY country")


def medal_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal table of each year: countries ranked by gold, then silver, then bronze.

    Equal results share a rank and the ranks after them are skipped. The ranking
    goes over the countries of a year, summed before.
    """
    sums = [F.coalesce(F.sum(f"{kind}_medals"), F.lit(0)).alias(kind) for kind in ("gold", "silver", "bronze")]
    results = _records(spark, data_dir).groupBy("year", "country").agg(*sums)
    best_first = Window.partitionBy("year").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return results.select("year", F.rank().over(best_first).alias("rank"), "country", "gold", "silver", "bronze")


def medal_swimming_by_country(spark: SparkSession, data_dir: str, sport: str = SWIMMING) -> DataFrame:
    """Total medals in one sport (exact name) per country."""
    rows = _records(spark, data_dir).where(F.col("sport") == sport)
    return rows.groupBy("country", "sport").agg(F.sum("total_medals").alias("total"))


def most_frequent_country(records: DataFrame) -> DataFrame:
    """One row: the country with the most rows (ties to the first in text order)."""
    counts = records.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("country").asc()).limit(1).select("country")


def country_by_year(records: DataFrame, country: DataFrame | str) -> DataFrame:
    """One country's totals per year, latest year first (years compare as text).

    ``country`` is a name or a one-row frame holding it in column ``country``.
    """
    if isinstance(country, str):
        rows = records.where(F.col("country") == country)
    else:
        rows = records.join(F.broadcast(country), "country", "left_semi")
    return rows.groupBy("country", "year").agg(F.sum("total_medals").alias("total")).orderBy(F.col("year").desc())


def medal_country_by_year(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Totals per year of a country (default: the one with the most rows)."""
    records = _records(spark, data_dir)
    return country_by_year(records, country if country is not None else most_frequent_country(records))


def country_total(records: DataFrame, country: DataFrame | str) -> DataFrame:
    """Grand total of one country; no row when the country is absent."""
    if isinstance(country, str):
        rows = records.where(F.col("country") == country)
    else:
        rows = records.join(F.broadcast(country), "country", "left_semi")
    return rows.groupBy("country").agg(F.sum("total_medals").alias("total"))


def medal_country_total(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Grand total of a country (default: the one with the most rows)."""
    records = _records(spark, data_dir)
    return country_total(records, country if country is not None else most_frequent_country(records))


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold, silver and bronze counts of each result as (medal_type, medal_count) rows."""
    return aggregate.unpivot(
        _records(spark, data_dir),
        ["name", "country", "year", "sport"],
        {"gold_medals": "gold", "silver_medals": "silver", "bronze_medals": "bronze"},
        "medal_type",
        "medal_count",
    )


def match_ignore_case(spark: SparkSession, data_dir: str, sport: str = "swimming") -> DataFrame:
    """Results whose sport equals ``sport`` when letter case is ignored."""
    return _records(spark, data_dir).where(equals_ignore_case(F.col("sport"), sport))


# Row count per sport, queried from another session over the shared view.
SPORT_COUNT_SQL = "SELECT sport, count(*) AS n FROM {view} GROUP BY sport"


def sql_global_view(spark: SparkSession, data_dir: str, replace: bool = True) -> DataFrame:
    """Share the results application-wide and count rows per sport from a second session."""
    view = catalog.share_view(_records(spark, data_dir), "medal_records_shared", replace=replace)
    return catalog.query_from_other_session(spark, SPORT_COUNT_SQL.format(view=view))


def sink_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the results as CSV with a header (replacing the folder) and read it back as text."""
    out = path or scratch_path(spark, "medals-csv")
    write_csv(_records(spark, data_dir), out, header=True)
    return read_csv_as_text(spark, out, _records(spark, data_dir).columns)


def read_csv_as_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """CSV folder read back with every column as text, each file's header skipped."""
    ddl = ", ".join(f"{n} string" for n in names)
    return spark.read.schema(ddl).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


# --- raw tab-separated lines ------------------------------------------------


def split_medal_fields(lines: DataFrame) -> DataFrame:
    """Each line with its tab-separated fields and their number."""
    fields = split_fields(F.col("line"), LINE_SEPARATOR)
    return lines.select("file_name", "line_number", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields")
    )


def valid_line_condition(fields, sport: str = "swimming"):
    """Enough fields, the sport in any case, and a digits-only total."""
    return record_rules(fields, MIN_FIELDS, {SPORT_FIELD: sport}, [TOTAL_FIELD])


def valid_lines(lines: DataFrame, sport: str = "swimming") -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into (kept, rejected) by the validation rules."""
    fields = split_fields(F.col("line"), LINE_SEPARATOR)
    flagged = lines.withColumn("__ok", F.coalesce(valid_line_condition(fields, sport), F.lit(False)))
    kept = flagged.where("__ok").drop("__ok")
    rejected = flagged.where(~F.col("__ok")).drop("__ok")
    return kept, rejected


def validated_totals(lines: DataFrame, sport: str = "swimming") -> DataFrame:
    """Medal total per country over the valid lines of one sport."""
    fields = split_fields(F.col("line"), LINE_SEPARATOR)
    valid = lines.where(valid_line_condition(fields, sport)).select(
        field(fields, COUNTRY_FIELD).alias("country"),
        field(fields, TOTAL_FIELD).try_cast("decimal(38,0)").alias("medals"),
    ).where("medals is not null")
    return valid.groupBy("country").agg(F.sum("medals").cast("bigint").alias("total"))


def split_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed medal lines split into fields, with the field count."""
    return split_medal_fields(read_table(spark, data_dir, LINES))


def validate_lines(lines: DataFrame, output_path: str, sport: str = "swimming") -> tuple[DataFrame, int]:
    """Write the lines that pass validation and count those that do not, in one pass.

    The counts are observed while the kept lines are written (no second
    pass over the input). Returns the kept lines as written and the number
    of rejected lines.
    """
    fields = split_fields(F.col("line"), LINE_SEPARATOR)
    ok = F.coalesce(valid_line_condition(fields, sport), F.lit(False))
    observation = Observation("medal_line_validation")
    flagged = lines.withColumn("__ok", ok).observe(observation, F.count_if(~F.col("__ok")).alias("rejected"))
    flagged.where("__ok").drop("__ok").write.mode("errorifexists").parquet(output_path)
    rejected = int(observation.get["rejected"])
    _log.info("medal lines rejected by validation: %d", rejected)
    return lines.sparkSession.read.parquet(output_path), rejected


def valid_medal_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Landed medal lines that pass validation for swimming; rejected lines are counted."""
    kept, _ = validate_lines(read_table(spark, data_dir, LINES), output_path or scratch_path(spark, "valid-medal-lines"))
    return kept


def medal_validated_totals_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """From raw medal text files, total valid swimming medals per country.

    Writes one ``country,total`` text line per country to ``output_path``
    and returns the totals read back from what was written.
    """
    totals = validated_totals(read_text(spark, input_path))
    write_text_lines(totals.select(key_value_line(F.col("country"), F.col("total")).alias("line")), output_path)
    written = spark.read.text(output_path)
    parts = F.split(F.col("value"), ",(?=[^,]*$)")
    return written.select(parts[0].alias("country"), parts[1].cast("bigint").alias("total"))


# --- the same reports stated in plain SQL over ``medal_records`` and
# ``medal_lines`` (DuckDB dialect; used to check the Spark plans above) ---

MEDALS_PER_COUNTRY_SQL = "SELECT country, CAST(sum(total_medals) AS BIGINT) AS total FROM medal_records GROUP BY country"
SWIMMING_BY_COUNTRY_SQL = """
SELECT country, sport, CAST(sum(total_medals) AS BIGINT) AS total
FROM medal_records WHERE sport = 'Swimming' GROUP BY country, sport
"""
_TOP_COUNTRY = """
(SELECT country FROM medal_records WHERE country IS NOT NULL
 GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
"""
TOP_COUNTRY_BY_YEAR_SQL = f"""
SELECT country, year, CAST(sum(total_medals) AS BIGINT) AS total
FROM medal_records WHERE country = {_TOP_COUNTRY} GROUP BY country, year ORDER BY year DESC
"""
TOP_COUNTRY_TOTAL_SQL = f"""
SELECT country, CAST(sum(total_medals) AS BIGINT) AS total
FROM medal_records WHERE country = {_TOP_COUNTRY} GROUP BY country
"""
MEDAL_ROWS_SQL = """
SELECT name, country, year, sport, 'gold' AS medal_type, gold_medals AS medal_count FROM medal_records
UNION ALL
SELECT name, country, year, sport, 'silver', silver_medals FROM medal_records
UNION ALL
SELECT name, country, year, sport, 'bronze', bronze_medals FROM medal_records
"""
SWIMMING_ANY_CASE_SQL = "SELECT * FROM medal_records WHERE lower(sport) = 'swimming'"
ROWS_PER_SPORT_SQL = "SELECT sport, count(*) AS n FROM medal_records GROUP BY sport"
MEDALS_AS_TEXT_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}"
    for c in [
        "name", "age", "country", "year", "closing_date", "sport",
        "gold_medals", "silver_medals", "bronze_medals", "total_medals",
    ]
) + " FROM medal_records"
_TAB_FIELDS = """
CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
     ELSE string_split(rtrim(line, chr(9)), chr(9)) END
"""
MEDAL_LINE_FIELDS_SQL = f"""
SELECT file_name, line_number, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT file_name, line_number, {_TAB_FIELDS} AS f FROM medal_lines)
"""
_VALID = "len(f) >= 10 AND lower(f[6]) = 'swimming' AND regexp_full_match(f[10], '[0-9]+')"
VALID_SWIMMING_LINES_SQL = f"""
SELECT file_name, line_number, line FROM (SELECT *, {_TAB_FIELDS} AS f FROM medal_lines) WHERE {_VALID}
"""
VALID_SWIMMING_TOTALS_SQL = f"""
SELECT f[3] AS country, CAST(sum(CAST(f[10] AS DECIMAL(38,0))) AS BIGINT) AS total
FROM (SELECT {_TAB_FIELDS} AS f FROM medal_lines) WHERE {_VALID} GROUP BY f[3]
"""
MEDAL_TABLE_SQL = """
WITH results AS (
  SELECT year, country, CAST(coalesce(sum(gold_medals), 0) AS BIGINT) AS gold,
         CAST(coalesce(sum(silver_medals), 0) AS BIGINT) AS silver, CAST(coalesce(sum(bronze_medals), 0) AS BIGINT) AS bronze
  FROM medal_records GROUP BY year, country
)
SELECT year, (SELECT count(*) + 1 FROM results b WHERE b.year IS NOT DISTINCT FROM a.year
              AND (b.gold, b.silver, b.bronze) > (a.gold, a.silver, a.bronze)) AS rank, country, gold, silver, bronze
FROM results a
"""

"""Reports over landed text: prose notes, payroll runs, score lines and creature stats.

Landed text is held as (file_name, line_number, line) rows; jobs that start
from raw files read them with :func:`tallyspark.sources.files.read_text_lines`,
which recovers the same three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parse import is_integer_text
from tallyspark.functions.text import contains_text, field, full_match, split_fields
from tallyspark.operators import lines as line_ops
from tallyspark.operators import ordering
from tallyspark.operators.window import global_index
from tallyspark.session import scratch_path, stored
from tallyspark.sinks.writers import key_value_line, write_text_lines
from tallyspark.sources import catalog
from tallyspark.sources.files import read_csv_positional, read_table, read_text, read_text_lines

PROSE = "prose_lines"
PAYROLL = "payroll_lines"
SCORES = "score_lines"
CREATURES = "creature_lines"

# A payroll record: numeric id, a name without pipes, an optional numeric salary.
PAYROLL_TRAILER_PATTERN = r"TRAILER\|[0-9]{1,18}\|END"
PAYROLL_RECORD_PATTERN = r"[0-9]+\|[^|]*\|[0-9]*"
# Declared schema of a payroll file (pipe-separated; header and trailer lines
# have no numeric id and read as null).
PAYROLL_DDL = "ID bigint, Name string, Salary int"

# Creature stats: comma-separated, name in field 1, defence in field 6.
CREATURE_COLUMNS = [
    "num", "name", "kind_1", "kind_2", "total", "hp", "defence", "attack", "speed", "generation", "legendary",
]
CREATURE_NAME_FIELD = 1
CREATURE_DEFENCE_FIELD = 6
# Kinds whose mentions the creature job counts.
COUNTED_KINDS = ["Water", "Fire"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- prose ------------------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word of the prose notes."""
    return line_ops.word_counts(_table(spark, data_dir, PROSE))


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word frequencies of raw text files, written as ``word,count`` text lines.

    Returns the counts (word, count) read back from the written lines.
    """
    counts = line_ops.word_counts(read_text(spark, input_path))
    write_text_lines(counts.select(key_value_line(F.col("word"), F.col("count")).alias("line")), output_path)
    line = F.col("value")
    return spark.read.option("lineSep", "\n").text(output_path).select(
        F.regexp_extract(line, "(?s)^(.*),[0-9]+$", 1).alias("word"),
        F.substring_index(line, ",", -1).cast("bigint").alias("count"),
    )


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and distinct word counts of the prose notes."""
    return line_ops.word_totals(_table(spark, data_dir, PROSE))


def word_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact word total and an estimate of distinct words, in one pass."""
    return line_ops.word_totals_approx(_table(spark, data_dir, PROSE))


def lines_containing(spark: SparkSession, data_dir: str, needle: str = "Spark") -> DataFrame:
    """Prose lines holding ``needle`` (case-sensitive)."""
    return line_ops.lines_containing(_table(spark, data_dir, PROSE), needle)


def line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based position of every prose line in (file, line) order."""
    prose = _table(spark, data_dir, PROSE).select("file_name", "line_number")
    return global_index(prose, ["file_name", "line_number"], "idx")


# --- payroll ----------------------------------------------------------------


def match_regex_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll lines that are, as a whole, a record: id, name, optional salary."""
    return _table(spark, data_dir, PAYROLL).where(full_match(F.col("line"), PAYROLL_RECORD_PATTERN))


def header_footer(lines: DataFrame) -> DataFrame:
    """Payroll lines without header and footer, numbered in file order."""
    return line_ops.strip_header_footer(lines, "idx")


def header_footer_job(spark: SparkSession, input_path: str) -> DataFrame:
    """Header and footer stripped from raw payroll files, lines numbered per file.

    The text is read twice, for the header of each file and for its body.
    """
    return header_footer(read_text_lines(spark, input_path))


def payroll_records(lines: DataFrame) -> DataFrame:
    """Pipe-separated payroll lines cut into (ID, Name, Salary); bad fields null.

    Name keeps its padding; further fields are ignored.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    ident = field(fields, 0)
    name = field(fields, 1)
    salary = field(fields, 2)
    return lines.select(
        F.when(is_integer_text(ident), F.trim(ident).try_cast("bigint")).alias("ID"),
        F.when(name != "", name).alias("Name"),
        F.when(is_integer_text(salary), F.trim(salary).try_cast("int")).alias("Salary"),
    )


# Employee rows of the payroll view: lines whose ID parsed.
PAYROLL_EMPLOYEES_SQL = "SELECT ID, Name, Salary FROM payroll WHERE ID IS NOT NULL"


def payroll_view(records: DataFrame) -> DataFrame:
    """Register payroll records as a session and a shared view; select employees by SQL."""
    records.createOrReplaceTempView("payroll")
    catalog.share_view(records, "payroll")
    return records.sparkSession.sql(PAYROLL_EMPLOYEES_SQL)


def payroll_view_job(spark: SparkSession, input_path: str) -> DataFrame:
    """Employee rows of raw payroll files, selected by SQL over a view."""
    return payroll_view(payroll_records(read_text(spark, input_path)))


def payroll_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows of the landed payroll lines, selected by SQL over a view."""
    return payroll_view(payroll_records(_table(spark, data_dir, PAYROLL)))


def payroll_completeness(lines: DataFrame) -> DataFrame:
    """Per payroll file, the line count its trailer declares against the lines received.

    The first line is the header. The last, if it is another and a well-formed
    trailer, declares how many lines stand between them; a file without one is not
    complete.
    """
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.max("line_number") > F.min("line_number"), F.max_by("line", "line_number")).alias("last"),
    )
    declared = F.when(full_match(F.col("last"), PAYROLL_TRAILER_PATTERN), F.split_part("last", F.lit("|"), F.lit(2)).cast("bigint"))
    received = F.col("n") - 1 - F.when(F.col("declared_lines").isNotNull(), 1).otherwise(0)
    counted = files.withColumn("declared_lines", declared).withColumn("received_lines", received)
    complete = F.coalesce(F.col("declared_lines") == F.col("received_lines"), F.lit(False))
    return counted.select("file_name", "declared_lines", "received_lines", complete.alias("complete"))


def payroll_completeness_job(spark: SparkSession, data_dir: str, held_back_path: str | None = None) -> DataFrame:
    """Check every payroll file by its trailer; the lines of incomplete ones go to ``held_back_path``."""
    lines = _table(spark, data_dir, PAYROLL)
    report = stored(payroll_completeness(lines), "payroll-completeness")
    held_back = lines.join(report.where("NOT complete"), "file_name", "left_semi")
    held_back.write.mode("overwrite").parquet(held_back_path or scratch_path(spark, "payroll-held-back"))
    return report


# --- scores -----------------------------------------------------------------


def score_sums(lines: DataFrame) -> DataFrame:
    """Total value per name over well-formed ``name=value`` lines."""
    fields = split_fields(F.col("line"), "=")
    value = field(fields, 1)
    usable = lines.where((F.size(fields) == 2) & is_integer_text(value))
    # Values may be any length of digits; sum exactly and narrow at the end.
    parsed = usable.select(
        F.trim(field(fields, 0)).alias("name"),
        F.trim(value).try_cast("decimal(38,0)").alias("value"),
    )
    return parsed.groupBy("name").agg(F.sum("value").cast("bigint").alias("total"))


def score_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per name from the landed score lines."""
    return score_sums(_table(spark, data_dir, SCORES))


# --- creature stats ---------------------------------------------------------


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creature lines without their file's header line (also where it repeats)."""
    return line_ops.drop_header(_table(spark, data_dir, CREATURES))


def creature_defence(lines: DataFrame) -> DataFrame:
    """Data lines as (name, defence), defence read as a number."""
    data = line_ops.drop_header(lines)
    fields = F.split(F.col("line"), ",", -1)
    return data.select(
        field(fields, CREATURE_NAME_FIELD).alias("name"),
        F.trim(field(fields, CREATURE_DEFENCE_FIELD)).try_cast("double").alias("defence"),
    )


def defence_extremes(lines: DataFrame) -> DataFrame:
    """Highest and lowest defence, each with every creature name holding it."""
    stats = creature_defence(lines).where(F.col("defence").isNotNull())
    top = ordering.extreme_with_ties(stats, "defence", ["name"], highest=True).select(
        F.lit("max").alias("measure"), "defence", F.col("name").alias("names")
    )
    bottom = ordering.extreme_with_ties(stats, "defence", ["name"], highest=False).select(
        F.lit("min").alias("measure"), "defence", F.col("name").alias("names")
    )
    return top.unionByName(bottom)


def kind_mentions(lines: DataFrame) -> DataFrame:
    """One row: per counted kind, the lines mentioning it (case-sensitive)."""
    return lines.agg(*[F.count_if(contains_text(F.col("line"), k)).alias(k) for k in COUNTED_KINDS])


def creature_defence_job(spark: SparkSession, input_path: str, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Defence extremes of raw creature files, with the kind-mention counts.

    Both results are written under ``output_path`` (``extremes`` and
    ``kind_mentions``, Parquet) and returned as read back.
    """
    lines = read_text_lines(spark, input_path)
    defence_extremes(lines).write.mode("errorifexists").parquet(f"{output_path}/extremes")
    kind_mentions(lines).write.mode("errorifexists").parquet(f"{output_path}/kind_mentions")
    return spark.read.parquet(f"{output_path}/extremes"), spark.read.parquet(f"{output_path}/kind_mentions")


def creature_defence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defence extremes of the landed creature lines."""
    return defence_extremes(_table(spark, data_dir, CREATURES))


def bottom_k_distinct(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` smallest distinct defence values of creature data lines, ranked."""
    stats = creature_defence(_table(spark, data_dir, CREATURES))
    return ordering.smallest_distinct(stats, "defence", k, "rank")


def scan_csv_positional(spark: SparkSession, path: str) -> DataFrame:
    """Creature files read without header handling, columns named by position."""
    return read_csv_positional(spark, path, CREATURE_COLUMNS)


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed creature lines split on commas into their 11 named text columns."""
    fields = F.split(F.col("line"), ",", -1)
    cols = []
    for i, name in enumerate(CREATURE_COLUMNS):
        value = field(fields, i)
        cols.append(F.when(value != "", value).alias(name))
    return _table(spark, data_dir, CREATURES).select(*cols)


# --- the same reports stated in plain SQL over the landed-lines tables
# (DuckDB dialect; used to check the Spark plans above) ---

_WORDS = """
CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
     ELSE string_split(rtrim(line, ' '), ' ') END
"""
WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM prose_lines) GROUP BY word
"""
WORD_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(DISTINCT word) AS BIGINT) AS distinct
FROM (SELECT unnest({_WORDS}) AS word FROM prose_lines)
"""
LINES_WITH_SPARK_SQL = "SELECT * FROM prose_lines WHERE strpos(line, 'Spark') > 0"
LINE_POSITIONS_SQL = """
SELECT file_name, line_number, CAST(row_number() OVER (ORDER BY file_name, line_number) - 1 AS BIGINT) AS idx
FROM prose_lines
"""
PAYROLL_RECORD_LINES_SQL = r"SELECT * FROM payroll_lines WHERE regexp_full_match(line, '[0-9]+\|[^|]*\|[0-9]*')"
PAYROLL_COMPLETENESS_SQL = r"""
WITH files AS (
  SELECT file_name, count(*) AS n,
         CASE WHEN max(line_number) > min(line_number) THEN arg_max(line, line_number) END AS last
  FROM payroll_lines GROUP BY file_name
), counted AS (
  SELECT file_name, n, CAST(nullif(regexp_extract(last, '^TRAILER\|([0-9]{1,18})\|END$', 1), '') AS BIGINT) AS declared_lines FROM files
)
SELECT file_name, declared_lines, n - 1 - CAST(declared_lines IS NOT NULL AS INTEGER) AS received_lines,
       coalesce(declared_lines = received_lines, false) AS complete
FROM counted
"""
PAYROLL_BODY_SQL = """
WITH h AS (SELECT file_name, arg_min(line, line_number) AS header FROM payroll_lines GROUP BY file_name),
body AS (
  SELECT p.file_name, p.line,
         row_number() OVER (PARTITION BY p.file_name ORDER BY p.line_number) - 1 AS idx,
         count(*) OVER (PARTITION BY p.file_name) AS n
  FROM payroll_lines p JOIN h USING (file_name)
  WHERE strpos(p.line, h.header) = 0)
SELECT file_name, CAST(idx AS BIGINT) AS idx, line FROM body WHERE idx < n - 1
"""
PAYROLL_EMPLOYEE_ROWS_SQL = """
SELECT CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS ID,
       CASE WHEN f[2] <> '' THEN f[2] END AS Name,
       CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS Salary
FROM (SELECT string_split(line, '|') AS f FROM payroll_lines)
WHERE regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
"""
SCORE_TOTALS_SQL = """
SELECT trim(f[1]) AS name, CAST(sum(CAST(trim(f[2]) AS DECIMAL(38,0))) AS BIGINT) AS total
FROM (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, '=') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, '='), '=') END AS f FROM score_lines)
WHERE len(f) = 2 AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
GROUP BY 1
"""
_CREATURE_DATA = """
SELECT c.* FROM creature_lines c
JOIN (SELECT file_name, arg_min(line, line_number) AS header FROM creature_lines GROUP BY file_name) h
  USING (file_name)
WHERE c.line <> h.header
"""
CREATURE_DATA_LINES_SQL = _CREATURE_DATA
_DEFENCE = f"""
SELECT string_split(line, ',')[2] AS name, TRY_CAST(trim(string_split(line, ',')[7]) AS DOUBLE) AS defence
FROM ({_CREATURE_DATA})
"""
DEFENCE_EXTREMES_SQL = f"""
WITH d AS ({_DEFENCE})
SELECT 'max' AS measure, defence, list_sort(list(name)) AS names FROM d
WHERE defence = (SELECT max(defence) FROM d) GROUP BY defence
UNION ALL
SELECT 'min', defence, list_sort(list(name)) FROM d
WHERE defence = (SELECT min(defence) FROM d) GROUP BY defence
"""
LOWEST_DEFENCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY defence) AS INTEGER) AS rank, defence
FROM (SELECT DISTINCT defence FROM ({_DEFENCE}) WHERE defence IS NOT NULL ORDER BY defence LIMIT 5)
"""
CREATURE_COLUMNS_SQL = "SELECT " + ", ".join(
    f"NULLIF(string_split(line, ',')[{i + 1}], '') AS {name}" for i, name in enumerate(CREATURE_COLUMNS)
) + " FROM creature_lines"
PROSE_LINES_SQL = "SELECT * FROM prose_lines"
PAYROLL_FILES_SQL = """
SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_number) AS content FROM payroll_lines GROUP BY file_name
"""

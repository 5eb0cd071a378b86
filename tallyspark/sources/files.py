"""File readers: named formats, delimited text, Parquet, text lines and whole files.

Text lines keep their file and their 1-based position in it. Spark's text
reader has no row index, so each line is tagged at the scan with its file, the
byte offset of its split and its place in the task, and stored with these. One
row per split, counted from the stored lines, then turns places into positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import quote
from tallyspark.session import stored, stored_for_join

LINE_COLUMNS = ["file_name", "line_number", "line"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; filters and column choices reach the file reader."""
    return spark.read.parquet(path)


def read_format(
    spark: SparkSession,
    fmt: str,
    path: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in a named format (csv, json, parquet, orc, text ...).

    Header and type inference are on, as for an exploratory load; explicit
    ``options`` win over those defaults.
    """
    opts = {"header": "true", "inferSchema": "true"}
    opts.update(options or {})
    return spark.read.format(fmt).options(**opts).load(path)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
) -> DataFrame:
    """Delimited files with a header line, column types inferred from the data.

    Surrounding spaces in fields are kept, as they are part of the values.
    Inference reads the files once before the load; for very large inputs declare
    a schema instead.
    """
    return spark.read.csv(
        path,
        sep=sep,
        header=True,
        inferSchema=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files under ``path`` as ``value``. Only a newline, or the two-character form, ends a line."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return raw.withColumn("value", F.regexp_replace("value", "\r$", ""))


def _parse(lines: DataFrame, ddl: str, options: dict[str, str]) -> DataFrame:
    return lines.select(F.from_csv("value", F.lit(ddl), {"mode": "PERMISSIVE", **options}).alias("record")).select("record.*")


def read_delimited_schema(
    spark: SparkSession,
    path: str,
    ddl: str,
    sep: str = ",",
    timestamp_format: str | None = None,
    keep_padding: bool = True,
) -> DataFrame:
    """Headerless delimited lines with a declared schema; bad fields become null.

    Every line but an empty one gives a row, a line of spaces too. Fields beyond
    the schema are ignored, missing fields are null, and so is a field that is
    not a valid value of its type.
    """
    trim = str(not keep_padding).lower()
    options = {"sep": sep, "ignoreLeadingWhiteSpace": trim, "ignoreTrailingWhiteSpace": trim}
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    return _parse(_lines(spark, path).where("value <> ''"), ddl, options)


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Delimited lines as text columns named by position, one row per line; no header handling.

    Empty and missing fields are null, so an empty line is a row of nulls.
    """
    ddl = ", ".join(f"{quote(n)} string" for n in names)
    options = {"sep": sep, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return _parse(_lines(spark, path), ddl, options)


def with_source_file(df: DataFrame, column: str = "file_path") -> DataFrame:
    """Tag each row with the file it was read from (must follow a file scan)."""
    return df.withColumn(column, F.col("_metadata.file_path"))


def _relative_name(path_col, folder: str):
    """File path relative to ``folder``, whatever URI scheme the reader reports."""
    tail = folder.rstrip("/").split("://", 1)[-1].lstrip("/")
    pattern = "^.*?" + "".join("\\" + ch if not ch.isalnum() else ch for ch in tail) + "/"
    return F.regexp_replace(path_col, pattern, "")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as (file_name, line) rows, in one pass.

    For jobs that do not need line positions; ``file_name`` is relative to
    ``path``.
    """
    raw = _lines(spark, path)
    return raw.select(
        _relative_name(F.col("_metadata.file_path"), path).alias("file_name"),
        F.col("value").alias("line"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as (file_name, line_number, line) rows.

    ``file_name`` is relative to ``path``; ``line_number`` is the 1-based
    position of the line in its file. Large files are read by many tasks in
    parallel (see ``spark.sql.files.maxPartitionBytes``). The text is read once and
    stored in the checkpoint folder together with the split of each line, since
    Spark may cut the files differently the next time it reads them. The lines
    are not shuffled.
    """
    tagged = _lines(spark, path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__rid"),
    )
    raw = stored(tagged, "text-lines")
    splits = raw.groupBy("__path", "__start").agg(
        F.min("__rid").alias("__first"),
        F.count(F.lit(1)).alias("__n"),
    )
    earlier = Window.partitionBy("__path").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    lines = raw.join(stored_for_join(splits, "text-splits"), ["__path", "__start"], "inner")
    return lines.select(
        _relative_name(F.col("__path"), path).alias("file_name"),
        (F.col("__rid") - F.col("__first") + F.col("__before") + 1).alias("line_number"),
        "line",
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: file_name (relative) and full content."""
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return df.select(
        _relative_name(F.col("_metadata.file_path"), path).alias("file_name"),
        F.col("value").alias("content"),
    )

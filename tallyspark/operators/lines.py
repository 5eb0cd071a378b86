"""Operators over landed text files held as (file_name, line_number, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.parse import is_digits
from tallyspark.functions.text import contains_text, equals_ignore_case, field, words
from tallyspark.session import stored_for_join

#: Lines whose dropped neighbours are looked up together.
STRETCH = 1024


def first_lines(lines: DataFrame, out: str = "header") -> DataFrame:
    """Each file's first line: one row per file (file_name, ``out``)."""
    return lines.groupBy("file_name").agg(F.min_by("line", "line_number").alias(out))


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop every line exactly equal to its file's first line (repeated headers too).

    Lines that merely contain the header, or differ in case or spaces, stay.
    """
    headers = stored_for_join(first_lines(lines, "__header"), "headers")
    return (
        lines.join(headers, "file_name", "inner")
        .where(F.col("line") != F.col("__header"))
        .drop("__header")
    )


def strip_header_footer(lines: DataFrame, idx: str = "idx") -> DataFrame:
    """Per file: drop lines containing the header text, number the rest, drop the last.

    The header is the file's first line; every line containing it anywhere
    (case-sensitive) goes, including data lines that happen to hold it. The
    remaining lines are numbered from 0 in line order and the last one (the
    footer) is dropped whatever it holds. Result: file_name, ``idx``, line.

    ``lines`` must hold every line of its files. A line's new number is its old
    one less the dropped lines before it, which are known by stretches of
    ``STRETCH`` lines, so the text is neither sorted nor moved.
    """
    headers = stored_for_join(first_lines(lines, "__header"), "headers")
    marked = lines.join(headers, "file_name", "inner").select(
        "file_name",
        F.floor(F.col("line_number") / STRETCH).alias("__stretch"),
        "line_number",
        F.col("line").contains(F.col("__header")).alias("__gone"),
        "line",
    )
    stretches = marked.groupBy("file_name", "__stretch").agg(
        F.collect_list(F.when(F.col("__gone"), F.col("line_number"))).alias("__dropped"),
        F.max(F.when(~F.col("__gone"), F.col("line_number"))).alias("__end"),
    )
    in_file = Window.partitionBy("file_name")
    earlier = in_file.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "file_name",
        "__stretch",
        "__dropped",
        F.coalesce(F.sum(F.size("__dropped")).over(earlier), F.lit(0)).alias("__before"),
        F.max("__end").over(in_file).alias("__last"),
    )
    body = marked.join(stored_for_join(stretches, "line-stretches"), ["file_name", "__stretch"])
    here = F.size(F.filter("__dropped", lambda n: n < F.col("line_number")))
    return body.where(~F.col("__gone") & (F.col("line_number") < F.col("__last"))).select(
        "file_name", (F.col("line_number") - 1 - F.col("__before") - here).alias(idx), "line"
    )


def lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    """Lines holding ``needle`` anywhere (case-sensitive); one row per line."""
    return lines.where(contains_text(F.col("line"), needle))


def exploded_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence (column ``word``)."""
    return lines.select(F.explode(words(F.col("line"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct word (word, count), words compared exactly."""
    return exploded_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_totals(lines: DataFrame) -> DataFrame:
    """One row: total words and number of different words."""
    return word_counts(lines).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("distinct"),
    )


def word_totals_approx(lines: DataFrame) -> DataFrame:
    """One row: exact total words and an estimate of distinct words.

    Both come from one pass with no shuffle of the words themselves. The
    estimate is a HyperLogLog sketch of 2^14 registers, whose relative standard
    deviation is below 1%. It leaves out empty strings, hence the prefix.
    """
    return exploded_words(lines).agg(
        F.count(F.lit(1)).alias("total"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "word"), 14)).cast("double").alias("distinct_approx"),
    )


def record_rules(
    fields,
    min_fields: int,
    equal_ignoring_case: dict[int, str] | None = None,
    digits_only: list[int] | None = None,
):
    """Condition over split fields: enough fields, text fields, digit-only fields.

    ``equal_ignoring_case`` maps 0-based positions to the text they must
    equal when case is ignored (spaces count); ``digits_only`` lists
    positions that must hold one or more ASCII digits and nothing else. A
    missing field fails its rule, never the job.
    """
    cond = F.size(fields) >= min_fields
    for idx, text in (equal_ignoring_case or {}).items():
        cond = cond & F.coalesce(equals_ignore_case(field(fields, idx), text), F.lit(False))
    for idx in digits_only or []:
        cond = cond & is_digits(field(fields, idx))
    return F.coalesce(cond, F.lit(False))

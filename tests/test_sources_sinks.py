"""Round trips through files, an embedded database and the session catalog."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import ledger
from tallyspark.sources.files import (
    read_csv_inferred,
    read_csv_positional,
    read_delimited_schema,
    read_format,
    read_table,
    with_source_file,
)

from support import rows


def data_files(folder, suffix):
    return [f for f in glob.glob(os.path.join(folder, f"*{suffix}")) if not os.path.basename(f).startswith(".")]


def test_file_lineage_counts_add_up(spark, tiny_dir, workdir):
    out = os.path.join(workdir, "parts")
    read_table(spark, tiny_dir, "ledger_entries").repartition(4).write.parquet(out)
    lineage = ledger.file_lineage(spark, out).collect()
    assert len(lineage) == 4
    assert len({r["file_path"] for r in lineage}) == 4
    assert sum(r["row_count"] for r in lineage) == read_table(spark, tiny_dir, "ledger_entries").count()
    tagged = with_source_file(spark.read.parquet(out)).cache()
    assert tagged.where(F.col("file_path").isNull()).count() == 0
    tagged.unpersist()


def test_named_format_json_round_trip(spark, tiny_dir, workdir):
    out = os.path.join(workdir, "json")
    staff = read_table(spark, tiny_dir, "staff")
    staff.write.json(out)
    back = read_format(spark, "json", out)
    assert back.columns == sorted(staff.columns)
    assert dict(back.dtypes)["salary"] == "bigint"
    assert rows(back.select(*staff.columns)) == rows(staff.withColumn("salary", F.col("salary").cast("bigint")))


def test_inferred_csv_keeps_padding_and_reads_numbers(spark, workdir):
    out = os.path.join(workdir, "csv")
    df = spark.createDataFrame([("Ann", "Nowhere ", "2024", 3), ("Bo", None, "2020", None)], "name string, country string, year string, n int")
    df.write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_csv_inferred(spark, out)
    assert dict(back.dtypes) == {"name": "string", "country": "string", "year": "int", "n": "int"}
    assert rows(back) == [("Ann", "Nowhere ", 2024, 3), ("Bo", None, 2020, None)]


def test_positional_csv_reads_header_as_data(spark, workdir):
    path = os.path.join(workdir, "c.csv")
    with open(path, "w") as fh:
        fh.write("state,capital\nGoa,Panaji\n")
    assert rows(read_csv_positional(spark, path, ["a", "b"])) == [("Goa", "Panaji"), ("state", "capital")]


def test_pipe_schema_keeps_padding(spark, workdir):
    path = os.path.join(workdir, "p.txt")
    with open(path, "w") as fh:
        fh.write(" Ann |Main St|Boston|US|02134\n")
    df = read_delimited_schema(spark, path, "Name string, Address string, City string, Country string, PinCode int", sep="|")
    assert rows(df) == [(" Ann ", "Main St", "Boston", "US", 2134)]


def test_delimited_readers_give_a_row_for_every_line(spark, workdir):
    path = os.path.join(workdir, "lines.csv")
    with open(path, "w") as f:
        f.write("7\n\n   \n1,a b,3\n2,x\ry,n/a,9\n")
    typed = read_delimited_schema(spark, path, "a int, b string, c int", keep_padding=False)
    assert sorted(map(str, map(tuple, typed.collect()))) == sorted(map(str, [(7, None, None), (None, None, None), (1, "a b", 3), (2, "x\ry", None)]))
    text = read_csv_positional(spark, path, ["a", "b", "c"])
    assert text.count() == 5
    assert {r["a"] for r in text.collect()} == {"7", None, "   ", "1", "2"}

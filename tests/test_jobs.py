"""Configured reconciliation jobs over files and databases."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import json
import os
import random
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from tallyspark.operators import reconcile, relational
from tallyspark.operators.reconcile import MEASURES, SchemaMismatchError
from tallyspark.plans import ledger, settlement, staff, text_reports
from tallyspark.sources.files import read_text_lines

SCHEMA = (
    "Customer_Id string, Total_Sales string, Revenue int, Volume int, "
    "Customer_Name string, Category string, Sales int"
)
SOURCE = [("ABC", "a", None, 0, "XY", "xx", 1), ("XYZ", "b", 1, None, "YZ", "yy", 1), ("DEF", "c", 0, 1, "ZX", "1", 1)]
TARGET = [("ABC", "a", None, 0, "XY", "xx", 1), ("XYZ", "b", 1, None, "YZ", "yy", 1), ("RST", "c", 0, None, "ZX", "1", 1)]
EXPECTED = {
    "Total_Sales": (3, 3, 2, 1, 1),
    "Revenue": (2, 2, 1, 1, 1),
    "Volume": (2, 1, 1, 1, 0),
    "Category": (3, 3, 2, 1, 1),
    "Sales": (3, 3, 2, 1, 1),
}
KEYS = ["Customer_Id", "Customer_Name"]


def write_csv_pair(spark, workdir, source_rows=SOURCE, target_rows=TARGET, schema=SCHEMA):
    paths = {}
    for name, data in (("source", source_rows), ("target", target_rows)):
        path = os.path.join(workdir, name)
        spark.createDataFrame(data, schema).coalesce(1).write.option("header", True).csv(path)
        paths[name] = path
    return paths["source"], paths["target"]


def report(df):
    return {r["Column_Name"]: tuple(r[m] for m in MEASURES) for r in df.collect()}


def test_join_sql_forms_agree(spark, tiny_dir):
    a = sorted(tuple(r) for r in staff.join_sql(spark, tiny_dir).collect())
    b = sorted(tuple(r) for r in staff.join_sql(spark, tiny_dir, comma_form=True).collect())
    assert a == b and len(a) > 0


# Made-up stock counts of two shops; some rows name no shop.
STOCK = "item string, shop string, pieces int, weight decimal(9,3)"
COUNTED = [("nail", "north", 40, "0.125"), ("saw", "north", 3, "1.500"), ("axe", None, 7, "2.250"), ("axe", None, 9, None)]
BOOKED = [("nail", "north", 40, "0.125"), ("saw", "north", 5, "1.500"), ("rope", "south", 1, "0.005"), ("axe", None, 7, "2.250")]


def stock(spark, data):
    return spark.createDataFrame([(i, s, p, w and Decimal(w)) for i, s, p, w in data], STOCK)


def test_unique_keys_give_the_same_totals_and_are_checked(spark):
    s, t = stock(spark, COUNTED), stock(spark, BOOKED)
    plain, declared = (reconcile.column_sums(s, t, ["item", "shop"], unique_keys=u) for u in (False, True))
    assert report(plain) == report(declared)
    assert report(declared)["weight"] == tuple(Decimal(x) for x in ("3.875", "3.880", "1.625", "2.250", "2.255"))
    with pytest.raises(Exception, match="declared unique"):
        reconcile.column_sums(s.union(s), t, ["item", "shop"], unique_keys=True).collect()


def test_changes_turn_the_target_into_the_source(spark):
    schema = "id int, name string, rate double"
    source = [(1, "a", None), (2, "b ", 0.5), (3, None, float("nan")), (5, "new", 1.0)]
    target = [(1, "a", 0.0), (2, "b ", 0.5), (3, None, float("nan")), (4, "old", 2.0)]
    s, t = spark.createDataFrame(source, schema), spark.createDataFrame(target, schema)
    changes = sorted(tuple(r) for r in reconcile.repair_changes(s, t, "id").collect())
    assert changes == [("delete", 4, None, None), ("insert", 5, "new", 1.0), ("update", 1, "a", None)]
    assert reconcile.repair_changes(s, s, "id").count() == 0


def test_ledger_batches_load_in_any_order_and_again(spark, tiny_dir, workdir):
    entries = ledger.ledger(spark, tiny_dir)
    path = os.path.join(workdir, "ledger")
    last = entries.agg({"batch_id": "max"}).first()[0]
    late, early = entries.where(f"batch_id > {last // 2}"), entries.where(f"batch_id <= {last // 2}")
    part = late.where("entry_id % 3 = 0")
    for delivery in (part, late, early, part, late):
        table = ledger.load_batches(delivery, path)
    assert table.count() == entries.select("entry_id").distinct().count()
    assert table.exceptAll(entries.distinct()).count() == 0


def test_incomplete_payroll_files_are_held_back(spark, workdir):
    # Made-up payroll files: whole, one line short, without a trailer, only a trailer.
    files = {"a": ["ID", "1", "", "TRAILER|2|END"], "b": ["ID", "1", "TRAILER|2|END"], "c": ["ID", "1", "TRAILER|1|END "], "d": ["TRAILER|0|END"]}
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_number bigint, line string").write.parquet(os.path.join(workdir, "payroll_lines.parquet"))
    held = os.path.join(workdir, "held")
    got = sorted(tuple(r) for r in text_reports.payroll_completeness_job(spark, workdir, held).collect())
    assert got == [("a", 2, 2, True), ("b", 2, 1, False), ("c", None, 2, False), ("d", None, 0, False)]
    assert spark.read.parquet(held).count() == 7


def write_files(folder, files):
    """Text files made up for a test."""
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_word_counts_are_read_back_as_written(spark, workdir):
    source = write_files(os.path.join(workdir, "in"), {"notes": "red, blue\nblue 1,2\n\n"})
    got = text_reports.word_count_job(spark, source, os.path.join(workdir, "out"))
    assert {tuple(r) for r in got.collect()} == {("red,", 1), ("blue", 2), ("1,2", 1), ("", 1)}
    written = [line for p in glob.glob(os.path.join(workdir, "out", "*.txt")) for line in open(p, encoding="utf-8")]
    assert sorted(written) == [",1\n", "1,2,1\n", "blue,2\n", "red,,1\n"]


def test_numbering_lines_does_not_shuffle_them(spark, workdir):
    source = write_files(os.path.join(workdir, "in"), {"notes": "a\nb\n"})
    plan = read_text_lines(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_debits_are_settled_by_the_oldest_credits(spark, monkeypatch):
    monkeypatch.setattr(settlement, "STRETCH", 4)
    random.seed(6)
    rows = [(i, random.choice("ab"), random.choice(["C", "D", "D", "R"]), Decimal(random.randrange(1, 9)), dt.datetime(2025, 1, 1 + random.randrange(9))) for i in range(80)]
    rows += rows[:10] + [(99, "a", "C", None, dt.datetime(2025, 1, 1)), (98, "a", "D", Decimal(-5), dt.datetime(2025, 1, 1))]
    entries = spark.createDataFrame(rows, "entry_id bigint, cust string, entry_type string, amt decimal(18,2), entry_ts timestamp_ntz")
    want = []
    for cust in "ab":
        # One coin at a time.
        coins = {k: [r[0] for r in sorted(set(rows[:80]), key=lambda r: (r[4], r[0])) if r[1:3] == (cust, k) for _ in range(int(r[3]))] for k in "CD"}
        pairs = Counter(itertools.zip_longest(coins["C"], coins["D"]))
        want += [(cust, c, d, Decimal(n)) for (c, d), n in pairs.items()]
    key = lambda r: tuple((x is None, x) for x in r[:3])
    assert sorted((tuple(r) for r in settlement.settle(entries).collect()), key=key) == sorted(want, key=key)


def test_settling_a_large_customer_keeps_running_values(spark):
    # A frame that runs to the last row is worked through again for every row.
    entries = spark.createDataFrame([(1, "a", "C", 1, dt.datetime(2025, 1, 1))], "entry_id bigint, cust string, entry_type string, amt int, entry_ts timestamp_ntz")
    plan = settlement.settle(entries)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_newest_values_are_settled_column_by_column(spark):
    schema = "id int, t int, a string, b double"
    one = spark.createDataFrame([(1, 1, "old", 1.0), (1, 3, None, None), (1, 2, "x", 2.0), (2, 1, None, None)], schema)
    two = spark.createDataFrame([(1, 2, "y", float("nan")), (3, 1, "", 0.0), (3, 1, "z", float("nan"))], schema)
    got = relational.newest_values([one, two], "id", "t")
    assert sorted(map(str, got.collect())) == [
        "Row(id=1, t=3, a='x', b=2.0)", "Row(id=2, t=1, a=None, b=None)", "Row(id=3, t=1, a='z', b=nan)"
    ]

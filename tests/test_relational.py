"""Joins, aggregates, reshaping, ordering and hierarchy on small built tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import aggregate, hierarchy, layout, ordering, relational, window

from support import rows

EMP_SCHEMA = (
    "emp_id int, name string, superior_emp_id int, year_joined string, emp_dept_id string, gender string, salary int"
)
# Made-up staff and departments.
EMPLOYEES = [
    (11, "Ines", None, "2019", " 7", "F", 5200),
    (12, "Tomas", 11, "2020", "7", "M", 4100),
    (13, "Keiko", 11, "2021", "9", "F", 3900),
    (14, "Oleg", 12, "2021", "9 ", "M", None),
    (15, "Amara", 13, "2022", None, "X", 2800),
    (16, "Luis", 13, "2022", "44", "M", 2700),
    (17, "Luis", 99, "2023", "7", "M", 2700),
]
DEPARTMENTS = [("Harbour", 7), ("Workshop", 9), ("Archive", 12)]


def emp_dept(spark):
    emp = spark.createDataFrame(EMPLOYEES, EMP_SCHEMA)
    dept = spark.createDataFrame(DEPARTMENTS, "dept_name string, dept_id int")
    cond = relational.int_code(emp["emp_dept_id"]) == dept["dept_id"]
    return emp, dept, cond


def test_join_types(spark):
    emp, dept, cond = emp_dept(spark)
    counts = {how: relational.join_on(emp, dept, cond, how).count() for how in ["inner", "left", "right", "full", "left_semi", "left_anti"]}
    assert counts == {"inner": 5, "left": 7, "right": 6, "full": 8, "left_semi": 5, "left_anti": 2}
    assert relational.cross_pairs(emp, dept).count() == 21


def test_codes_are_trimmed_and_read_as_integers(spark):
    emp = spark.createDataFrame([(1, " 10"), (2, "10 "), (3, "x"), (4, None), (5, "10.0")], "id int, code string")
    dept = spark.createDataFrame([(10, "A")], "dept_id int, name string")
    got = relational.join_on(emp, dept, relational.int_code(emp["code"]) == dept["dept_id"], "left_semi")
    assert sorted(r["id"] for r in got.collect()) == [1, 2]


def test_pair_with_parent(spark):
    emp, _, _ = emp_dept(spark)
    got = relational.pair_with_parent(emp, "emp_id", "superior_emp_id", ["name"], prefix="superior_")
    assert sorted((r["name"], r["superior_name"]) for r in got.collect()) == [
        ("Amara", "Keiko"), ("Keiko", "Ines"), ("Luis", "Keiko"), ("Oleg", "Tomas"), ("Tomas", "Ines"),
    ]


def test_join_using_emits_keys_once(spark):
    a = spark.createDataFrame([("k", "n", 1), ("k", "n", 2), (None, "n", 3)], "id string, nm string, x int")
    b = spark.createDataFrame([("k", "n", 9), (None, "n", 8)], "id string, nm string, y int")
    got = relational.join_using(a, b, ["id", "nm"])
    assert got.columns == ["id", "nm", "x", "y"]
    assert rows(got) == [("k", "n", 1, 9), ("k", "n", 2, 9)]


def test_lookup_from_dictionary(spark):
    df = spark.createDataFrame([("C",), ("c",), (" D",), (None,), ("R",)], "t string")
    got = relational.lookup(df, "t", {"C": "credit", "D": "debit", "R": "reversal"}, "name")
    assert rows(got) == [(" D", None), ("C", "credit"), ("R", "reversal"), ("c", None), (None, None)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_replicate(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert rows(relational.replicate_rows(df, 3)) == [(1, "a")] * 3 + [(2, "b")] * 3
    assert relational.replicate_rows(df, 0).count() == 0
    big = spark.createDataFrame([(1, 20000), (2, 3)], "k int, n bigint")
    out = relational.replicate_by_column(big, "n")
    assert rows(out.groupBy("k").count()) == [(1, 20000), (2, 3)]
    # A heavy group of copies is spread over several tasks, not written by one.
    per_task = out.where("k = 1").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1


def test_case_when_has_no_default(spark):
    df = spark.createDataFrame([(120000,), (60000,), (100,), (None,)], "salary int")
    band = relational.label_by_rules([(F.col("salary") >= 100000, "high"), (F.col("salary") >= 50000, "mid")])
    assert [r[0] for r in df.select(band).collect()] == ["high", "mid", None, None]


def test_ledger_balance_and_pivot(spark):
    # Made-up ledger rows.
    ledger = spark.createDataFrame(
        [("kay", "k9", "C", 70), ("kay", "k9", "D", 8), ("kay", "k4", "C", 13), ("lou", "l1", "D", 25),
         ("lou", "l1", "R", 6), ("mo", "m3", "c", 5), ("mo", "m3", "C", 2)],
        "cust string, acct string, type string, amt int",
    )
    got = aggregate.conditional_balance(ledger, "cust", "type", "amt", "C", "D", "bal")
    assert rows(got) == [("kay", Decimal("75.00")), ("lou", Decimal("-25.00")), ("mo", Decimal("2.00"))]
    pivot = aggregate.pivot_sums(ledger, "cust", "type", ["C", "D", "R"], "amt")
    assert rows(pivot) == [("kay", 83, 8, None), ("lou", None, 25, 6), ("mo", 2, None, None)]


def test_sum_and_count_by_key(spark):
    pairs = spark.createDataFrame([(1, 2), (3, 4), (3, 6), (None, 1)], "k int, v int")
    assert rows(aggregate.sum_by_key(pairs, ["k"], "v", "total")) == [(1, 2), (3, 10), (None, 1)]
    assert rows(aggregate.count_by_key(pairs, ["k"], "n")) == [(1, 1), (3, 2), (None, 1)]


def test_group_size_per_row_keeps_null_group(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "c"), (None, "d"), (None, "e")], "dept string, emp string")
    got = window.group_size_per_row(df, "dept", "n")
    assert rows(got) == [("x", "a", 2), ("x", "b", 2), ("y", "c", 1), (None, "d", 2), (None, "e", 2)]


def test_collect_by_key_sorted_with_repeats(spark):
    df = spark.createDataFrame([("10", "b"), ("10", "a"), ("10", "b"), (None, "z")], "k string, v string")
    got = aggregate.collect_by_key(df, "k", "v", "vs", "joined")
    assert rows(got) == [("10", ["a", "b", "b"], "a,b,b"), (None, ["z"], "z")]


def test_unpivot_and_transpose(spark):
    df = spark.createDataFrame([("n", 1, None, 3)], "name string, g int, s int, b int")
    long = aggregate.unpivot(df, ["name"], {"g": "gold", "s": "silver", "b": "bronze"}, "type", "count")
    assert rows(long) == [("n", "bronze", 3), ("n", "gold", 1), ("n", "silver", None)]
    measures = spark.createDataFrame([("Source", 3, 2), ("Target", 3, 1)], "side string, x bigint, y bigint")
    wide = aggregate.transpose(measures, "side", ["Source", "Target"], ["y", "x"])
    assert [tuple(r) for r in wide.collect()] == [("y", "2", "1"), ("x", "3", "3")]


def test_extremes_with_ties(spark):
    df = spark.createDataFrame([(1, "b", 50), (2, "a", 50), (3, "c", 10), (4, "d", None)], "id int, name string, pay int")
    hi = ordering.extreme_with_ties(df, "pay", ["id", "name"], highest=True).collect()
    lo = ordering.extreme_with_ties(df, "pay", ["id", "name"], highest=False).collect()
    assert [tuple(r) for r in hi] == [(50, [1, 2], ["a", "b"])]
    assert [tuple(r) for r in lo] == [(10, [3], ["c"])]
    empty = spark.createDataFrame([(1, "x", None)], "id int, name string, pay int")
    assert ordering.extreme_with_ties(empty, "pay", ["id"]).count() == 0


def test_sort_and_first_rows(spark):
    df = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(30)], "a int, b int")
    got = [tuple(r) for r in ordering.sort_rows(df, [F.col("a").desc_nulls_last(), F.col("b")]).collect()]
    assert got == sorted(got, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    first = [tuple(r) for r in ordering.first_rows(df, [F.col("b").desc()], 4).collect()]
    assert [r[1] for r in first] == [29, 28, 27, 26]
    top = spark.createDataFrame([(1, "a")], "k int, v string")
    bottom = spark.createDataFrame([(0, "b")], "x int, y string")
    both = ordering.union_by_position_sorted(top, bottom, [F.col("k")])
    assert both.columns == ["k", "v"] and [tuple(r) for r in both.collect()] == [(0, "b"), (1, "a")]


def test_ancestors_stop_at_unknown_and_cycles(spark):
    links = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 7)], "id bigint, parent bigint"
    )
    got = rows(hierarchy.ancestors(links, "id", "parent", "id", "anc", "depth"))
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (5, 6, 1), (6, 5, 1)]


def test_long_chains_and_circles(spark):
    # 0..40 in a line, 50..54 in a circle with 60 and 61 before it, 70 above itself.
    up = {k: k - 1 for k in range(1, 41)} | {50: 51, 51: 52, 52: 53, 53: 54, 54: 50, 60: 52, 61: 60, 70: 70, 0: None}
    links = spark.createDataFrame([(k, v, k) for k, v in up.items()], "id bigint, parent bigint, pay int")
    chains = {}
    for k in up:
        chains[k], at = [], up[k]
        while at in up and at != k and at not in chains[k]:
            chains[k].append(at)
            at = up[at]
    got = rows(hierarchy.ancestors(links, "id", "parent", "id", "anc", "depth"))
    assert sorted(got) == sorted((k, a, d) for k, chain in chains.items() for d, a in enumerate(chain, 1))
    below = {k: [x for x in up if k in chains[x]] for k in up}
    direct = {k: sum(v == k for x, v in up.items() if x != k) for k in up}
    got = rows(hierarchy.totals_below(links, "id", "parent", "pay"))
    assert sorted(got) == sorted((k, direct[k], len(b), sum(b)) for k, b in below.items())


def test_keep_and_release(spark, tiny_dir):
    from tallyspark.sources.files import read_table

    df = layout.keep(read_table(spark, tiny_dir, "ledger_entries"))
    n = df.count()
    assert layout.is_kept(df)
    assert df.where(F.col("amt") > 0).count() == read_table(spark, tiny_dir, "ledger_entries").where(F.col("amt") > 0).count()
    layout.release(df)
    assert not layout.is_kept(df) and df.count() == n


def test_size_shuffles_follows_input_size(spark, tiny_dir):
    import os

    from tallyspark.session import input_bytes, size_shuffles

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        path = os.path.join(tiny_dir, "ledger_entries.parquet")
        size = input_bytes(spark, [path])
        assert size == os.path.getsize(path)
        assert size_shuffles(spark, [path], bytes_per_partition=max(1, size // 10), minimum=1) in (10, 11)
        assert spark.conf.get("spark.sql.shuffle.partitions") in ("10", "11")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_large_dictionaries_are_joined(spark):
    import pytest

    df = spark.createDataFrame([("7",), ("x",), (None,)], "t string")
    large = {str(i): f"n{i}" for i in range(relational.MAX_LOOKUP_ENTRIES + 1)}
    got = {r["t"]: r["name"] for r in relational.lookup(df, "t", large, "name").collect()}
    assert got == {"7": "n7", "x": None, None: None}
    with pytest.raises(ValueError):
        relational.replicate_rows(df, -1)

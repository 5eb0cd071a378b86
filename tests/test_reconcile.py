"""Reconciliation reports on small hand-built pairs, edge cases and properties."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import reconcile

MIXED_SCHEMA = (
    "Customer_Id string, Total_Sales string, Revenue int, Volume int, "
    "Customer_Name string, Category string, Sales int"
)
KEYS = ["Customer_Id", "Customer_Name"]


def five(row):
    return tuple(row[m] for m in reconcile.MEASURES)


def by_column(df):
    return {r["Column_Name"]: five(r) for r in df.collect()}


@pytest.fixture()
def mixed_pair(spark):
    source = spark.createDataFrame(
        [("ABC", "a", None, 0, "XY", "xx", 1), ("XYZ", "b", 1, None, "YZ", "yy", 1), ("DEF", "c", 0, 1, "ZX", "1", 1)],
        MIXED_SCHEMA,
    )
    target = spark.createDataFrame(
        [("ABC", "a", None, 0, "XY", "xx", 1), ("XYZ", "b", 1, None, "YZ", "yy", 1), ("RST", "c", 0, None, "ZX", "1", 1)],
        MIXED_SCHEMA,
    )
    return source, target


def test_record_summary_mixed_types(mixed_pair):
    assert five(reconcile.record_summary(*mixed_pair).first()) == (3, 3, 2, 1, 1)


def test_column_counts_mixed_types(mixed_pair):
    got = by_column(reconcile.column_counts(*mixed_pair, keys=KEYS))
    assert got == {
        "Total_Sales": (3, 3, 2, 1, 1),
        "Revenue": (2, 2, 1, 1, 1),
        "Volume": (2, 1, 1, 1, 0),
        "Category": (3, 3, 2, 1, 1),
        "Sales": (3, 3, 2, 1, 1),
    }


def test_column_report_keeps_source_order(mixed_pair):
    names = [r["Column_Name"] for r in reconcile.column_counts(*mixed_pair, keys=KEYS).collect()]
    assert names == ["Total_Sales", "Revenue", "Volume", "Category", "Sales"]


def test_column_sums_numeric(spark):
    schema = (
        "Customer_Id string, Total_Sales int, Revenue int, Volume int, "
        "Customer_Name string, Category int, Sales int"
    )
    source = spark.createDataFrame(
        [("ABC", 1, None, 0, "XY", 1, 1), ("XYZ", 1, 1, None, "YZ", 0, 1), ("DEF", 1, None, 1, "ZX", 0, 1)], schema
    )
    target = spark.createDataFrame(
        [("ABC", 1, None, 0, "XY", 1, 1), ("XYZ", 1, 1, None, "YZ", 0, 1), ("RST", 0, 0, None, "ZX", 1, 1)], schema
    )
    got = by_column(reconcile.column_sums(source, target, KEYS))

    def d(*xs):
        return tuple(Decimal(x) for x in xs)

    assert got == {
        "Total_Sales": d(3, 2, 2, 1, 0),
        "Revenue": d(1, 1, 1, 0, 0),
        "Volume": d(1, 0, 0, 1, 0),
        "Category": d(1, 2, 1, 0, 1),
        "Sales": d(3, 3, 2, 1, 1),
    }


def test_column_sums_rejects_text(mixed_pair):
    with pytest.raises(reconcile.SchemaMismatchError):
        reconcile.column_sums(*mixed_pair, keys=KEYS)


@pytest.fixture()
def changed_row_pair(spark):
    schema = "ID int, Product string, Country string, Quantity int"
    base = [(101, "Shoes", "US", 200), (102, "Shirt", "Germany", 100), (103, "Tshirt", "India", 250)]
    source = spark.createDataFrame(base + [(104, "Pant", "Gemany", 400)], schema)
    target = spark.createDataFrame(base + [(104, "Pant", "Singapore", 100)], schema)
    return source, target


def test_row_diff_flags_and_lists(changed_row_pair):
    got = {r["ID"]: (r["MATCHING"], r["MissMatch_Column"]) for r in reconcile.row_diff(*changed_row_pair, ["ID"]).collect()}
    assert got == {101: ("Y", ""), 102: ("Y", ""), 103: ("Y", ""), 104: ("N", "Country,Quantity")}


def test_matching_and_unmatched_rows(changed_row_pair):
    assert sorted(r["ID"] for r in reconcile.matching_rows(*changed_row_pair).collect()) == [101, 102, 103]
    unmatched = sorted((r["side"], r["Country"]) for r in reconcile.unmatched_rows(*changed_row_pair).collect())
    assert unmatched == [("source", "Gemany"), ("target", "Singapore")]


def test_unequal_sizes(spark):
    schema = "Customer_Id int, Product int, Country int, Quantity int"
    source = spark.createDataFrame([(101, 1, 1, 5), (102, 2, 1, 5), (103, 3, 1, 5), (104, 4, 1, 5), (105, 5, 1, 5)], schema)
    target = spark.createDataFrame([(101, 1, 1, 5), (102, 2, 1, 5), (103, 3, 1, 5), (104, 4, 1, 9)], schema)
    assert five(reconcile.record_summary(source, target).first()) == (5, 4, 3, 2, 1)


def test_null_rules(spark):
    """Numeric null/null matches in the record summary; text null/null never does."""
    schema = "k string, num int, txt string"
    source = spark.createDataFrame([("a", None, "x"), ("b", 1, None), ("c", None, "z")], schema)
    target = spark.createDataFrame([("a", None, "x"), ("b", 1, None), ("c", 0, "z")], schema)
    # a: match; b: text null -> extra on both sides; c: numeric null filled to 0 -> match
    assert five(reconcile.record_summary(source, target).first()) == (3, 3, 2, 1, 1)
    counts = by_column(reconcile.column_counts(source, target, ["k"]))
    assert counts["num"] == (1, 2, 1, 0, 1)  # null vs 0: target extra
    assert counts["txt"] == (2, 2, 2, 0, 0)
    # Whole-row set comparison treats nulls as equal.
    assert sorted(r["k"] for r in reconcile.matching_rows(source, target).collect()) == ["a", "b"]


def test_nan_matches_nan(spark):
    schema = "k string, v double"
    source = spark.createDataFrame([("a", float("nan")), ("b", 1.0)], schema)
    target = spark.createDataFrame([("a", float("nan")), ("b", 2.0)], schema)
    assert by_column(reconcile.column_counts(source, target, ["k"]))["v"] == (2, 2, 1, 1, 1)
    assert [r["k"] for r in reconcile.matching_rows(source, target).collect()] == ["a"]


def test_duplicates_multiply(spark):
    schema = "k string, v int"
    source = spark.createDataFrame([("a", 1)] * 3, schema)
    target = spark.createDataFrame([("a", 1)] * 2, schema)
    assert five(reconcile.record_summary(source, target).first()) == (3, 2, 6, 0, 0)
    assert by_column(reconcile.column_counts(source, target, ["k"]))["v"] == (3, 2, 6, 0, 0)
    surplus = reconcile.unmatched_rows(source, target).collect()
    assert [(r["k"], r["side"]) for r in surplus] == [("a", "source")]
    assert reconcile.row_diff(source, target, ["k"]).count() == 6


def test_empty_side(spark):
    schema = "k string, v int"
    source = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    target = spark.createDataFrame([], schema)
    assert five(reconcile.record_summary(source, target).first()) == (2, 0, 0, 2, 0)
    assert by_column(reconcile.column_counts(source, target, ["k"]))["v"] == (2, 0, 0, 2, 0)
    assert by_column(reconcile.column_counts(target, target, ["k"]))["v"] == (0, 0, 0, 0, 0)


def test_schema_mismatch_is_reported(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1, 2)], "y int, x int")
    with pytest.raises(reconcile.SchemaMismatchError, match="position 1"):
        reconcile.record_summary(a, b)
    c = spark.createDataFrame([(1, 2)], "x int, y bigint")
    reconcile.record_summary(a, c)  # types may differ for the counts
    with pytest.raises(reconcile.SchemaMismatchError, match="'y'"):
        reconcile.row_diff(a, c, ["x"])


def test_differing_types_compare_by_value(spark):
    a = spark.createDataFrame([("k", 1), ("j", 2)], "id string, v int")
    b = spark.createDataFrame([("k", 1), ("j", 3)], "id string, v bigint")
    assert by_column(reconcile.column_counts(a, b, ["id"]))["v"] == (2, 2, 1, 1, 1)


def test_missing_key_and_no_compared_column(spark):
    a = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(reconcile.SchemaMismatchError):
        reconcile.column_counts(a, a, ["nope"])
    with pytest.raises(reconcile.SchemaMismatchError):
        reconcile.column_counts(a, a, ["x"])


def test_odd_column_names(spark):
    schema = "`the key` string, `a.b` int, `c d` string"
    a = spark.createDataFrame([("k", 1, "x"), ("j", 2, None)], schema)
    b = spark.createDataFrame([("k", 1, "y"), ("j", 2, None)], schema)
    got = by_column(reconcile.column_counts(a, b, ["the key"]))
    assert got == {"a.b": (2, 2, 2, 0, 0), "c d": (1, 1, 0, 1, 1)}
    diff = {r["the key"]: r["MissMatch_Column"] for r in reconcile.row_diff(a, b, ["the key"]).collect()}
    assert diff == {"k": "c d", "j": ""}


def test_wide_tables_are_batched(spark):
    n = 70
    cols = ", ".join(f"c{i} int" for i in range(n))
    schema = "k string, " + cols
    a = spark.createDataFrame([("x", *range(n)), ("y", *range(n))], schema)
    b = spark.createDataFrame([("x", *range(n)), ("y", *([0] * n))], schema)
    got = reconcile.column_counts(a, b, ["k"]).collect()
    assert [r["Column_Name"] for r in got] == [f"c{i}" for i in range(n)]
    assert five(got[0]) == (2, 2, 2, 0, 0)  # c0 is 0 on both rows of both sides
    assert five(got[5]) == (2, 2, 1, 1, 1)


def test_map_columns_are_rejected(spark):
    a = spark.createDataFrame([("k", {"a": 1})], "k string, m map<string,int>")
    with pytest.raises(reconcile.SchemaMismatchError, match="map"):
        reconcile.matching_rows(a, a)


def test_schema_comparison(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([(1, "x", 2.0)], "id int, Name string, extra double")
    got = [tuple(r) for r in reconcile.schema_comparison(a, b).collect()]
    assert got == [
        (1, "id", "bigint", "id", "int", True, False),
        (2, "name", "string", "Name", "string", False, True),
        (3, None, None, "extra", "double", False, False),
    ]


def test_column_report_plan_stays_in_the_jvm_and_ships_rows_once(spark):
    schema = "k string, a int, b int, c int"
    s = spark.createDataFrame([("x", 1, 2, 3)], schema)
    t = spark.createDataFrame([("x", 1, 2, 4)], schema)
    for report in (reconcile.column_counts(s, t, ["k"]), reconcile.column_sums(s, t, ["k"])):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # Both passes read the stored rows; the extracts themselves are not read again.
        assert "FileScan parquet" in plan and "Scan ExistingRDD" not in plan


# Pairs of equal keys whose values are equal or not by type, not by text.
TYPED_PAIRS = {
    "array<string>": ("array('a, b')", "array('a', 'b')", 0),
    "timestamp": ("timestamp_seconds(1761440400)", "timestamp_seconds(1761444000)", 0),  # one local time, an hour apart
    "double": ("-0D", "0D", 1),
    "float": ("float('NaN')", "float('NaN')", 1),
}


@pytest.mark.parametrize("kind", TYPED_PAIRS)
@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize("width", [3, 15])
def test_results_do_not_depend_on_the_number_of_columns(spark, kind, copies, width):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        s, t = (
            spark.range(copies).selectExpr("'k' AS k", *[f"cast({v} AS {kind}) AS v{i}" for i in range(width)])
            for v in TYPED_PAIRS[kind][:2]
        )
        got = by_column(reconcile.column_counts(s, t, ["k"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == width
    assert {v[2] for v in got.values()} == {TYPED_PAIRS[kind][2] * copies * copies}


@pytest.mark.parametrize("kind", ["double", "decimal(10,4)", "float"])
def test_control_totals_are_rounded_once(spark, kind):
    s = spark.range(1000).selectExpr("id", f"cast(0.005 AS {kind}) AS v")
    repeated = s.selectExpr("id % 10 AS id", "v")
    assert by_column(reconcile.column_sums(s, s, ["id"]))["v"][:3] == (Decimal("5.00"),) * 3
    assert by_column(reconcile.column_sums(repeated, repeated, ["id"]))["v"][:3] == (Decimal("5.00"), Decimal("5.00"), Decimal("500.00"))


def test_numbers_meet_text_that_is_no_number(spark):
    s = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int")
    t = spark.createDataFrame([("a", "01"), ("b", "n/a"), ("c", "")], "k string, v string")
    assert by_column(reconcile.column_counts(s, t, ["k"]))["v"] == (2, 3, 1, 1, 2)
    assert five(reconcile.record_summary(s, t).first())[:3] == (3, 3, 1)


# --- properties against a brute-force reading of the definitions -------------

VALUES = st.one_of(st.none(), st.integers(0, 2))
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), VALUES, VALUES), max_size=7)


def brute_counts(src, tgt, col_idx):
    def eq(x, y):
        return x is not None and y is not None and x == y

    s = [r for r in src if r[col_idx] is not None]
    t = [r for r in tgt if r[col_idx] is not None]
    overlap = sum(1 for a in s for b in t if eq(a[0], b[0]) and eq(a[col_idx], b[col_idx]))
    s_extra = sum(1 for a in s if not any(eq(a[0], b[0]) and eq(a[col_idx], b[col_idx]) for b in tgt))
    t_extra = sum(1 for b in t if not any(eq(a[0], b[0]) and eq(a[col_idx], b[col_idx]) for a in src))
    return (len(s), len(t), overlap, s_extra, t_extra)


def brute_summary(src, tgt):
    def fill(r):
        return (r[0], r[1] or 0, r[2] or 0)

    s, t = [fill(r) for r in src], [fill(r) for r in tgt]

    def eq(a, b):
        return all(x is not None and y is not None and x == y for x, y in zip(a, b))

    overlap = sum(1 for a in s for b in t if eq(a, b))
    return (
        len(s),
        len(t),
        overlap,
        sum(1 for a in s if not any(eq(a, b) for b in t)),
        sum(1 for b in t if not any(eq(a, b) for a in s)),
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(src=ROWS, tgt=ROWS)
def test_reports_match_brute_force(spark, src, tgt):
    schema = "k string, v int, w int"
    s = spark.createDataFrame(src, schema)
    t = spark.createDataFrame(tgt, schema)
    assert five(reconcile.record_summary(s, t).first()) == brute_summary(src, tgt)
    got = by_column(reconcile.column_counts(s, t, ["k"]))
    assert got == {"v": brute_counts(src, tgt, 1), "w": brute_counts(src, tgt, 2)}
    swapped = by_column(reconcile.column_counts(t, s, ["k"]))
    for c in ("v", "w"):
        a = got[c]
        assert swapped[c] == (a[1], a[0], a[2], a[4], a[3])
    surplus = Counter((tuple(r[:3]), r["side"]) for r in reconcile.unmatched_rows(s, t).collect())
    cs, ct = Counter(src), Counter(tgt)
    expected = Counter()
    for row in set(cs) | set(ct):
        if cs[row] > ct[row]:
            expected[(row, "source")] = cs[row] - ct[row]
        elif ct[row] > cs[row]:
            expected[(row, "target")] = ct[row] - cs[row]
    assert surplus == expected


def test_results_do_not_depend_on_partitioning(spark, mixed_pair):
    s, t = mixed_pair
    a = by_column(reconcile.column_counts(s, t, KEYS))
    b = by_column(reconcile.column_counts(s.repartition(3), t.repartition(2), KEYS))
    assert a == b


def test_unique_keys_split_source_rows(spark):
    s = spark.createDataFrame([(i, i % 3) for i in range(20)], "k int, v int")
    t = spark.createDataFrame([(i, (i * 7) % 3) for i in range(5, 25)], "k int, v int")
    src, tgt, overlap, s_extra, t_extra = by_column(reconcile.column_counts(s, t, ["k"]))["v"]
    assert src == overlap + s_extra and tgt == overlap + t_extra
    assert not math.isnan(src)


def test_float_zero_and_nan_are_values(spark):
    schema = "k string, v double"
    a = spark.createDataFrame([("a", -0.0), ("b", float("nan")), ("c", 1.5)], schema)
    b = spark.createDataFrame([("a", 0.0), ("b", float("nan")), ("c", 1.25)], schema)
    assert by_column(reconcile.column_counts(a, b, ["k"]))["v"] == (3, 3, 2, 1, 1)


def test_control_totals_skip_nan(spark):
    schema = "k string, v double"
    a = spark.createDataFrame([("a", float("nan")), ("b", 1.5), ("c", 2.0)], schema)
    b = spark.createDataFrame([("a", float("nan")), ("b", 1.5), ("c", 3.0)], schema)
    got = by_column(reconcile.column_sums(a, b, ["k"]))["v"]
    assert got == tuple(Decimal(x) for x in ("3.50", "4.50", "1.50", "2.00", "3.00"))


def test_all_null_column(spark):
    schema = "k string, v int, note string"
    a = spark.createDataFrame([("a", 1, None), ("b", 2, None)], schema)
    b = spark.createDataFrame([("a", 1, None), ("b", 3, None)], schema)
    got = by_column(reconcile.column_counts(a, b, ["k"]))
    assert got == {"v": (2, 2, 1, 1, 1), "note": (0, 0, 0, 0, 0)}
    # A text null never matches, so every row is extra on both sides.
    assert five(reconcile.record_summary(a, b).first()) == (2, 2, 0, 2, 2)
    assert sorted(r["k"] for r in reconcile.matching_rows(a, b).collect()) == ["a"]


def test_key_profile_and_mismatch_by_column(spark):
    schema = "k string, j string, v int, w string"
    # Made-up extracts: a repeated key, a null key part and one drifting column.
    a = spark.createDataFrame([("a", "x", 1, "p"), ("a", "x", 1, "p"), ("b", None, 2, "q"), ("c", "z", 3, "r")], schema)
    b = spark.createDataFrame([("a", "x", 1, "P"), ("c", "z", 4, "r")], schema)
    profile = {r["side"]: tuple(r)[1:] for r in reconcile.key_profile(a, b, ["k", "j"]).collect()}
    assert profile == {"source": (4, 2, 1, 1), "target": (2, 2, 0, 0)}
    a, b = (df.withColumnRenamed("v", "v,1") for df in (a, b))
    drift = [tuple(r) for r in reconcile.mismatch_by_column(a, b, ["k", "j"]).collect()]
    assert drift == [("v,1", 1), ("w", 2)]


@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize(
    "kind, values, total",
    [
        ("decimal(18,8)", ["0.12345678", "1.00000001"], "1.12345679"),
        ("decimal(38,18)", ["200000000000000.000000000000000001", "-0.000000000000000002"], "199999999999999.999999999999999999"),
        ("decimal(38,0)", ["12345678901234567890123456789012345", "1"], "12345678901234567890123456789012346"),
        ("double", ["1e21", "0.25"], "1000000000000000000000.25"),
        ("double", ["-0.75", "0.5"], "-0.25"),
        ("bigint", ["9223372036854775807", "9223372036854775807"], "18446744073709551614"),
    ],
)
def test_control_totals_keep_every_digit(spark, kind, values, total, copies):
    rows = [(i % copies, v) for i, v in enumerate(values)] if copies > 1 else [(i, v) for i, v in enumerate(values)]
    s = spark.createDataFrame(rows, "id int, v string").selectExpr("id", f"cast(v as {kind}) v")
    if copies > 1:  # every key has two different rows
        s = s.union(s.selectExpr("id", f"cast(0 as {kind}) v"))
    got = by_column(reconcile.column_sums(s, s, ["id"]))["v"]
    assert got[:3] == (Decimal(total),) * 3 and got[3:] == (0, 0)

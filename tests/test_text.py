"""Text operators: field splitting, words, matching, line positions, headers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyspark.functions import parse, text
from tallyspark.operators import lines as line_ops
from tallyspark.operators.window import global_index
from tallyspark.plans import text_reports
from tallyspark.sources.files import read_text_lines, read_whole_files


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_split_drops_only_trailing_empty_fields(spark):
    df = one_column(spark, ["a\tb", "\ta\t\tb\t\t", "", "\t\t", "a", None])
    got = [r[0] for r in df.select(text.split_fields(F.col("line"), "\t")).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], ["a"], None]


def test_split_treats_separator_as_plain_text(spark):
    df = one_column(spark, ["1|x|2", "a.b.c", "a||"])
    assert [r[0] for r in df.select(text.split_fields(F.col("line"), "|")).collect()] == [
        ["1", "x", "2"],
        ["a.b.c"],
        ["a"],
    ]
    assert [r[0] for r in df.select(text.split_fields(F.col("line"), ".")).collect()][1] == ["a", "b", "c"]


def test_words_follow_single_space_rules(spark):
    # The no-break space below is made up for the test.
    df = one_column(spark, ["a  b", " lead", "trail   ", "", "   ", "tab\there", "no break"])
    got = [r[0] for r in df.select(text.words(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "lead"], ["trail"], [""], [], ["tab\there"], ["no break"]]


def test_word_counts_and_totals(spark):
    lines = spark.createDataFrame(
        [("f", 1, "Spark spark SPARK"), ("f", 2, "Spark,  Spark"), ("f", 3, ""), ("f", 4, "Spark spark SPARK")],
        "file_name string, line_number bigint, line string",
    )
    counts = dict(line_ops.word_counts(lines).collect())
    assert counts == {"Spark": 3, "spark": 2, "SPARK": 2, "Spark,": 1, "": 2}
    totals = line_ops.word_totals(lines).first()
    assert (totals["total"], totals["distinct"]) == (10, 5)
    approx = line_ops.word_totals_approx(lines).first()
    assert approx["total"] == 10 and abs(approx["distinct_approx"] - 5) <= 0.25
    assert line_ops.lines_containing(lines, "Spark").count() == 3


def test_full_match_needs_the_whole_line(spark):
    df = one_column(spark, ["123|Ann|500", "123|Ann|", "x123|Ann|5", "123|Ann|5\n", "123|A|n|5", "|Ann|5"])
    got = [r[0] for r in df.where(text.full_match(F.col("line"), text_reports.PAYROLL_RECORD_PATTERN)).collect()]
    assert got == ["123|Ann|500", "123|Ann|"]


def test_ignore_case_keeps_spaces(spark):
    df = one_column(spark, ["Swimming", "SWIMMING", " swimming", "swimming "])
    assert df.where(text.equals_ignore_case(F.col("line"), "swimming")).count() == 2


def test_lenient_numbers(spark):
    df = one_column(spark, [" 12 ", "+5", "-3", "1.5", "NULL", "", None, "1e3", " 2.50"])
    got = df.select(parse.to_long(F.col("line")), parse.to_decimal(F.col("line"), 12, 2)).collect()
    longs = [r[0] for r in got]
    decs = [None if r[1] is None else str(r[1]) for r in got]
    assert longs == [12, 5, -3, None, None, None, None, None, None]
    assert decs == ["12.00", "5.00", "-3.00", "1.50", None, None, None, None, "2.50"]


def write_files(root, files):
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)


def test_text_lines_keep_file_and_position_over_many_splits(spark, workdir):
    big = "".join(f"line {i:05d} é\t end\n" for i in range(3000))
    write_files(workdir, {"a/one.txt": big, "b/two.txt": "x\n\ny\n", "empty.txt": ""})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, workdir)
        got = sorted((r["file_name"], r["line_number"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(
        [("a/one.txt", i + 1, f"line {i:05d} é\t end") for i in range(3000)]
        + [("b/two.txt", 1, "x"), ("b/two.txt", 2, ""), ("b/two.txt", 3, "y")]
    )
    assert got == want


def test_whole_files(spark, workdir):
    write_files(workdir, {"p/run_1.txt": "ID|Name\n1|a\n", "p/run_2.txt": "ID|Name\n"})
    got = sorted(tuple(r) for r in read_whole_files(spark, workdir).collect())
    assert got == [("p/run_1.txt", "ID|Name\n1|a\n"), ("p/run_2.txt", "ID|Name\n")]


def landed(spark, files):
    rows = [(name, i + 1, line) for name, body in files.items() for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_header_footer_strip(spark):
    # Made-up payroll runs: a header, data lines (one holding the header text), a trailer.
    files = {
        "r1.txt": ["ID|Name|Salary", "41|Pia|72", "ID|Name|Salary|9", "57|Sven|", "58|Noor|64", "TRAILER|4|END"],
        "r2.txt": ["ID|Name|Salary", "1|Ed|1", "TRAILER|1|END"],
        "r3.txt": ["ID|Name|Salary"],
    }
    got = sorted(tuple(r) for r in text_reports.header_footer(landed(spark, files)).collect())
    assert got == [
        ("r1.txt", 0, "41|Pia|72"),
        ("r1.txt", 1, "57|Sven|"),
        ("r1.txt", 2, "58|Noor|64"),
        ("r2.txt", 0, "1|Ed|1"),
    ]


def test_drop_header_only_exact_copies(spark):
    files = {"c.csv": ["num,name", "1,a", "num,name", "NUM,NAME", "num,name ", "2,num,name"], "d.csv": []}
    got = sorted(r["line"] for r in line_ops.drop_header(landed(spark, files)).collect())
    assert got == ["1,a", "2,num,name", "NUM,NAME", "num,name "]


def test_global_index_is_gap_free_in_order(spark):
    rows = [(f"f{i % 7}", (i * 37) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "file_name string, line_number bigint").distinct()
    got = global_index(df.repartition(5), ["file_name", "line_number"], "idx", partitions=6).collect()
    ordered = sorted(got, key=lambda r: (r["file_name"], r["line_number"]))
    assert [r["idx"] for r in ordered] == list(range(len(ordered)))


def test_score_lines(spark):
    # Made-up score lines with spaces, bad values and a second '='.
    files = {"s.txt": ["Mina=40", "Jo = 8", "Mina=2", "Jo=31", "Mina=0", "x=", "y=abc", "z=1=2", "", "Jo=-0"]}
    got = dict(text_reports.score_sums(landed(spark, files)).collect())
    assert got == {"Mina": 42, "Jo": 39}


def test_defence_extremes_and_bottom_k(spark):
    header = "num,name,kind_1,kind_2,total,hp,defence,attack,speed,generation,legendary"
    files = {
        "s.csv": [header, "1,A,Water,,1,1,55,1,1,1,False", "2,B,Fire,,1,1,55.0,1,1,1,False", header,
                  "3,C,Water,,1,1,160,1,1,1,False", "4,D,Grass,,1,1,5,1,1,1,False", "5,E,Water,,1,1,9,1,1,1,False"],
    }
    lines = landed(spark, files)
    got = {r["measure"]: (r["defence"], r["names"]) for r in text_reports.defence_extremes(lines).collect()}
    assert got == {"max": (160.0, ["C"]), "min": (5.0, ["D"])}
    stats = text_reports.creature_defence(lines)
    from tallyspark.operators.ordering import smallest_distinct

    ranked = [tuple(r) for r in smallest_distinct(stats, "defence", 5).collect()]
    assert ranked == [(1, 5.0), (2, 9.0), (3, 55.0), (4, 160.0)]
    kinds = text_reports.kind_mentions(lines).first()
    assert (kinds["Water"], kinds["Fire"]) == (3, 1)


def test_header_footer_on_larger_files_matches_sql(spark, data_root):
    """Files of a few thousand lines: numbering must not depend on how often Spark samples."""
    import duckdb

    folder = os.path.join(data_root, "sf0.1")
    lines = spark.read.parquet(os.path.join(folder, "payroll_lines.parquet"))
    got = sorted(tuple(r) for r in text_reports.header_footer(lines).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payroll_lines AS SELECT * FROM read_parquet('{folder}/payroll_lines.parquet')")
    want = sorted(tuple(r) for r in con.execute(text_reports.PAYROLL_BODY_SQL).fetchall())
    assert got == want


def test_medal_line_validation_counts_rejects(spark, workdir):
    from tallyspark.plans import medals

    # Made-up medal lines: valid, wrong case, short, non-digit total, header, empty.
    good = "\t".join(["Ann", "20", "Nowhere", "2020", "08/01/2020", "swimming", "1", "0", "0", "1"])
    files = {
        "m.tsv": [
            "Athlete\tAge\tCountry\tYear\tClosing Date\tSport\tGold\tSilver\tBronze\tTotal",
            good,
            good.replace("swimming", "SWIMMING"),
            good.replace("swimming", " swimming"),
            "\t".join(["Bo", "20", "Nowhere", "2020"]),
            good[: good.rindex("\t")] + "\t2.0",
            "",
        ]
    }
    kept, rejected = medals.validate_lines(landed(spark, files), os.path.join(workdir, "kept"))
    assert sorted(r["line_number"] for r in kept.collect()) == [2, 3]
    assert rejected == 5


def test_distinct_word_estimate_within_five_percent(spark, data_root):
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        folder = os.path.join(data_root, scale)
        approx = text_reports.word_distinct_approx(spark, folder).first()
        exact = text_reports.word_totals(spark, folder).first()
        assert approx["total"] == exact["total"]
        assert abs(approx["distinct_approx"] - exact["distinct"]) <= 0.05 * exact["distinct"]


def test_reports_with_one_hot_key(spark):
    from tallyspark.operators import reconcile

    # A third of the rows share one key, with repeated values on both sides.
    hot = [("hot", i % 3) for i in range(3000)]
    cold = [(f"k{i}", i % 5) for i in range(6000)]
    s = spark.createDataFrame(hot + cold, "k string, v int")
    t = spark.createDataFrame(hot[:1500] + cold[::2], "k string, v int")
    got = {r["Column_Name"]: tuple(r[m] for m in reconcile.MEASURES) for r in reconcile.column_counts(s, t, ["k"]).collect()}
    # hot: 1000 source and 500 target rows per value: 3 * 1000 * 500 pairs.
    assert got["v"] == (9000, 4500, 3 * 1000 * 500 + 3000, 3000, 0)
    summary = reconcile.record_summary(s, t).first()
    assert tuple(summary) == (9000, 4500, 3 * 1000 * 500 + 3000, 3000, 0)
    surplus = reconcile.unmatched_rows(s, t).groupBy("side").count().collect()
    assert {r["side"]: r["count"] for r in surplus} == {"source": 1500 + 3000}


def test_line_positions_do_not_depend_on_later_splits(spark, workdir):
    write_files(workdir, {"a.txt": "".join(f"{i}\n" for i in range(20000)), "b.txt": "x\n"})
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        lines = read_text_lines(spark, workdir)
        spark.conf.set("spark.sql.files.minPartitionNum", "13")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        got = sorted(lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert [tuple(r) for r in got] == sorted([("a.txt", i + 1, str(i)) for i in range(20000)] + [("b.txt", 1, "x")])


def test_kept_lines_are_numbered_without_a_sort_over_stretches(spark):
    body = ["head", *[f"{i} head" if i % 3 == 0 and i % 5000 > 2000 else str(i) for i in range(9000)], "end"]
    got = text_reports.header_footer(landed(spark, {"long": body, "only": ["head", "head 2"]}))
    want = [line for line in body if "head" not in line][:-1]
    assert sorted(tuple(r) for r in got.collect()) == [("long", i, line) for i, line in enumerate(want)]
    assert "rangepartitioning" not in got._jdf.queryExecution().executedPlan().toString()

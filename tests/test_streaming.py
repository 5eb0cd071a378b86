"""Incremental totals over a landing folder, including a stop and restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tallyspark.plans.ledger import customer_balance
from tallyspark.operators.lines import word_counts
from tallyspark.streaming import incremental

from support import rows

LEDGER_SCHEMA = "entry_id bigint, cust string, acct string, entry_type string, amt decimal(18,2)"


def land(src_files, landing, start):
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(src_files, start=start):
        tmp = os.path.join(landing, f".part-{i:04d}.tmp")
        shutil.copyfile(src, tmp)
        os.utime(tmp, (1_700_000_000 + i, 1_700_000_000 + i))
        os.replace(tmp, os.path.join(landing, f"part-{i:04d}{os.path.splitext(src)[1]}"))


def batches_as_files(spark, df, workdir, n):
    files = []
    for b in range(n):
        out = os.path.join(workdir, "staged", f"b{b}")
        df.where(F.col("entry_id") % n == b).coalesce(1).write.parquet(out)
        files += sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))
    return files


def run_in_two_turns(start, files, landing):
    half = len(files) // 2
    land(files[:half], landing, 0)
    q = start()
    q.processAllAvailable()
    q.stop()
    land(files[half:], landing, half)
    q = start()
    q.processAllAvailable()
    q.stop()


def test_ledger_balance_survives_restart(spark, workdir):
    # Made-up ledger entries, including a re-sent copy, a reversal and odd types.
    entries = [
        (1, "A", "a1", "C", "10.00"), (2, "A", "a1", "D", "4.50"), (2, "A", "a1", "D", "4.50"),
        (3, "B", "b1", "R", "7.00"), (4, "B", "b1", "c", "1.00"), (5, "B", "b1", "C", None),
        (6, "C", "c1", " D", "3.00"), (7, "A", "a2", "C", "0.25"), (8, "C", "c1", "D", "2.00"),
    ]
    df = spark.createDataFrame(entries, "entry_id bigint, cust string, acct string, entry_type string, amt string").withColumn(
        "amt", F.col("amt").cast("decimal(18,2)")
    )
    files = batches_as_files(spark, df, workdir, 4)
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    run_in_two_turns(lambda: incremental.ledger_balance_stream(spark, landing, LEDGER_SCHEMA, out, ckpt, files_per_batch=1), files, landing)
    assert rows(incremental.ledger_balance_table(spark, out)) == rows(customer_balance(df))


def test_many_small_files_are_counted_together(spark, workdir):
    staged, landing, out, ckpt = (os.path.join(workdir, x) for x in ("staged", "landing", "out", "ckpt"))
    os.makedirs(staged)
    files = [os.path.join(staged, f"{k:02d}.txt") for k in range(40)]
    for k, name in enumerate(files):
        with open(name, "w") as fh:
            fh.write(f"all {k % 2}\n")
    run_in_two_turns(lambda: incremental.word_count_stream(spark, landing, out, ckpt), files, landing)
    assert rows(incremental.word_count_table(spark, out)) == [("0", 20), ("1", 20), ("all", 40)]
    assert sum(name.startswith("batch_id=") for name in os.listdir(out)) == 2

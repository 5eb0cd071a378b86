"""Every ready-made report against its plain-SQL statement, run by DuckDB.

Both read the same Parquet tables; results are compared as multisets after
normalising numbers, so row order (where a report does not promise one)
does not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from tallyspark.plans import ledger, medals


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return folder, con


@pytest.mark.parametrize(
    "report,sql,order",
    [
        (ledger.sort_rows, ledger.ENTRIES_BY_AMOUNT_SQL, ["amt", "entry_id"]),
        (ledger.ledger_balance_job, ledger.CUSTOMER_BALANCE_SQL, ["cust"]),
        (medals.medal_country_by_year, medals.TOP_COUNTRY_BY_YEAR_SQL, ["year"]),
    ],
)
def test_ordered_reports_keep_order(spark, tables, report, sql, order):
    folder, con = tables
    df = report(spark, folder)
    got = [tuple(_norm(r[c]) for c in order) for r in df.collect()]
    idx = [df.columns.index(c) for c in order]
    want = [tuple(_norm(r[i]) for i in idx) for r in con.execute(sql).fetchall()]
    assert got == want

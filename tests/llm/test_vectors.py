"""Vector search and whitening against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark.llm import vector_search, whitening

VECTORS = "vec_id bigint, vector array<bigint>, score string"


def plain_top(rows, queries, k):
    """The best rows of each query by comparing it with all of them."""
    width = max((len(v) for _, v in rows), default=1)
    filled = lambda v: [*v, *[0] * (width - len(v))]
    out = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(filled(v), filled(w))), i) for i, w in rows if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, queries, k=10):
    table = lambda r: spark.createDataFrame([(*x, "kept") for x in r], VECTORS)
    return sorted(tuple(r) for r in vector_search.top_k(table(rows), table(queries), k).collect())


def test_search_finds_what_comparing_all_rows_finds(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", (50, 50))
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (5, 6))
    rows = [(k, [int(x) for x in centres[k % 5] + rng.normal(0, 20, 6)]) for k in range(600)]
    # One vector that a third of the rows hold, so that scores tie.
    rows += [(1000 + k, rows[3][1]) for k in range(300)]
    queries = rows[::40]
    assert search(spark, rows, queries) == plain_top(rows, queries, 10)


def test_search_of_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1]), (5, [2**29, 5])]
    left_out = [(None, [9, 9]), (6, None), (7, [None, 1])]
    assert search(spark, rows + left_out, rows[1:3] + left_out, 3) == plain_top(rows[1:], rows[1:3], 3)
    assert search(spark, rows[:1], rows[:1]) == search(spark, [], []) == search(spark, [], rows) == []
    with pytest.raises(ValueError, match="64 bits"):
        search(spark, [(1, [2**40])], [(2, [1])])


@pytest.mark.parametrize("name", ["random", "few directions", "equal values", "graded", "constant"])
def test_directions_are_those_of_the_covariance(name):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    r = {
        "random": np.linalg.qr(rng.normal(size=(500, 24)), mode="r"),
        "few directions": np.linalg.qr(rng.normal(size=(60, 3)) @ rng.normal(size=(3, 24)), mode="r"),
        "equal values": np.diag(np.repeat([4.0, 3, 1], 8)) @ turn,
        "graded": np.diag(10.0 ** -np.arange(24)) @ turn,
        "constant": np.zeros((24, 24)),
    }[name]
    values, vectors = whitening.principal_directions(r)
    assert np.allclose(values, np.linalg.eigvalsh(r.T @ r)[::-1], rtol=1e-12, atol=1e-13 * max(values[0], 1))
    assert np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-10)
    assert np.allclose(r.T @ (r @ vectors), vectors * values, atol=1e-12 * max(values[0], 1))


def whitened(spark, rows, n_components=3):
    return whitening.whiten(spark.createDataFrame([(*r, "kept") for r in rows], VECTORS), n_components).collect()


def test_whitening_agrees_with_the_covariance_of_different_vectors(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * 50 + 1_000_000
    rows = [(k, [int(x) for x in v]) for k, v in enumerate(mixed)]
    got = whitened(spark, rows + [(None, rows[0][1]), *[(k, rows[1][1]) for k in range(300, 400)], (400, None), (401, [1, None])])
    assert len(got) == 301 * 3

    x = np.array([v for _, v in rows])
    n, away = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = np.abs(away @ vectors / np.sqrt(values))
    exact = ((n * x - x.sum(0)) ** 2).sum(1)
    for r in got:
        k = 0 if r["vec_id"] is None else 1 if r["vec_id"] >= 300 else r["vec_id"]
        assert (r["n"], r["deviation"]) == (n, exact[k])
        assert abs(abs(r["whitened"]) - want[k, r["component"] - 1]) < 1e-9
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-12
        assert r["identity_error"] < 1e-10


def test_whitening_leaves_out_what_does_not_vary(spark):
    assert whitened(spark, []) == whitened(spark, [(1, None)]) == whitened(spark, [(1, []), (2, [])]) == []
    assert whitened(spark, [(1, [5, 6]), (2, [5, 6])]) == []
    got = whitened(spark, [(1, [5, 9]), (2, [7, 9]), (3, [5])])  # the third counts as (5, 0)
    assert {r["component"] for r in got} == {1, 2}
    assert {r["component"] for r in whitened(spark, [(1, [5, 9]), (2, [7, 9])])} == {1}

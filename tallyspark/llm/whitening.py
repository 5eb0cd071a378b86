"""Whitening of embeddings: uncorrelated components of unit variance.

The directions are the right singular vectors of the centred rows. Every task
reduces its rows to a triangular factor by QR, and the factors are reduced again
until one is left. Householder reflections turn that one into a bidiagonal matrix
with the same singular values. The differential qd algorithm finds those to high
relative accuracy, and twisted factorisations give their vectors. The covariance
itself, which would square the condition of the problem, is never built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.llm.vectors import is_finite, matrix, scaled
from tallyspark.session import stored
from tallyspark.sources.files import read_table

COMPONENTS = 16
#: How a report on stored embeddings turns components into whole numbers.
SCALE, SHIFT = 64, 1_000_000
#: Variances below this share of the largest one are rounding errors of a constant.
NO_VARIANCE = 1e-20

_EPS = np.finfo(float).eps
#: Squared singular values that are closer than this share get vectors that are made orthogonal afterwards.
_CLOSE = 1e-6


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``U' r V`` for orthogonal U and V."""
    a, n = r.astype(float).copy(), len(r)
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling, by the differential qd algorithm with shifts.

    A step without shift keeps the values and bounds the smallest one from below,
    which is a safe shift for the next step. ``upper`` must have no zeros.
    """
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, moved = [], 0.0

    def step(shift: float) -> tuple[list[float], list[float], float]:
        """The next q and e, and the sum of the reciprocals of the pivots; -1 where a pivot is no longer positive."""
        d, inverse, new_q, new_e = q[0] - shift, 0.0, [], []
        for k in range(len(e)):
            if d <= 0:
                return q, e, -1.0
            inverse += 1 / d
            new_q.append(d + e[k])
            ratio = q[k + 1] / new_q[-1]
            new_e.append(e[k] * ratio)
            d = d * ratio - shift
        if d < 0 or (d == 0 and shift):
            return q, e, -1.0
        return [*new_q, d], new_e, inverse + 1 / d if d else np.inf

    while q:
        if len(q) == 1 or e[-1] <= (10 * _EPS) ** 2 * (moved + q[-1]):
            found.append(moved + q.pop())
            if e:
                e.pop()
            continue
        q, e, inverse = step(0.0)
        if not np.isfinite(inverse):  # an exact zero has reached the end
            e[-1] = 0.0
            continue
        shift = (1 - 1e-10) / inverse
        while shift > _EPS * _EPS * q[-1]:
            q, e, sign = step(shift)
            if sign >= 0:
                moved += shift
                break
            shift /= 4
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of an upper bidiagonal matrix to a squared singular value.

    One factorisation of ``B'B - value`` runs from the top, one from the bottom.
    They meet at the row where the remainder is smallest; from there the vector is
    found without subtraction.
    """
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    q, e, cross = diagonal**2, upper**2, diagonal[:-1] * upper
    down, up = np.empty(n), np.empty(n)  # pivots of L D L' and U D U'
    s = -value
    part_down = np.empty(n)
    for k in range(n):
        part_down[k] = s
        down[k] = s + q[k] or tiny
        if k < n - 1:
            s = e[k] * s / down[k] - value
    p = q[-1] - value
    part_up = np.empty(n)
    for k in range(n - 1, -1, -1):
        part_up[k] = p
        if k:
            up[k] = e[k - 1] + p or tiny
            p = p * q[k - 1] / up[k] - value
    left_over = part_down + part_up + value
    at = int(np.argmin(np.abs(left_over)))
    z = np.zeros(n)
    z[at] = 1
    for k in range(at - 1, -1, -1):
        z[k] = -cross[k] / down[k] * z[k + 1]
    for k in range(at + 1, n):
        z[k] = -cross[k - 1] / up[k] * z[k - 1]
    return z / np.linalg.norm(z)


def separated(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The same vectors, where those of nearly equal values are made orthogonal by inverse iteration."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    square, start = b.T @ b, 0
    for k in range(1, len(values) + 1):
        if k < len(values) and values[k - 1] - values[k] <= _CLOSE * values[0]:
            continue
        if k - start > 1:
            shifted = square - (values[start:k].mean() + 4 * _EPS * values[0]) * np.eye(len(values))
            own = np.random.default_rng(0).normal(size=(len(values), k - start))
            own[:, 0] = vectors[:, start]
            for _ in range(4):
                own = np.linalg.qr(np.linalg.solve(shifted, own))[0]
            # Within their common space, the directions are those of the small projected problem.
            turn = np.linalg.svd(b @ own)[2]
            vectors[:, start:k] = own @ turn.T
        start = k
    return vectors


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, falling, and its right singular vectors as columns."""
    diagonal, upper, right = bidiagonal(r)
    n, size = len(diagonal), max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    values, vectors = np.zeros(n), np.zeros((n, n))
    # Where the upper diagonal is zero, the matrix falls apart into independent ones.
    ends = [*(np.flatnonzero(np.abs(upper) <= _EPS * size) + 1), n]
    for begin, end in zip([0, *ends[:-1]], ends):
        d, u = diagonal[begin:end], upper[begin : end - 1]
        own = squared_singular_values(d, u)
        z = np.array([twisted_vector(d, u, v) for v in own]).T
        values[begin:end], vectors[begin:end, begin:end] = own, separated(d, u, own, z)
    order = np.argsort(-values, kind="stable")
    return values[order], right @ vectors[:, order]


def triangle(parts: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The triangular QR factor of all given rows, one block of them at a time."""
    r = np.zeros((width, width))
    for block in parts:
        r = np.linalg.qr(np.concatenate([r, block]), mode="r")
    return r


def summed(rows: DataFrame, of: Callable[[pd.Series], np.ndarray], kind: str) -> np.ndarray:
    """Sums over all vectors: ``of`` turns a batch of them into an array of sums, of ``kind`` bigint or double."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of(b["vector"]) for b in batches if len(b))
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    exact = "decimal(38,0)" if kind == "bigint" else kind
    sums = rows.select("vector").mapInPandas(partial, f"place int, part {kind}")
    sums = sums.groupBy("place").agg(F.sum(F.col("part").cast(exact)).alias("total")).orderBy("place")
    return np.array([r["total"] for r in sums.collect()])  # one row per place


def whiten(
    rows: DataFrame, n_components: int = COMPONENTS, fill: int = 0, vec_id: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """Every row's strongest components, scaled to unit variance over the different vectors.

    ``vector`` holds whole numbers below 2^40; other columns are not read. Each
    different vector counts once in what is learned: ``n`` vectors with sums S. Returns ``vec_id``,
    ``component`` (from 1, by falling variance), ``n``, ``deviation`` (the squared
    length of ``n * x - S``, exact), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, at most).

    A null vector or a null component keeps a row out; a null id does not. Shorter
    vectors count as filled up with ``fill``. Repeated rows each have their result.
    A component without variance can't be scaled and is left out, so a table that is
    empty or holds one vector only gives no rows.
    """
    spark = rows.sparkSession
    rows = rows.select(col(vec_id).alias("vec_id"), col(vector).alias("vector"))
    rows = rows.where(F.coalesce(F.forall("vector", lambda c: c.isNotNull()), F.lit(False)))
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fit = stored(rows.select("vector").distinct(), "different-vectors")
    n, width = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return spark.createDataFrame([], schema)
    total = [int(s) for s in summed(fit, lambda v: matrix(v, width, fill).sum(0), "bigint")]
    # The mean as a whole number and a rest, which keeps the digits of small differences.
    middle, rest = (np.array(part) for part in zip(*[divmod(s, n) for s in total]))

    def centred(vectors: pd.Series) -> np.ndarray:
        return (matrix(vectors, width, fill) - middle) - rest / n

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = triangle((centred(b["vector"]) for b in batches if len(b)), width)
        yield pd.DataFrame({"r": list(r)})

    def reduce_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = triangle((np.stack(b["r"]) for b in batches if len(b)), width)
        yield pd.DataFrame({"r": list(r)})

    factors = fit.mapInPandas(reduce_rows, "r array<double>")
    # In between, one factor for many tasks, so that the last step gets few.
    groups = int(len(fit.inputFiles()) ** 0.5)
    if groups > 1:
        factors = factors.repartition(groups).mapInPandas(reduce_factors, "r array<double>")
    r = triangle((np.stack(factors.toPandas()["r"]),), width)

    squares, directions = principal_directions(r)
    kept = int((squares[:n_components] > NO_VARIANCE * squares[0]).sum()) if squares[0] > 0 else 0
    if not kept:
        return spark.createDataFrame([], schema)
    scale = directions[:, :kept] / np.sqrt(squares[:kept] / n)
    explained = squares[:kept] / squares.sum()

    def products(vectors: pd.Series) -> np.ndarray:
        white = centred(vectors) @ scale
        return (white.T @ white).ravel()

    covariance = summed(fit, products, "double").reshape(kept, kept) / n
    identity_error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = matrix(b["vector"], width, fill)
            away = (x - middle) * n - rest
            # Squares are summed as Python's numbers where 64 bits could overflow.
            wide = len(away) and float(np.abs(away).max()) ** 2 * width >= 2**62
            deviation = (away.astype(object) if wide else away) ** 2
            yield pd.DataFrame(
                {
                    "vec_id": b["vec_id"].repeat(kept),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(b)),
                    "n": n,
                    "deviation": np.repeat(deviation.sum(1), kept),
                    "whitened": (centred(b["vector"]) @ scale).ravel(),
                    "explained": np.tile(explained, len(b)),
                    "identity_error": identity_error,
                }
            )

    return rows.mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every stored embedding with finite entries."""
    rows = read_table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding")))
    return whiten(rows.select("vec_id", scaled(F.col("embedding"), SCALE, SHIFT).alias("vector")), fill=SHIFT)

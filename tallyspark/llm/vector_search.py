"""Exact search for the vectors with the largest inner products, by KD-trees.

The rows are cut into regions by the upper splits of a KD-tree and every region
into shards of bounded size. A task builds the tree of one shard: splits at the
median of the widest dimension, each node with the tight box around its rows.
The largest inner product that a box allows tells which node to open next and
when to stop. A query first searches the shard it lies in; the score of the k-th
row found there goes along to the other shards, and only to those whose box can
beat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.llm.vectors import is_finite, matrix, scaled
from tallyspark.session import stored
from tallyspark.sources.files import read_table

#: Rows in a leaf, which are compared with a query at once.
LEAF_ROWS = 256
#: A shard holds a 256th of all rows, but no fewer than the first and no more than the second number of them.
SHARDS, SHARD_ROWS = 256, (4096, 131072)
#: Rows, chosen by a hash of their ids, from which the splits between regions are learned.
SAMPLE_ROWS = 8192
#: Queries that are searched together.
QUERY_ROWS = 1024
#: How a report on stored embeddings turns components into whole numbers.
SCALE = 1024

_LOWEST = -(2**63)


class Tree(NamedTuple):
    """Nodes of a KD-tree, the root first. ``left`` is 0 for a leaf."""

    order: np.ndarray  # row numbers, those of each node side by side
    begin: list[int]
    end: list[int]
    left: list[int]  # the right child follows the left one
    dimension: list[int]
    cut: list[int]
    low: np.ndarray  # the box around the rows of each node
    high: np.ndarray


def build(rows: np.ndarray, leaf_rows: int) -> Tree:
    """A tree over the rows of a matrix, with at most ``leaf_rows`` of them in a leaf."""
    order, begin, end = np.arange(len(rows)), [0], [len(rows)]
    left, dimension, cut, low, high = [], [], [], [], []
    while len(left) < len(begin):
        a, b = begin[len(left)], end[len(left)]
        own = rows[order[a:b]]
        low.append(own.min(0))
        high.append(own.max(0))
        if b - a <= leaf_rows:
            left.append(0)
            dimension.append(0)
            cut.append(0)
            continue
        wide, half = int(np.argmax(high[-1] - low[-1])), (b - a) // 2
        parted = np.argpartition(own[:, wide], half)
        order[a:b] = order[a:b][parted]
        left.append(len(begin))
        dimension.append(wide)
        cut.append(own[parted[half], wide])
        begin += [a, a + half]
        end += [a + half, b]
    return Tree(order, begin, end, left, dimension, cut, np.array(low), np.array(high))


def leaf_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of a tree in whose region each row lies."""
    left, dimension, cut = np.array(tree.left), np.array(tree.dimension), np.array(tree.cut)
    node = np.zeros(len(rows), np.int64)
    while len(inner := np.flatnonzero(left[node])):
        at = node[inner]
        node[inner] = left[at] + (rows[inner, dimension[at]] >= cut[at])
    return node


def box_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The largest inner product of each query with any point of each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def best_rows(
    tree: Tree, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to ``k`` best rows for each query that score no less than its ``known`` bound.

    Returns the number of the query, the id of the row and the score. All queries
    walk the tree together, each opening the node with its highest bound next.
    """
    bounds = np.full((len(queries), len(tree.left)), _LOWEST, queries.dtype)
    bounds[:, 0] = box_bounds(queries, tree.low[:1], tree.high[:1])[:, 0]
    least, live = known.astype(queries.dtype), np.arange(len(queries))
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype))
    while len(live):
        node = bounds[live].argmax(1)
        bound = bounds[live, node]
        open_ = (bound >= least[live]) & (bound > _LOWEST)
        live, node = live[open_], node[open_]
        bounds[live, node] = _LOWEST
        for n in np.unique(node):
            own = live[node == n]
            if child := tree.left[n]:
                both = slice(child, child + 2)
                bounds[own, both] = box_bounds(queries[own], tree.low[both], tree.high[both])
                continue
            at = tree.order[tree.begin[n] : tree.end[n]]
            scores = queries[own] @ rows[at].T
            q, r = np.nonzero((scores >= least[own, None]) & (ids[at] != query_ids[own, None]))
            if not len(q):
                continue
            touched = np.isin(found[0], own[q])
            query, row, score = (
                np.concatenate([old[touched], new]) for old, new in zip(found, (own[q], ids[at[r]], scores[q, r]))
            )
            order = np.lexsort((row, -score, query))
            query, row, score = query[order], row[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == k - 1
            least[query[last]] = np.maximum(least[query[last]], score[last])
            found = tuple(np.concatenate([old[~touched], new[place < k]]) for old, new in zip(found, (query, row, score)))
    return found


def search_shards(members: DataFrame, k: int, width: int, kind: type, partitions: int) -> DataFrame:
    """Search every shard for the queries dealt to it.

    ``members`` holds rows and queries: ``shard``, ``is_query``, ``id``,
    ``vector`` and ``known``, a score that a query's results must reach.
    Returns ``query_id``, ``vec_id``, ``score``, and for every shard one row
    with its box (``shard``, ``low``, ``high``) instead. A task holds the rows
    of one shard and some queries at a time.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, tree, ids, rows = None, [], None, None, None

        def grow() -> pd.DataFrame:
            nonlocal tree, ids, rows
            own = pd.concat(parts)
            ids, rows = own["id"].to_numpy(np.int64), matrix(own["vector"], width).astype(kind)
            order = np.lexsort((*rows.T[::-1], ids))
            ids, rows = ids[order], rows[order]
            again = (ids[1:] == ids[:-1]) & (rows[1:] == rows[:-1]).all(1)
            keep = np.concatenate([[True], ~again])
            ids, rows = ids[keep], rows[keep]
            tree = build(rows, LEAF_ROWS)
            box = [[side[0].astype(np.int64)] for side in (tree.low, tree.high)]
            return pd.DataFrame({"query_id": None, "vec_id": None, "score": None, "shard": [shard], "low": box[0], "high": box[1]})

        for batch in batches:
            for (at, is_query), own in batch.groupby(["shard", "is_query"]):
                if at != shard:
                    if parts and tree is None:
                        yield grow()
                    shard, parts, tree = at, [], None
                if not is_query:
                    parts.append(own[["id", "vector"]])
                    continue
                if not parts:  # a region without rows
                    continue
                if tree is None:
                    yield grow()
                for first in range(0, len(own), QUERY_ROWS):
                    some = own.iloc[first : first + QUERY_ROWS]
                    query_ids = some["id"].to_numpy(np.int64)
                    vectors = matrix(some["vector"], width).astype(kind)
                    q, row, score = best_rows(tree, ids, rows, query_ids, vectors, some["known"].to_numpy(np.int64), k)
                    yield pd.DataFrame(
                        {"query_id": query_ids[q], "vec_id": row, "score": score.astype(np.int64), "shard": None, "low": None, "high": None}
                    )
        if parts and tree is None:
            yield grow()

    dealt = members.repartition(partitions, "shard").sortWithinPartitions("shard", "is_query")
    schema = "query_id bigint, vec_id bigint, score bigint, shard bigint, low array<bigint>, high array<bigint>"
    return dealt.mapInPandas(search, schema)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query, all if there are fewer.

    Both tables have an id and a vector of whole numbers; other columns are not
    read. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of
    equal scores the smaller id comes first. Rows with the query's own id are no
    candidates. A null id, a null vector or a null component keeps a row out.
    Shorter vectors count as filled up with zeros. Rows that are equal in id and
    vector count once; where an id repeats with other vectors, each is a
    candidate. Of queries with one id, the smallest vector is searched. Without
    rows or queries the result is empty. Scores must fit in 64 bits, or the
    search ends with an error.
    """
    usable = lambda df: df.select(col(vec_id).alias("id"), col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda c: c.isNotNull()), F.lit(False))
    )
    rows, queries = usable(rows), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    size = rows.unionAll(queries).agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    )
    n, width, largest = (v or 0 for v in size.first())
    width, highest = max(width, 1), largest * largest * max(width, 1)
    if highest >= 2**63:
        raise ValueError("inner products of these vectors do not fit in 64 bits")
    # Products in floating point are exact below 2^53, and much faster.
    kind = np.float64 if highest < 2**53 else np.int64

    shard_rows = min(max(n // SHARDS, SHARD_ROWS[0]), SHARD_ROWS[1])
    hashed = F.pmod(F.xxhash64("id"), F.lit(max(n, 1)))
    sample = matrix(rows.where(hashed < SAMPLE_ROWS).select("vector").toPandas()["vector"], width)
    regions = build(sample, -(-len(sample) * shard_rows // n)) if len(sample) else None

    @F.pandas_udf("bigint")
    def region(vectors: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(regions, matrix(vectors, width)) if regions else np.zeros(len(vectors), np.int64))

    placed = stored(rows.select("id", "vector", region("vector").alias("region")), "vectors")
    # One row per region. A region with too many rows is dealt to several shards by a hash of the ids.
    parts = F.broadcast(placed.groupBy("region").agg(F.ceil(F.count("*") / shard_rows).alias("parts")))
    shard: Column = F.shiftleft("region", 32) + F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    in_shards = lambda df: df.join(parts, "region", "left").select(shard.alias("shard"), "id", "vector")
    rows = in_shards(placed).select("shard", F.lit(False).alias("is_query"), "id", "vector", F.lit(_LOWEST).alias("known"))
    home = stored(in_shards(queries.select("id", "vector", region("vector").alias("region"))), "queries")

    partitions = max(n // shard_rows, rows.sparkSession.sparkContext.defaultParallelism)
    at_home = home.select("shard", F.lit(True).alias("is_query"), "id", "vector", F.lit(_LOWEST).alias("known"))
    near = stored(search_shards(rows.unionAll(at_home), k, width, kind, partitions), "near-vectors")

    boxes = near.where("shard is not null").select("shard", "low", "high").toPandas()  # one row per shard
    shards, (low, high) = boxes["shard"].to_numpy(np.int64), (matrix(boxes[side], width).astype(kind) for side in ("low", "high"))

    @F.pandas_udf("array<bigint>")
    def others(vectors: pd.Series, known: pd.Series, own: pd.Series) -> pd.Series:
        bounds = box_bounds(matrix(vectors, width).astype(kind), low, high)
        worth = (bounds >= known.to_numpy(np.int64)[:, None]) & (shards != own.to_numpy(np.int64)[:, None])
        return pd.Series([shards[w] for w in worth], dtype=object)

    found = near.where("shard is null").select("query_id", "vec_id", "score")
    full = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("found"), F.min("score").alias("known")).where(F.col("found") >= k)
    bounded = home.join(full, "id", "left").select("id", "vector", "shard", F.coalesce("known", F.lit(_LOWEST)).alias("known"))
    sent = bounded.select(
        F.explode(others("vector", "known", "shard")).alias("shard"), F.lit(True).alias("is_query"), "id", "vector", "known"
    )
    far = search_shards(rows.unionAll(sent), k, width, kind, partitions).where("shard is null").select("query_id", "vec_id", "score")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.unionAll(far).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth stored embedding, the ten others with the largest inner product."""
    rows = read_table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding")))
    rows = rows.select("vec_id", scaled(F.col("embedding"), SCALE).alias("vector"))
    return top_k(rows, rows.where("vec_id % 100 = 0"))

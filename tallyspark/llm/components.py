"""Connected components of a large graph, and links found inside buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a bigint, b bigint) the smallest node it reaches.

    Alternates two steps: each node hands its smallest neighbour first to its
    larger neighbours, then to its smaller ones, until every component is a
    star around its smallest node. Needs a number of rounds that grows with
    the logarithm of a component's size; every round is written to the shared
    checkpoint folder, so a lost executor costs one round at most. Edges with
    a null end and loops are ignored. Returns ``node``, ``root``, with one
    row per node; a node without any edge has no row.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        lowest = (
            stars.select(F.col("b").alias("n"), F.col("a").alias("m"))
            .union(stars.select("a", "b"))
            .groupBy("n")
            .agg(F.least("n", F.min("m")).alias("m"))
        )
        larger = stars.join(lowest, F.col("b") == F.col("n")).select("a", F.col("m").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = smaller.union(lowest.select("n", "m")).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = now


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]``; ``parent`` holds each member's smallest one."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent != (up := parent[parent])).any():
            parent = up


def bucket_cells(members: DataFrame, block: int) -> DataFrame:
    """Deal the members of every bucket so that no task compares more than two blocks.

    ``members`` has a ``bucket``, an ``id``, a ``weight`` and more columns. A bucket
    of up to ``block`` in weight is one cell. A larger one is cut into parts by a hash
    of the id, and each pair of parts is a cell of its own, so that every two
    members still meet in one. Buckets of one member go. Adds ``cell``.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("weight").alias("weights")).where("size > 1")
    parts = F.ceil(F.col("weights") / block).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.least(part, other) * parts + F.greatest(part, other),
    )
    return members.join(sizes, "bucket").withColumn("cell", F.explode(cells)).drop("size", "weights")


Near = Callable[[pd.DataFrame, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def links_in_buckets(members: DataFrame, near: Near, block: int, details: DataFrame | None = None) -> DataFrame:
    """Links (``a``, ``b``) that join all near members (bucket, id) of each bucket.

    ``details`` has more columns by ``id`` for the comparison; only members that
    meet another one are joined with them. ``block`` bounds what is compared at once:
    so many members, or so much of their ``weight`` where they have one.

    ``near`` gets the rows of whole cells and the cell each row is in, sorted,
    and yields index pairs of near rows. Instead of all pairs, a cell returns
    one link per member, to the smallest one it is joined to, which connects the
    same members.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, parent = rows["id"].to_numpy(np.int64), np.arange(len(rows))
        cell = rows.groupby(["bucket", "cell"], sort=False).ngroup().to_numpy()
        for a, b in near(rows, cell):
            parent = join_sets(parent, a, b)
        linked = np.flatnonzero(parent != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[parent[linked]]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            rest.append(batch)
            if not len(batch) or sum(b["weight"].sum() for b in rest) < block:
                continue
            rows, last = pd.concat(rest, ignore_index=True), batch.iloc[-1]
            unfinished = (rows["bucket"] == last["bucket"]) & (rows["cell"] == last["cell"])
            yield compare(rows[~unfinished])
            rest = [rows[unfinished]]
        if rest:
            yield compare(pd.concat(rest, ignore_index=True))

    if "weight" not in members.columns:
        members = members.withColumn("weight", F.lit(1))
    cells = bucket_cells(members.withColumn("weight", F.greatest("weight", F.lit(1))), block)
    if details is not None:
        cells = cells.join(details, "id")
    cells = cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "id")
    return cells.mapInPandas(links, "a bigint, b bigint").distinct()

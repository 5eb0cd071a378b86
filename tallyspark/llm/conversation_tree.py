"""The tree of shared beginnings of conversations, with totals over its subtrees.

A node is a sequence of turns that at least one conversation begins with. Nodes are
named by a 128-bit hash of that sequence, so no task ever holds a whole conversation.

Sums over subtrees go up in bands of ``BAND`` levels. A node hands its value only to
the nodes above it in its own band. What a band adds up to counts for the node right
above it, its gate, and the gates form a smaller tree that is summed in the same way.
So a node gives at most ``BAND`` rows, and the number of rounds grows with the
logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.operators.window import global_index
from tallyspark.session import stored

#: Levels in a band.
BAND = 8


def top() -> Column:
    """The node of no turns, above all others."""
    return F.struct(*[F.lit(0).cast("bigint").alias(k) for k in "ab"])


def numbered(turns: DataFrame, conversation: str, order: list[str], out: str = "place") -> DataFrame:
    """Add each turn's place in its conversation, from 1. Turns of a long conversation are spread over tasks."""
    indexed = global_index(turns, [conversation, *order], "__position")
    first = indexed.groupBy(col(conversation).alias("__of")).agg(F.min("__position").alias("__first"))
    placed = indexed.join(first, col(conversation) == F.col("__of"))
    return placed.withColumn(out, F.col("__position") - F.col("__first") + 1).drop("__position", "__of", "__first")


def joined(a: Column, b: Column) -> Column:
    """The node reached by two parts of a path, one after the other."""
    return F.struct(*[a[k].bitwiseXOR(b[k]).alias(k) for k in "ab"])


def in_bands(steps: DataFrame, longest: int) -> list[DataFrame]:
    """The node of every step, with those above it in its band and the gate of the band.

    ``steps`` has ``conv_id``, ``place`` from 1, and ``a`` and ``b``, hashes of what
    the step adds. The next tables of the list hold the gates' own steps, a band
    each, and so on. Adds ``node``, ``gate`` and ``path`` (within the band, down to
    the node itself).
    """
    steps = steps.withColumn("band", F.floor((F.col("place") - 1) / BAND))
    so_far = Window.partitionBy("conv_id", "band").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inside = steps.withColumn("inside", F.struct(*[F.bit_xor(k).over(so_far).alias(k) for k in "ab"]))
    inside = inside.withColumn("path", F.collect_list("inside").over(so_far))
    if longest <= BAND:
        upper, gated = [], inside.withColumn("gate", top())
    else:
        full = steps.groupBy("conv_id", "band").agg(F.count("*").alias("size"), *[F.bit_xor(k).alias(k) for k in "ab"])
        full = full.where(F.col("size") == BAND).select("conv_id", (F.col("band") + 1).alias("place"), "a", "b")
        upper = in_bands(full, longest // BAND)
        gates = upper[0].select("conv_id", F.col("place").alias("band"), F.col("node").alias("gate"))
        gated = inside.join(gates, ["conv_id", "band"], "left").withColumn("gate", F.coalesce("gate", top()))
    gate = F.col("gate")
    named = gated.withColumn("node", joined(gate, F.col("inside"))).withColumn("path", F.transform("path", lambda s: joined(gate, s)))
    return [named.drop("inside", "band", "a", "b"), *upper]


def subtree_sums(nodes: DataFrame, upper: list[DataFrame], values: list[str]) -> DataFrame:
    """Sum ``values`` over each node and all nodes below it.

    ``nodes`` has one row per ``node`` with its ``gate`` (null for the root) and
    ``path``; each table of ``upper`` has the same columns for the gates of the one before.
    """
    sums = [F.sum(v).alias(v) for v in values]
    below = nodes.where("gate is not null").groupBy(F.col("gate").alias("node")).agg(*sums)
    if upper:
        below = subtree_sums(below.join(upper[0], "node", "left"), upper[1:], values)
    # All that hangs below a gate now counts as a part of the gate.
    hung = below.join(nodes.select("node", "path"), "node", "left")
    shares = nodes.select("node", "path", *values).unionByName(hung)
    above = F.coalesce("path", F.array("node"))
    return shares.select(F.explode(above).alias("node"), *values).groupBy("node").agg(*sums)


def digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each node, ascending.

    ``ends`` has ``node`` and ``conv_id``. Many tasks join the ids of a frequent node
    to long pieces, which one task then reads in order without holding them.
    """

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["conv_id"].astype(str)
            pieces = batch.groupby(["a", "b"], sort=False)["conv_id"].min().rename("first").reset_index()
            pieces["ids"] = ids.groupby([batch["a"], batch["b"]], sort=False).agg(",".join).to_numpy()
            yield pieces

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    flat = ends.select("node.a", "node.b", "conv_id")
    pieces = flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = pieces.mapInPandas(join_ids, "a bigint, b bigint, first bigint, ids string")
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return ordered.mapInPandas(digest, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for every different beginning of the conversations, the empty one included.

    ``conversations`` names further conversations that may have no turns; other
    columns are not read. Returns, for each node: ``conv_id``, the smallest
    conversation that begins with it; ``depth``, its turns; ``parent_conv_id``, the
    ``conv_id`` of the node one turn shorter (null for the empty one); ``n_convs``, the
    conversations that begin with it; ``n_children``; ``n_leaves``, the nodes without
    children in its subtree, itself included; ``saved_tokens``, the characters in the
    subtree that need not be read again because conversations share them;
    ``ends_sha256``, a digest of the conversations that end there.

    A null role or text counts as empty. A null turn number comes first; turns with
    one number are ordered by role and content, and repeated rows are turns of their
    own. Rows without a conversation id are left out. Without conversations there are
    no nodes.
    """
    said = [F.coalesce(col(c), F.lit("")) for c in (role, text)]
    hashes = [F.xxhash64(F.lit(seed), *said).alias(k) for seed, k in enumerate("ab")]
    heard = turns.where(col(conversation).isNotNull()).select(
        col(conversation).cast("bigint").alias("conv_id"), col(turn).alias("turn"), said[0].alias("role"), *hashes, F.length(said[1]).alias("size")
    )
    placed = numbered(heard, "conv_id", ["turn", "role", "a", "b"])
    steps = stored(placed.select("conv_id", "place", "size", *[F.xxhash64("place", k).alias(k) for k in "ab"]), "turns")
    lengths = steps.groupBy("conv_id").agg(F.max("place").alias("place"))
    longest = lengths.agg(F.max("place")).first()[0] or 0
    paths, *upper = in_bands(steps, longest)
    paths = stored(paths, "paths")
    upper = [stored(u.dropDuplicates(["node"]).select("node", "gate", "path"), "gates") for u in upper]

    everyone = steps.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(col(conversation).cast("bigint")).where(col(conversation).isNotNull()))
    everyone = everyone.distinct()
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("place").alias("depth"),
        F.count("*").alias("n_convs"),
        F.min("size").alias("size"),
        F.first("gate").alias("gate"),
        F.first("path").alias("path"),
    )
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.lit(0).alias("depth"), F.count("*").alias("n_convs"), F.lit(0).alias("size"))
    root = root.where("n_convs > 0").select(top().alias("node"), "*", F.lit(None).cast("struct<a:bigint,b:bigint>").alias("gate"))
    nodes = nodes.unionByName(root.withColumn("path", F.array("node")))
    above = F.when(F.size("path") > 1, F.element_at("path", -2)).otherwise(F.col("gate"))
    nodes = stored(nodes.withColumn("parent", above), "nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    weighed = nodes.select(
        "node",
        "gate",
        "path",
        (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    sums = subtree_sums(weighed, upper, ["n_leaves", "saved_tokens"])

    last = paths.join(lengths, ["conv_id", "place"], "left_semi").select("node", "conv_id")
    silent = everyone.join(lengths, "conv_id", "left_anti").select(top().alias("node"), "conv_id")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node")
        .join(digests(last.union(silent)), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

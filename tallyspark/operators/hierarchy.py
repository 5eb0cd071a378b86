"""Walking parent links (reporting lines, account trees).

Every round doubles the distance that is covered, so the number of Spark jobs grows
with the logarithm of the depth of the trees. Each round is stored in the shared
checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.session import stored


def _links(df: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Rows (``node``, ``up``) that name an existing row, and not themselves, as parent."""
    ids = df.select(col(id_column).alias("up")).distinct()
    links = df.select(col(id_column).alias("node"), col(parent_column).alias("up")).where("node <> up")
    return links.join(ids, "up", "left_semi").select("node", "up").distinct()


def _jumps(links: DataFrame) -> DataFrame:
    """Each node with the one twice as far up."""
    return links.join(links.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select("node", F.col("top").alias("up"))


def ancestors(
    df: DataFrame,
    id_column: str,
    parent_column: str,
    node_out: str = "node_id",
    ancestor_out: str = "ancestor_id",
    depth_out: str = "depth",
) -> DataFrame:
    """Every (node, ancestor, depth) pair reachable by following parent links.

    Depth 1 is the direct parent. A link is followed only when it names an
    existing row, so a null or unknown parent ends the chain (and is not
    listed). Should a chain come back to an id already on it, the walk
    stops before repeating it. Ids must be unique.
    """
    known = stored(_links(df, id_column, parent_column).withColumn("depth", F.lit(1)), "ancestors")
    far, step, before = known, 1, None
    while (live := far.count()) and live != before:
        # The way up to the farthest known ancestor, and on by all that is known of that one.
        onwards = known.select(F.col("node").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        found = far.drop("depth").join(onwards, "up").select("node", F.col("top").alias("up"), (F.col("more") + step).alias("depth"))
        found = stored(found, "ancestors")
        known, step, before = known.union(found), 2 * step, live
        far = found.where(F.col("depth") == step)
    if live:
        # No chain has ended in this round, so those that are left run in circles.
        circling = far.select("node").distinct()
        ended = known.join(circling, "node", "left_anti")
        round_, size = known.join(circling, "node", "left_semi"), None
        while True:
            nearest = round_.where("node <> up").groupBy("node", "up").agg(F.min("depth").alias("depth"))
            round_ = stored(nearest, "circles")
            if (now := round_.count()) == size:
                break
            size = now
            onwards = round_.select(F.col("node").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
            round_ = round_.union(round_.join(onwards, "up").select("node", "top", F.col("depth") + F.col("more")))
        known = ended.union(round_)
    return known.select(F.col("node").alias(node_out), F.col("up").alias(ancestor_out), F.col("depth").cast("int").alias(depth_out))


def _sums_below(own: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's ``n`` and ``total`` summed over itself and all below it, and the links that never end.

    The sums are right only if there are no such links.
    """
    sums, before = own, None
    while (live := links.count()) and live != before:
        gained = links.join(sums, "node").groupBy(F.col("up").alias("node")).agg(F.sum("n").alias("more"), F.sum("total").alias("extra"))
        sums = sums.join(gained, "node", "left").select(
            "node", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"), (F.col("total") + F.coalesce("extra", F.lit(0))).alias("total")
        )
        sums, links, before = stored(sums, "sums-below"), stored(_jumps(links), "jumps"), live
    return sums, links


def totals_below(df: DataFrame, id_column: str, parent_column: str, value_column: str) -> DataFrame:
    """For every row, how many others are below it by parent links, and the sum of their values.

    Returns ``node``, ``children`` (directly below), ``n`` and ``total``; null values add
    nothing. Rows whose links run in a circle are below each other, each counted once,
    and nobody is below themselves. Ids must be unique.
    """
    links = stored(_links(df, id_column, parent_column), "links")
    own = df.select(col(id_column).alias("node"), F.lit(1).cast("bigint").alias("n"), F.coalesce(col(value_column).cast("bigint"), F.lit(0)).alias("total"))
    sums, endless = _sums_below(own, links)
    if not endless.isEmpty():
        # Jumps lead into the circles, and in the end only to the nodes on them.
        size = None
        while (now := endless.select("up").distinct().count()) != size:
            endless, size = stored(_jumps(endless), "jumps"), now
        on_circle = endless.select(F.col("up").alias("node")).distinct()
        sums, _ = _sums_below(own, links.join(on_circle, "node", "left_anti"))
        # Each circle is named by its smallest member.
        around = stored(links.join(on_circle, "node", "left_semi").withColumn("least", F.least("node", "up")), "circles")
        names = None
        while (now := around.agg(F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()) != names:
            ahead = around.select(F.col("node").alias("up"), F.col("up").alias("top"), F.col("least").alias("other"))
            around = stored(around.join(ahead, "up").select("node", F.col("top").alias("up"), F.least("least", "other").alias("least")), "circles")
            names = now
        members = around.select("node", "least").join(sums, "node")
        circles = members.groupBy("least").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        sums = sums.join(on_circle, "node", "left_anti").union(members.select("node", "least").join(circles, "least").select("node", "n", "total"))
    children = links.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("children"))
    values = own.select("node", F.col("total").alias("own"))
    return sums.join(values, "node").join(children, "node", "left").select(
        "node", F.coalesce("children", F.lit(0)).alias("children"), (F.col("n") - 1).alias("n"), (F.col("total") - F.col("own")).alias("total")
    )

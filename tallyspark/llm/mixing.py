"""Interleave sources so that every stretch of the result keeps their target weights.

Each source is cut into blocks of equal size. With weight ``w``, its block ``k``
is released at time ``k / w`` and due at ``(k + 1) / w``; at each step the
released block that is due first is placed. No source is then ever a whole block
ahead of its target or behind it.

Weights are whole numbers, so the order of sources repeats after as many blocks
as the weights add up to. One such round is worked out, and Spark finds every
block's place from its number. When a source has no blocks left, the others go on
by their own weights in a new phase.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.sources.files import read_table

BLOCK_ROWS = 64
#: Rows of one source, about, that are numbered in one task.
RANGE_ROWS = 10_000
#: Sum that derived weights are scaled to, about.
TOTAL_WEIGHT = 200
#: Sources with a weight of their own when weights are derived; the rest share one.
NAMED_SOURCES = 100


class Phase(NamedTuple):
    """A stretch in which the same sources take turns."""

    start: int  # place of its first block
    blocks: int  # how many blocks it places
    first: dict[str, int]  # number of each source's first block in it
    turns: list[str]  # sources in the order of one round


def round_of(weights: dict[str, int]) -> list[str]:
    """The sources in the order in which their blocks are placed, until the order repeats."""
    total = sum(weights.values())
    waiting = [(0, s, 0) for s in sorted(weights)]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # due, source, block
    turns = []
    for now in range(total):
        while waiting and waiting[0][0] <= now:
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // weights[s]), s, k))
        _, s, k = heapq.heappop(ready)
        turns.append(s)
        heapq.heappush(waiting, ((k + 1) * total // weights[s], s, k + 1))
    return turns


def plan_phases(blocks: dict[str, int], weights: dict[str, int]) -> list[Phase]:
    """The phases that place all ``blocks`` of every source; each ends where a source runs out."""
    left = {s: n for s, n in blocks.items() if n}
    phases, place = [], 0
    while left:
        turns = round_of({s: weights[s] for s in left})
        whole = min(n // weights[s] for s, n in left.items())
        used = {s: whole * weights[s] for s in left}
        placed = whole * len(turns)
        for s in turns:  # the part of a round before a source is due that has none left
            if used[s] == left[s]:
                break
            used[s] += 1
            placed += 1
        phases.append(Phase(place, placed, {s: blocks[s] - n for s, n in left.items()}, turns))
        place += placed
        left = {s: n - used[s] for s, n in left.items() if n > used[s]}
    return phases


def mix(docs: DataFrame, weights: dict[str | None, int], source: str = "source", rest: int = 1, block: int = BLOCK_ROWS) -> DataFrame:
    """Add ``mix_group``, ``mix_block`` and ``mix_position``: every row's source, block and place in the mix.

    ``weights`` maps sources to positive whole numbers. All other sources, and
    rows without one, form one group, named by null. Its weight is that of the
    key None, or ``rest`` where there is none. No row
    is dropped or repeated. Positions are unique; the last block of a source
    may be short, which leaves gaps. Within a source rows are in the order of a
    hash of their content. A source may hold any share of the rows: it is
    numbered in ranges.
    """
    docs = docs.drop("mix_group", "mix_block", "mix_position")
    rest = weights.get(None, rest)
    weights = {s: w for s, w in weights.items() if s is not None}
    named = F.when(col(source).isin(list(weights)), F.concat(F.lit("="), col(source))) if weights else F.lit(None)
    whole = F.struct(*[col(c) for c in docs.columns]).alias("row")
    rows = docs.select(whole, F.coalesce(named, F.lit("")).alias("group"), F.xxhash64(*[col(c) for c in docs.columns]).alias("hash"))
    counts = {r["group"]: r["count"] for r in rows.groupBy("group").count().collect()}
    ranges = 1 + sum(counts.values()) // RANGE_ROWS
    rows = rows.withColumn("range", F.pmod("hash", F.lit(ranges)))
    ahead = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before")
    offsets = rows.groupBy("group", "range").count().select("group", "range", before)
    own = Window.partitionBy("group", "range").orderBy("hash")
    ranked = rows.join(offsets, ["group", "range"]).withColumn("rank", F.col("before") + F.row_number().over(own) - 1)

    all_weights = {"": rest} | {f"={s}": w for s, w in weights.items()}
    phases = plan_phases({g: -(-n // block) for g, n in counts.items()}, all_weights)
    number = F.floor(F.col("rank") / block)
    here = (F.col("group") == F.col("turn_group")) & (number >= F.col("first")) & (number < F.col("end"))
    k, places = number - F.col("first"), F.col("places")
    turn = F.element_at(places, (k % F.size(places) + 1).cast("int"))
    place = F.col("start") + F.floor(k / F.size(places)) * F.col("round") + turn
    return ranked.join(F.broadcast(_turns(docs.sparkSession, phases)), here).select(
        "row.*",
        F.when(F.col("group") != "", F.expr("substring(group, 2)")).alias("mix_group"),
        place.alias("mix_block"),
        (place * block + F.col("rank") % block).alias("mix_position"),
    )


def _turns(spark: SparkSession, phases: list[Phase]) -> DataFrame:
    """A row per phase and source: its blocks there and its places in a round.

    As the weights bound the number of sources and the length of a round, they
    bound the size of this table, whatever the size of the documents.
    """
    rows, end = [], {}
    for p in reversed(phases):
        for s, first in p.first.items():
            places = [k for k, turn in enumerate(p.turns) if turn == s]
            rows.append((s, first, end.get(s, 2**62), p.start, len(p.turns), places))
            end[s] = first
    return spark.createDataFrame(rows, "turn_group string, first bigint, end bigint, start bigint, round bigint, places array<int>")


def flattened_weights(docs: DataFrame, source: str = "source") -> dict[str | None, int]:
    """Weights by the square root of each source's size, so that large sources do not drown small ones.

    The largest NAMED_SOURCES sources get one each; where there are more, only
    those whose share is a whole weight at least. None has the sum of all
    others, among which rows are mixed evenly.
    """
    sizes = docs.groupBy(col(source).alias("source")).count().withColumn("root", F.sqrt("count"))
    whole = sizes.agg(F.count("*").alias("sources"), F.sum("root").alias("roots")).first()
    own = sizes.where("source is not null")
    if whole["sources"] > NAMED_SOURCES:
        own = own.where(F.col("root") * TOTAL_WEIGHT >= whole["roots"])
    largest = own.orderBy(F.desc("count"), "source").limit(NAMED_SOURCES).collect()
    total = sum(r["root"] for r in largest)
    others = whole["sources"] - len(largest)
    weights = {r["source"]: max(1, round(TOTAL_WEIGHT * r["root"] / (whole["roots"] if others else total))) for r in largest}
    if others:
        weights[None] = max(1, round(sum(weights.values()) * (whole["roots"] - total) / total)) if largest else 1
    return weights


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every stored document in a mix of all sources by flattened weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return mix(docs, flattened_weights(docs)).drop("n_chars")

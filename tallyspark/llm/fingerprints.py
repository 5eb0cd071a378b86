"""Document fingerprints by MinHash, and near copies found through them.

Each of ``HASHES`` universal hash functions keeps the smallest value it gives to
any shingle of a text. Two texts agree in a function with a probability equal to
the Jaccard similarity of their shingle sets, so the share of equal places
estimates it. Near copies are the pairs that agree in a whole band of places
and whose exact similarity then reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.llm.components import connected_components, links_in_buckets
from tallyspark.llm.words import hash_words, mix, shingles, slices
from tallyspark.session import arrow_batches, stored, stored_for_join

SHINGLE_WORDS = 5
HASHES = 128
#: Places in a band: of 128 places, pairs at similarity 0.8 share a band with probability 0.95, at 0.85 with 0.99.
BAND = 8
SIMILARITY = 0.8
#: Shingles of one bucket, and sets, that are compared at once.
BLOCK, BLOCK_TEXTS = 1_000_000, 2_000
#: Cells of up to so many members are compared together.
SMALL_CELL = 64
#: Values that members of cells may share, counted for every pair, when these are compared together.
SHARED_VALUES = 1 << 21

#: Bytes of text whose shingles a task holds at once, and texts that reach a Python worker together.
SLICE, BATCH_TEXTS = 1 << 18, 1_000

_HEX = 4  # digits per place
_MULTIPLY = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)
_ADD = mix(np.arange(2001, 3025, dtype=np.uint64))


def signatures(hashes: np.ndarray, text: np.ndarray, n_texts: int, n_hashes: int = HASHES, wide: bool = False) -> np.ndarray:
    """MinHash signatures (texts x hashes) of shingles grouped by text.

    A place has 16 bits, enough to compare signatures, or 64 where ``wide``, to
    look them up. A text without shingles has the largest value in every place.
    """
    kind = np.uint64 if wide else np.uint16
    out = np.full((n_texts, n_hashes), np.iinfo(kind).max, kind)
    if len(hashes):
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        own = text[first]
        for k in range(n_hashes):
            least = np.minimum.reduceat((hashes * _MULTIPLY[k] + _ADD[k]) >> np.uint64(16), first)
            out[own, k] = mix(least).astype(kind)
    return out


def fingerprint(text: Column, size: int = SHINGLE_WORDS, n_hashes: int = HASHES) -> Column:
    """The MinHash signature of a text column as hex digits, four a place.

    Equal texts have equal fingerprints. Null, empty and wordless texts have
    that of no shingles.
    """

    @F.pandas_udf("string")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series(hex_digits(text_signatures(texts, size, n_hashes)), dtype=object)

    return sign(text)


def text_signatures(texts: Iterable[str | None], size: int = SHINGLE_WORDS, n_hashes: int = HASHES) -> np.ndarray:
    """A signature per text, in 16-bit places. Null counts as empty."""
    done = [np.zeros((0, n_hashes), np.uint16)]
    for part in slices(texts, SLICE):
        hashes, text, _ = shingles(hash_words(part), len(part), size)
        done.append(signatures(hashes, text, len(part), n_hashes))
    return np.concatenate(done)


def hex_digits(places: np.ndarray) -> list[str]:
    """Each signature as hex digits, four a place."""
    digits, n = places.astype(">u2").tobytes().hex(), _HEX * places.shape[1]
    return [digits[k : k + n] for k in range(0, len(digits), n)]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal places of two fingerprints, 0 to 1: the estimated Jaccard similarity."""

    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        x, y = (np.frombuffer(bytes.fromhex("".join(s)), np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series((x == y).mean(axis=1))

    return share(a, b)


def jaccard_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join all members (bucket, id) of a bucket whose shingle sets are similar enough.

    ``sets`` holds the distinct ``shingles`` of each ``id``. Every pair that
    shares a bucket is compared exactly. Where sets may be large, ``members``
    tells their sizes as ``weight``.
    """
    least = F.lit(BLOCK // BLOCK_TEXTS)
    members = members.withColumn("weight", F.greatest("weight", least) if "weight" in members.columns else least)
    return links_in_buckets(members, lambda rows, cell: similar_pairs(rows["shingles"].tolist(), cell, similarity), BLOCK, sets)


def similar_pairs(sets: list[np.ndarray], cell: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of one cell whose sets have a Jaccard similarity of ``similarity`` or more. ``cell`` must be sorted.

    Cells are compared a few at a time, by the number of shared values that their members may have.
    """
    if not len(sets):
        return
    sizes = np.array([len(s) for s in sets], np.int64)
    cell = np.unique(cell, return_inverse=True)[1]
    costs = np.bincount(cell, sizes * np.minimum(np.bincount(cell)[cell], SMALL_CELL))
    part = ((np.cumsum(costs) - costs) // SHARED_VALUES)[cell]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sets)]
    for begin, end in zip(cuts, cuts[1:]):
        for a, b in _compare(sets[begin:end], sizes[begin:end], cell[begin:end] - cell[begin], costs[cell[begin:end]], similarity):
            yield a + begin, b + begin


def _compare(
    sets: list[np.ndarray], sizes: np.ndarray, cell: np.ndarray, costs: np.ndarray, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not sizes.sum():
        return
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.lexsort((owner, values, cell[owner]))
    owner, values = owner[order], values[order]
    large = (np.bincount(cell)[cell] > SMALL_CELL) | (costs > SHARED_VALUES)
    # Small cells, all at once: members that stand ``k`` places apart among those that share a value.
    small = ~large[owner]
    few, shared = owner[small], values[small]
    pairs = []
    for k in range(1, SMALL_CELL):
        same = (shared[k:] == shared[:-k]) & (cell[few[k:]] == cell[few[:-k]])
        if not same.any():
            break
        pairs.append(few[:-k][same] * len(sets) + few[k:][same])
    if pairs:
        pair, common = np.unique(np.concatenate(pairs), return_counts=True)
        a, b = pair // len(sets), pair % len(sets)
        near = common >= similarity * (sizes[a] + sizes[b] - common) - 1e-9
        yield a[near], b[near]
    # Large cells, member by member against all others.
    for c in np.unique(cell[large]):
        lo, hi = np.searchsorted(cell, [c, c + 1])
        begin, end = np.searchsorted(cell[owner], [c, c + 1])
        own_values, own_owner = values[begin:end], owner[begin:end] - lo
        for k in range(lo, hi - 1):
            left, right = np.searchsorted(own_values, sets[k], "left"), np.searchsorted(own_values, sets[k], "right")
            n = right - left
            at = np.repeat(left - (np.cumsum(n) - n), n) + np.arange(n.sum())
            common = np.bincount(own_owner[at], minlength=hi - lo)
            near = np.flatnonzero(common >= similarity * (sizes[lo:hi] + sizes[k] - common) - 1e-9) + lo
            yield np.full(len(near), k), near


def text_keys(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """What near copies are found by, from one reading of each text.

    ``id`` is a hash of all distinct shingles, equal for texts with equal sets;
    ``weight`` is their number; ``band0`` and so on hash a band of the signature each.
    """
    names = [f"band{k}" for k in range(HASHES // BAND)]
    factors = mix(np.arange(1, BAND // 4 + 1, dtype=np.uint64)) | np.uint64(1)

    @F.pandas_udf("id bigint, weight int, " + ", ".join(f"{name} bigint" for name in names))
    def keys(texts: pd.Series) -> pd.DataFrame:
        done = [pd.DataFrame(columns=["id", "weight", *names], dtype=np.int64)]
        for part in slices(texts, SLICE):
            hashes, owner, _ = shingles(hash_words(part), len(part), size)
            # Four places fill one 64-bit number.
            packed = signatures(hashes, owner, len(part)).view(np.uint64).reshape(len(part), len(names), -1)
            found = mix((packed * factors).sum(2, dtype=np.uint64) + np.arange(len(names), dtype=np.uint64)).view(np.int64)
            own = distinct_shingles(part, hashes, owner)
            ids = np.array([set_id(h) for h in own], np.uint64).view(np.int64)
            done.append(pd.DataFrame({"id": ids, "weight": [len(h) for h in own], **dict(zip(names, found.T))}))
        return pd.concat(done, ignore_index=True)

    return keys(text)


def near_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Each row's near copy with the smallest id, which may be the row itself.

    Bands of signatures are joined in Spark and pairs in a shared bucket are
    verified by their exact Jaccard similarity. Equal shingle sets are collapsed
    before. Returns ``doc_id``, ``near_id``. Texts without words, null ones included,
    are copies of each other. An id is null only where all ids of its group are.
    """
    rows = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    with arrow_batches(docs.sparkSession, BATCH_TEXTS):
        keyed = stored(rows.select("doc_id", text_keys(F.col("text")).alias("key")).select("doc_id", "key.*"), "text-keys")
    names = [c for c in keyed.columns if c.startswith("band")]
    sets = stored_for_join(keyed.groupBy("id").agg(F.min("doc_id").alias("least")), "shingle-sets")

    # Near copies share many buckets. Those with the same members count as one, so a pair is compared once.
    holds = (keyed["id"] == sets["id"]) & keyed["doc_id"].eqNullSafe(sets["least"])
    placed = keyed.join(sets, holds).select(keyed["id"], "least", "weight", F.explode(F.array(*names)).alias("at"))
    held = placed.groupBy("at").agg(F.min("id").alias("min"), F.max("id").alias("max"), F.bit_xor("id").alias("all"))
    shared = stored_for_join(held.where("min < max").select("at", F.xxhash64("min", "max", "all").alias("bucket")), "shared-buckets")
    members = stored(placed.join(shared, "at").select("bucket", "id", "least", "weight").distinct(), "collisions")

    # Only texts that share a bucket are cut into shingles again, where they are.
    wanted = stored_for_join(members.select(F.col("least").alias("holder")).distinct(), "holders")
    texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    shingled = texts.select(shingle_set(F.col("text")).alias("set")).select("set.*").dropDuplicates(["id"])
    with arrow_batches(docs.sparkSession, BATCH_TEXTS):
        roots = stored(connected_components(jaccard_links(members.select("bucket", "id", "weight"), shingled, similarity)), "near-sets")
    rooted = sets.join(roots, F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("root", "id").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("near_id")), "root").select("id", "near_id")
    return keyed.select("doc_id", "id").join(named, "id").select("doc_id", "near_id")


def shingle_set(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The ``id`` of :func:`text_keys` and the distinct ``shingles`` as 32-bit hashes, sorted; none without words."""

    @F.pandas_udf("id bigint, shingles array<int>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        ids, out = [], []
        for part in slices(texts, SLICE):
            for own in distinct_shingles(part, *shingles(hash_words(part), len(part), size)[:2]):
                ids.append(set_id(own))
                out.append(np.unique((own >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        return pd.DataFrame({"id": np.array(ids, np.uint64).view(np.int64), "shingles": pd.Series(out, dtype=object)})

    return sets(text)


def distinct_shingles(texts: list[bytes], hashes: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """The distinct hashes of each text."""
    return [np.unique(own) for own in np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts))))]


def set_id(hashes: np.ndarray) -> np.uint64:
    """One hash of a set of hashes."""
    return mix(mix(hashes).sum(dtype=np.uint64, keepdims=True))[0]

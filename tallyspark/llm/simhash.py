"""Near copies of documents by SimHash, compared bit plane by bit plane.

A fingerprint has 64 bits; a bit is set when over half of the text's shingle
hashes set it. Texts whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked texts form a component.

Two fingerprints within ``max_bits`` share at least two of ``max_bits + 2``
pieces, so each fingerprint joins one bucket per pair of pieces and only
buckets are compared. Inside a bucket, 64 fingerprints share one machine word
per bit position; a carry-save counter adds up their differences from another
fingerprint for all 64 at once, and a word is dropped as soon as all 64 have
too many. Equal fingerprints are collapsed first, so a text copied a million
times costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col, fresh_name
from tallyspark.llm.components import connected_components, links_in_buckets
from tallyspark.session import stored
from tallyspark.sources.files import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints of one bucket that are compared in one task.
BLOCK = 20_000
#: Pairs of a fingerprint and a word of 64 others that are compared at once.
PAIRS = 1 << 18

_BITS = 64
_ONE = np.uint64(1)


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero for null and for a text without words.

    Words are separated by ASCII white space and compared with ASCII letters
    in lower case. A text of fewer than ``size`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[k:] for k in range(size))) if len(words) > size else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), np.uint64)
    counts = np.zeros(_BITS, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo : lo + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of ``text`` as a bigint that holds its 64 bits."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, size) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out, fingerprints(col(text)))


def near_pairs(prints: np.ndarray, bucket: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of one bucket that differ in at most ``max_bits`` bits.

    ``bucket`` must be sorted. Members of a bucket fill words of 64 lanes;
    ``planes[p][w]`` holds bit ``p`` of the 64 fingerprints of word ``w``.
    """
    n = len(prints)
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(begins, n))
    words = -(-sizes // _BITS)
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(begins)), sizes)
    place = np.arange(n) - begins[group]
    word, lane = first_word[group] + place // _BITS, (place % _BITS).astype(np.uint64)
    n_words = int(words.sum())
    planes = np.zeros((_BITS, n_words), np.uint64)
    for p in range(_BITS):
        np.bitwise_or.at(planes[p], word, ((prints >> np.uint64(p)) & _ONE) << lane)
    filled = np.zeros(n_words, np.uint64)
    np.bitwise_or.at(filled, word, _ONE << lane)
    starts = np.zeros(n_words, np.int64)
    np.minimum.at(starts := starts + n, word, np.arange(n))

    # A fingerprint meets its own word and the later words of its bucket.
    meets = first_word[group] + words[group] - word
    done = np.cumsum(meets)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(done, (done[lo - 1] if lo else 0) + PAIRS, "right")))
        own = np.repeat(np.arange(lo, hi), meets[lo:hi])
        other = np.arange(len(own)) - np.repeat(np.cumsum(meets[lo:hi]) - meets[lo:hi], meets[lo:hi]) + word[own]
        far = ~filled[other]
        count = [np.zeros(len(own), np.uint64) for _ in range(max_bits.bit_length())]
        for p in range(_BITS):
            carry = planes[p][other] ^ -((prints[own] >> np.uint64(p)) & _ONE)
            for k, digit in enumerate(count):
                count[k], carry = digit ^ carry, digit & carry
            far |= carry
            if p % 8 == 7:
                far |= _above(count, max_bits)
                alive = far != ~np.uint64(0)
                if not alive.all():
                    own, other, far, count = own[alive], other[alive], far[alive], [d[alive] for d in count]
        near = ~far
        for k in np.flatnonzero(np.bitwise_or.reduce(near) >> np.arange(_BITS, dtype=np.uint64) & _ONE):
            hit = np.flatnonzero((near >> np.uint64(k)) & _ONE)
            a, b = own[hit], starts[other[hit]] + k
            yield a[a < b], b[a < b]
        lo = hi


def _above(count: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose binary counter stands above ``limit``."""
    above, equal = np.zeros_like(count[0]), ~np.zeros_like(count[0])
    for k in reversed(range(len(count))):
        if limit >> k & 1:
            equal &= count[k]
        else:
            above |= equal & count[k]
            equal &= ~count[k]
    return above


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints in ``id``.
    """
    pieces = max_bits + 2
    width = -(-_BITS // pieces)
    piece = [F.shiftrightunsigned("id", k * width).bitwiseAND((1 << width) - 1) for k in range(pieces)]
    buckets = [F.xxhash64(F.lit(k), piece[i], piece[j]) for k, (i, j) in enumerate(combinations(range(pieces), 2))]
    members = prints.select("id", F.explode(F.array(*buckets)).alias("bucket"))
    return links_in_buckets(members, lambda rows, cell: near_pairs(rows["id"].to_numpy(np.int64).view(np.uint64), cell, max_bits), block)


def _rooted(docs: DataFrame, doc_id: str, text: str, size: int, max_bits: int, extra: list[str]) -> DataFrame:
    """Every row's id, extra columns, fingerprint and component, named by a fingerprint and by its smallest id."""
    rows = docs.select(col(doc_id).alias("doc_id"), *extra, col(text).alias("text"))
    prints = stored(with_fingerprint(rows, size=size).drop("text"), "fingerprints")
    groups = prints.groupBy(F.col("fingerprint").alias("id")).agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(groups.select("id"), max_bits))
    rooted = groups.join(roots, F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("root", "id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("id", "root", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("id")).drop("id")


def components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's fingerprint and the smallest id of its component.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    one row per input row. Null and wordless texts have fingerprint zero and are
    linked like any other. ``component_id`` is null only where all ids of the
    component are. An empty table gives no rows.
    """
    return _rooted(docs, doc_id, text, size, max_bits, []).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep one row of each component, with all its columns: that with the smallest id.

    Rows without an id come last. Among rows of one id a hash of the whole row
    decides, so the choice does not depend on the run.
    """
    row, rank, kept_row, kept_id = (fresh_name(docs.columns, n) for n in ("row", "rank", "kept_row", "kept_id"))
    marked = docs.withColumn(row, F.xxhash64(*[col(c) for c in docs.columns]))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = _rooted(marked, doc_id, text, size, max_bits, [row]).groupBy("root").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.doc_id").alias(kept_id), F.col(f"first.{row}").alias(kept_row))
    same = (F.col(row) == F.col(kept_row)) & col(doc_id).eqNullSafe(F.col(kept_id))
    twins = Window.partitionBy(row, col(doc_id)).orderBy(row)
    return marked.join(kept, same, "left_semi").withColumn(rank, F.row_number().over(twins)).where(F.col(rank) == 1).drop(row, rank)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every stored document."""
    return components(read_table(spark, data_dir, "documents"))

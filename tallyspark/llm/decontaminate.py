"""Benchmark passages inside documents, by a prefix-filtered set join.

An item's windows are its runs of ``window`` consecutive words; an item of
fewer words is one window. A document is contaminated where a window occurs
word for word.

All shingles of a window must occur for the window to occur, so looking for one
of them is enough. Shingles are ordered by how often they occur in all
documents, and the rarest of each window is its prefix: documents are joined
with the prefixes only. A match fixes where the window would have to begin,
positions outside the document are dropped, and the rest are compared word for
word.

The benchmark is the stated query set. It goes to the executors in blocks of a
fixed size, one after another, so a benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import col, fresh_name
from tallyspark.llm.words import split_words
from tallyspark.session import stored
from tallyspark.sources.files import read_table

WINDOW_WORDS = 10
#: Words in a shingle, or all words of a shorter window.
SHINGLE_WORDS = 3
#: Characters of benchmark text that are sent to the executors at once.
BLOCK_CHARS = 16_000_000

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


class Windows(NamedTuple):
    """The different windows of a block of items, with words as numbers from 1."""

    word: dict[bytes, int]
    by_length: dict[int, np.ndarray]  # length -> windows x words
    items: dict[int, list[list[str]]]  # length -> ids of the items that hold each window


class Prefixes(NamedTuple):
    """Per window length: the sorted rarest shingles, with their window and place in it."""

    key: np.ndarray
    window: np.ndarray
    place: np.ndarray


def cut_windows(items: list[tuple[str | None, str | None]], size: int) -> Windows:
    """All different windows of the items. An item without words has none; a null id counts as an empty one."""
    word: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        ids = [word.setdefault(w, len(word) + 1) for w in split_words(text)]
        for k in range(max(1, len(ids) - size + 1) if ids else 0):
            found.setdefault(tuple(ids[k : k + size]), set()).add(item_id or "")
    lengths = {len(w) for w in found}
    return Windows(
        word,
        {n: np.array([w for w in found if len(w) == n], np.int64) for n in lengths},
        {n: [sorted(ids) for w, ids in found.items() if len(w) == n] for n in lengths},
    )


def _shingle_keys(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """One number per run of ``size`` words along the last axis; zero where a word is none of the benchmark's."""
    n = max(0, words.shape[-1] - size + 1)
    keys, known = np.zeros((*words.shape[:-1], n), np.int64), np.ones((*words.shape[:-1], n), bool)
    for k in range(size):
        part = words[..., k : k + n]
        keys = keys * base + part
        known &= part > 0
    return np.where(known, keys, 0)


def _numbers(text: str | None, word: dict[bytes, int]) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(word.get, words, repeat(0)), np.int64, len(words))


def count_shingles(texts: DataFrame, windows: Windows) -> dict[int, dict[int, int]]:
    """How often every shingle of the windows occurs in all texts, by shingle size.

    Tasks return one row per shingle they saw, at most as many as the block has.
    """
    spark = texts.sparkSession
    base = len(windows.word) + 1
    keys: dict[int, np.ndarray] = {}
    for n, w in windows.by_length.items():
        size = min(n, SHINGLE_WORDS)
        keys[size] = np.union1d(keys.get(size, np.zeros(0, np.int64)), _shingle_keys(w, size, base))
    sent = spark.sparkContext.broadcast((windows.word, keys))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word, keys = sent.value
        seen = {size: np.zeros(len(k), np.int64) for size, k in keys.items()}
        for batch in batches:
            for text in batch["text"]:
                numbers = _numbers(text, word)
                for size, k in keys.items():
                    own = _shingle_keys(numbers, size, base)
                    own = own[own > 0]
                    at = np.minimum(np.searchsorted(k, own), len(k) - 1)
                    np.add.at(seen[size], at[k[at] == own], 1)
        for size, n in seen.items():
            hit = np.flatnonzero(n)
            yield pd.DataFrame({"size": size, "key": keys[size][hit], "n": n[hit]})

    rows = texts.mapInPandas(count, "size int, key bigint, n bigint").groupBy("size", "key").agg(F.sum("n").alias("n")).collect()
    counts: dict[int, dict[int, int]] = {size: {} for size in keys}
    for r in rows:
        counts[r["size"]][r["key"]] = r["n"]
    return counts


def rarest_shingles(windows: Windows, counts: dict[int, dict[int, int]]) -> dict[int, Prefixes]:
    """The prefix of every window: its shingle that documents hold least often."""
    prefixes = {}
    for n, w in windows.by_length.items():
        size = min(n, SHINGLE_WORDS)
        keys = _shingle_keys(w, size, len(windows.word) + 1)
        often = np.vectorize(lambda k, c=counts[size]: c.get(k, 0), otypes=[np.int64])(keys)
        place = often.argmin(axis=1)
        key = keys[np.arange(len(w)), place]
        order = np.argsort(key, kind="stable")
        prefixes[n] = Prefixes(key[order], order, place[order])
    return prefixes


def occurrences(numbers: np.ndarray, windows: Windows, prefixes: dict[int, Prefixes]) -> Iterator[tuple[int, int, int]]:
    """Each occurrence of a window in a text, as (length, window, first word)."""
    for n, prefix in prefixes.items():
        if n > len(numbers):
            continue
        own = _shingle_keys(numbers, min(n, SHINGLE_WORDS), len(windows.word) + 1)
        at = np.flatnonzero(own)
        lo, hi = np.searchsorted(prefix.key, own[at], "left"), np.searchsorted(prefix.key, own[at], "right")
        at, lo, hi = at[hi > lo], lo[hi > lo], hi[hi > lo]
        while len(at):  # one prefix entry of each position at a time
            window, start = prefix.window[lo], at - prefix.place[lo]
            fits = (start >= 0) & (start + n <= len(numbers))
            window, start = window[fits], start[fits]
            same = (numbers[start[:, None] + np.arange(n)] == windows.by_length[n][window]).all(axis=1)
            yield from zip(repeat(n), window[same].tolist(), start[same].tolist())
            lo = lo + 1
            at, lo, hi = at[lo < hi], lo[lo < hi], hi[lo < hi]


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def with_benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    out: str = "benchmark_hits",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add to every row what it holds of the benchmark: a struct ``out``.

    ``n_words`` counts the text's words (0 for null), ``spans`` lists the hit
    runs of words (start, end exclusive), joined where they touch, and
    ``items`` the ids, as strings, of all items with an occurring window,
    sorted and each once. All columns and all rows of ``docs`` stay. Without
    items, or where items have no words, nothing is hit. A column of ``docs``
    that has the name ``out`` is replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == out.lower() != text.lower()])
    sized = items.select(col(item_id).cast("string").alias("id"), col(item_text).alias("text"))
    chars = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    for k in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        docs = _with_block(docs, cut_windows([(r["id"], r["text"]) for r in part], window), text, out)
        if k + 1 < blocks:
            docs = stored(docs, "benchmark-hits")
    return docs


def _with_block(docs: DataFrame, windows: Windows, text: str, out: str) -> DataFrame:
    counts = count_shingles(docs.select(col(text).alias("text")), windows) if windows.word else {}
    sent = docs.sparkSession.sparkContext.broadcast((windows, rarest_shingles(windows, counts)))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        windows, prefixes = sent.value
        rows = []
        for text, spans, items in zip(texts, before["spans"], before["items"]):
            numbers = _numbers(text, windows.word)
            spans, items = [(s["start"], s["end"]) for s in (spans if spans is not None else [])], set(items if items is not None else [])
            for n, w, start in occurrences(numbers, windows, prefixes):
                spans.append((start, start + n))
                items.update(windows.items[n][w])
            rows.append((len(numbers), _merge(spans), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    before = col(out) if out in docs.columns else F.lit(None).cast(FOUND)
    return docs.withColumn(out, find(col(text), before))


def is_contaminated(hits: Column) -> Column:
    """Whether a row with these hits holds any window of the benchmark."""
    return F.size(hits["spans"]) > 0


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, unchanged."""
    hits = fresh_name(docs.columns, "hits")
    return with_benchmark_hits(docs, items, text, hits).where(~is_contaminated(F.col(hits))).drop(hits)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: its words, those that repeat the benchmark, and a digest of the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = F.col("hits")
    n_hit = F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), out="hits").select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )

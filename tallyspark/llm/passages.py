"""Passages that several documents share, by MinHash banding of paragraphs.

Shared passages start anywhere in a text, so its own line breaks are no help. A
paragraph here is ``PARAGRAPH_WORDS`` words from an anchor, and anchors are
chosen by content: of every ``ANCHOR_WORDS`` neighbouring places the one with
the smallest hash. Two documents that share a passage therefore cut the same
paragraphs from it: at least one from any passage of ``REACH`` words. A shorter
text is also a paragraph as a whole.

Equal paragraphs are collapsed first. The rest are joined where a band of their
MinHash signatures collides, verified by exact Jaccard similarity, and grouped
into connected components. All but the first occurrence of a component can go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.llm.components import connected_components
from tallyspark.llm.fingerprints import SHINGLE_WORDS, SIMILARITY, jaccard_links, signatures
from tallyspark.llm.words import Words, hash_words, mix, slices
from tallyspark.session import stored
from tallyspark.sources.files import read_table

PARAGRAPH_WORDS = 26
ANCHOR_WORDS = 26
#: Words from which on a passage surely holds a paragraph.
REACH = PARAGRAPH_WORDS + ANCHOR_WORDS - 1
#: A text of fewer words is so like a paragraph inside it that it needs none besides itself.
PARTED_WORDS = 32
#: Bands of a signature and places in each: pairs at similarity 0.8 collide with probability 0.95 per paragraph.
BANDS, PLACES = 3, 2

_WEIGHTS = mix(np.arange(1, REACH, dtype=np.uint64)) | np.uint64(1)


def _windows(values: np.ndarray, size: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, size)


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The paragraphs of all texts: their first words and their numbers of words.

    A text of fewer than REACH words is one as a whole. If it has PARTED_WORDS or
    more, it also has the one that a longer text with the same words would have.
    """
    h, text = words.hashes, words.text
    counts = np.bincount(text)
    firsts = np.cumsum(counts) - counts
    short = (counts > 0) & (counts < REACH)
    places = _starts(text, PARAGRAPH_WORDS)
    # Where no paragraph can begin, the order is last.
    order = np.full(len(h) + ANCHOR_WORDS, np.iinfo(np.uint64).max)
    order[places] = mix(h[places] ^ (h[places + 1] << np.uint64(1)) ^ (h[places + 2] << np.uint64(2)))
    starts = np.concatenate([_starts(text, REACH), firsts[short & (counts >= PARTED_WORDS)]])
    at = np.unique(starts + _windows(order, ANCHOR_WORDS)[starts].argmin(axis=1))
    return np.concatenate([at, firsts[short]]), np.concatenate([np.full(len(at), PARAGRAPH_WORDS), counts[short]])


def _starts(text: np.ndarray, size: int) -> np.ndarray:
    """Words that ``size - 1`` more words of the same text follow."""
    n = max(0, len(text) - size + 1)
    return np.flatnonzero(text[:n] == text[size - 1 : size - 1 + n])


def paragraph_shingles(words: Words, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the paragraphs of ``size`` words from ``at``: a hash of all their words, their shingles in a row and the paragraph of each.

    A paragraph of fewer than SHINGLE_WORDS words has one shingle of all its words.
    """
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, word = _ranges(size)
    content = mix(np.add.reduceat(words.hashes[np.repeat(at, size) + word] * _WEIGHTS[word], np.cumsum(size) - size))
    following = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    every = mix(sum(following[k : k + len(words.hashes)] * _WEIGHTS[k] for k in range(SHINGLE_WORDS)))
    owner, k = _ranges(np.maximum(size - SHINGLE_WORDS + 1, 1))
    parts = np.where(size[owner] < SHINGLE_WORDS, content[owner], every[at[owner] + k])
    return content.view(np.int64), parts, owner


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` members of each group, in a row: the group and the position in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def paragraphs(docs: DataFrame) -> DataFrame:
    """All paragraphs of ``docs`` (doc_id, text): place, content hash and bands, with a row for every place."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                words = hash_words(part)
                at, size = anchors(words)
                content, parts, owner = paragraph_shingles(words, at, size)
                places = signatures(parts, owner, len(at), BANDS * PLACES, wide=True)
                rows = {"doc_id": batch["doc_id"].iloc[done + words.text[at]].array, "start": words.start[at], "end": words.end[at + size - 1], "content": content}
                for k in range(BANDS):
                    band = sum(places[:, k * PLACES + p] * _WEIGHTS[p] for p in range(PLACES))
                    rows[f"band{k}"] = mix(band + np.uint64(k)).view(np.int64)
                yield pd.DataFrame(rows)
                done += len(part)

    schema = "doc_id bigint, start int, end int, content bigint, " + ", ".join(f"band{k} bigint" for k in range(BANDS))
    return docs.mapInPandas(cut, schema)


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the ``wanted`` contents, cut again from the document that holds each."""
    lists = wanted.groupBy(F.col("doc_id").alias("holder")).agg(F.collect_list("content").alias("contents"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, contents in zip(batch["text"], batch["contents"]):
                words = hash_words([(text or "").encode()])
                content, parts, owner = paragraph_shingles(words, *anchors(words))
                content, first = np.unique(content, return_index=True)
                own = np.isin(content, contents)
                begin, end = (np.searchsorted(owner, first[own], side) for side in ("left", "right"))
                yield pd.DataFrame({"id": content[own], "shingles": [np.unique(parts[b:e].view(np.int64)) for b, e in zip(begin, end)]})

    holders = docs.join(lists, F.col("doc_id").eqNullSafe(F.col("holder"))).select("text", "contents")
    return holders.mapInPandas(cut, "id bigint, shingles array<bigint>").dropDuplicates(["id"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Every place of each paragraph that occurs in more than one document, repeats in one text included.

    Returns ``doc_id``, ``start`` and ``end`` (code points, end exclusive),
    ``passage_id`` (equal for all occurrences), ``first_doc_id`` (smallest id
    that holds it) and ``removable`` (false for the first occurrence). Documents
    that share no passage and texts without words, null ones included, have no
    rows. Rows with one id are one document.
    """
    docs = docs.select(col(doc_id).cast("bigint").alias("doc_id"), col(text).alias("text"))
    cut = stored(paragraphs(docs), "paragraphs")
    bands = [f"band{k}" for k in range(BANDS)]
    contents = cut.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"), *[F.first(b).alias(b) for b in bands])

    bucket = Window.partitionBy("bucket")
    # Neighbouring paragraphs overlap, so those of the same documents often collide; they need no comparison.
    members = contents.select("content", F.struct("doc_id", "last_id").alias("held"), F.explode(F.array(*bands)).alias("bucket"))
    across = members.withColumns({"least": F.min("held").over(bucket), "most": F.max("held").over(bucket)}).where("least <> most")
    members = stored(across.select("bucket", "content", "held.doc_id"), "collisions")
    shingles = _shingles_of(docs, members.select("doc_id", "content").distinct())
    links = jaccard_links(members.select("bucket", F.col("content").alias("id")), shingles, similarity)
    roots = stored(connected_components(links), "passages")

    # A paragraph that stands alone has no name: neither another document nor a similar paragraph holds it.
    names = contents.join(roots, F.col("content") == F.col("node"), "left").where("node is not null or doc_id <> last_id")
    names = names.select(F.col("content").alias("named"), F.coalesce("root", "content").alias("passage_id"))
    found = cut.join(names, F.col("content") == F.col("named")).select("doc_id", "start", "end", "passage_id")
    first = found.groupBy("passage_id").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last_id"))
    shared = first.where("first.doc_id <> last_id").select(F.col("passage_id").alias("shared_id"), "first")
    return found.join(shared, F.col("passage_id") == F.col("shared_id")).select(
        "doc_id",
        "start",
        "end",
        "passage_id",
        F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "start") != F.col("first")).alias("removable"),
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that stored documents share, with every place where they occur."""
    return repeated_passages(read_table(spark, data_dir, "documents"))

"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of ``ORDER`` characters. A
text gets the language whose model needs the fewest bits per character, and is
rejected where even that model needs more than texts of its language do.

Characters are letters in lower case; everything between them counts as one
space. A run of ``ORDER`` characters is packed into one 64-bit number, 16 bits
each, so the tables of a model are sorted arrays that numpy searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.llm.folds import held_out
from tallyspark.sources.files import read_table

ORDER = 4
#: Runs of characters that all models keep together, the most frequent of each language first; rarer ones are backed off.
MAX_GRAMS = 2_000_000
#: Labelled texts, about, on which the usual cost of each language is measured.
CALIBRATION_ROWS = 5_000
#: Standard deviations above a language's usual cost at which a text is rejected.
REJECT_AT = 4.0
UNKNOWN = "und"

_DISCOUNT = 0.75
_CHAR_BITS = 16
#: Characters that are turned into arrays together.
_SLICE = 1 << 20
#: A longer text is no surer evidence than this many independent characters.
_EVIDENCE = 40


class Level(NamedTuple):
    """The runs of one length: discounted probabilities, and what is left for shorter runs."""

    grams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


class Models(NamedTuple):
    languages: list[str]
    levels: list[list[Level]]  # by language, shortest runs first
    usual: dict[str, float]  # bits per character up to which a text is accepted


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(text: str | None) -> np.ndarray:
    """The text's letters as 16-bit codes, with 0 for each gap, at the end and ``ORDER - 1`` times before. Empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], (codes ^ (codes >> 16)) & 0xFFFF, 0).astype(np.uint64)
    if not codes.any():
        return codes[:0]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[1:][(codes[1:] != 0) | (codes[:-1] != 0)]
    return np.concatenate([np.zeros(ORDER - 1, np.uint64), codes])


def _grams(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of all texts, and how many each has."""
    sizes = np.array([max(0, len(t) - ORDER + 1) for t in texts])
    if not sizes.sum():
        return np.zeros(0, np.uint64), sizes
    codes = np.concatenate(texts)
    packed = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        packed = packed << np.uint64(_CHAR_BITS) | codes[k : k + len(packed)]
    ends = np.cumsum([len(t) for t in texts])
    whole = np.ones(len(codes), bool)
    for k in range(1, ORDER):
        whole[ends[ends >= k] - k] = False
    return packed[whole[: len(packed)]], sizes


def _slices(texts: pd.Series) -> Iterator[list[np.ndarray]]:
    part, size = [], 0
    for t in texts:
        part.append(characters(t))
        size += len(part[-1])
        if size >= _SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_grams(samples: DataFrame) -> DataFrame:
    """How often each run of characters occurs in each language, over all of ``samples`` (lang, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for part in _slices(rows["text"]):
                    grams, n = np.unique(_grams(part)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    return samples.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The tables of one interpolated Kneser-Ney model from its longest runs.

    Shorter runs count in how many different characters come before them, not
    how often they occur.
    """
    levels = []
    for n in range(ORDER, 0, -1):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        contexts, at = np.unique(grams >> np.uint64(_CHAR_BITS), return_inverse=True)
        total = np.bincount(at, counts)
        levels.append(Level(grams, ((counts - _DISCOUNT) / total[at]), contexts, _DISCOUNT * np.bincount(at) / total))
        grams, counts = np.unique(grams & np.uint64((1 << _CHAR_BITS * (n - 1)) - 1), return_counts=True)
    return levels[::-1]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def bits(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """What each run's last character costs after the ones before it, in bits."""
    p = np.full(len(grams), 2.0**-_CHAR_BITS)
    for n, level in enumerate(levels, 1):
        own = grams & np.uint64((1 << _CHAR_BITS * n) - 1)
        p = _find(level.grams, level.share, own, 0.0) + _find(level.contexts, level.left, own >> np.uint64(_CHAR_BITS), 1.0) * p
    return -np.log2(p)


def costs(models: Models, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each text under each model, and the characters counted."""
    rows, counted = [np.zeros((0, len(models.languages)))], [np.zeros(0, np.int64)]
    for part in _slices(texts):
        grams, sizes = _grams(part)
        at, different = pd.factorize(grams)
        own = np.repeat(np.arange(len(part)), sizes)
        each = [np.bincount(own, bits(levels, different)[at], len(part)) for levels in models.levels]
        rows.append(np.stack(each, axis=1) / np.maximum(sizes, 1)[:, None])
        counted.append(sizes)
    return np.concatenate(rows), np.concatenate(counted)


def identify(models: Models, texts: pd.Series) -> pd.DataFrame:
    """``lang``, ``score`` and ``accepted`` of each text."""
    if not models.languages:
        return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
    cost, n = costs(models, texts)
    best = cost.argmin(axis=1)
    least = cost[np.arange(len(cost)), best]
    score = 1 / np.exp2((least[:, None] - cost) * np.minimum(n, _EVIDENCE)[:, None]).sum(axis=1)
    lang = np.array([*models.languages, UNKNOWN], object)[np.where(n > 0, best, len(models.languages))]
    usual = np.array([models.usual.get(x, np.inf) for x in lang])
    return pd.DataFrame({"lang": lang, "score": np.where(n > 0, score, 0.0), "accepted": (n > 0) & (least <= usual)})


def learn(samples: DataFrame, text: str = "text", lang: str = "lang") -> Models:
    """Fit one model per language on all rows that have a text and a language."""
    rows = samples.select(col(text).alias("text"), col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = count_grams(rows)
    share = F.col("n") / F.col("total")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").orderBy(share.desc(), "lang", "gram").limit(MAX_GRAMS).select("lang", "gram", "n").toPandas()
    groups = {x: g for x, g in kept.groupby("lang")}
    levels = [build_levels(g["gram"].to_numpy().view(np.uint64), g["n"].to_numpy(float)) for g in groups.values()]
    models = Models(list(groups), levels, {})
    every = max(1, rows.count() // CALIBRATION_ROWS)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    sent = sample.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cost, n = costs(sent.value, batch["text"])
            at = batch["lang"].map({x: k for k, x in enumerate(sent.value.languages)}).fillna(-1).to_numpy(int)
            known = (n > 0) & (at >= 0)
            yield pd.DataFrame({"lang": batch["lang"].to_numpy()[known], "cost": cost[known, at[known]]})

    usual = sample.mapInPandas(measure, "lang string, cost double").groupBy("lang").agg(F.avg("cost").alias("mean"), F.stddev_pop("cost").alias("sd"))
    return models._replace(usual={r["lang"]: r["mean"] + REJECT_AT * r["sd"] for r in usual.collect()})


def with_language(docs: DataFrame, models: Models, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct ``out`` of ``lang``, ``score`` (0 to 1) and ``accepted``.

    A null text and one without letters are ``und`` with score 0 and rejected,
    and so is every text where no language was learned. All rows and columns stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("struct<lang:string,score:double,accepted:boolean>")
    def name(texts: pd.Series) -> pd.DataFrame:
        return identify(sent.value, texts)

    return docs.withColumn(out, name(col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"))
    models = learn(docs.where(~out))
    return with_language(docs.select("doc_id", "text"), models).select(
        "doc_id",
        out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )

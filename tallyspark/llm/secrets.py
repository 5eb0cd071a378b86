"""Secrets in text: known forms by pattern, other random strings by Markov models.

Two models of character pairs are trained from labelled strings, one from
secrets and one from ordinary words and identifiers. A long run of key
characters that no pattern covers is a secret where the first model explains it
clearly better than the second. Only words too short to be such a secret count
as ordinary, so a table's own unlabelled secrets do not hide each other.

All positions are code points, with the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import col
from tallyspark.sources.files import read_table

# Kinds of known secrets in report order: pattern, its group that is measured, and the least length of that group.
KINDS = {
    "assign": (
        re.compile(
            r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
#: A text without any of these holds no assignment of a secret.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
#: Characters of keys; a shorter run of them than LEAST_RANDOM is never tested.
_KEY_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RANDOM = 20
_RUN = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_=-]{20,}(?![^\W_])")
_WORD = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_=-]{6,}(?![^\W_])")
#: Documents, at most, from which labelled strings are taken.
SAMPLE_ROWS = 10_000
#: Strings of each label, at most, that are taken from one document.
SAMPLE_STRINGS = 20
#: Bits per character by which the model of secrets must be the better one.
MARGIN = 0.5
#: Share of each model that is spread evenly, so that a few unseen pairs, as around the signs in a name, decide nothing.
_EVEN = 0.01
#: Pairs that the chance of the second character alone stands for, after each first one.
_BACKOFF = 10
#: A string of fewer different characters is a ruled line or the like, not random.
_LEAST_DIFFERENT = 6

_INDEX = np.full(128, 0, np.int64)
_INDEX[[ord(c) for c in _KEY_CHARS]] = np.arange(1, len(_KEY_CHARS) + 1)


class Span(NamedTuple):
    start: int
    kind: str
    end: int


class RandomModel(NamedTuple):
    """Bits by which each character pair is likelier in secrets."""

    ratio: np.ndarray

    def score(self, string: str) -> float:
        """Mean log-likelihood ratio per character, in bits."""
        return float(self.ratio[_pairs(string)].mean())


def _pairs(string: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _INDEX[np.frombuffer(string.encode("ascii", "replace"), np.uint8) & 127]
    return np.concatenate([[0], codes[:-1]]), codes


def _names_secret(text: str) -> bool:
    lowered = text.lower()
    return any(name in lowered for name in _NAMES)


def known_secrets(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that are long enough, by start and kind."""
    spans = []
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not _names_secret(text):
            continue
        if kind == "access" and "AKIA" not in text:
            continue
        spans += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return _ordered(spans)


def _ordered(spans: Iterable[Span]) -> list[Span]:
    rank = {kind: k for k, kind in enumerate([*KINDS, RANDOM])}
    return sorted(spans, key=lambda s: (s.start, rank[s.kind]))


def train(strings: pd.DataFrame) -> RandomModel | None:
    """Fit the two models to ``string`` and ``secret`` (boolean). None unless both labels occur."""
    if strings["secret"].nunique() < 2:
        return None
    chance = []
    for label in (True, False):
        pairs = np.zeros((len(_KEY_CHARS) + 1,) * 2)
        for s in strings.loc[strings["secret"] == label, "string"]:
            np.add.at(pairs, _pairs(s), 1)
        # After an unseen character a secret may go on with any other, a word with those that are frequent in words.
        single = 1 / len(pairs) if label else pairs.sum(axis=0) / pairs.sum()
        pairs = (pairs + _BACKOFF * single) / (pairs.sum(axis=1, keepdims=True) + _BACKOFF)
        chance.append((1 - _EVEN) * pairs + _EVEN / len(pairs))
    return RandomModel(np.log2(chance[0] / chance[1]))


def labelled_strings(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Strings labelled by the patterns: values of known secrets, and words outside of them.

    Longer strings outside of them may be secrets as well and get no label.
    Taken from at most ``rows`` documents, spread over the table by a hash of
    their text.
    """
    texts = docs.select(F.coalesce(col(text), F.lit("")).alias("text"))
    every = max(1, texts.count() // rows)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).limit(rows)

    def label(batches):
        for batch in batches:
            out = []
            for t in batch["text"]:
                spans = known_secrets(t)
                values = [re.split(r"[\s\"':=]+", t[s.start : s.end])[-1] for s in spans]
                free = t
                for s in spans:
                    free = free[: s.start] + " " * (s.end - s.start) + free[s.end :]
                out += [(v, True) for v in values[:SAMPLE_STRINGS] if v]
                words = {w for w in _WORD.findall(free) if len(w) < LEAST_RANDOM}
                out += [(w, False) for w in sorted(words, key=lambda w: (len(w), w))[-SAMPLE_STRINGS:]]
            yield pd.DataFrame(out, columns=["string", "secret"])

    return sample.mapInPandas(label, "string string, secret boolean")


def find_secrets(text: str | None, model: RandomModel | None) -> list[Span]:
    """All secrets of a text: the known ones, and random strings that overlap none of them. Null has none."""
    text = text or ""
    known = known_secrets(text)
    if model is None:
        return known
    taken = [(s.start, s.end) for s in known]
    found = [
        Span(m.start(), RANDOM, m.end())
        for m in _RUN.finditer(text)
        if all(m.end() <= a or m.start() >= b for a, b in taken) and len(set(m[0])) >= _LEAST_DIFFERENT and model.score(m[0]) > MARGIN
    ]
    return _ordered(known + found)


def with_secrets(docs: DataFrame, model: RandomModel | None, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: the secrets of ``text`` as an array of kind, start and end, in order. All rows and columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(t, sent.value)] for t in texts], dtype=object)

    return docs.withColumn(out, scan(col(text)))


def without_secrets(docs: DataFrame, model: RandomModel | None, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``mask``; other texts, and null, stay as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, find_secrets(t, sent.value), mask) for t in texts], dtype=object)

    return docs.withColumn(text, redact(col(text)))


def _masked(text: str | None, spans: list[Span], mask: str) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at : s.start], mask]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def learn(docs: DataFrame, text: str = "text") -> RandomModel | None:
    """The model of random strings, trained on strings that the patterns label in ``docs``."""
    return train(labelled_strings(docs, text).toPandas())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every stored document, counted by kind and listed by position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secrets = F.col("secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint")
    return with_secrets(docs, learn(docs)).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
        count(RANDOM).alias(f"n_{RANDOM}"),
    )

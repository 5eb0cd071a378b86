"""Toxic documents by a learned lexicon, misspellings included.

Terms that mark toxic texts are learned from labelled ones: whole words, and
stems that many words begin with. They form a trie. Words are matched against
the trie and the Levenshtein automaton of their length at once, so one walk over
a word finds the closest term within the allowed edits.

Each match is weighed by its context: words in quotation marks are counted apart
from the rest, since a text that quotes an insult is not always one. A logistic
model turns the counts of a text into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import col, fresh_name
from tallyspark.llm.folds import held_out
from tallyspark.sources.files import read_table

#: Labelled documents, at most, from which terms and weights are learned.
SAMPLE_ROWS = 20_000
#: Terms, at most; those that mark the most toxic documents come first.
MAX_TERMS = 1_000
#: Toxic documents that must hold a term, as a share of all and at least.
LEAST_SHARE, LEAST_DOCS = 0.004, 3
#: How many times likelier a term must be in toxic documents.
LEAST_ODDS = 20.0
STEM_LENGTHS = range(4, 9)
THRESHOLD = 0.7
#: Characters on each side of a match in which quotation marks are looked for.
CONTEXT = 80

_WORD = re.compile(r"\w+")
_OPEN, _CLOSE = "\"“„«‹", "\"”“»›"
#: Words and automaton states that a lexicon remembers before it starts over.
_MEMO, _STATES = 300_000, 60_000


class Term(NamedTuple):
    text: str
    stem: bool  # matches every word that begins with it
    weight: float  # log odds of being in a toxic document


def allowed_edits(term: Term) -> int:
    """Letters of a term that may be missing, added or changed: none in a stem or a short word."""
    return 0 if term.stem or len(term.text) < 5 else 1 if len(term.text) < 9 else 2


class Lexicon:
    """Finds the closest term of each word.

    A state is a set of trie nodes with the edits spent to reach them: the
    Levenshtein automaton run against the whole trie. States and the steps
    between them are made when a word first needs them, then kept.
    """

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[Term]] = [[]]
        self.budget = [0]
        for term in terms:
            node = 0
            self.budget[0] = max(self.budget[0], allowed_edits(term))
            for c in term.text:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.budget.append(0)
                node = self.children[node][c]
                self.budget[node] = max(self.budget[node], allowed_edits(term))
            self.ends[node].append(term)
        self._forget()

    def _forget(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.nodes: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []
        #: The best stem that a word in a state begins with, and the best whole word if it ends there.
        self.begun: list[tuple[int, float, Term] | None] = []
        self.ended: list[tuple[int, float, Term] | None] = []
        self.words: dict[str, tuple[Term, int] | None] = {}
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The state of these nodes and all that follow by leaving out letters of terms."""
        open_ = list(nodes)
        while open_:
            node = open_.pop()
            for child in self.children[node].values():
                spent = nodes[node] + 1
                if spent <= self.budget[child] and spent < nodes.get(child, 99):
                    nodes[child] = spent
                    open_.append(child)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(nodes)
            self.steps.append({})
            reached = [(spent, -t.weight, t) for n, spent in nodes.items() for t in self.ends[n]]
            self.begun.append(min((r for r in reached if r[2].stem and not r[0]), default=None))
            self.ended.append(min((r for r in reached if not r[2].stem and r[0] <= allowed_edits(r[2])), default=None))
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        after: dict[int, int] = {}
        for node, spent in self.nodes[state].items():
            options = [(node, spent + 1)] + [(n, spent + (letter != c)) for letter, n in self.children[node].items()]
            for n, cost in options:
                if cost <= self.budget[n] and cost < after.get(n, 99):
                    after[n] = cost
        self.steps[state][c] = self._state(after)
        return self.steps[state][c]

    def match(self, word: str) -> tuple[Term, int] | None:
        """The term with the fewest edits, the weightier of equals, and its edits."""
        if word in self.words:
            return self.words[word]
        if len(self.words) >= _MEMO or len(self.nodes) >= _STATES:
            self._forget()
        found: list[tuple[int, float, Term]] = []
        state, steps, begun = self.start, self.steps, self.begun
        for c in word:
            after = steps[state].get(c)
            state = self._step(state, c) if after is None else after
            if state == self.dead:
                break
            if begun[state]:
                found.append(begun[state])
        if self.ended[state]:
            found.append(self.ended[state])
        best = min(found, default=None)
        self.words[word] = best and (best[2], best[0])
        return self.words[word]


@lru_cache(maxsize=1)
def lexicon_of(terms: tuple[Term, ...]) -> Lexicon:
    """One lexicon for all tasks of a worker process, since its states take seconds to grow."""
    return Lexicon(list(terms))


def whole_words(text: str, word: str) -> Iterator[tuple[int, int]]:
    """Start and end of each place where ``word`` stands on its own."""
    start = text.find(word)
    while start >= 0:
        end = start + len(word)
        if not any(c.isalnum() or c == "_" for c in (text[max(0, start - 1) : start], text[end : end + 1])):
            yield start, end
        start = text.find(word, end)


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a quotation on the same line begins before the span and ends after it."""
    before = text[max(0, start - CONTEXT) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT].partition("\n")[0]
    opened = max(before.rfind(q) for q in _OPEN)
    straight = before.count('"') % 2 == 1
    closed = max(before.rfind(q) for q in _CLOSE if q != '"')
    return any(q in after for q in _CLOSE) and opened >= 0 and (straight or opened > closed and before[opened] != '"')


#: What a text is scored by: matches in the open and in quotations, exact and misspelled.
FEATURES = ("bias", "open_exact", "open_misspelled", "quoted_exact", "quoted_misspelled", "open_any", "strongest")


def describe(text: str | None, lexicon: Lexicon) -> list[float]:
    """The FEATURES of a text; all but the bias are zero without a match."""
    text = (text or "").lower()
    row = [1.0] + [0.0] * (len(FEATURES) - 1)
    # Sorted, so that sums of weights do not depend on the order of a set.
    for word in sorted(filter(lexicon.match, set(_WORD.findall(text)))):
        term, edits = lexicon.match(word)
        for start, end in whole_words(text, word):
            inside = quoted(text, start, end)
            row[1 + 2 * inside + (edits > 0)] += term.weight
            if not inside and not edits:
                row[5] = 1.0
                row[6] = max(row[6], term.weight)
    return [row[0], *np.log1p(row[1:5]).tolist(), row[5], row[6] / 5]


class Model(NamedTuple):
    terms: list[Term]
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))


def learn_terms(samples: DataFrame) -> list[Term]:
    """Words and stems that mark the toxic texts of ``samples`` (text, toxic).

    A stem is kept where many different words share it; a longer one goes
    where a shorter one marks as much.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORD.findall(text.lower()))
                stems = {(w[:n], True) for w in words for n in STEM_LENGTHS if len(w) >= n}
                seen[toxic == 1].update({(w, False) for w in words} | stems)
            terms = list(seen[True] | seen[False])
            rows = [(t, s, seen[True][t, s], seen[False][t, s]) for t, s in terms]
            yield pd.DataFrame(rows, columns=["term", "stem", "toxic", "clean"])

    total = samples.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in total}
    if not n.get(1) or not n.get(0):
        return []
    counts = samples.mapInPandas(count, "term string, stem boolean, toxic bigint, clean bigint").groupBy("term", "stem")
    odds = (F.col("toxic") + 0.5) / (n[1] + 1) / ((F.col("clean") + 0.5) / (n[0] + 1))
    found = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(LEAST_DOCS, LEAST_SHARE * n[1]))
        .withColumn("odds", odds)
        .where(F.col("odds") >= LEAST_ODDS)
        .orderBy(F.desc("toxic"), F.desc("odds"), F.desc(F.length("term")), "term", "stem")
        .limit(MAX_TERMS * len(STEM_LENGTHS))
        .collect()
    )
    return _without_repeats(found)[:MAX_TERMS]


def _without_repeats(found: list) -> list[Term]:
    """Drop a stem that stands for one longer term, and terms that a stem covers as well."""
    longer: Counter = Counter()
    for r in found:
        for n in STEM_LENGTHS:
            if n < len(r["term"]) or n == len(r["term"]) and not r["stem"]:
                longer[r["term"][:n]] = max(longer[r["term"][:n]], r["toxic"])
    stems = {r["term"]: r["odds"] for r in found if r["stem"] and longer[r["term"]] < 0.9 * r["toxic"]}
    kept = []
    for r in found:
        if r["stem"] and r["term"] not in stems:
            continue
        shorter = [r["term"][:n] for n in STEM_LENGTHS if n < len(r["term"]) + (not r["stem"])]
        if not any(r["odds"] < 3 * stems[s] for s in shorter if s in stems):
            kept.append(Term(r["term"], r["stem"], float(np.log(r["odds"]))))
    return kept


def learn(labelled: DataFrame) -> Model:
    """Learn terms, then the weights of the features, from a bounded table of ``text`` and ``toxic`` (0 or 1)."""
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", "toxic")
    terms = learn_terms(labelled)
    sent = labelled.sparkSession.sparkContext.broadcast(terms)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = lexicon_of(tuple(sent.value))
        for batch in batches:
            rows = pd.DataFrame([describe(t, lexicon) for t in batch["text"]], columns=FEATURES)
            yield rows.assign(toxic=batch["toxic"].to_numpy())

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", toxic int"
    grouped = labelled.mapInPandas(features, schema).groupBy(*FEATURES, "toxic").count().toPandas()
    return Model(terms, _fit(grouped[list(FEATURES)].to_numpy(), grouped["toxic"].to_numpy(float), grouped["count"].to_numpy(float)))


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge keeps weights finite where the classes separate."""
    w = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (n * (y - p)) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents outside the held-out third.

    Labels are chosen by a hash of their id. Of several labels of one id the
    highest counts.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(F.col("doc_id").alias("labelled_id"), "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``: how likely each text is toxic, 0 to 1. Null and empty texts have the score of a text without matches."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lexicon = lexicon_of(tuple(sent.value.terms))
        rows = np.array([describe(t, lexicon) for t in texts]).reshape(len(texts), len(FEATURES))
        return pd.Series(sent.value.score(rows))

    return docs.withColumn(out, score(col(text)))


def without_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below THRESHOLD, unchanged."""
    score = fresh_name(docs.columns, "toxicity")
    return with_toxicity(docs, model, text, score).where(F.col(score) < THRESHOLD).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from labelled ones outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return with_toxicity(docs, model, out="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Benchmark passages, token counts and mixing against plain versions."""

from __future__ import annotations

import random
import re

import pytest
from prose import sentence

from tallyspark.llm import decontaminate, mixing
from tallyspark.llm.token_counts import PieceCounter, with_token_count


def plain_hits(text, items, size):
    """Words of a text that any window of an item covers, and those items."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            window = own[k : k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10**6, 120])
def test_benchmark_hits_are_those_of_a_plain_search(spark, table, block_chars):
    random.seed(4)
    few = ["The", "of", "ÉTÉ", "été", "x2", "a"]
    items = [(k, " ".join(random.choices(few, k=random.choice([1, 2, 4, 12, 15])))) for k in range(8)] + [(8, None), (9, " -- ")]
    texts = [", ".join(random.choices(few + ["other"], k=n)) for n in (0, 1, 5, 30, 60, 200)] + [None, sentence(1, 40)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = table(list(enumerate(texts)))
    got = decontaminate.with_benchmark_hits(docs, benchmark, window=10, block_chars=block_chars).collect()
    for r in got:
        hits = r["benchmark_hits"]
        n_hit = sum(s["end"] - s["start"] for s in hits["spans"])
        assert (hits["n_words"], n_hit, hits["items"]) == plain_hits(r["text"], items, 10)
        assert r["size"] == "kept"
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {k for k, t in enumerate(texts) if not plain_hits(t, items, 10)[1]}


def test_empty_benchmark_and_empty_documents(spark, table):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.without_benchmark(table([(1, "a b"), (2, None)]), nothing).count() == 2
    assert decontaminate.without_benchmark(table([]), nothing).count() == 0


def greedy(word, first, later):
    """Pieces by trying every length, longest first; 0 if a rest fits none."""
    n, pieces = 0, first
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 0
        word, n, pieces = word[size:], n + 1, later
    return n


def test_benchmark_hits_replace_a_column_of_their_name(spark):
    text = sentence(1, 30)
    docs = spark.createDataFrame([(1, text, "old"), (2, None, None)], "doc_id bigint, text string, Benchmark_Hits string")
    items = spark.createDataFrame([("a", text), ("b", sentence(2, 30))], "item_id string, text string")
    for block_chars in (10, 1_000_000):
        got = decontaminate.with_benchmark_hits(docs, items, block_chars=block_chars)
        assert got.columns == ["doc_id", "text", "benchmark_hits"]
        assert {r["doc_id"]: r["benchmark_hits"]["items"] for r in got.collect()} == {1: ["a"], 2: []}


def test_automaton_counts_what_greedy_search_counts():
    random.seed(2)
    draw = lambda n, k: {"".join(random.choices("abc", k=random.randint(1, k))) for _ in range(n)}
    for _ in range(30):
        first, later = draw(12, 6), draw(12, 5)
        counter = PieceCounter(first, later)
        for word in draw(200, 14):
            assert counter.count(word) == greedy(word, first, later)


def test_token_counts_of_odd_texts(table):
    long = "a" * 30_001
    rows = [(1, "ab, ab"), (2, None), (3, ""), (4, "zz a"), (5, long)]
    got = {r["doc_id"]: tuple(r["tokens"]) for r in with_token_count(table(rows), ["ab", "a", ","], ["aa", "a"]).collect()}
    assert got == {1: (3, 3, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (2, 2, 1), 5: (1, 15_001, 0)}


def test_rounds_stay_within_one_block_of_the_target():
    for weights in ({"a": 1}, {"a": 3, "b": 5, "c": 1}, {"a": 97, "b": 2, "c": 2, "d": 31}, {c: 10 for c in "abcdefg"}):
        turns, total = mixing.round_of(weights), sum(weights.values())
        assert {s: turns.count(s) for s in weights} == weights
        for now in range(1, total + 1):
            assert all(abs(turns[:now].count(s) - w * now / total) < 1 for s, w in weights.items())


def test_mixing_keeps_every_row_and_its_target(spark):
    sources = ["big"] * 3000 + ["mid"] * 900 + ["low"] * 250 + ["rare"] * 5 + [None] * 40
    docs = spark.createDataFrame([(k, s, "x") for k, s in enumerate(sources)] + [(1, "big", "x")] * 3, "doc_id bigint, source string, `rank` string")
    weights = {"big": 4, "mid": 3, "low": 2, "absent": 5}
    rows = mixing.mix(docs, weights, block=10).orderBy("mix_position").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(sources)), 1, 1, 1])
    assert len({r["mix_position"] for r in rows}) == len(rows)
    blocks = list({r["mix_block"]: r["mix_group"] for r in rows}.values())
    assert {r["mix_group"] for r in rows} == {"big", "mid", "low", None}
    share = {"big": 4, "mid": 3, "low": 2, None: 1}
    ends = min(max(k for k, s in enumerate(blocks) if s == g) for g in share)
    for now in range(1, ends + 1):
        assert all(abs(blocks[:now].count(s) - w * now / 10) < 1 for s, w in share.items())


def test_many_small_sources_keep_their_share(spark):
    sizes = {"a": 400, "b": 400} | {f"small{k}": 4 for k in range(299)} | {None: 4}
    docs = spark.createDataFrame([(k, s) for s, n in sizes.items() for k in range(n)], "doc_id bigint, source string")
    rows = mixing.mix(docs, mixing.flattened_weights(docs), block=4).orderBy("mix_position").collect()
    assert len(rows) == sum(sizes.values())
    roots = sum(n**0.5 for n in sizes.values())
    for now in range(100, 1200, 100):
        held = [r["source"] for r in rows[:now]]
        assert all(abs(held.count(s) - now * 20 / roots) <= 8 for s in "ab")


def test_mixing_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string")
    assert mixing.flattened_weights(empty) == {}
    assert mixing.mix(empty, {}).count() == 0

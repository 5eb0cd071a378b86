"""SimHash, fingerprints and shared passages against plain comparisons of all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from prose import sentence

from tallyspark.llm import components, fingerprints, passages, simhash


def groups(pairs, ids):
    """The smallest member each id reaches over the pairs."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_follow_long_chains_and_large_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == groups(edges, {n for e in edges for n in e})


def test_no_edges_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_sets_a_bit_where_over_half_of_the_shingles_do():
    text = "One two\tTHREE four\nfive"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four", b"three four five")]
    assert simhash.simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.simhash("Éa b") == xxhash.xxh64_intdigest("Éa b".encode(), 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_bit_planes_find_the_pairs_that_plain_comparison_finds():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 12, np.uint64)
    flips = [np.uint64(0), *(np.uint64(1) << rng.integers(0, 63, 40, np.uint64))]
    prints = np.array([seeds[k % 12] ^ flips[k % 41] ^ flips[k * 7 % 41] for k in range(500)])
    bucket = np.sort(rng.integers(0, 4, 500))
    for bits in (1, 2, 3):
        got = {(a, b) for x, y in simhash.near_pairs(prints, bucket, bits) for a, b in zip(x.tolist(), y.tolist())}
        want = {(a, b) for a, b in combinations(range(500), 2) if bucket[a] == bucket[b] and int(prints[a] ^ prints[b]).bit_count() <= bits}
        assert got == want


def test_components_are_those_of_all_pairs_even_in_small_blocks(spark):
    rng = np.random.default_rng(5)
    near = [int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in rng.integers(0, 2**62, 5) for a, b in rng.integers(0, 62, (60, 2))]
    ids = sorted(set(near))
    links = simhash.near_links(spark.createDataFrame([(i,) for i in ids], "id bigint"), block=16).collect()
    pairs = [(a, b) for a, b in combinations(ids, 2) if (a ^ b).bit_count() <= 2]
    assert groups([(r["a"], r["b"]) for r in links], ids) == groups(pairs, ids)


def test_near_copies_keep_one_row_of_each_group(table):
    text = sentence(1, 300)
    rows = [(5, text), (3, text), (3, text), (9, sentence(2, 300)), (None, None), (8, ""), (None, text)]
    docs = table(rows)
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash.components(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (9, 9), (None, 8), (8, 8), (None, 3)], key=str)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 8, 9]


def test_fingerprints_estimate_the_similarity_of_shingle_sets(spark):
    a, b = sentence(3, 400), sentence(4, 400)
    half = " ".join(a.split()[:300] + b.split()[:100])
    rows = spark.createDataFrame([(a, a), (a, b), (a, half), ("", None), (a, "")], "x string, y string")
    x, y = fingerprints.fingerprint(rows["x"]), fingerprints.fingerprint(rows["y"])
    got = [r[0] for r in rows.select(fingerprints.likeness(x, y)).collect()]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(396)} for t in (a, half)]
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert got[0] == got[3] == 1 and got[1] < 0.05 and got[4] == 0 and abs(got[2] - exact) < 0.15


def test_near_documents_are_verified_by_exact_similarity(table):
    a = sentence(5, 400).split()
    edited = " ".join([*a[:200], "other", *a[201:]])
    third = " ".join(a[:270] + sentence(6, 130).split())
    rows = table([(4, " ".join(a)), (2, edited), (7, third), (9, None), (1, "")])
    got = {r["doc_id"]: r["near_id"] for r in fingerprints.near_documents(rows).collect()}
    assert got == {4: 2, 2: 2, 7: 7, 9: 1, 1: 1}


def test_similar_pairs_in_small_and_large_cells():
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 30, 20)) for _ in range(150)]
    cell = np.array([0] * 100 + [1] * 10 + [2] * 40)
    got = {(min(a, b), max(a, b)) for x, y in fingerprints.similar_pairs(sets, cell, 0.5) for a, b in zip(x.tolist(), y.tolist()) if a != b}
    like = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert got == {(a, b) for a, b in combinations(range(150), 2) if cell[a] == cell[b] and like(sets[a], sets[b]) >= 0.5}


def test_passages_are_found_wherever_they_stand(table):
    shared = sentence(10, 51)
    texts = {k: f"{sentence(20 + k, 30 + 7 * k)} {shared} {sentence(50 + k, 90 - 9 * k)}" for k in range(6)}
    clean = [(100 + k, sentence(70 + k, 200)) for k in range(6)]
    docs = table([*texts.items(), *clean, (200, None), (201, ""), (None, sentence(90, 80))])
    found = passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    assert all(r["removable"] == (r["doc_id"] != r["first_doc_id"]) for r in found)
    cut = [texts[r["doc_id"]][r["start"] : r["end"]] for r in found]
    assert all(len(set(c.split()) & set(shared.split())) > 20 for c in cut)


def test_short_texts_are_passages_as_a_whole(table):
    sizes = [1, 3, 5, 12, 25, 26, 27, 31, 32, 40, 50, 51]
    texts = {n: sentence(300 + n, n) for n in sizes}
    docs = [*texts.items(), *((100 + n, f" {t.upper()}.") for n, t in texts.items()), (500, sentence(7, 45)), (501, "-")]
    found = passages.repeated_passages(table(docs)).collect()
    assert {r["doc_id"] for r in found} == {*sizes, *(100 + n for n in sizes)}
    assert all(r["first_doc_id"] == r["doc_id"] % 100 and r["removable"] == (r["doc_id"] > 100) for r in found)
    assert {(r["doc_id"], r["start"], r["end"]) for r in found} >= {(n, 0, len(t)) for n, t in texts.items() if n < 51}


def test_short_texts_are_found_with_an_edited_end_and_a_word_more(table):
    a, b = sentence(8, 45), sentence(9, 50)
    found = passages.repeated_passages(table([(1, a), (2, f"{a} other"), (3, b), (4, f"{b} other words"), (5, sentence(6, 45))])).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(1, 1), (2, 1), (3, 3), (4, 3)}


def test_a_passage_that_a_text_repeats_is_listed_at_every_place(table):
    shared = sentence(10, 60)
    twice = f"{sentence(20, 60)} {shared} {sentence(21, 60)} {shared} {sentence(22, 60)}"
    found = passages.repeated_passages(table([(1, twice), (2, f"{sentence(23, 60)} {shared}")])).collect()
    first, second = twice.index(shared), twice.rindex(shared)
    inside = lambda at: {r["start"] - at for r in found if r["doc_id"] == 1 and at <= r["start"] and r["end"] <= at + len(shared)}
    both = inside(first) & inside(second)
    assert both
    assert all(r["removable"] for r in found if r["doc_id"] == 1 and r["start"] - second in both)


def test_empty_tables(table):
    empty = table([])
    for result in (simhash.components(empty), simhash.one_of_each(empty), fingerprints.near_documents(empty), passages.repeated_passages(empty)):
        assert result.count() == 0

"""The tree of conversations against a plain one. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tallyspark.llm.conversation_tree import conversation_tree

TURNS = "conv_id bigint, turn int, role string, text string, node string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]):
    """All nodes by walking every conversation turn by turn."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
        ends[tuple(said)].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted(
        (c[0], len(n), members[n[:-1]][0] if n else -1, len(c), children[n], leaves[n], saved[n], digest(n)) for n, c in list(members.items())
    )


def tree(spark, rows, ids=None):
    named = None if ids is None else spark.createDataFrame([(i, 0) for i in ids], "conv_id bigint, node int")
    got = conversation_tree(spark.createDataFrame([(*r, "kept") for r in rows], TURNS), named).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in got)


def test_tree_is_that_of_walking_every_conversation(spark):
    random.seed(4)
    conversations = {c: [(random.choice("ua"), random.choice(["hello", "é", ""])) for _ in range(random.randrange(1, 6))] for c in range(-3, 200)}
    long_one = [("u", str(k)) for k in range(150)]
    conversations |= {c: long_one[: c - 200] for c in (208, 209, 216, 217, 264, 265, 300, 350)}
    conversations |= {c: [("u", "hello"), ("a", "hello")] for c in range(400, 500)}
    rows = [(c, k, *t) for c, said in conversations.items() for k, t in enumerate(said)]
    random.shuffle(rows)
    silent = {600: [], 601: []}
    assert tree(spark, rows, [600, 601, 3]) == plain_tree(conversations | silent)


def test_odd_turns(spark):
    rows = [(1, 5, "u", "b"), (1, None, None, "a"), (1, 5, "u", "b"), (2, 1, "", "a"), (2, 2, "u", None), (None, 1, "u", "x")]
    assert tree(spark, rows) == plain_tree({1: [("", "a"), ("u", "b"), ("u", "b")], 2: [("", "a"), ("u", "")]})
    assert tree(spark, []) == []
    assert tree(spark, [], [7, 7, 8, None]) == plain_tree({7: [], 8: []})

"""The prefix tree against one built node by node. Turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from postpulse.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, key string, path string, shard int"


def plain_tree(conversations):
    members, below, out = defaultdict(list), defaultdict(list), []
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        subtree = [other for other in members if other[:len(node)] == node]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below[node]), sum(not below[other] for other in subtree),
                    sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in subtree if other),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def frames(spark, conversations):
    rows = [(c, i if i else None, *turn, "x", "y", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return (spark.createDataFrame(rows, TURNS).repartition(3),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("turns_at_once", [1, 9, 1 << 19])
def test_tree_matches_one_built_node_by_node(spark, turns_at_once):
    rng = random.Random(turns_at_once)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["x y", "z", "", "q w\te"]))
    made = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for c in range(150)}
    made |= {c: made[7] for c in range(150, 230)}  # many copies of one conversation
    got = prefixes.prefix_tree(*frames(spark, made), turns_at_once=turns_at_once).collect()
    assert sorted(map(tuple, got), key=key) == sorted(plain_tree(made), key=key)


def test_one_long_conversation_and_odd_rows(spark):
    long = [("user", f"t{i}") for i in range(3000)]
    turns, known = frames(spark, {5: long, 3: long[:2000]})
    rows = {r.depth: r for r in prefixes.prefix_tree(turns, known).collect()}
    assert len(rows) == 3001 and rows[2000].saved_tokens == 1 and rows[0].saved_tokens == 2000
    assert (rows[2000].conv_id, rows[2001].conv_id, rows[2001].parent_conv_id, rows[0].n_leaves) == (3, 5, 3, 1)
    odd = spark.createDataFrame([(None, 1, "a", "b", "", "", 0), (1, 1, None, None, "", "", 0), (1, 1, None, None, "", "", 0),
                                 (2, 1, "", "", "", "", 0)], TURNS)
    rows = prefixes.prefix_tree(odd).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in rows) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def test_double_array_finds_exactly_its_sequences():
    rng = np.random.default_rng(4)
    made = sorted({tuple(rng.integers(0, 40, rng.integers(1, 5)).tolist()) for _ in range(3000)}, reverse=True)
    tree = prefixes.DoubleArray(np.array([c for row in made for c in row]), np.array([len(row) for row in made]))
    nodes = {row[:depth] for row in made for depth in range(len(row) + 1)}
    assert len({tree.find(list(node)) for node in nodes}) == len(nodes)
    for _ in range(2000):
        sequence = tuple(rng.integers(0, 45, rng.integers(1, 5)).tolist())
        assert (tree.find(list(sequence)) >= 0) == (sequence in nodes)

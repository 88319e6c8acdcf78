"""Connected components against a plain union-find and on a long chain."""

from __future__ import annotations

import random

from postpulse.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(None, 4), (7, 7), (1, 2), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == _expected(edges)


def test_long_chain_in_few_rounds(spark):
    nodes = list(range(1001))
    random.Random(1).shuffle(nodes)
    rows = connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")).collect()
    assert len(rows) == 1001 and {r.component for r in rows} == {0}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0

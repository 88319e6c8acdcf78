"""Communities of repliers against the sequential Louvain method."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from postpulse.operators.communities import communities, modularity
from postpulse.plans import feed, graph


def quality(links, placed):
    total, inside, ends = sum(links.values()), Counter(), Counter()
    for (a, b), weight in links.items():
        ends[placed[a]] += weight
        ends[placed[b]] += weight
        inside[placed[a]] += weight * (placed[a] == placed[b])
    return sum(inside[c] / total - (ends[c] / 2 / total) ** 2 for c in ends)


def louvain(links, seed):
    """One node after the other into its best neighbouring community."""
    near, rng = defaultdict(Counter), random.Random(seed)
    for (a, b), weight in links.items():
        near[a][b] += weight
        near[b][a] += weight
    degree = {node: sum(others.values()) for node, others in near.items()}
    double, placed = sum(degree.values()), {node: node for node in near}
    while True:
        home, size, changed = {node: node for node in near}, Counter(degree), False
        moving = True
        while moving:
            moving = False
            for node in rng.sample(sorted(near), len(near)):
                ties = Counter()
                for other, weight in near[node].items():
                    ties[home[other]] += weight * (other != node)
                size[home[node]] -= degree[node]
                gain = lambda c: ties[c] - degree[node] * size[c] / double
                best = max(ties, key=gain, default=home[node])
                if gain(best) > gain(home[node]) + 1e-9:
                    home[node], moving, changed = best, True, True
                size[home[node]] += degree[node]
        placed = {node: home[c] for node, c in placed.items()}
        if not changed:
            return placed
        joined, degrees = defaultdict(Counter), Counter()
        for node, others in near.items():
            degrees[home[node]] += degree[node]
            for other, weight in others.items():
                joined[home[node]][home[other]] += weight
        near, degree = joined, degrees


def test_reply_communities_are_nearly_as_good_as_louvain(spark, sf001):
    links = Counter()
    for a, b, n in feed.reply_graph_edges(spark, sf001).collect():
        if a != b:
            links[min(a, b), max(a, b)] += n
    found = {r.user_id: r.community_id for r in graph.reply_communities(spark, sf001).collect()}
    assert set(found) == {user for link in links for user in link}
    assert quality(links, found) >= 0.9 * max(quality(links, louvain(links, seed)) for seed in range(3))
    groups = defaultdict(set)
    for user, group in found.items():
        groups[group].add(user)
    assert all(group == min(users) for group, users in groups.items())


def test_planted_groups_are_found_around_a_hub(spark):
    rng, rows = random.Random(4), []
    for group in range(6):
        members = range(100 * group, 100 * group + 25)
        rows += [(*rng.sample(members, 2), 1) for _ in range(200)]
    rows += [(999, 100 * g + i, 1) for g in range(6) for i in range(0, 25, 5)] + [(7, 7, 50), (None, 3, 1), (1, 2, None), (5000, 5001, 2)]
    found = {r.node: r.community for r in communities(spark.createDataFrame(rows, "a long, b long, n long")).collect()}
    assert all(found[100 * g + i] == found[100 * g] for g in range(6) for i in range(25))
    assert len({found[100 * g] for g in range(6)}) == 6 and found[5001] == 5000
    assert communities(spark.createDataFrame([], "a long, b long, n long")).count() == 0


def test_modularity(spark):
    links = {(1, 2): 3, (2, 3): 1, (3, 4): 2}
    both = spark.createDataFrame([(*pair, n) for (a, b), n in links.items() for pair in ((a, b), (b, a))], "u int, v int, weight int")
    placed = {1: 1, 2: 1, 3: 3, 4: 3}
    assert modularity(both, spark.createDataFrame(list(placed.items()), "node int, community int")) == pytest.approx(quality(links, placed))

"""Communities in a weighted graph: groups whose members mostly link to each other.

Communities grow by the Louvain method, all nodes at once: every node looks at
the communities of its neighbours and joins the one that raises modularity
most. In each round a different half of the nodes may move, so that neighbours
don't keep swapping places. When few still move, each community becomes one
node of a smaller graph, and the same begins anew, until nothing is gained.

A node's links are summed per neighbouring community before they are shuffled,
so a hub with links to a third of all nodes stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize


def modularity(links: DataFrame, placed: DataFrame) -> float:
    """Modularity of the communities in ``placed`` (node, community) over
    ``links`` (u, v, weight), which list each link in both directions."""
    ends = (links.join(placed.select(F.col("node").alias("u"), F.col("community").alias("a")), "u")
            .join(placed.select(F.col("node").alias("v"), F.col("community").alias("b")), "v"))
    per = ends.groupBy("a").agg(F.sum("weight").alias("degree"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)).alias("inside"))
    row = per.agg(F.sum("degree").alias("all"), F.sum("inside").alias("inside"), F.sum(F.col("degree").cast("double") ** 2).alias("squares")).first()
    return float(row["inside"]) / float(row["all"]) - row["squares"] / float(row["all"]) ** 2 if row["all"] else 0.0


def _settle(links: DataFrame, nodes: DataFrame, total: float, rounds: int, still: float) -> DataFrame:
    """Each node's community after moving until fewer than a share ``still`` of
    them move; ``nodes`` has each node's summed link weight ``k``."""
    placed, count = materialize(nodes.withColumn("community", F.col("node")), "communities"), None
    for turn in range(rounds):
        near = (links.join(placed.select(F.col("node").alias("v"), "community"), "v").select(F.col("u").alias("node"), "community", "weight")
                .union(placed.select("node", "community", F.lit(0.0)))
                .groupBy("node", "community").agg(F.sum("weight").alias("weight")))
        sizes = placed.groupBy("community").agg(F.sum("k").alias("size"))
        own = F.col("community") == F.col("now")
        gain = F.col("weight") - F.col("k") * (F.col("size") - F.when(own, F.col("k")).otherwise(0)) / total
        best = (near.join(sizes, "community").join(placed.select("node", "k", F.col("community").alias("now")), "node")
                .groupBy("node", "k", "now").agg(F.max(F.struct(gain.alias("gain"), own.alias("own"), (-F.col("community")).alias("to"))).alias("best"),
                                                 F.max(F.when(own, gain)).alias("stay")))
        may = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        moves = may & (F.col("best.gain") > F.col("stay") + 1e-9)
        placed = materialize(best.select("node", "k", F.when(moves, -F.col("best.to")).otherwise(F.col("now")).alias("community"),
                                         moves.alias("moved")), "communities")
        moved, count = placed.agg(F.count_if("moved"), F.count(F.lit(1))).first()
        placed = placed.drop("moved")
        if moved <= still * count:
            break
    return placed.select("node", "community")


def communities(links: DataFrame, rounds: int = 12, still: float = 0.01, worth: float = 1e-3) -> DataFrame:
    """Rows (node, community) for every linked node of ``links`` (two integer
    ends, then a positive weight); the community is named by its smallest node.

    Links count in both directions and repeated ones add up; links of a node to
    itself and those with a null are ignored. Nodes that no chain of links
    joins never share a community. ``worth`` is the least gain in modularity for
    which a smaller graph is tried.
    """
    a, b, weight = (F.col(c) for c in links.columns[:3])
    links = links.where((a != b) & weight.isNotNull()).select(a.alias("u"), b.alias("v"), weight.cast("double").alias("weight"))
    merged = lambda df: df.groupBy("u", "v").agg(F.sum("weight").alias("weight"))
    links = first = materialize(merged(links.union(links.select("v", "u", "weight"))), "communities")
    nodes = materialize(links.groupBy(F.col("u").alias("node")).agg(F.sum("weight").alias("k")), "communities")
    total = nodes.agg(F.sum("k")).first()[0]
    members, quality = nodes.select("node", F.col("node").alias("community")), -1.0
    while total:
        placed = _settle(links, nodes, total, rounds, still)
        tried = materialize(members.join(placed.select(F.col("node").alias("community"), F.col("community").alias("next")), "community")
                            .select("node", F.col("next").alias("community")), "communities")
        reached = modularity(first, tried)
        if reached <= quality + (0 if quality < 0 else worth):
            break
        members, quality = tried, reached
        to = lambda end: placed.select(F.col("node").alias(end), F.col("community").alias(f"{end}_"))
        links = materialize(merged(links.join(to("u"), "u").join(to("v"), "v").where("u_ != v_")
                                   .select(F.col("u_").alias("u"), F.col("v_").alias("v"), "weight")), "communities")
        nodes = materialize(nodes.join(placed, "node").groupBy("community").agg(F.sum("k").alias("k"))
                            .select(F.col("community").alias("node"), "k"), "communities")
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))

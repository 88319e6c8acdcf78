"""Connected components of an undirected edge list, for graphs of any size.

Each round rewires the edges twice: every node first links its larger
neighbours to the smallest node it knows, then links its smaller neighbours
(and itself) to the smallest of them. Paths shorten by a constant factor per
round, so a chain of n links needs about log2(n) rounds, and the edges end as
stars around the smallest node of each component. A round is a handful of
shuffled aggregations and joins; nothing is gathered outside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize


def _shape(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _rewire(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    nearest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    least = large.groupBy("u").agg(F.min("v").alias("low"))
    small = large.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return small.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of ``edges`` (first two columns: the ends of each link, of one
    orderable type): rows (node, component), ``component`` the smallest node.

    Links with a null end and links of a node to itself are ignored; a node
    without other links is not in the result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    current = materialize(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                          .distinct(), "components")
    shape = _shape(current)
    while True:
        current = materialize(_rewire(current), "components")
        before, shape = shape, _shape(current)
        if shape == before:
            break
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

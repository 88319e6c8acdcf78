"""Hashtag topics: connected components of the strong co-occurrence graph.

Two hashtags are linked when they share messages far more often than chance
would have it: their lift n_ab * N / (n_a * n_b) (N messages with hashtags) is at
least ``min_lift``, and so many shared messages would arise among unrelated
hashtags with a probability below 1 / N. The lift keeps a hub hashtag that appears
next to everything from gluing all topics into one; the test asks for more evidence
the more messages there are, and a single meeting is never enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.components import connected_components


def strong_edges(pairs: DataFrame, tag_counts: DataFrame, n_messages: DataFrame,
                 min_lift: float = 5.0) -> DataFrame:
    """Pairs (tag_a, tag_b, n_records) that are strongly associated, from the
    messages per tag (hashtag, n_records) and the one-row message total (n).

    The test is the Chernoff bound on a binomial count: n_ab or more of N messages
    hold both with probability at most exp(-N * KL(n_ab / N, p)), p by chance."""
    a = tag_counts.select(F.col("hashtag").alias("tag_a"), F.col("n_records").alias("n_a"))
    b = tag_counts.select(F.col("hashtag").alias("tag_b"), F.col("n_records").alias("n_b"))
    total = n_messages.select(F.col("n").cast("double").alias("n"), F.lit(1).alias("_one"))
    j = pairs.join(a, "tag_a").join(b, "tag_b").withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    n, shared = F.col("n"), F.col("n_records") / F.col("n")
    chance = F.col("n_a") / n * F.col("n_b") / n
    lift = shared / chance
    evidence = n * (shared * F.log(lift) + (1 - shared) * (F.log1p(-shared) - F.log1p(-chance)))
    return j.where((lift >= min_lift) & (evidence >= F.log(n))).select("tag_a", "tag_b", "n_records", lift.alias("lift"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected edge list (tag_a, tag_b):
    rows (hashtag, topic) with topic the smallest hashtag of the component."""
    return connected_components(edges.select("tag_a", "tag_b")).toDF("hashtag", "topic")

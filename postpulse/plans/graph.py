"""Reply-graph jobs over accepted feed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import communities, graph, posts, tokens
from postpulse.plans import feed
from postpulse.session import materialize
from postpulse.sources import tables


def _reply_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id (smallest line_no): id, parent."""
    p = posts.accepted(tables.feed_lines(spark, root), ["id", "in_reply_to_status_id"]) \
        .where(F.col("id").isNotNull())
    return posts.first_line_per_id(p).select("id", F.col("in_reply_to_status_id").alias("parent"))


def reply_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """Every post's thread root and depth (null on or into a cycle)."""
    return graph.thread_roots(_reply_posts(spark, root)).select("id", "root_id", "depth")


def reply_thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per thread root: posts in the thread and its largest depth."""
    return graph.thread_sizes(graph.thread_roots(_reply_posts(spark, root)))


def reply_user_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of users over the reply graph, weighted by distinct replies."""
    edges = feed.reply_graph_edges(spark, root)
    return graph.pagerank(edges, "src_user", "dst_user", "n_replies", damping=damping)


def reply_hashtag_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag: how many reply threads carry it (a thread carries it when
    any of its posts does) and the size of the largest such thread.

    Hashtags are joined to thread roots on the post id (unique per post, so a
    hot hashtag does not skew the join); threads are counted from distinct
    (hashtag, root) pairs, and sizes joined on the root."""
    p = posts.accepted(tables.feed_lines(spark, root), ["id", "in_reply_to_status_id", "text"]) \
        .where(F.col("id").isNotNull())
    first = materialize(posts.first_line_per_id(p))
    roots = graph.thread_roots(first.select("id", F.col("in_reply_to_status_id").alias("parent"))) \
        .where(F.col("root_id").isNotNull())
    sizes = graph.thread_sizes(roots)
    tags = tokens.hashtags(first, "text", keep=["id"])
    carried = tags.join(roots.select("id", "root_id"), "id").select("hashtag", "root_id") \
        .dropDuplicates(["hashtag", "root_id"])
    return (carried.join(sizes.select("root_id", "n_posts"), "root_id")
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_threads"),
                                    F.max("n_posts").alias("largest_thread")))


def reply_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of users who mostly reply to each other, each named by its
    smallest user id; a link weighs as much as there are replies either way."""
    found = communities.communities(feed.reply_graph_edges(spark, root))
    return found.select(F.col("node").alias("user_id"), F.col("community").alias("community_id"))

"""Graph jobs over reply links: thread roots by pointer jumping, and PageRank.

Both iterate DataFrame joins. Lineage is cut after every round with
``checkpoint()`` (a reliable checkpoint in the session's shared checkpoint
folder), so a lost executor recomputes one round, not the whole chain, and
plans stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def thread_roots(posts: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """For every post, the root of its reply thread and its depth.

    ``posts`` has one row per id; ``parent`` is the id it replies to (or
    null). A parent that is not itself a post ends the chain. Pointer jumping:
    each round replaces a post's ancestor pointer with that ancestor's pointer
    and adds the distances, doubling the jump, so a chain of length L is
    resolved in about log2(L) rounds. Once the jump exceeds the number of
    linked posts, every pointer still on a linked post belongs to a cycle (or
    leads into one) and gets a null root and depth.
    """
    nodes = _cut(posts.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")))
    ids = nodes.select(F.col("id").alias("parent"))
    linked = nodes.where(F.col("parent").isNotNull()).join(ids, "parent", "left_semi") \
        .select("id", F.col("parent").alias("anc"), F.lit(1).cast("long").alias("d"))
    state = _cut(linked)
    n_linked = state.count()
    rounds = max(1, math.ceil(math.log2(n_linked + 1)) + 1)
    for _ in range(rounds):
        hop = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("d").alias("d2"))
        nxt = state.join(hop, "anc", "left").select(
            "id", F.coalesce("anc2", "anc").alias("anc"), (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
            F.col("anc2").isNotNull().alias("moved"))
        nxt = _cut(nxt)
        moving = nxt.where("moved").count()
        state = nxt.drop("moved")
        if moving == 0:
            break
    # A pointer that still lands on a linked post is on or leads into a cycle.
    on_linked = state.select(F.col("id").alias("anc")).withColumn("cyclic", F.lit(True))
    resolved = state.join(on_linked, "anc", "left").select(
        "id", F.when(F.col("cyclic").isNull(), F.col("anc")).alias("root_id"),
        F.when(F.col("cyclic").isNull(), F.col("d")).cast("int").alias("depth"))
    roots = nodes.join(linked.select("id"), "id", "left_anti") \
        .select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"))
    return roots.unionByName(resolved)


def thread_sizes(roots: DataFrame) -> DataFrame:
    """Per root: posts in its thread (root included) and the largest depth."""
    return (roots.where(F.col("root_id").isNotNull())
            .groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.max("depth").cast("int").alias("max_depth")))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000,
             check_every: int = 5) -> DataFrame:
    """PageRank over weighted directed edges (self-loops dropped).

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N), with W(u) the total
    outgoing weight of u and D the rank held by nodes without outgoing edges.
    Power iteration cuts lineage after every step and, every
    ``check_every`` steps, stops when the L1 change of a step is below
    ``tol``. The dangling mass is a one-row aggregate joined back, not a driver
    round trip. The ranks themselves stay on the executors: sending them to all
    tasks in every step would take them through the driver each time.
    """
    e = _cut(edges.where(F.col(src) != F.col(dst)).select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    by_src = _cut(e.join(out_w.hint("merge"), "src").select(F.col("src").alias("id"), "dst", (F.col("w") / F.col("w_out")).alias("p")))
    nodes = _cut(by_src.select("id", F.lit(True).alias("has_out")).union(by_src.select("dst", F.lit(False)))
                 .groupBy("id").agg(F.max("has_out").alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        given = r.join(by_src.hint("merge"), "id").select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("p")).alias("c"), F.lit(None).alias("old"), F.lit(None).alias("has_out"))
        # Every node is in the sum by itself too, so that those without replies keep their row.
        own = r.select("id", F.lit(0.0).alias("c"), F.col("rank").alias("old"), "has_out")
        summed = own.union(given).groupBy("id").agg(F.sum("c").alias("c"), F.max("old").alias("old"), F.max("has_out").alias("has_out"))
        dangling = r.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("D"))
        rank = F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + F.col("D") / F.lit(n))
        return summed.crossJoin(F.broadcast(dangling)).select("id", "has_out", "old", rank.alias("rank"))

    # Every step is cut from its lineage: a step reads the previous ranks
    # more than once (contributions and dangling mass), so uncut steps would
    # grow the plan exponentially.
    r = _cut(nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank")))
    for done in range(1, max_iter + 1):
        r = _cut(step(r))
        if done % check_every == 0 or done == max_iter:
            delta = r.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iter} steps")
    return r.select(F.col("id").alias("user_id"), "rank")

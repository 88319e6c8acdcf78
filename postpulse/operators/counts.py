"""Counting, totals and top-k.

Totals are plain ``groupBy().agg()`` so Spark aggregates partially on the map
side before the shuffle: a hot key (a tag in an eighth of all posts) arrives at
its reducer as one pre-summed row per map task, not as its raw occurrences.
Top-k runs as ``TakeOrderedAndProject`` (a per-partition top-k, then a merge of
k rows per partition); ties are broken by the key in code-point order, so the
result is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals(tokens: DataFrame, key: str, count_col: str, by: Iterable[str] = ()) -> DataFrame:
    """Occurrences per ``key`` (and ``by`` columns)."""
    return tokens.groupBy(*by, key).agg(F.count(F.lit(1)).alias(count_col))


def top_k(counts: DataFrame, key: str, count_col: str, k: int = 10, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` largest counts, ordered by count descending then key
    ascending, with a 1-based rank."""
    order = [F.col(count_col).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, key, count_col)


def top_k_per_group(counts: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so a group with many rows sends at most k of them per
    map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def first_k_by_key(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` smallest keys with their rows (a quick, stable peek)."""
    return counts.orderBy(F.col(key).asc()).limit(k)


def dashboard_payload(top: DataFrame, key: str, count_col: str, rank_col: str = "rank") -> DataFrame:
    """One row ``label, data``: the keys and counts in rank order as compact
    JSON arrays; no row for an empty leaderboard."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(key).alias("k"),
                                                     F.col(count_col).alias("c"))))
    return (top.agg(ordered.alias("_t"))
            .where(F.size("_t") > 0)
            .select(F.to_json(F.col("_t.k")).alias("label"), F.to_json(F.col("_t.c")).alias("data")))


def running_top_k_snapshots(per_bucket: DataFrame, buckets: DataFrame, bucket: str, key: str, n_col: str,
                            k: int, count_col: str) -> DataFrame:
    """The top ``k`` of running totals at the end of every bucket.

    ``per_bucket`` holds occurrences per (bucket, key); ``buckets`` lists every
    bucket that gets a snapshot. A key's running total C changes only in
    buckets where it occurs, and is then valid until its next occurrence.
    Expanding every key over every later bucket would grow with keys x
    buckets, so entries are pruned with a lower bound on the k-th largest
    total: LB(b) is the k-th largest total among keys that occur in bucket b,
    and its running maximum over buckets <= b is still a lower bound (totals
    never shrink). An entry with C below the bound can never be in a later
    top k, so each entry is expanded only over the buckets where C reaches
    the bound. The per-bucket bounds are one row per bucket.
    """
    n_buckets = buckets.count()
    idx = buckets.select(bucket).distinct() \
        .withColumn("bi", F.row_number().over(Window.orderBy(bucket)) - 1)
    by_key = Window.partitionBy(key).orderBy(bucket)
    entries = (per_bucket.join(idx, bucket)
               .withColumn("C", F.sum(n_col).over(by_key.rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)))
               .withColumn("next_bi", F.coalesce(F.lead("bi").over(by_key), F.lit(n_buckets))))
    kth = (top_k_per_group(entries, ["bi"], [F.col("C").desc()], k, "_r")
           .where(F.col("_r") == k).select("bi", F.col("C").alias("lb")))
    bounds = (idx.join(kth, "bi", "left")
              .select("bi", F.coalesce("lb", F.lit(0)).alias("lb")))
    lbs = [r["lb"] for r in bounds.orderBy("bi").collect()]
    running, best = [], 0
    for v in lbs:
        best = max(best, v)
        running.append(best)
    bound_arr = F.array(*[F.lit(int(v)) for v in running]) if running else F.array().cast("array<bigint>")
    # Buckets where the running bound is at most C form a prefix of the list
    # (the bound never decreases), so its length is a count.
    reach = F.size(F.filter(bound_arr, lambda x: x <= F.col("C")))
    last = F.least(F.col("next_bi"), reach) - 1
    expanded = (entries.where(last >= F.col("bi"))
                .select(key, "C", F.explode(F.sequence(F.col("bi"), last)).alias("bi")))
    ranked = top_k_per_group(expanded, ["bi"], [F.col("C").desc(), F.col(key).asc()], k)
    return ranked.join(idx, "bi").select(bucket, "rank", key, F.col("C").cast("bigint").alias(count_col))


TOP_FROM_VIEW_SQL = ("SELECT hashtag, hashtag_count FROM {view} "
                     "ORDER BY hashtag_count DESC, hashtag ASC LIMIT {k}")


def top_from_view(totals: DataFrame, k: int = 10, view: str = "hashtags") -> DataFrame:
    """Expose hashtag totals to SQL as the temporary view ``view`` (columns
    hashtag, hashtag_count) and take the top ``k`` with a SQL statement, for
    callers that query the leaderboard in SQL."""
    totals.select("hashtag", "hashtag_count").createOrReplaceTempView(view)
    return totals.sparkSession.sql(TOP_FROM_VIEW_SQL.format(view=view, k=int(k)))

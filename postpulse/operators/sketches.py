"""Bounded-memory summaries: heavy hitters."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float, counters: int) -> DataFrame:
    """Keys whose share of all items is at least ``support``: (key, est).

    Spark's ``approx_top_k`` tracks up to ``counters`` keys per task and merges
    the summaries, so only those are shuffled, however skewed the keys are.
    With ``counters`` >= 4/support no key at ``support`` is missed.
    """
    if counters < 4 / support:
        raise ValueError("counters must be at least 4/support")
    items = df.where(F.col(key).isNotNull())
    found = items.agg(F.expr(f"approx_top_k(`{key}`, {ceil(1 / support) + 1}, {counters})").alias("top"),
                      F.count("*").alias("n"))
    return (found.select("n", F.explode("top").alias("hit")).where(F.col("hit.count") >= support * F.col("n"))
            .select(F.col("hit.item").alias(key), F.col("hit.count").cast("bigint").alias("est")))

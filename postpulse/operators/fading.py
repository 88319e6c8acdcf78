"""Scores that fade: each occurrence loses half its weight per half-life.

Every occurrence is weighed against the start of its own period, one half-life
long, and added to its key's sum for that period. The sums never need
rewriting as time goes on: only when scores are read are the periods weighed
against the present. Weights are whole numbers (2**40 stands for 1), so sums
are the same whatever the order in which records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE = float(1 << 40)
SUMS = "period bigint, {key} string, weight decimal(38,0), latest timestamp"


def merge(sums: DataFrame, key: str) -> DataFrame:
    return sums.groupBy("period", key).agg(F.sum("weight").cast("decimal(38,0)").alias("weight"), F.max("latest").alias("latest"))


def weigh(records: DataFrame, keys: str, time_col: str, key: str, half_life: int) -> DataFrame:
    """Sums of weights per period and key from records with an array of
    ``keys``. A record without keys only tells the time. ``half_life`` is in
    seconds."""
    length, time = half_life * 1_000_000, F.unix_micros(time_col)
    weight = F.when(F.col(key).isNull(), 0).otherwise(F.round(F.pow(F.lit(2.0), F.pmod(time, F.lit(length)) / length) * ONE))
    rows = records.select(time_col, F.explode_outer(keys).alias(key))
    return merge(rows.select(F.floor(time / length).alias("period"), key, weight.cast("decimal(38,0)").alias("weight"),
                             F.col(time_col).alias("latest")), key)


def scores(sums: DataFrame, key: str, half_life: int) -> DataFrame:
    """(key, score) as of the latest record; an occurrence at that time counts 1."""
    length = half_life * 1_000_000
    now = sums.agg(F.unix_micros(F.max("latest")).alias("now"))
    age = (F.col("now") - F.col("period") * length) / length
    part = (F.col("weight").cast("double") * F.pow(F.lit(2.0), -age)).cast("decimal(38,10)")
    return (sums.where(F.col(key).isNotNull()).crossJoin(F.broadcast(now)).groupBy(key)
            .agg((F.sum(part).cast("double") / ONE).alias("score")))

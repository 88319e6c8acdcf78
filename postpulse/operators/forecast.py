"""Forecasts of how often each key will occur in every hour of a day to come.

A key's level alone misses the daily pattern, and most keys are too rare to
show a pattern of their own. So three forecasts are made for each key: its mean
level, that level spread over the day as all keys together are, and its own
daily pattern, shrunk towards that of all keys the more, the rarer it is. How
much to trust each is learned by least squares from the last known days, each
forecast from those before it. If they show no use for the patterns, the level
remains.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.time import floor_to
from postpulse.session import materialize

FORECASTS = ("level", "shared", "own")


def _slot(hour: Column, start: dt.datetime) -> Column:
    """Which hour of a day counted from ``start`` an instant lies in: 0 to 23."""
    return F.pmod(F.floor((F.unix_seconds(hour) - F.unix_seconds(F.lit(start))) / 3600), F.lit(24)).cast("int")


def candidates(hourly: DataFrame, key: str, end: dt.datetime, days: int, strength: float) -> DataFrame:
    """Three forecasts for each of the 24 hours from ``end``: (key, slot, and
    the columns in ``FORECASTS``), from the ``days`` days before it. ``hourly``
    has a row (key, hour, n) per hour with occurrences; every key before
    ``end`` gets its rows."""
    recent = F.when(F.col("hour") >= F.lit(end - dt.timedelta(days=days)), F.col("n")).otherwise(0)
    slots = (hourly.where(F.col("hour") < F.lit(end)).groupBy(key, _slot(F.col("hour"), end).alias("slot"))
             .agg(F.sum(recent).alias("n")))
    # One row per hour of the day.
    day = {row.slot: row.n for row in slots.groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    total = sum(day.values()) or 1
    shares = F.array(*(F.lit(day.get(slot, 0) / total) for slot in range(24)))
    per_key = (slots.groupBy(key).agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("known"))
               .select(key, "total", "known", F.posexplode(shares).alias("slot", "share")))
    daily = F.col("total") / days
    known = F.coalesce(F.element_at("known", F.col("slot")), F.lit(0))
    return per_key.select(key, "slot", (daily / 24).alias("level"), (daily * F.col("share")).alias("shared"),
                          (daily * (known + strength * F.col("share")) / (F.col("total") + strength)).alias("own"))


def _products(forecasts: DataFrame, actual: DataFrame, key: str) -> np.ndarray:
    """Sums of products among the forecasts and with the occurrences in
    ``actual`` (key, slot, n), over all keys and hours: a 3 x 4 matrix."""
    seen = forecasts.join(actual, [key, "slot"], "left").select(*FORECASTS, F.coalesce("n", F.lit(0)).alias("n"))
    sums = seen.agg(*(F.sum(F.col(a) * F.col(b)) for a in FORECASTS for b in (*FORECASTS, "n"))).first()
    return np.array([x or 0.0 for x in sums], float).reshape(3, 4)


def trust(products: np.ndarray, pull: float = 0.05) -> np.ndarray:
    """Weights of the three forecasts with the least squared error, pulled a
    little towards the plain level, where they hardly differ."""
    pull *= products[0, 0]
    if not pull:
        return np.array([1.0, 0.0, 0.0])
    return np.linalg.solve(products[:, :3] + pull * np.eye(3), products[:, 3] + pull * np.array([1.0, 0.0, 0.0]))


def next_day(occurrences: DataFrame, key: str, time_col: str, cut: dt.datetime, days: int = 6,
             strength: float = 24.0, trials: int = 3) -> DataFrame:
    """Rows (key, hour, n_pred) for the 24 hours from ``cut``, for every key that
    occurs before it. Nothing from ``cut`` on is read. The forecasts are tried
    on the last ``trials`` days, each from the days before it; with less than
    two days of data the forecast is the mean level."""
    hourly = materialize(occurrences.where(F.col(time_col) < F.lit(cut))
                         .groupBy(key, floor_to(F.col(time_col), 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n")), "forecast")
    products = np.zeros((3, 4))
    for back in range(1, min(trials, days - 1) + 1):
        start, end = (cut - dt.timedelta(days=x) for x in (back, back - 1))
        actual = (hourly.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
                  .select(key, _slot(F.col("hour"), start).alias("slot"), "n"))
        products += _products(candidates(hourly, key, start, days - back, strength), actual, key)
    value = sum(F.col(name) * float(weight) for name, weight in zip(FORECASTS, trust(products)))
    start = F.lit(cut).cast("timestamp")
    return candidates(hourly, key, cut, days, strength).select(
        key, (start + F.make_dt_interval(hours=F.col("slot"))).alias("hour"), F.greatest(value, F.lit(0.0)).alias("n_pred"))

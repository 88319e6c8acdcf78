"""Bursts: stretches of hours in which a key takes twice its usual share.

Each hour is calm or burst. A state's cost in an hour is how badly it explains
the key's share of all occurrences then, and a burst has to pay for beginning;
the cheapest sequence of states tells the bursts (Kleinberg's two-state model).

Only hours in which a key occurs can begin or end a burst, and what a gap costs
follows from running totals. So the work per key grows with its own hours, not
with the length of the archive; keys too rare to pay for a burst are dropped
before any sequence is looked at, which proves exact: an occurrence saves at
most ln 2.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import materialize

NEAR = 1e-9


def _better(a: tuple[float, int], b: tuple[float, int]) -> bool:
    """Whether path a costs less than b, or as much with fewer burst hours."""
    return a[0] < b[0] - NEAR or (a[0] <= b[0] + NEAR and a[1] < b[1])


def burst_runs(hours: list[tuple[int, int, int, int]], share: float, begin: float) -> list[tuple[int, int]]:
    """The bursts of one key as (first, last) places in ``hours``, which has
    (number of the hour, occurrences, those of all keys, those of all keys up
    to and with this hour). ``begin`` is the cost of beginning a burst."""
    absent = math.log((1 - share) / (1 - 2 * share))
    calm, burst, came = (0.0, 0), (math.inf, 0), []
    for place, (hour, n, all_n, upto) in enumerate(hours):
        # Costs are relative to staying calm all the time.
        rest = burst if _better(burst, calm) else calm
        new = (rest[0] + begin, rest[1])
        gap, between = (hour - hours[place - 1][0] - 1, upto - all_n - hours[place - 1][3]) if place else (0, 0)
        stay = (burst[0] + between * absent, burst[1] + gap)
        stays = _better(stay, new)
        came.append((stays, rest is burst))
        best = stay if stays else new
        calm, burst = rest, (best[0] + (all_n - n) * absent - n * math.log(2), best[1] + 1)
    runs, place, on = [], len(hours) - 1, _better(burst, calm)
    while place >= 0:
        stays, from_burst = came[place]
        if on:
            if not runs or runs[-1][0] is not None:
                runs.append([None, place])
            if not stays:
                runs[-1][0] = place
                on = from_burst
        else:
            on = from_burst
        place -= 1
    return [tuple(run) for run in reversed(runs)]


def bursts(hourly: DataFrame, key: str, seconds: int = 3600) -> DataFrame:
    """Rows (key, burst_start, burst_end, occurrences) from ``hourly``, which has
    a row (key, hour, n) per hour with occurrences. Keys with half of all
    occurrences or more have no bursts."""
    hourly = materialize(hourly, "bursts")
    # One row per hour of the archive.
    times = materialize(hourly.groupBy("hour").agg(F.sum("n").alias("all_n"))
                        .select("hour", "all_n", F.row_number().over(Window.orderBy("hour")).alias("number"),
                                F.sum("all_n").over(Window.orderBy("hour")).alias("upto")), "bursts")
    n_hours, total = times.agg(F.count(F.lit(1)), F.sum("all_n")).first()
    kind = hourly.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, burst_start timestamp, burst_end timestamp, occurrences bigint"
    if not n_hours:
        return hourly.sparkSession.createDataFrame([], schema)
    begin = math.log(n_hours)
    able = (hourly.groupBy(key).agg(F.sum("n").alias("key_n"))
            .where((F.col("key_n") * math.log(2) >= begin - NEAR) & (2 * F.col("key_n") < total)))

    def find(name: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        runs = burst_runs(list(zip(*(rows[c].tolist() for c in ("number", "n", "all_n", "upto")))),
                          int(rows["key_n"].iloc[0]) / total, begin)
        firsts, lasts = (rows["hour"].iloc[[run[i] for run in runs]].reset_index(drop=True) for i in (0, 1))
        return pd.DataFrame({key: pd.Series([name[0]] * len(runs), dtype=object), "burst_start": firsts,
                             "burst_end": lasts + pd.Timedelta(seconds=seconds),
                             "occurrences": pd.Series([rows["n"].iloc[a:b + 1].sum() for a, b in runs], dtype="int64")})

    return hourly.join(able, key).join(times, "hour").groupBy(key).applyInPandas(find, schema)

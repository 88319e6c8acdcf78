"""Totals over any span of time from stored summaries.

Occurrences are summed per hour, per two hours, per four and so on, each
aligned to its own length. Any span of whole hours is made up of few such
blocks, at most two of each length, so a question reads in proportion to the
logarithm of its span, and its counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import counts

HOUR = 3600


def summarise(occurrences: DataFrame, key: str, time_col: str, folder: str, levels: int = 14) -> DataFrame:
    """Write the summaries (level, block, key, n) of ``occurrences`` to
    ``folder``: block ``b`` of level ``l`` holds the 2**l hours from hour
    ``b * 2**l`` on, counted since 1970. ``levels`` sets the longest block."""
    hours = (occurrences.groupBy(key, F.floor(F.unix_seconds(time_col) / HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    every = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    blocks = (hours.select(key, "hour", "n", every).groupBy("level", F.expr("shiftright(hour, level)").alias("block"), key)
              .agg(F.sum("n").alias("n")))
    # Sorted by block, so that a question skips most of a level's row groups.
    blocks.repartitionByRange("level", "block").sortWithinPartitions("level", "block").write.partitionBy("level").parquet(folder)
    return read(occurrences.sparkSession, folder, f"{key} {occurrences.schema[key].dataType.simpleString()}")


def read(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return spark.read.schema(f"block bigint, {key}, n bigint, level int").parquet(folder)


def blocks_of(first: int, end: int, levels: int) -> list[tuple[int, int]]:
    """The fewest blocks (level, block) that make up the hours from ``first``
    to before ``end``."""
    out = []
    while first < end:
        level = levels
        while first % (1 << level) or first + (1 << level) > end:
            level -= 1
        out.append((level, first >> level))
        first += 1 << level
    return out


def top_in_spans(summaries: DataFrame, key: str, spans: list[tuple[dt.datetime, dt.datetime]], k: int, count_col: str,
                 levels: int = 14) -> DataFrame:
    """The ``k`` largest totals in each span of whole hours, start included and
    end excluded: (range_start, range_end, rank, key, count)."""
    wanted = []
    for start, end in dict.fromkeys(spans):
        first, last = (x.replace(tzinfo=x.tzinfo or dt.timezone.utc).timestamp() / HOUR for x in (start, end))
        if first != int(first) or last != int(last):
            raise ValueError("spans start and end at whole hours")
        wanted += ((start, end, *block) for block in blocks_of(int(first), int(last), levels))
    asked = summaries.sparkSession.createDataFrame(wanted, "range_start timestamp, range_end timestamp, level int, block bigint")
    # Stated as constants too, which reach the scan: other levels and row groups are not read.
    for column, position in (("level", 2), ("block", 3)):
        summaries = summaries.where(F.col(column).isin(sorted({row[position] for row in wanted})))
    totals = (summaries.join(asked, ["level", "block"]).groupBy("range_start", "range_end", key)
              .agg(F.sum("n").alias(count_col)))
    ranked = counts.top_k_per_group(totals, ["range_start", "range_end"], [F.col(count_col).desc(), F.col(key).asc()], k)
    return ranked.select("range_start", "range_end", "rank", key, count_col)

"""Replaying stored history through a streaming job.

:func:`time_slices` cuts a table into equal ranges of a timestamp column and
writes each range as its own folder (distributed writes, one per slice);
:func:`land` then moves a slice into a stream's landing folder, as a lander
would, so a file stream sees it as new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sinks import files


def time_slices(df: DataFrame, ts_col: str, n: int, folder: str) -> list[str]:
    """Write ``df`` to a new ``folder`` as ``n`` slices of equal length between the smallest and
    largest ``ts_col`` (the last slice includes the largest); rows with a null
    time go to the first slice. Returns the slice folders in time order."""
    us = F.unix_micros(F.col(ts_col))
    bounds = df.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        idx = F.lit(0)
    else:
        span = max(hi - lo, 1)
        idx = F.least(F.floor((us - F.lit(lo)) * F.lit(n) / F.lit(span)), F.lit(n - 1))
        idx = F.coalesce(idx.cast("int"), F.lit(0))
    df.withColumn("slice", idx).write.partitionBy("slice").parquet(folder)
    return [f"{folder}/slice={i}" for i in range(n)]


def land(spark: SparkSession, slice_folder: str, landing: str) -> int:
    """Land one slice in ``landing`` as new files: written in parallel to a
    hidden staging folder, then moved in (so a file stream never sees a
    half-written file). Returns the number of files landed."""
    import uuid
    if not files.exists(spark, slice_folder):
        files.make_folder(spark, landing)
        return 0
    staging = f"{landing.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    spark.read.parquet(slice_folder).write.parquet(staging)
    return files.move_files(spark, staging, landing)

"""Jobs over the log-line stream (``log_records``).

A log value is ``stamp,host,service,level,message``. It is split at every
comma with no quoting or trimming; a field counts as an error field when it
contains the upper-case substring ``ERROR``, and the key is the whole untrimmed
field (``ERROR``, `` ERROR`` and ``ERROR\\r`` differ).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import strip_white
from postpulse.functions.time import floor_to
from postpulse.operators import tokens
from postpulse.sources import tables


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return tables.log_records(spark, root)


def split_commas(spark: SparkSession, root: str) -> DataFrame:
    """Every comma-separated field of every log line, with its position."""
    return tokens.pieces(_logs(spark, root), "value", ",", keep=["seq"], out="field")


def error_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Fields containing ERROR, with their position among all fields."""
    return tokens.error_fields(_logs(spark, root), keep=["seq"], pos="pos").select("seq", "pos", "field")


def error_field_counts(logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per error field (and ``by`` columns)."""
    fields = tokens.error_fields(logs, keep=list(by), out="field")
    return fields.groupBy(*by, "field").agg(F.count(F.lit(1)).alias("field_count"))


def error_counts_per_batch(spark: SparkSession, root: str, batch_seconds: int = 10) -> DataFrame:
    """Error-field occurrences per epoch-aligned arrival batch; nothing carries
    over from one batch to the next."""
    return error_counts_by_interval(_logs(spark, root), batch_seconds)


def error_counts_by_interval(logs: DataFrame, seconds: int) -> DataFrame:
    return error_field_counts(logs.withColumn("batch_start", floor_to(F.col("arrived_at"), seconds)), ("batch_start",))


def error_counts_running(spark: SparkSession, root: str) -> DataFrame:
    """Error-field occurrences over the whole stream."""
    return error_field_counts(_logs(spark, root))


def error_burst_alerts(spark: SparkSession, root: str, threshold: int = 10, window_seconds: int = 60) -> DataFrame:
    """Minutes of arrival whose error-field count exceeds ``threshold``.

    Error fields are counted per line without making a row per field."""
    logs = _logs(spark, root)
    per_line = logs.select(floor_to(F.col("arrived_at"), window_seconds).alias("window_start"),
                           F.coalesce(tokens.count_marked(F.col("value"), "ERROR", ","), F.lit(0)).alias("n"))
    return (per_line.groupBy("window_start")
            .agg(F.sum("n").cast("bigint").alias("n_error_fields"), F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_error_fields") > threshold))


def line_stream_rows(spark: SparkSession, root: str) -> DataFrame:
    """The log lines as they are: seq, arrived_at, value."""
    return _logs(spark, root).select("seq", "arrived_at", "value")


def error_fields_by_host(spark: SparkSession, root: str, window_seconds: int = 60) -> DataFrame:
    """Per log host (the second comma-separated field, untrimmed) and minute of
    arrival: lines, error fields, and lines with at least one error field. A
    host writing a large share of all lines is pre-aggregated map-side."""
    logs = _logs(spark, root)
    fields = F.split(F.col("value"), ",", -1)
    per_line = logs.select(
        floor_to(F.col("arrived_at"), window_seconds).alias("window_start"),
        F.when(F.size(fields) > 1, F.element_at(fields, 2)).alias("host"),
        tokens.count_marked(F.col("value"), "ERROR", ",").alias("n"))
    return (per_line.groupBy("host", "window_start")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n").cast("bigint").alias("n_error_fields"),
                 F.count(F.when(F.col("n") > 0, 1)).alias("n_error_lines")))


def error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Error lines by service and shape of their message, numbers aside: how
    many, on how many hosts, first and last seen."""
    parts = F.split("value", ",")
    host, service, message = (strip_white(F.get(parts, F.lit(i))) for i in (1, 2, 4))
    found = _logs(spark, root).where(F.col("value").contains("ERROR")).select(
        service.alias("service"), F.regexp_replace(message, "[0-9]+", "#").alias("pattern"), host.alias("host"), "arrived_at")
    # Hosts first: a service that fails everywhere is reduced before it meets in one task.
    per_host = found.groupBy("service", "pattern", "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen"))
    return per_host.groupBy("service", "pattern").agg(
        F.sum("n").alias("n_lines"), F.count("host").alias("n_hosts"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))

"""Recipe records and calorie alerts.

A recipe record is one JSON object with a ``title`` string and ``calories``:
a JSON number truncated toward zero, or a JSON string that, trimmed of white
space, is an optional sign and ASCII digits. Anything else (a decimal string,
``"n/a"``, null, absent, a boolean, a value beyond 64 bits) is unusable; a bad
record is skipped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import json as J
from postpulse.functions.text import strip_white


def parse_recipes(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``title`` (JSON string, else null) and ``calories`` (usable
    integer, else null) to decoded records."""
    parsed = J.with_single_object(records, text_col, "_r")
    r = F.col("_r")
    k = J.kind(r, "$.calories")
    as_string = strip_white(F.try_variant_get(r, "$.calories", "string"))
    calories = (F.when(J.is_number_kind(k), F.try_variant_get(r, "$.calories", "bigint"))
                .when((k == "STRING") & as_string.rlike("^[+-]?[0-9]+$"), as_string.try_cast("bigint")))
    return parsed.select(*records.columns, J.string(r, "$.title").alias("title"), calories.alias("calories"))


def calorie_alerts(recipes: DataFrame, threshold: int = 200) -> DataFrame:
    """Records with a title whose calories exceed ``threshold``, with the
    alert message."""
    a = recipes.where(F.col("title").isNotNull() & (F.col("calories") > threshold))
    return a.withColumn("message", F.concat(F.lit("Alert: "), F.col("title"), F.lit(" calories count is "),
                                            F.col("calories").cast("string")))


def first_alert_per_title(alerts: DataFrame) -> DataFrame:
    """Per title, the alert with the earliest timestamp (then partition,
    offset); the minimum is pre-aggregated map-side, so a hot title is cheap."""
    best = F.min(F.struct("timestamp", "partition", "offset", "calories", "message"))
    return alerts.groupBy("title").agg(best.alias("b")) \
        .select("title", "b.partition", "b.offset", "b.calories", "b.message")


def latest_calories(recipes: DataFrame) -> DataFrame:
    """Per title, the usable record with the latest timestamp (then larger
    partition, offset), and the number of usable records."""
    usable = recipes.where(F.col("title").isNotNull() & F.col("calories").isNotNull())
    best = F.max(F.struct("timestamp", "partition", "offset", "calories"))
    return usable.groupBy("title").agg(best.alias("b"), F.count(F.lit(1)).alias("n_usable")) \
        .select("title", "b.calories", F.col("b.timestamp").alias("as_of"), "n_usable")


def strip_drafts(drafts: DataFrame) -> DataFrame:
    """Non-null drafts with leading and trailing white space removed."""
    return drafts.where(F.col("body").isNotNull()).select("draft_id", strip_white(F.col("body")).alias("body"))

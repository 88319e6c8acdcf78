"""Time expressions: post creation times and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The post creation-time layout, e.g. "Mon Mar 02 10:11:12 +0000 2026":
# English weekday, English month, day, time, numeric offset, year.
CREATED_AT_SHAPE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
                    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")


def parse_created_at(col: Column) -> Column:
    """Parse a post's created_at to an instant; null when it does not match.

    Spark's parser cannot read a weekday name, so the shape (weekday included)
    is checked by pattern and the rest is parsed after the weekday.
    """
    return F.when(col.rlike(CREATED_AT_SHAPE),
                  F.try_to_timestamp(F.substring(col, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy")))


def floor_to(col: Column, seconds: int) -> Column:
    """The start of the epoch-aligned bucket of ``seconds`` holding ``col``."""
    step = seconds * 1_000_000
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))

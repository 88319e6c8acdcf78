"""Jobs on how hashtags of the post-text topic rise, fall and go together."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import bursts, counts, fading, forecast, itemsets, ranges, tokens
from postpulse.plans import topic
from postpulse.session import run_folder
from postpulse.streaming import jobs

# The eight midnights of the landed week, and the start of its last day.
MIDNIGHTS = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in range(2, 10)]
CUT = MIDNIGHTS[6]


def _tags(spark: SparkSession, root: str) -> DataFrame:
    return tokens.hashtags(topic.texts(spark, root), "text", keep=["timestamp"])


def hashtag_volume_forecast(spark: SparkSession, root: str, cut: dt.datetime = CUT, days: int = 6) -> DataFrame:
    """How often each hashtag will occur in every hour of the day from ``cut``,
    learned from the ``days`` days before."""
    return forecast.next_day(_tags(spark, root), "hashtag", "timestamp", cut, days)


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When each hashtag took an unusually large share of all hashtags."""
    return bursts.bursts(topic.hashtag_counts_per_window(topic.texts(spark, root), 3600, "hour"), "hashtag")


def range_top_hashtags(spark: SparkSession, root: str, spans: list[tuple[dt.datetime, dt.datetime]] | None = None,
                       k: int = 10) -> DataFrame:
    """The ``k`` leading hashtags of any spans of time, answered from stored
    summaries; by default of all spans between two midnights of the week."""
    summaries = ranges.summarise(_tags(spark, root), "hashtag", "timestamp", f"{run_folder(spark, 'range_top')}/summaries")
    return ranges.top_in_spans(summaries, "hashtag", spans or list(combinations(MIDNIGHTS, 2)), k, "hashtag_count")


def frequent_hashtag_sets(spark: SparkSession, root: str, share: float = 0.001, at_least: int = 10) -> DataFrame:
    """Sets of two or more hashtags that at least ``share`` of all records, and
    at least ``at_least``, hold together."""
    texts = topic.texts(spark, root)
    needed = max(at_least, math.ceil(round(share * texts.count(), 6)))
    return itemsets.frequent_sets(topic.hashtag_sets(texts), "tags", needed).withColumnRenamed("items", "hashtags")


def fading_leaderboard(spark: SparkSession, root: str, k: int = 10, half_life: int = 6 * 3600) -> DataFrame:
    """The ``k`` hashtags of the moment, from the topic as a stream: every
    occurrence loses half its weight in ``half_life`` seconds."""
    table = jobs.fading_sums(spark, jobs.topic_texts(spark, root), half_life, run_folder(spark, "fading_leaderboard"))
    return counts.top_k(fading.scores(table.read(), "hashtag", half_life), "hashtag", "score", k)

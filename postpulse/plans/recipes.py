"""Jobs over the recipe topic (``recipe_messages``) and recipe drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import alerts
from postpulse.session import run_folder
from postpulse.sinks import kafka
from postpulse.sources import tables
from postpulse.sources.topics import decode_records


def topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """A bounded read of the recipe topic: each record once, value as text."""
    recs = decode_records(tables.recipe_messages(spark, root), text_col="value")
    return recs.select("topic", "partition", "offset", "timestamp", "value")


def _recipes(spark: SparkSession, root: str) -> DataFrame:
    return alerts.parse_recipes(decode_records(tables.recipe_messages(spark, root)))


def calorie_alerts(spark: SparkSession, root: str, threshold: int = 200) -> DataFrame:
    """An alert for every record whose calories exceed ``threshold``."""
    return alerts.calorie_alerts(_recipes(spark, root), threshold) \
        .select("partition", "offset", "title", "calories", "message")


def calorie_alerts_first(spark: SparkSession, root: str, threshold: int = 200) -> DataFrame:
    """Each title's first alert (earliest timestamp, then partition, offset)."""
    return alerts.first_alert_per_title(alerts.calorie_alerts(_recipes(spark, root), threshold))


def recipe_calorie_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable calorie value per title and its number of usable records."""
    return alerts.latest_calories(_recipes(spark, root))


def approx_calorie_quantiles(spark: SparkSession, root: str, qs=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of usable calories (rank error about n/accuracy)."""
    r = _recipes(spark, root).where(F.col("calories").isNotNull())
    est = r.agg(F.percentile_approx("calories", list(qs), accuracy).alias("v")) \
        .where(F.col("v").isNotNull())
    return est.select(F.posexplode("v").alias("i", "calories")) \
        .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                F.col("calories").cast("bigint").alias("calories"))


def recipe_publisher(spark: SparkSession, root: str, topic: str = "raw_recipes", key: str = "raw",
                     bootstrap_servers: str | None = None) -> DataFrame:
    """Publish drafts, stripped of surrounding white space, to ``topic`` in one
    batch; returns the published records."""
    drafts = alerts.strip_drafts(tables.recipe_drafts(spark, root))
    return kafka.publish(kafka.records(drafts, "draft_id", "body", topic, key),
                         f"{run_folder(spark, 'recipe_publisher')}/outbox", bootstrap_servers)

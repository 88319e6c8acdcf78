"""Batch readers for landed tables.

Each landed table is one Parquet dataset named ``<name>.parquet`` under a
root folder. Readers declare the schema, so Parquet column pruning and filter
pushdown reach the scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse import schemas

RECORD_KEY = ["topic", "partition", "offset"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a landed table; ``spark.sql.files.maxPartitionBytes`` sets its splits."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed lines: line_no, received_at, value (copies not yet removed)."""
    return read_table(spark, root, "feed_lines", schemas.FEED_LINE)


def text_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed records of the post-text topic, Kafka-shaped."""
    return read_table(spark, root, "text_messages", schemas.KAFKA_RECORD)


def recipe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed records of the recipe topic, Kafka-shaped."""
    return read_table(spark, root, "recipe_messages", schemas.KAFKA_RECORD)


def log_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_records", schemas.LOG_RECORD)


def tag_hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_hits", schemas.TAG_HIT)


def recipe_drafts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recipe_drafts", schemas.RECIPE_DRAFT)


def track_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_terms", schemas.TRACK_TERM)

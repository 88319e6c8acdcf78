"""Kafka topics: subscribing, bounded replay, and decoding records to text.

The readers are thin wrappers over Spark's Kafka source; all the logic lives in
:func:`decode_records`, which works the same on a live topic and on records
landed to Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8; null when null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_records(records: DataFrame, text_col: str = "text", distinct: bool = True) -> DataFrame:
    """Project a topic's records to topic, partition, offset, timestamp and
    the value decoded as UTF-8.

    A record landed twice (a redelivery) has the same topic, partition and
    offset; with ``distinct`` each such record is kept once. The projection
    happens before the de-duplication, so the shuffle carries only these
    columns, and the key is ignored.
    """
    out = records.select("topic", "partition", "offset", "timestamp",
                         utf8_text(F.col("value")).alias(text_col))
    return out.dropDuplicates(RECORD_KEY) if distinct else out


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "latest") -> DataFrame:
    """A streaming DataFrame of ``topic`` (needs the Kafka connector jar)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def replay(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A bounded batch read of ``topic`` from the earliest to the latest offset."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())

"""Kafka output: shaping records and writing them.

:func:`records` builds the ``topic, key, value`` columns Spark's Kafka sink
expects (UTF-8 bytes). The constant key ``raw`` sends every record to one
partition of the topic; pass ``key_col`` to spread records for scale. The
writers are thin wrappers over Spark's Kafka sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import utf8
from postpulse.sinks import files


def records(df: DataFrame, id_col: str | None, text_col: str, topic: str | Column,
            key: str | None = "raw", key_col: str | None = None) -> DataFrame:
    """Kafka records: ``topic``, ``key`` (``key_col`` or the constant ``key``,
    or null) and ``value`` = the UTF-8 bytes of ``text_col``."""
    topic_c = topic if isinstance(topic, Column) else F.lit(topic)
    if key_col is not None:
        key_c = utf8(F.col(key_col).cast("string"))
    elif key is not None:
        key_c = utf8(F.lit(key))
    else:
        key_c = F.lit(None).cast("binary")
    cols = ([id_col] if id_col else []) + [topic_c.alias("topic"), key_c.alias("key"),
                                           utf8(F.col(text_col)).alias("value")]
    return df.select(*cols)


def write_batch(records_df: DataFrame, bootstrap_servers: str) -> None:
    """Write records (with a ``topic`` column) to Kafka in one batch."""
    (records_df.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def publish(records_df: DataFrame, outbox: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Write records to the ``outbox`` folder and from there, if brokers are
    given, to Kafka in one batch; returns what was published. A retry sends the
    records that the first attempt computed."""
    files.write_batch(records_df, outbox)
    published = records_df.sparkSession.read.schema(records_df.schema).parquet(outbox)
    if bootstrap_servers:
        write_batch(published, bootstrap_servers)
    return published


def write_stream(records_df: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Start a stream writing records (with a ``topic`` column) to Kafka."""
    return (records_df.select("topic", "key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).start())

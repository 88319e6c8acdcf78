"""Streaming readers over landed folders.

A landing folder is read as a file stream with a declared schema, so progress
is checkpointed per file and a restart resumes after the last committed batch
without repeating a file. A micro-batch takes at most ``max_files`` files or,
if that is not given, about ``BATCH_BYTES`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.sinks import files

BATCH_BYTES = 8 << 30


def _bounded(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, name_glob: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those whose
    name matches ``name_glob``) in modification order."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return _bounded(reader, max_files).parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream a landed table ``<root>/<name>.parquet``.

    The table may be one file or a folder of part files; a single file is
    streamed through its parent folder with a name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if files.is_file(spark, path):
        return parquet_stream(spark, root, schema, f"{name}.parquet", max_files)
    return parquet_stream(spark, path, schema, None, max_files)


def feed_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, root, "feed_lines", schemas.FEED_LINE, max_files)


def topic_records_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, root, name, schemas.KAFKA_RECORD, max_files)


def log_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, root, "log_records", schemas.LOG_RECORD, max_files)


def tag_hits_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, root, "tag_hits", schemas.TAG_HIT, max_files)


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Text lines landed in ``folder``; one record per line (LF, CR LF or CR)."""
    return _bounded(spark.readStream.format("text"), max_files).load(folder)

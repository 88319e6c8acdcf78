"""Text-line output: each value is written followed by a newline, one file per
task, so a line stream can read the folder back (a value holding line breaks
becomes several lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import split_lines


def write_lines(values: DataFrame, folder: str) -> None:
    """Write the single string column of ``values`` as text lines to a new
    ``folder`` (an existing folder is an error, never replaced)."""
    values.write.option("lineSep", "\n").text(folder)


def write_and_read(texts: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Write the column ``text`` as lines to a new ``folder`` and read them back:
    rows (keys, piece, value), ``piece`` counting the lines of each text from 0.

    Files hold no keys. Each task writes its texts in key order, so a line
    belongs to the text whose share of the file's lines covers its place. A text
    that ends in CR has no empty last line, as CR and the newline are one break.
    """
    spark = texts.sparkSession
    placed = texts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    write_lines(placed.sortWithinPartitions(*keys).select("text"), folder)
    lines = F.size(split_lines(F.col("text"))) - F.col("text").endswith("\r").cast("int")
    before = Window.partitionBy("file").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    expected = (placed.select(F.spark_partition_id().alias("file"), *keys, lines.alias("lines"))
                .withColumn("start", F.coalesce(F.sum("lines").over(before), F.lit(0)))
                .select("file", *keys, "start", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("piece"))
                .withColumn("line", F.col("start") + F.col("piece")))
    order = Window.partitionBy("file").orderBy("block", "place")
    found = (spark.read.text(folder)
             .select("value", F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
             .select("file", "value", (F.row_number().over(order) - 1).cast("bigint").alias("line")))
    return expected.join(found, ["file", "line"]).select(*keys, "piece", "value")

"""The CSV post archive.

Rows are appended per micro-batch into ``batch_id=N`` folders, each written
once (a replayed batch finds its folder committed, so rows are never
duplicated). Each file has one header line and no index column. The options make the
round trip exact: quotes are escaped by doubling, every field is quoted so
leading and trailing spaces, commas and line breaks survive, and null is
written as ``\\N`` so it stays apart from the empty string. A text that reads
like that mark gets one more backslash, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postpulse import schemas
from postpulse.sinks import files

NULL_TOKEN = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch of archive rows; idempotent per ``batch_id``."""
    marked = [F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c)
              if kind == "string" else F.col(c) for c, kind in rows.dtypes]
    files.write_batch(rows.select(marked), f"{folder.rstrip('/')}/batch_id={batch_id}", "csv", WRITE_OPTIONS)


def read_archive(spark: SparkSession, folder: str, schema=schemas.ARCHIVE_ROW) -> DataFrame:
    """Read every batch of the archive back with its declared schema."""
    return (spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)
            .select(*(F.when(F.col(field.name).rlike(r"^\\+N$"), F.expr(f"substring(`{field.name}`, 2)"))
                      .otherwise(F.col(field.name)).alias(field.name)
                      if field.dataType == StringType() else F.col(field.name) for field in schema)))

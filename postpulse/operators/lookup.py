"""A table of records that can be asked for single ids without reading all of it.

Records lie in order of their ids, in row groups of limited size with a Bloom
filter each. A question about few ids is put to the scan itself, which opens
only the row groups that may hold one of them; for many ids, most of the table
is needed anyway, and it is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEW = 200


def write(records: DataFrame, folder: str, id_col: str = "id", group_bytes: int = 16 << 20, file_rows: int = 20_000_000) -> None:
    """Write ``records`` for look-ups by ``id_col``."""
    (records.repartitionByRange(id_col).sortWithinPartitions(id_col).write
     .option("parquet.block.size", group_bytes).option("maxRecordsPerFile", file_rows)
     .option(f"parquet.bloom.filter.enabled#{id_col}", "true").parquet(folder))


def find(spark: SparkSession, folder: str, schema: StructType, ids: DataFrame, id_col: str = "id", few: int = FEW) -> DataFrame:
    """The records whose id is among ``ids`` (first column), each once. Null ids
    and ids without a record give nothing."""
    table = spark.read.schema(schema).parquet(folder)
    wanted = ids.select(F.col(ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
    some = [row[0] for row in wanted.limit(few + 1).collect()]
    if len(some) > few:
        return table.join(wanted, id_col, "left_semi")
    if not some:
        return table.limit(0)
    # Single comparisons reach the Bloom filters; a long IN list would only reach the scan as a range.
    tests = [F.col(id_col) == value for value in sorted(some)]
    while len(tests) > 1:
        tests = [reduce(lambda a, b: a | b, tests[i:i + 2]) for i in range(0, len(tests), 2)]
    return table.where(tests[0])

"""Per-batch Python over DataFrame columns, exchanged as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(df: DataFrame, fn: Callable[[Iterator[list[list]]], Iterable[list]], schema: str) -> DataFrame:
    """Run ``fn`` once per partition. It takes an iterator of batches, each a
    list of columns (lists of Python values), and yields batches of output
    columns in the order of ``schema``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in fn([column.to_pylist() for column in batch.columns] for batch in batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, fn: Callable[..., list], schema: str) -> DataFrame:
    """``map_batches`` for a function of one batch's columns."""
    return map_batches(df, lambda batches: (fn(*columns) for columns in batches), schema)

"""A keyed table updated by micro-batches: insert, update and delete by key.

Spark's built-in file sources have no MERGE, so the table is kept as a base
snapshot plus per-batch change sets, combined with an associative and
commutative reducer (for example "largest running total" or "latest version,
unless deleted"):

* ``merge(changes, batch_id)`` writes the batch's changes once to
  ``_changes/batch_id=N``; a replayed micro-batch finds them committed and
  leaves the table unchanged;
* ``read()`` reduces the newest base and every later change set by key;
* ``compact(batch_id)`` writes that reduction as a new base, so reads stay
  proportional to the table, not to the number of batches.

Each write is a normal distributed Spark write; only folder names are listed
on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.sinks import files

Reducer = Callable[[DataFrame], DataFrame]


class MergeTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, reduce: Reducer,
                 compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.compact_every = compact_every

    @property
    def _changes(self) -> str:
        return f"{self.path}/_changes"

    @property
    def _bases(self) -> str:
        return f"{self.path}/_base"

    def merge(self, changes: DataFrame, batch_id: int, reduced: bool = False) -> None:
        """Write one micro-batch's changes; idempotent per ``batch_id``.
        ``reduced`` says the changes already hold one row per key (as a
        streaming aggregate in update mode does), so no aggregation is run."""
        rows = changes.select(*self.schema.names)
        if not reduced:
            rows = self.reduce(rows)
        files.write_batch(rows, f"{self._changes}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _latest_base(self) -> int | None:
        bases = files.numbered(self.spark, self._bases, "upto")
        return bases[-1] if bases else None

    def _parts(self, upto: int | None = None) -> list[DataFrame]:
        base = self._latest_base()
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self._bases}/upto={base}"))
        batches = [b for b in files.numbered(self.spark, self._changes, "batch_id")
                   if (base is None or b > base) and (upto is None or b <= upto)]
        for b in batches:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self._changes}/batch_id={b}"))
        return parts

    def read(self) -> DataFrame:
        """The current table: one row per key."""
        parts = self._parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return self.reduce(union)

    def compact(self, upto: int) -> None:
        """Write the table as of ``upto`` as a new base."""
        parts = self._parts(upto)
        if not parts:
            return
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        files.write_batch(self.reduce(union), f"{self._bases}/upto={upto}")


def max_total(key: str, count_col: str) -> Reducer:
    """Reducer for running totals, which only grow: keep the largest."""
    return lambda df: df.groupBy(key).agg(F.max(count_col).alias(count_col))

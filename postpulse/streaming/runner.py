"""Starting and draining streaming queries.

Jobs are plain ``writeStream`` queries with a checkpoint folder each. Under a
scheduler they run with a processing-time trigger; for backfills and tests,
``availableNow`` processes everything landed so far in bounded micro-batches
and stops, and a later start on the same checkpoint resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, checkpoint: str, output_mode: str = "update",
          batch_fn: Callable[[DataFrame, int], None] | None = None, sink: str | None = None,
          path: str | None = None, trigger: dict | None = None, name: str | None = None,
          options: dict | None = None) -> StreamingQuery:
    """Start ``df`` with its own checkpoint, into ``batch_fn`` (foreachBatch)
    or a file ``sink`` at ``path``. ``trigger`` defaults to availableNow."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    if sink is None:
        raise ValueError("give batch_fn or sink")
    return w.format(sink).start(path)


def run_to_end(df: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Start with availableNow and wait until everything landed is processed."""
    q = start(df, checkpoint, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q

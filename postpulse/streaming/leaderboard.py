"""Running totals with a top-k leaderboard after every micro-batch.

The totals live in the streaming state store (RocksDB), updated incrementally:
each micro-batch emits only the keys whose totals changed (update mode). The
leaderboard after batch N is computed from those changed totals plus the
leaderboard after batch N-1: totals only grow, so a key that did not change
and was not in the previous top k cannot enter it. A batch therefore costs in
proportion to the keys it touched, never to all keys ever seen, and nothing is
ranked within one update batch alone.

Every snapshot is written once to ``snapshots/batch_id=N`` (a replayed batch
finds it committed and leaves it), printed to the console, and handed
to an optional dashboard sender; a failed send is logged, not fatal.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import counts
from postpulse.sinks import files
from postpulse.sinks.merge_table import MergeTable

log = logging.getLogger(__name__)

Sender = Callable[[str, str], None]


class Leaderboard:
    """foreachBatch handler maintaining snapshots of the top ``k``."""

    def __init__(self, spark: SparkSession, folder: str, key: str, count_col: str, k: int = 10,
                 sender: Sender | None = None, console: bool = True, totals: MergeTable | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key, self.count_col, self.k = key, count_col, k
        self.sender = sender
        self.console = console
        self.totals = totals
        self._last: tuple[int, list[tuple[str, int]]] | None = None
        self._schema = f"rank int, `{key}` string, `{count_col}` bigint"

    @property
    def snapshots(self) -> str:
        return f"{self.folder}/snapshots"

    def previous(self, batch_id: int) -> list[tuple[str, int]]:
        """The leaderboard before ``batch_id``: kept in memory between batches;
        after a restart, read from the latest earlier snapshot."""
        if self._last is not None and self._last[0] < batch_id:
            return self._last[1]
        done = [b for b in files.numbered(self.spark, self.snapshots, "batch_id") if b < batch_id]
        if not done:
            return []
        rows = self.spark.read.parquet(f"{self.snapshots}/batch_id={done[-1]}").collect()
        return [(r[self.key], r[self.count_col]) for r in rows]

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(self.key, self.count_col).persist()
        try:
            # Writing the changed totals reads every partition, which a
            # stateful query requires before the batch may commit (a partial
            # read such as take() would fail it).
            if self.totals is not None:
                self.totals.merge(changed, batch_id, reduced=True)
            prev = self.previous(batch_id)
            # New leaders come from this batch's top k, or are previous leaders
            # (with their new total when they changed): totals only grow.
            prev_keys = [key for key, _ in prev]
            found = counts.top_k(changed, self.key, self.count_col, self.k, rank_col=None)
            if prev_keys:
                found = found.unionByName(changed.where(F.col(self.key).isin(prev_keys)))
            fresh = {r[self.key]: r[self.count_col] for r in found.collect()}
            if not fresh:
                return
            merged = dict(prev)
            merged.update(fresh)
            top = sorted(merged.items(), key=lambda kv: (-kv[1], kv[0]))[: self.k]
            self._last = (batch_id, top)
            files.write_batch(
                self.spark.createDataFrame([(i + 1, key, n) for i, (key, n) in enumerate(top)], self._schema)
                .coalesce(1), f"{self.snapshots}/batch_id={batch_id}")
            if self.console:
                print(f"-- batch {batch_id}: top {self.k}")
                for i, (key, n) in enumerate(top):
                    print(f"{i + 1:>3}  {n:>8}  {key}")
            if self.sender is not None:
                push(self.sender, *payload(top))  # the next snapshot replaces a lost one
        finally:
            changed.unpersist()

    def latest(self) -> DataFrame:
        """The most recent snapshot: rank, key, count."""
        done = files.numbered(self.spark, self.snapshots, "batch_id")
        if not done:
            return self.spark.createDataFrame([], self._schema)
        return self.spark.read.parquet(f"{self.snapshots}/batch_id={done[-1]}") \
            .select("rank", self.key, self.count_col)

    def history(self) -> DataFrame:
        """Every snapshot, tagged with its batch id."""
        return self.spark.read.parquet(self.snapshots)


def payload(top: list[tuple[str, int]]) -> tuple[str, str]:
    """The dashboard fields for ranked (key, count) pairs: compact JSON arrays
    of the keys and of the counts (the same text Spark's ``to_json`` writes)."""
    return (json.dumps([key for key, _ in top], ensure_ascii=False, separators=(",", ":")),
            json.dumps([n for _, n in top], separators=(",", ":")))


def push(sender: Sender, label: str, data: str) -> None:
    """Hand a payload to ``sender``; a failed send is logged, not fatal."""
    try:
        sender(label, data)
    except Exception as exc:
        log.warning("dashboard push failed: %s", exc)


def print_payload(label: str, data: str) -> None:
    """A sender that prints the payload (stands in for an HTTP push)."""
    print(f"dashboard label={label} data={data}")


def http_sender(url: str, timeout: float = 5.0) -> Sender:
    """A sender posting ``label`` and ``data`` as form fields to ``url``."""
    import urllib.parse
    import urllib.request

    def send(label: str, data: str) -> None:
        body = urllib.parse.urlencode({"label": label, "data": data}).encode()
        urllib.request.urlopen(urllib.request.Request(url, data=body, method="POST"), timeout=timeout).read()
    return send


"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into blocks of neighbouring ids. A block knows, per component,
its largest and smallest value, which together bound the score that any of its
vectors can reach for a query. A query visits blocks from the highest bound
down, scores a visited block's vectors from the block's own store, and stops
when the next bound lies below its k-th best score so far. What it skips can't
be among the best, so the result is exact.

Queries travel in groups and blocks in slices of a fixed size; each group meets
each slice in a task of its own, and only the k best per meeting go on.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_batches, map_columns
from postpulse.session import materialize

NEVER = np.iinfo(np.int64).min


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           block: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids, one row of ``k`` per query, best first, ties to the
    smaller id; missing places hold the score ``NEVER``. All vectors are
    integers; a vector with the query's own id is left out."""
    starts = np.arange(0, len(vectors), block)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    if float(np.abs(queries).max()) * max(float(np.abs(high).max()), float(np.abs(low).max())) * len(high[0]) < 2**53:
        # Every sum is exact in floating point, which multiplies much faster.
        queries, vectors, high, low = (x.astype(np.float64) for x in (queries, vectors, high, low))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    best, found = np.full((len(queries), k), NEVER), np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        active = active[bounds[active, order[active, step]] >= best[active, -1]]
        if not len(active):
            break
        visited = order[active, step]
        for at in np.unique(visited):
            rows, span = active[visited == at], slice(starts[at], starts[at] + block)
            scores = (queries[rows] @ vectors[span].T).astype(np.int64)
            scores[query_ids[rows, None] == ids[span]] = NEVER
            scores = np.hstack([best[rows], scores])
            names = np.hstack([found[rows], np.broadcast_to(ids[span], (len(rows), len(ids[span])))])
            top = np.lexsort((names, ~scores), axis=1)[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best, found


def _grouped(vectors: DataFrame, scale: int, size: int) -> DataFrame:
    """Rows (part, ids, data): up to ``size`` neighbouring vectors each, their
    components times ``scale`` rounded down, shorter ones padded with zeros.
    ``part`` is unique: the task's number and the row's place in the task."""
    def pack(part, ids, data):
        wide = np.zeros((len(data), max(map(len, data))), np.int64)
        for row, values in enumerate(data):
            wide[row, :len(values)] = np.floor(scale * np.array(values, np.float64))
        return [[part], [np.array(ids, np.int64).tobytes()], [wide.tobytes()]]

    def run(batches):
        ids, data, part = [], [], TaskContext.get().partitionId() << 32
        for more_ids, more_data in batches:
            ids, data = ids + more_ids, data + more_data
            while len(ids) >= size:
                yield pack(part, ids[:size], data[:size])
                ids, data, part = ids[size:], data[size:], part + 1
        if ids:
            yield pack(part, ids, data)

    return map_batches(vectors.repartitionByRange("id").sortWithinPartitions("id"), run,
                       "part long, ids binary, data binary")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding", block: int = 128, slice_size: int = 8192, group_size: int = 512) -> DataFrame:
    """The ``k`` best partners of every query among all other vectors:
    (query_id, rank, id, score), fewer if there are fewer.

    Components are multiplied by ``scale`` and rounded down, and the score is
    the integer inner product; ties go to the smaller id. Rows with a null id,
    a null vector, or a null or non-finite component take no part. A shorter
    vector counts as followed by zeros. Of rows that repeat an id each is a
    candidate and, if chosen by ``is_query``, a query.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))
                           & (F.size(vector_col) > 0))
    pick = lambda rows: rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    slices = materialize(_grouped(pick(usable), scale, slice_size), "topk")
    groups = materialize(_grouped(pick(usable.where(is_query)), scale, group_size), "topk")
    # Every group is sent to every slice. Only the slices' numbers are gathered, never their vectors.
    parts = slices.agg(F.collect_list("part").alias("parts"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = (groups.select(F.col("ids").alias("query_ids"), F.col("data").alias("queries")).crossJoin(F.broadcast(parts))
            .select("query_ids", "queries", F.explode("parts").alias("part")).repartition(tasks))

    def run(*columns):
        out = [], [], []
        for ids, data, query_ids, queries in zip(*columns):
            ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
            data = np.frombuffer(data, np.int64).reshape(len(ids), -1)
            queries = np.frombuffer(queries, np.int64).reshape(len(query_ids), -1)
            width = min(data.shape[1], queries.shape[1])
            best, found = search(queries[:, :width], query_ids, data[:, :width], ids, k, block)
            rows, places = np.nonzero(best != NEVER)
            for column, values in zip(out, (query_ids[rows], found[rows, places], best[rows, places])):
                column.extend(values.tolist())
        return list(out)

    met = slices.join(sent, "part").select("ids", "data", "query_ids", "queries")
    best = map_columns(met, run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

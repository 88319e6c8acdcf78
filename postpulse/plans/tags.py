"""Jobs over weighted tag occurrences (``tag_hits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources import tables


def counts_with_ids(hits: DataFrame) -> DataFrame:
    """Per non-null key: the sum of weights (null adds nothing, 0 when all are
    null) and the ids of its rows in seq order, repeats kept."""
    h = hits.where(F.col("key").isNotNull())
    return (h.groupBy("key")
            .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"),
                 F.array_sort(F.collect_list(F.struct("seq", "id"))).alias("_ids"))
            .select("key", "total_weight", F.col("_ids.id").alias("ids")))


def id_rows(hits: DataFrame) -> DataFrame:
    """The scalable form for very hot keys: one (key, seq, id) row per hit,
    clustered by key and seq, instead of one unbounded list per key."""
    return hits.where(F.col("key").isNotNull()).select("key", "seq", "id") \
        .repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")


def running_counts_with_ids(spark: SparkSession, root: str) -> DataFrame:
    return counts_with_ids(tables.tag_hits(spark, root))

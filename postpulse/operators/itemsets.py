"""Sets of items that often occur together, of any size.

Spark's parallel FP-growth deals the frequent items out to tasks, each of which
mines the records that hold its items, so no pairs of items are ever listed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize


def frequent_sets(records: DataFrame, items_col: str, needed: int) -> DataFrame:
    """Rows (items, n_records) for every set of two or more items that at least
    ``needed`` records hold: the items in ascending order, and the records that
    hold them all. ``items_col`` has each record's distinct items."""
    shared = materialize(records.where(F.size(items_col) > 1).select(F.col(items_col).alias("items")), "itemsets")
    n = shared.count()
    if n < needed:
        kind = shared.schema["items"].dataType.simpleString()
        return records.sparkSession.createDataFrame([], f"items {kind}, n_records bigint")
    # FP-growth takes a share and rounds up; half a record less makes it exactly ``needed``.
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n).fit(shared)
    return (model.freqItemsets.where(F.size("items") > 1)
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("n_records")))

"""Look-ups by id in an archive of posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.operators import lookup
from postpulse.plans import feed
from tests import feed_reference as R
from tests.helpers import rows_of_df


def rows_scanned(found) -> int:
    """Rows that the scan of an executed query gave to the rest of its plan."""
    found.collect()
    plan = found._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_few_ids_read_a_small_part(spark, tmp_path):
    records = spark.range(400_000).select((F.col("id") * 7).alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    lookup.write(records, str(tmp_path / "a"), group_bytes=1 << 20)
    ask = lambda *ids: lookup.find(spark, str(tmp_path / "a"), records.schema, spark.createDataFrame([(i,) for i in ids], "id long"))
    found = ask(7, 7, 700_000, None, 8)
    assert rows_scanned(found) < 60_000
    assert sorted(r.id for r in found.collect()) == [7, 700_000]
    assert ask(9, 2_000_001).count() == 0
    assert ask(*range(0, 7000, 7)).count() == 1000
    assert ask(None).count() == 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_deleted_posts_are_found_in_every_version(spark, request, name):
    root = request.getfixturevalue(name)
    parsed = [R.parse(value) for _, value in R.lines(root).values()]
    deleted = {R.as_int(R.obj_get(o, "delete", "status", "id")) for o in parsed if o is not None} - {None}
    wanted = [(o["id"], n, R.as_str(o.get("created_at")), o["text"], R.as_str(o.get("source"))) for n, _, _, o in R.accepted(root)
              if R.as_int(o.get("id")) in deleted]
    assert rows_of_df(feed.archive_lookup(spark, root)) == sorted(wanted, key=lambda r: r[:2]) and wanted

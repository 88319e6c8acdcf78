"""Streams over many small batches, and rows that once went wrong.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.functions import json as J
from postpulse.operators import terms
from postpulse.sinks import archive
from postpulse.sources import streams
from postpulse.sources.tables import feed_lines
from postpulse.streaming import jobs


def test_hourly_counts_do_not_depend_on_batches(spark, sf001, tmp_path):
    lines = feed_lines(spark, sf001)
    lines.repartitionByRange(4, "line_no").write.parquet(f"{tmp_path}/many/feed_lines.parquet")
    many = jobs.hourly_counts_table(spark, streams.feed_stream(spark, f"{tmp_path}/many", max_files=1), f"{tmp_path}/a")
    once = jobs.hourly_counts_table(spark, streams.feed_stream(spark, sf001), f"{tmp_path}/b")
    key = lambda table: sorted(map(tuple, table.read().collect()))
    assert key(many) == key(once) and len(key(many)) > 0


def test_only_a_whole_document_is_one_object(spark):
    cases = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1}]{}': False, '{"a":1}],[{}': False, '{"a":1},{}': False,
             '{"a":1},0],[{}': False, '{"a":1} {}': False, '[{}]': False, '{}': True, '': False,
             '{"t":"x","a":{"b":1,"b":2}}': True, '{"a":1,"a":2}': False, '{"a":1,"\\u0061":2}': False}
    rows = spark.createDataFrame([(x,) for x in cases], "raw string")
    got = J.with_single_object(rows, "raw", "object").select("raw", F.col("object").isNotNull().alias("ok")).collect()
    assert {r.raw: r.ok for r in got} == cases


def test_long_number_array(spark):
    raw = '{"c":[' + ",".join(["1.5"] * 20_000) + "]}"
    parsed = spark.createDataFrame([(raw,)], "raw string").select(J.parse(F.col("raw")).alias("p"))
    assert parsed.select(F.size(J.number_array(F.col("p"), "$.c"))).first()[0] == 20_000


def test_simple_case_mapping(spark):
    row = spark.createDataFrame([("ΟΔΟΣ İstanbul",)], "t string")
    assert row.select(terms.matching(F.col("t"), ["οδοσ", "istanbul", "x"])).first()[0] == ["οδοσ", "istanbul"]


def test_archive_keeps_texts_that_look_like_its_null_mark(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "N", "a,\"b\"\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    archive.append_batch(rows, str(tmp_path / "archive"), 0)
    assert dict(map(tuple, archive.read_archive(spark, str(tmp_path / "archive"), rows.schema).collect())) == dict(enumerate(texts))

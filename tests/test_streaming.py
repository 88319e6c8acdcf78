"""Streaming jobs over small landed micro-batches built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import tokens
from postpulse.plans import streams as plans
from postpulse.plans import topic
from postpulse.sources import streams
from postpulse.sources.topics import decode_records
from postpulse.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def land_records(spark, folder, batch, texts, first_offset):
    rows = [(b"raw", t.encode(), "tweetData", 0, first_offset + i, T0 + dt.timedelta(seconds=i), 0)
            for i, t in enumerate(texts)]
    import glob
    import os
    import uuid
    staging = f"{folder}/_staging/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, schemas.KAFKA_RECORD).coalesce(1).write.parquet(staging)
    for f in glob.glob(f"{staging}/*.parquet"):
        os.rename(f, f"{folder}/part-{uuid.uuid4().hex}.parquet")


def leaderboard_after(spark, landing, job_folder, payloads):
    texts = decode_records(streams.parquet_stream(spark, landing, schemas.KAFKA_RECORD)) \
        .where(F.col("text").isNotNull())
    _, table, board = jobs.running_totals(spark, tokens.hashtags(texts, "text"), "hashtag", "hashtag_count",
                                          job_folder, k=10, sender=lambda l, d: payloads.append((l, d)))
    return [(r["hashtag"], r["hashtag_count"]) for r in board.latest().orderBy("rank").collect()], table


def test_leaderboard_after_each_batch_and_restart(spark, tmp_path):
    landing, job = str(tmp_path / "landing"), str(tmp_path / "job")
    payloads = []
    land_records(spark, landing, 0, ["#a #b #a", "x#y #A #a,"], 0)
    top, _ = leaderboard_after(spark, landing, job, payloads)
    assert top == [("#a", 2), ("#A", 1), ("#a,", 1), ("#b", 1), ("x#y", 1)]
    land_records(spark, landing, 1, ["#b  # plain"], 2)
    land_records(spark, landing, 1, ["#b  # plain"], 2)  # a redelivered record counts once
    top, _ = leaderboard_after(spark, landing, job, payloads)
    assert top == [("#a", 2), ("#b", 2), ("#", 1), ("#A", 1), ("#a,", 1), ("x#y", 1)]
    land_records(spark, landing, 2, ["#b", "", "no tags"], 3)
    top, table = leaderboard_after(spark, landing, job, payloads)
    assert top == [("#b", 3), ("#a", 2), ("#", 1), ("#A", 1), ("#a,", 1), ("x#y", 1)]
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(
        [("#a", 2), ("#b", 3), ("#", 1), ("#A", 1), ("#a,", 1), ("x#y", 1)])
    assert payloads[-1] == ('["#b","#a","#","#A","#a,","x#y"]', "[3,2,1,1,1,1]")
    assert len(payloads) == 3


def test_error_counts_reset_per_batch(spark, tmp_path):
    rows = [(1, T0 + dt.timedelta(seconds=1), "ERROR,ok, ERROR,error,ERROR"),
            (2, T0 + dt.timedelta(seconds=12), "ERROR"),
            (3, T0 + dt.timedelta(minutes=5), "late,INFO")]
    spark.createDataFrame(rows, schemas.LOG_RECORD).write.parquet(f"{tmp_path}/log_records.parquet")
    got = sorted(map(tuple, plans.error_counts_per_batch(spark, str(tmp_path)).collect()))
    assert got == [(T0, " ERROR", 1), (T0, "ERROR", 2), (T0 + dt.timedelta(seconds=10), "ERROR", 1)]


def test_dedup_stream_keeps_every_id_once(spark, tmp_path):
    landing = tmp_path / "feed"
    vals = ['{"id":1,"text":"a"}', '{"id":2,"text":"b"}', '{"id":1,"text":"a2"}', '{"id":3}', "{bad"]
    rows = [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(vals)]
    spark.createDataFrame(rows, schemas.FEED_LINE).coalesce(1).write.parquet(str(landing))
    folder = str(tmp_path / "job")
    jobs.to_files(jobs.dedup_posts(streams.parquet_stream(spark, str(landing), schemas.FEED_LINE)), folder)
    got = sorted(r["id"] for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [1, 2]


def test_spike_alerts_are_raised_once_as_windows_close(spark, tmp_path):
    minute = dt.timedelta(minutes=1)
    # Made-up messages, one file a batch. The last batch brings a late one for
    # each tag: #x has been announced, #y only now reaches the threshold.
    batches = [[(T0, "#x #y #x #y #x")], [(T0 + 9 * minute, "#z #z #z")], [(T0 + 10 * minute, "none #n")],
               [(T0 + minute, "#x #y")]]
    folder = tmp_path / "texts"
    for batch in batches:
        spark.createDataFrame(batch, "timestamp timestamp, text string").coalesce(1).write.mode("append").parquet(str(folder))
    texts = streams.parquet_stream(spark, str(folder), spark.read.parquet(str(folder)).schema, max_files=1)
    counted, raised = jobs.spike_alerts(spark, texts, lambda b: topic.hashtag_counts_per_window(b, 600, "window_start"),
                                        str(tmp_path / "job"), 3, 600)
    rows = lambda table: sorted((r.hashtag, r.window_start, r.n) for r in table.read().collect())
    assert rows(raised) == [("#x", T0, 3), ("#y", T0, 3), ("#z", T0, 3)]
    assert rows(counted) == [("#n", T0 + 10 * minute, 1), ("#x", T0, 4), ("#y", T0, 3), ("#z", T0, 3)]


def test_sliding_counts_cover_five_windows(spark, tmp_path):
    s = dt.timedelta(seconds=1)
    rows = [(None, b"a", "tweetData", 0, i, T0 + after * s, 0) for i, after in enumerate([11, 13, 100])]
    spark.createDataFrame(rows, schemas.KAFKA_RECORD).write.parquet(f"{tmp_path}/text_messages.parquet")
    got = sorted((r["window_start"], r["n_records"]) for r in plans.sliding_record_counts(spark, str(tmp_path)).collect()
                 if r["window_start"] < T0 + 50 * s)
    assert got == [(T0 + k * s, n) for k, n in [(2, 1), (4, 2), (6, 2), (8, 2), (10, 2), (12, 1)]]


def test_preview_shows_the_first_records(spark, tmp_path):
    rows = [(None, b"text %d" % i, "tweetData", i % 2, i, T0, 0) for i in range(8)]
    spark.createDataFrame(rows + rows[:3], schemas.KAFKA_RECORD).write.parquet(f"{tmp_path}/text_messages.parquet")
    got = sorted((r.partition, r.offset, r.text) for r in plans.console_preview(spark, str(tmp_path), rows=5).collect())
    assert got == [(0, 0, "text 0"), (0, 2, "text 2"), (0, 4, "text 4"), (0, 6, "text 6"), (1, 1, "text 1")]


def test_bounded_dedup_matches_exact_totals(spark, sf001, tmp_path):
    from postpulse.plans import topic_sql
    from tests.helpers import assert_same
    texts = jobs.topic_texts(spark, sf001, dedup_delay="1 day")
    _, table, _ = jobs.running_totals(spark, tokens.hashtags(texts, "text"), "hashtag", "hashtag_count",
                                      str(tmp_path / "job"))
    assert assert_same(table.read(), sf001, topic_sql.HASHTAG_TOTALS_SQL) > 0


def test_ingest_replay_and_restart_keep_each_line_once(spark, tmp_path):
    import glob
    import os
    import uuid

    from postpulse.sinks import archive

    # Made-up feed lines: two posts, a copy of the first, a notice and junk.
    vals = ['{"id":1,"text":"a, \\"q\\"\\nb","lang":"en"}', '{"id":2,"text":"#x","lang":"en"}',
            '{"id":1,"text":"a, \\"q\\"\\nb","lang":"en"}', '{"delete":{"status":{"id":9}}}', "<html>"]
    landing = str(tmp_path / "landing")

    def land(rows):
        staging = str(tmp_path / "staging" / uuid.uuid4().hex)
        spark.createDataFrame(rows, schemas.FEED_LINE).coalesce(1).write.parquet(staging)
        for f in glob.glob(f"{staging}/*.parquet"):
            os.rename(f, f"{landing}/part-{uuid.uuid4().hex}.parquet")

    os.makedirs(landing)
    land([(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(vals[:2])])
    folder = str(tmp_path / "job")
    jobs.ingest(spark, streams.parquet_stream(spark, landing, schemas.FEED_LINE), folder)
    # The same lines land again (a replayed landing) plus new ones; restart.
    land([(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(vals)])
    jobs.ingest(spark, streams.parquet_stream(spark, landing, schemas.FEED_LINE), folder)
    # Replaying a processed micro-batch changes nothing.
    handler = jobs.Ingest(folder, None)
    first = spark.createDataFrame([(0, T0, vals[0])], schemas.FEED_LINE)
    handler(first, 0)
    got = sorted((r["line_no"], r["text"]) for r in archive.read_archive(spark, f"{folder}/archive").collect())
    # Line 2 redelivers post 1 on a new line, which is kept once per line;
    # the re-landed copies of lines 0 and 1 are not archived again.
    assert got == [(0, 'a, "q"\nb'), (1, "#x"), (2, 'a, "q"\nb')]
    rejects = sorted(r["reason"] for r in spark.read.parquet(f"{folder}/rejects").collect())
    assert rejects == ["malformed", "no_text"]


def test_relayed_lines_read_back_as_a_line_stream(spark, odd, tmp_path):
    import collections
    import re

    from tests import feed_reference as R

    folder = str(tmp_path / "relay")
    jobs.ingest(spark, streams.feed_stream(spark, odd), folder, relay_lines=True)
    back = streams.line_stream(spark, f"{folder}/lines/*")
    out = str(tmp_path / "back")
    jobs.to_files(back, out)
    got = collections.Counter(r["value"] for r in spark.read.parquet(f"{out}/out").collect())
    # Each text is written followed by a newline; a line reader ends a line at
    # CR LF, CR or LF, so a text ending in CR reads back without an extra line.
    want = collections.Counter(piece for _, _, _, o in R.accepted(odd)
                               for piece in re.split(r"\r\n|\r|\n", o["text"] + "\n")[:-1])
    assert got == want


def test_a_line_may_be_a_post_and_a_notice_about_another(spark):
    # Made up for the test.
    lines = ['{"id":1,"text":"a","favorite_count":3}', '{"id":2,"text":"b","delete":{"status":{"id":1}}}',
             '{"id":4,"delete":{"status":{"id":3}}}', '{"id":5,"text":"c"} {"delete":{"status":{"id":2}}}']
    feed = spark.createDataFrame([(i, T0, value) for i, value in enumerate(lines)], schemas.FEED_LINE)
    assert sorted(map(tuple, jobs.archive_changes(feed).collect())) == [
        (1, 0, "a", 3, None, 1), (2, 1, "b", None, None, 0), (3, None, None, None, None, 1)]

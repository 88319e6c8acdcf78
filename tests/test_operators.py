"""Operators on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.text import strip_white
from postpulse.operators import alerts, counts, graph, posts, sketches, tokens
from postpulse.plans import tags as tag_jobs
from postpulse.sinks import archive
from postpulse.sinks.merge_table import MergeTable, max_total
from postpulse.sources.topics import decode_records
from tests.helpers import rows_of_df

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def texts_df(spark, texts):
    return spark.createDataFrame([Row(id=i, text=t) for i, t in enumerate(texts)], "id long, text string")


def test_hashtags_keep_case_punctuation_and_repeats(spark):
    df = texts_df(spark, ["#a #b #a", "x#y #A #a,", "#b  # plain", "＃full #a\n#b", None])
    got = sorted(r["hashtag"] for r in tokens.hashtags(df, "text").collect())
    assert got == sorted(["#a", "#b", "#a", "x#y", "#A", "#a,", "#b", "#", "#a\n#b"])


def test_split_on_single_space_keeps_empty_pieces(spark):
    df = texts_df(spark, ["a  b ", ""])
    got = rows_of_df(tokens.pieces(df, "text", " ", keep=["id"]), ["id", "pos", "token"])
    assert got == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (0, 3, ""), (1, 0, "")]


def test_five_space_segments_and_newline_pieces(spark):
    df = texts_df(spark, ["a" + " " * 6 + "b", "ab\n\ncd\n", "ab\nc", ""])
    seg = rows_of_df(tokens.pieces(df.where("id = 0"), "text", " " * 5, keep=["id"]), ["pos", "token"])
    assert seg == [(0, "a"), (1, " b")]
    nl = rows_of_df(tokens.char_pieces(df.where("id > 0"), "text", "\n", keep=["id"]), ["id", "pos", "piece"])
    assert nl == [(1, 0, "ab"), (1, 1, ""), (1, 2, "cd"), (2, 0, "ab"), (2, 1, "c")]


def test_topical_and_mentions(spark):
    df = texts_df(spark, ["#covid covid @u #x@y #a #COVx", "RT @x: hi @ @y"])
    assert sorted(r["hashtag"] for r in tokens.topical_hashtags(df, "text").collect()) == ["#covid", "#x@y"]
    assert sorted(r["mention"] for r in tokens.mentions(df, "text").collect()) == ["@u", "@x:", "@y"]


def test_error_fields_untrimmed(spark):
    df = spark.createDataFrame([(1, "ERROR,ok, ERROR,error,ERROR,NO_ERROR,ERROR\r")], "seq long, value string")
    got = sorted(r["field"] for r in tokens.error_fields(df).collect())
    assert got == sorted(["ERROR", " ERROR", "ERROR", "NO_ERROR", "ERROR\r"])


# Made-up feed lines covering every classification rule.
LINES = [
    ('{"id":1,"text":"hi #a"}', "accepted"),
    ('  {"id":2,"text":""}\r\n', "accepted"),
    ('{"id":3,"text":"cut","extended_tweet":{"full_text":"uncut #a"}}', "accepted"),
    ('{"limit":{"track":1}}', "no_text"),
    ('{"text":null}', "no_text"),
    ('{"text":5}', "no_text"),
    ('{"text":{"a":1}}', "no_text"),
    ('{bad', "malformed"),
    ("", "malformed"),
    ("\r", "malformed"),
    ('[{"text":"a"}]', "malformed"),
    ('"text"', "malformed"),
    ('{"text":"a","text":"b"}', "malformed"),
    ('{"text":"x"} {"text":"y"}', "malformed"),
    ("<html>error</html>", "malformed"),
]


def test_feed_classification(spark):
    df = spark.createDataFrame([(i, T0, v) for i, (v, _) in enumerate(LINES)], schemas.FEED_LINE)
    got = dict((r["line_no"], r["status"]) for r in posts.line_status(df).collect())
    assert got == {i: s for i, (_, s) in enumerate(LINES)}
    full = dict((r["line_no"], r["full_text"]) for r in posts.accepted(df, ["full_text"]).collect())
    assert full == {0: "hi #a", 1: "", 2: "uncut #a"}


def test_typed_fields_reject_other_types(spark):
    vals = ['{"text":"t","id":12345678901234567890,"favorite_count":3.0,"user":{"id":"5"},"lang":5}',
            '{"text":"t","id":-7,"favorite_count":2,"user":{"id":9,"screen_name":"s"},"lang":"en",'
            '"coordinates":{"type":"Point","coordinates":[-130,50]}}']
    df = spark.createDataFrame([(i, T0, v) for i, v in enumerate(vals)], schemas.FEED_LINE)
    rows = {r["line_no"]: r for r in posts.accepted(df, ["id", "favorite_count", "user_id", "lang", "lon", "lat"]).collect()}
    assert (rows[0]["id"], rows[0]["favorite_count"], rows[0]["user_id"], rows[0]["lang"]) == (None, None, None, None)
    assert (rows[1]["id"], rows[1]["favorite_count"], rows[1]["user_id"], rows[1]["lang"]) == (-7, 2, 9, "en")
    assert (rows[1]["lon"], rows[1]["lat"]) == (-130.0, 50.0)


def test_bounding_box_edges(spark):
    pts = [(-130.0, -20.0), (100.0, 50.0), (101.0, 0.0), (0.0, 51.0), (None, None), (None, 1.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [tuple(r) for r in df.where(posts.in_box(F.col("lon"), F.col("lat"))).collect()]
    assert got == [(-130.0, -20.0), (100.0, 50.0)]


@pytest.mark.parametrize("calories,expected", [
    ("200", None), ("200.9", None), ("201.5", 201), ('" 201 "', 201), ('"350"', 350), ('"250.5"', None),
    ('"n/a"', None), ("null", None), (None, None), ("true", None), ("99999999999999999999", None),
    ("2.5e2", 250), ('"+300"', 300), ('"\\u00a0210\\t"', 210),
])
def test_calorie_alert_rules(spark, calories, expected):
    body = '{"title":"Pie"' + ("" if calories is None else f',"calories":{calories}') + "}"
    df = spark.createDataFrame([(0, 1, T0, body)], "partition int, offset long, timestamp timestamp, text string")
    got = [(r["calories"], r["message"]) for r in alerts.calorie_alerts(alerts.parse_recipes(df)).collect()]
    assert got == ([] if expected is None else [(expected, f"Alert: Pie calories count is {expected}")])


def test_strip_white(spark):
    df = spark.createDataFrame([("\t soup \n",), (" Jam\xa0\x1f",), ("​z​",), ("  ",)], "b string")
    assert [r[0] for r in df.select(strip_white(F.col("b"))).collect()] == ["soup", "Jam", "​z​", ""]


def test_dashboard_payload(spark):
    top = spark.createDataFrame([(1, "#b", 3), (2, "#a\n\"q\"", 2)], "rank int, hashtag string, hashtag_count long")
    row = counts.dashboard_payload(top, "hashtag", "hashtag_count").collect()
    assert [(r["label"], r["data"]) for r in row] == [('["#b","#a\\n\\"q\\""]', "[3,2]")]
    assert counts.dashboard_payload(top.where("rank > 5"), "hashtag", "hashtag_count").count() == 0


def test_top_k_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("é", 2), ("Z", 2), ("c", 1)], "k string, n long")
    assert [tuple(r) for r in counts.top_k(df, "k", "n", 3).collect()] == [(1, "Z", 2), (2, "a", 2), (3, "b", 2)]


def test_csv_archive_round_trip(spark, tmp_path):
    # Made-up archive rows with the characters CSV handling usually breaks.
    texts = [' a,"b"\nc ', "", None, "\\N-ish \\ back\\slash", "line\r\nbreak\rcr", "  lead", "trail  ", '"', "é ✨"]
    rows = [(i, "Mon Mar 02 00:00:00 +0000 2026", i, t, None if i % 2 else "web", i, None, '{"a":"x, y"}')
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.ARCHIVE_ROW)
    folder = str(tmp_path / "archive")
    archive.append_batch(df, folder, 0)
    archive.append_batch(df.where("line_no < 3"), folder, 1)
    archive.append_batch(df.where("line_no < 3"), folder, 1)  # a replayed batch replaces its rows
    back = archive.read_archive(spark, folder)
    assert rows_of_df(back) == sorted(rows_of_df(df) + rows_of_df(df.where("line_no < 3")),
                                      key=lambda r: tuple((x is None, str(x)) for x in r))


def test_merge_table_replay_and_compaction(spark, tmp_path):
    schema = "hashtag string, hashtag_count long"
    table = MergeTable(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema,
                       max_total("hashtag", "hashtag_count"), compact_every=2)
    batches = [[("#a", 1), ("#b", 2)], [("#a", 3)], [("#c", 1), ("#b", 5)], [("#a", 4)]]
    for i, b in enumerate(batches):
        table.merge(spark.createDataFrame(b, schema), i)
    table.merge(spark.createDataFrame(batches[1], schema), 1)  # replayed
    assert sorted(tuple(r) for r in table.read().collect()) == [("#a", 4), ("#b", 5), ("#c", 1)]


def test_counts_with_ids_in_seq_order(spark):
    hits = spark.createDataFrame([(1, "k", 1, 7), (2, "k", 2, 5), (3, "k", 1, 7), (4, "K", None, 1), (5, None, 3, 2)],
                                 schemas.TAG_HIT)
    got = sorted(tuple(r) for r in tag_jobs.counts_with_ids(hits).collect())
    assert got == [("K", 0, [1]), ("k", 4, [7, 5, 7])]


def test_decode_records_counts_each_record_once(spark):
    rows = [(b"raw", "a #x".encode(), "t", 0, 1, T0, 0), (b"raw", "a #x".encode(), "t", 0, 1, T0, 0),
            (None, b"\xff\xfe", "t", 0, 2, T0, 0), (None, None, "t", 1, 1, T0, 0), (b"raw", b"", "t", 1, 2, T0, 0)]
    df = spark.createDataFrame(rows, schemas.KAFKA_RECORD)
    got = sorted((r["partition"], r["offset"], r["text"]) for r in decode_records(df).collect())
    assert got == [(0, 1, "a #x"), (0, 2, None), (1, 1, None), (1, 2, "")]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(7)
    keys = [f"#t{min(int(rnd.paretovariate(1.1)), 500)}" for _ in range(30000)] + ["#hot"] * 10000
    df = spark.createDataFrame([(k,) for k in keys], "hashtag string").repartition(6)
    got = {r["hashtag"]: r["est"] for r in sketches.heavy_hitters(df, "hashtag", 0.01, 1000).collect()}
    n = len(keys)
    true = {}
    for k in keys:
        true[k] = true.get(k, 0) + 1
    assert all(k in got for k, c in true.items() if c >= 0.01 * n)
    assert all(true[k] >= 0.005 * n for k in got)
    assert all(true[k] - 0.005 * n <= e <= true[k] + 0.005 * n for k, e in got.items())


def test_thread_roots_with_cycle(spark):
    posts_df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6)],
                                     "id long, parent long")
    got = sorted(tuple(r) for r in graph.thread_roots(posts_df).collect())
    assert got == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 5, 0), (6, None, None), (7, None, None),
                   (8, None, None)]


def test_pagerank_matches_power_iteration(spark):
    import numpy as np
    edges = [(1, 2, 1), (2, 3, 2), (3, 1, 1), (3, 4, 1), (1, 1, 5), (5, 3, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r["user_id"]: r["rank"] for r in graph.pagerank(df).collect()}
    nodes = sorted({a for a, b, _ in edges if a != b} | {b for a, b, _ in edges if a != b})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        if a != b:
            m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_pagerank_keeps_ranks_off_the_driver(spark, monkeypatch):
    plans, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 3, 1)], "src long, dst long, w long")
    assert graph.pagerank(edges).count() == 3
    assert len(plans) > 5 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_running_top_k_snapshots_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(T0 + dt.timedelta(hours=rnd.choice([0, 1, 2, 4, 5])), f"#k{int(rnd.paretovariate(1.3))}")
            for _ in range(400)]
    per = spark.createDataFrame(rows, "bucket timestamp, hashtag string").groupBy("bucket", "hashtag").count() \
        .withColumnRenamed("count", "n")
    hours = spark.createDataFrame([(T0 + dt.timedelta(hours=h),) for h in [0, 1, 2, 3, 4, 5]], "bucket timestamp")
    got = sorted(tuple(r) for r in counts.running_top_k_snapshots(per, hours, "bucket", "hashtag", "n", 3,
                                                                 "c").collect())
    want = []
    for h in range(6):
        end = T0 + dt.timedelta(hours=h)
        tot = {}
        for b, k in rows:
            if b <= end:
                tot[k] = tot.get(k, 0) + 1
        top = sorted(tot.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want += [(end, i + 1, k, c) for i, (k, c) in enumerate(top)]
    assert got == sorted(want)


def test_totals_view_answers_sql(spark):
    totals = spark.createDataFrame([("#b", 3), ("#a", 3), ("#c", 1)], "hashtag string, hashtag_count long")
    got = [tuple(r) for r in counts.top_from_view(totals, 2).collect()]
    assert got == [("#a", 3), ("#b", 3)]
    assert spark.sql("SELECT count(*) FROM hashtags").first()[0] == 3


def test_number_arrays_keep_only_json_numbers(spark):
    from postpulse.functions import json as J
    docs = ['{"c":[1,2.5]}', '{"c":["1",2]}', '{"c":[]}', '{"c":[1.5e2,-3]}', '{"c":"x"}', '{"c":null}', "{}",
            '{"c":[true,null,7]}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string")
    got = [r[0] for r in df.orderBy("i").select(J.number_array(F.try_parse_json("d"), "$.c")).collect()]
    assert got == [[1.0, 2.5], [None, 2.0], [], [150.0, -3.0], None, None, None, [None, None, 7.0]]

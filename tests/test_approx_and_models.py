"""Jobs whose results are approximate or learned, checked against exact
answers or held-out accuracy."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import clusters
from postpulse.plans import feed, recipes, topic
from tests.helpers import duck


def test_language_identification_held_out_accuracy(spark, sf001):
    pred = feed.language_identification(spark, sf001)
    truth = feed.labelled_posts(spark, sf001).where("held_out").select("id", "lang")
    rows = pred.join(truth, "id").collect()
    assert len(rows) == truth.count() == pred.count()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.9 * len(rows)
    by_lang = collections.defaultdict(list)
    for r in rows:
        by_lang[r["lang"]].append(r["lang_pred"] == r["lang"])
    for lang, hits in by_lang.items():
        if len(hits) >= 20:
            assert sum(hits) >= 0.8 * len(hits), lang


def test_heavy_hitters_against_exact_counts(spark, sf001):
    _, exact = duck(sf001, """
        WITH m AS (SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS text FROM text_messages)
        SELECT x AS hashtag, count(*) AS c
        FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda y: contains(y, '#'))) AS x
              FROM m WHERE text IS NOT NULL) GROUP BY x""")
    n = sum(c for _, c in exact)
    true = dict(exact)
    got = {r["hashtag"]: r["est_count"] for r in topic.approx_top_hashtags(spark, sf001).collect()}
    assert all(t in got for t, c in true.items() if c >= 0.01 * n)
    assert all(true[t] >= 0.005 * n and abs(e - true[t]) <= 0.005 * n for t, e in got.items())
    assert got


def test_distinct_hashtags_per_hour_within_five_percent(spark, sf001):
    _, exact = duck(sf001, """
        WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS text
                   FROM text_messages)
        SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(DISTINCT x) AS d
        FROM (SELECT "timestamp", unnest(list_filter(string_split(text, ' '), lambda y: contains(y, '#'))) AS x
              FROM m WHERE text IS NOT NULL) GROUP BY 1""")
    got = {r["hour"]: r["est_distinct"] for r in topic.approx_distinct_hashtags_hourly(spark, sf001).collect()}
    assert len(got) == len(exact)
    for hour, d in exact:
        assert abs(got[hour] - d) <= 0.05 * d


def test_calorie_quantiles_within_rank_bounds(spark, sf001):
    usable = sorted(r["calories"] for r in recipes._recipes(spark, sf001).where(F.col("calories").isNotNull())
                    .select("calories").collect())
    n = len(usable)
    got = {r["q"]: r["calories"] for r in recipes.approx_calorie_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(usable) if x == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_components_of_a_long_chain(spark):
    chain = [(f"#c{i:03d}", f"#c{i + 1:03d}") for i in range(40)] + [("#x", "#y")]
    edges = spark.createDataFrame(chain, "tag_a string, tag_b string")
    got = {r["hashtag"]: r["topic"] for r in clusters.components(edges).collect()}
    assert {t for t in got.values()} == {"#c000", "#x"}
    assert all(got[f"#c{i:03d}"] == "#c000" for i in range(41)) and got["#y"] == "#x"


def test_topic_clusters_are_components_of_strong_edges(spark, data_dir):
    root = str(data_dir / "sf0.1")
    rows = topic.hashtag_topic_clusters(spark, root).collect()
    assert rows
    sizes = collections.Counter(r["topic"] for r in rows)
    assert all(r["topic_size"] == sizes[r["topic"]] and r["topic"] <= r["hashtag"] for r in rows)


def test_topics_of_made_up_messages(spark, tmp_path):
    # #sun, #sea and #sand go together, #rust and #spark too; #hub is everywhere,
    # and the last two tags met once by chance.
    texts = (["#sun #sea #hub"] * 20 + ["#sea #sand #hub"] * 20 + ["#rust #spark #hub"] * 20
             + [f"#hub #t{i}" for i in range(300)] + ["#once #only"])
    when = dt.datetime(2026, 3, 2)
    rows = [(None, text.encode(), "tweetData", 0, i, when, 0) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schemas.KAFKA_RECORD).write.parquet(f"{tmp_path}/text_messages.parquet")
    got = sorted(map(tuple, topic.hashtag_topic_clusters(spark, str(tmp_path)).collect()))
    assert got == [("#rust", "#rust", 2, 20), ("#sand", "#sand", 3, 20), ("#sea", "#sand", 3, 40),
                   ("#spark", "#rust", 2, 20), ("#sun", "#sand", 3, 20)]

"""Bursts, forecasts, summaries, fading scores and frequent sets of hashtags."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postpulse.operators import bursts, fading, forecast, itemsets, ranges
from postpulse.plans import topic_sql, trends
from postpulse.sources import streams as sources
from tests.helpers import assert_same, duck, rows_of_df

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def hour(number):
    return START + dt.timedelta(hours=number)


def all_tags(root):
    return duck(root, topic_sql.DECODED + 'SELECT token, "timestamp" FROM tags')[1]


def plain_bursts(hourly):
    """Every hour of every key through both states, as the costs are stated."""
    all_n = Counter()
    for (_, at), n in hourly.items():
        all_n[at] += n
    hours, total, out = sorted(all_n), sum(all_n.values()), []
    for key in {key for key, _ in hourly}:
        p = sum(n for (k, _), n in hourly.items() if k == key) / total
        if 2 * p >= 1:
            continue
        cost = lambda q, r, d: -r * math.log(q) - (d - r) * math.log(1 - q)
        calm, burst = (0.0, 0, ()), (math.log(len(hours)), 0, ())
        for i, at in enumerate(hours):
            r, d = hourly.get((key, at), 0), all_n[at]
            into = min((burst if i else (math.inf, 0, ())), (calm[0] + math.log(len(hours)), *calm[1:]),
                       key=lambda path: (round(path[0], 7), path[1]))
            calm = min(calm, burst if i else calm, key=lambda path: (round(path[0], 7), path[1]))
            burst = (into[0] + cost(2 * p, r, d), into[1] + 1, (*into[2], i))
            calm = (calm[0] + cost(p, r, d), *calm[1:])
        places = min(calm, burst, key=lambda path: (round(path[0], 7), path[1]))[2]
        for i in places:
            if i - 1 not in places:
                end = i
                while end + 1 in places:
                    end += 1
                out.append((key, hours[i], hours[end] + dt.timedelta(hours=1), sum(hourly.get((key, hours[j]), 0) for j in range(i, end + 1))))
    return sorted(out)


def test_bursts_match_the_full_sequence_of_states(spark, sf001):
    rng, made = random.Random(3), Counter()
    for number in range(0, 120, 1):
        if number % 17:  # hours without any key don't count
            made["#steady", hour(number)] += 5
            made["#half", hour(number)] += 30
            for key in range(12):
                high = (number // (8 + key)) % 5 == 0
                if n := sum(rng.random() < (0.5 if high else 0.04) for _ in range(8)):
                    made[f"#k{key}", hour(number)] += n
    frame = spark.createDataFrame([(*key, n) for key, n in made.items()], "hashtag string, hour timestamp, n bigint")
    got = rows_of_df(bursts.bursts(frame, "hashtag"))
    plain = [(k, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for k, a, b, n in plain_bursts(made)]
    assert got == plain and len(got) > 8
    assert not {"#steady", "#half"} & {row[0] for row in got}
    hourly = Counter((tag, at.replace(minute=0, second=0, microsecond=0)) for tag, at in all_tags(sf001))
    frequent = {tag for tag, n in Counter(tag for tag, _ in hourly.elements()).items() if n > 7}
    others = Counter()
    for (tag, at), n in hourly.items():
        others[(tag if tag in frequent else "(rare)", at)] += n
    assert rows_of_df(trends.hashtag_bursts(spark, sf001)) == [row for row in plain_bursts(others) if row[0] != "(rare)"]
    assert bursts.bursts(frame.limit(0), "hashtag").count() == 0


def test_forecast_is_as_good_as_promised(spark, sf001):
    predicted = {row[:2]: row[2] for row in rows_of_df(trends.hashtag_volume_forecast(spark, sf001))}
    cut = trends.CUT.replace(tzinfo=None)
    before, after = Counter(), Counter()
    for tag, at in all_tags(sf001):
        if at < cut:
            before[tag] += at >= cut - dt.timedelta(hours=144)
        elif at < cut + dt.timedelta(days=1):
            after[tag, at.replace(minute=0, second=0, microsecond=0)] += 1
    assert set(predicted) == {(tag, cut + dt.timedelta(hours=h)) for tag in before for h in range(24)}
    assert all(0 <= n < math.inf for n in predicted.values())
    error = sum((n - after[key]) ** 2 for key, n in predicted.items())
    assert error <= 1.05 * sum((before[tag] / 144 - after[tag, at]) ** 2 for tag, at in predicted)


def test_forecast_learns_daily_patterns(spark):
    rng = random.Random(1)
    rows = [(tag, START + dt.timedelta(days=day, hours=peak, minutes=rng.randrange(120)))
            for tag, peak, n in (("a", 8, 60), ("b", 20, 40)) for day in range(7) for _ in range(n)]
    rows += [("rare", START), ("late", START + dt.timedelta(days=6, hours=1))]
    frame = spark.createDataFrame(rows, "tag string, at timestamp")
    cut = START + dt.timedelta(days=6)
    found = {(r.tag, r.hour.hour): r.n_pred for r in forecast.next_day(frame, "tag", "at", cut).collect()}
    assert found["a", 8] > 15 and found["a", 14] < 1 and found["b", 20] > 10 and found["b", 8] < 3
    assert len(found) == 72 and found["rare", 0] < 0.2
    short = forecast.next_day(frame, "tag", "at", START + dt.timedelta(days=1), days=1).where("tag = 'a'").collect()
    assert all(r.n_pred == pytest.approx(60 / 24) for r in short)
    assert forecast.next_day(frame.limit(0), "tag", "at", cut).count() == 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_spans_and_fading_scores_match_reference_sql(spark, request, name):
    root = request.getfixturevalue(name)
    assert assert_same(trends.range_top_hashtags(spark, root), root, topic_sql.SPAN_TOP10_SQL) == 280
    assert assert_same(trends.fading_leaderboard(spark, root).withColumn("score", F.round("score", 6)), root,
                       topic_sql.FADING_TOP10_SQL) == 10


def test_any_span_takes_few_blocks():
    rng = random.Random(2)
    for _ in range(300):
        first = rng.randrange(490_000, 500_000)
        end = first + rng.randrange(0, 9000)
        blocks = ranges.blocks_of(first, end, 14)
        covered = [h for level, block in blocks for h in range(block << level, (block + 1) << level)]
        assert covered == list(range(first, end)) and len(blocks) <= 2 * math.log2(max(2, end - first)) + 1


def test_spans_read_only_their_blocks(spark, tmp_path):
    rows = [(f"#{i % 7}", hour(i // 3)) for i in range(3000)]
    stored = ranges.summarise(spark.createDataFrame(rows, "tag string, at timestamp"), "tag", "at", str(tmp_path / "s"))
    found = ranges.top_in_spans(stored, "tag", [(hour(5), hour(900)), (hour(5), hour(900)), (hour(2000), hour(2001))], 2, "n")
    count = Counter(tag for tag, at in rows if hour(5) <= at < hour(900))
    best = sorted(count.items(), key=lambda x: (-x[1], x[0]))[:2]
    assert [(r.tag, r.n) for r in sorted(found.collect(), key=lambda r: r["rank"])] == best
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*level", plan) and re.search(r"PushedFilters: \[[^\]]*block", plan), plan
    with pytest.raises(ValueError):
        ranges.top_in_spans(stored, "tag", [(hour(0), hour(1) + dt.timedelta(minutes=1))], 2, "n")


def test_fading_scores_do_not_depend_on_batches(spark, data_dir, tmp_path, monkeypatch):
    table = spark.read.parquet(str(data_dir / "sf0.001" / "text_messages.parquet"))
    table.orderBy(F.rand(1)).repartition(5).write.parquet(str(tmp_path / "text_messages.parquet"))
    whole = trends.fading_leaderboard(spark, str(data_dir / "sf0.001")).collect()
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    assert trends.fading_leaderboard(spark, str(tmp_path)).collect() == whole


def test_fading_scores_halve(spark):
    rows = [(START, ["a", "a", "b"]), (hour(6), ["b"]), (hour(12), []), (hour(12), None)]
    sums = fading.weigh(spark.createDataFrame(rows, "at timestamp, tags array<string>"), "tags", "at", "tag", 6 * 3600)
    assert {r.tag: r.score for r in fading.scores(sums, "tag", 6 * 3600).collect()} == {"a": 0.5, "b": 0.75}


def test_frequent_sets_match_every_subset(spark, sf001):
    texts = [row[0] for row in duck(sf001, topic_sql.DECODED + "SELECT text FROM t")[1]]
    found, needed = Counter(), max(10, math.ceil(len(texts) / 1000))
    records = [{piece for piece in text.split(" ") if "#" in piece} for text in texts]
    known = {tag for tag, n in Counter(tag for tags in records for tag in tags).items() if n >= needed}
    for tags in (sorted(tags & known) for tags in records):
        found.update(items for size in range(2, len(tags) + 1) for items in combinations(tags, size))
    got = {tuple(r.hashtags): r.n_records for r in trends.frequent_hashtag_sets(spark, sf001).collect()}
    assert got == {items: n for items, n in found.items() if n >= needed} and got


def test_frequent_sets_of_any_size(spark):
    rows = [(list("abcdefgh"),)] * 3 + [(list("abc"),)] * 2 + [(["a"],), ([],), (None,)]
    frame = spark.createDataFrame(rows, "items array<string>")
    got = {"".join(r["items"]): r.n_records for r in itemsets.frequent_sets(frame, "items", 3).collect()}
    assert len(got) == 2 ** 8 - 9 and got["abcdefgh"] == 3 and got["abc"] == 5
    assert itemsets.frequent_sets(frame, "items", 6).count() == 0

"""Physical-plan checks: work stays in the JVM, aggregates combine map-side,
scans read only the columns a job needs, and top-k never sorts everything."""

from __future__ import annotations

import re

import pytest

from postpulse.plans import feed, logs, recipes, topic
from postpulse.sources import tables
from postpulse.streaming import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    plan = plan_of(feed.top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "line_no" in scan and "value" in scan and "received_at" not in scan


@pytest.mark.parametrize("job", [feed.parse_posts, feed.user_activity, feed.hashtag_counts_by_lang,
                                 topic.hashtag_cooccurrence, topic.trending_hashtags, topic.mention_leaderboard,
                                 logs.error_counts_per_batch, recipes.calorie_alerts_first])
def test_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_key_choices_aggregate_map_side(spark, sf001):
    plan = plan_of(recipes.recipe_calorie_latest(spark, sf001))
    assert "partial_max" in plan and "Window" not in plan


def test_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(topic.trending_hashtags(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_archive_changes_parse_each_line_once(spark, sf001):
    plan = plan_of(jobs.archive_changes(tables.feed_lines(spark, sf001)))
    assert "parseJson" in plan and not re.search(r"Filter [^\n]*parseJson", plan)
    # An adaptive plan is shown twice: as it was run and as it was first made.
    assert plan.split("== Initial Plan ==")[0].count("FileScan parquet") == 1

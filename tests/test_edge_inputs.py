"""Jobs on empty tables, and streams that remember records for a limited time."""

from __future__ import annotations

import pytest

from postpulse.plans import feed, feed_sql, graph, reports, streams, topic, topic_sql, trends
from tests.helpers import assert_same


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ("feed_lines", "text_messages", "log_records", "track_terms"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    streams.checkpoint_restart_totals, feed.language_identification, feed.keyword_topic_router, feed.archive_lookup,
    graph.reply_communities, reports.feed_field_profile, reports.delivery_audit, topic.leaderboard_snapshots,
    trends.hashtag_volume_forecast, trends.hashtag_bursts, trends.range_top_hashtags, trends.frequent_hashtag_sets,
    trends.fading_leaderboard], ids=lambda job: job.__name__)
def test_no_rows_from_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("job, sql", [
    (streams.running_hashtag_counts, topic_sql.HASHTAG_TOTALS_SQL), (streams.topic_text_source, topic_sql.TOPIC_TEXTS_SQL),
    (streams.feed_to_dashboard, feed_sql.SUBSCRIBED_TOP10_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_a_delay_longer_than_the_input_changes_nothing(spark, data_dir, job, sql):
    root = str(data_dir / "sf0.001")
    assert assert_same(job(spark, root, delay="30 days"), root, sql) > 0


def test_posts_are_kept_once_with_a_delay(spark, data_dir):
    root = str(data_dir / "sf0.001")
    exact, bounded = (streams.dedup_redelivered_posts(spark, root, delay) for delay in (None, "30 days"))
    assert sorted(r.id for r in bounded.collect()) == sorted(r.id for r in exact.collect())

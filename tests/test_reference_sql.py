"""Each job against its DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import pytest

from postpulse.plans import (feed, feed_sql, logs, logs_sql, recipes, recipes_sql, reports, streams, tags, topic,
                             topic_sql)
from postpulse.sources import streams as sources
from tests.helpers import assert_same

CASES = {
    # post-text topic
    "split_words": (topic.split_words, topic_sql.WORD_PIECES_SQL),
    "hashtag_tokens": (topic.hashtag_tokens, topic_sql.HASHTAG_PIECES_SQL),
    "tag_or_mention_tokens": (topic.tag_or_mention_tokens, topic_sql.TAG_OR_MENTION_PIECES_SQL),
    "topical_hashtags": (topic.topical_hashtags, topic_sql.TOPICAL_HASHTAG_PIECES_SQL),
    "mention_leaderboard": (topic.mention_leaderboard, topic_sql.MENTION_TOP10_SQL),
    "dashboard_payload": (topic.dashboard_payload, topic_sql.HASHTAG_PAYLOAD_SQL),
    "peek_totals": (topic.peek_totals, topic_sql.FIRST_HASHTAGS_SQL),
    "hashtag_first_seen": (topic.hashtag_first_seen, topic_sql.HASHTAG_FIRST_SEEN_SQL),
    "hashtag_cooccurrence": (topic.hashtag_cooccurrence, topic_sql.HASHTAG_PAIRS_SQL),
    "hashtag_spike_alerts": (streams.hashtag_spike_alerts, topic_sql.HASHTAG_SPIKES_SQL),
    "trending_hashtags": (topic.trending_hashtags, topic_sql.TRENDING_HASHTAGS_SQL),
    "sliding_record_counts": (topic.sliding_record_counts, topic_sql.SLIDING_RECORD_COUNTS_SQL),
    "retweeted_handles": (topic.retweeted_handles, topic_sql.RETWEETED_HANDLES_SQL),
    "duplicate_tokens": (topic.duplicate_tokens, topic_sql.REPEATED_WORDS_SQL),
    "split_segments": (topic.split_segments, topic_sql.FIVE_SPACE_SEGMENTS_SQL),
    "split_pipes": (topic.split_pipes, topic_sql.PIPE_PIECES_SQL),
    "split_on_chars": (topic.split_on_chars, topic_sql.NEWLINE_PIECES_SQL),
    "leaderboard_snapshots": (topic.leaderboard_snapshots, topic_sql.HOURLY_SNAPSHOTS_SQL),
    "line_sink": (streams.line_sink_lines, topic_sql.TEXT_LINE_PIECES_SQL),
    # logs and tag hits
    "split_commas": (logs.split_commas, logs_sql.COMMA_FIELDS_SQL),
    "error_tokens": (logs.error_tokens, logs_sql.ERROR_FIELDS_SQL),
    "error_counts_per_batch": (logs.error_counts_per_batch, logs_sql.ERROR_COUNTS_PER_BATCH_SQL),
    "error_burst_alerts": (logs.error_burst_alerts, logs_sql.ERROR_BURSTS_SQL),
    "error_fields_by_host": (logs.error_fields_by_host, logs_sql.ERRORS_BY_HOST_SQL),
    "running_counts_with_ids": (tags.running_counts_with_ids, logs_sql.TAG_WEIGHTS_WITH_IDS_SQL),
    # recipes
    "topic_replay": (recipes.topic_replay, recipes_sql.RECIPE_RECORDS_SQL),
    "calorie_alerts": (recipes.calorie_alerts, recipes_sql.CALORIE_ALERTS_SQL),
    "calorie_alerts_first": (recipes.calorie_alerts_first, recipes_sql.FIRST_CALORIE_ALERTS_SQL),
    "recipe_calorie_latest": (recipes.recipe_calorie_latest, recipes_sql.LATEST_CALORIES_SQL),
    "recipe_publisher": (recipes.recipe_publisher, recipes_sql.STRIPPED_DRAFTS_SQL),
    # raw feed
    "parse_posts": (feed.parse_posts, feed_sql.LINE_STATUS_SQL),
    "top_hashtags": (feed.top_hashtags, feed_sql.FEED_TOP10_HASHTAGS_SQL),
    "publish_text": (feed.publish_text, feed_sql.PUBLISHED_TEXT_SQL),
    "ingest_reject_summary": (feed.ingest_reject_summary, feed_sql.INGEST_STATUS_PER_HOUR_SQL),
    "posts_per_minute": (feed.posts_per_minute, feed_sql.ACCEPTED_PER_MINUTE_SQL),
    "source_app_counts": (feed.source_app_counts, feed_sql.SOURCE_APPS_SQL),
    "hashtag_counts_by_lang": (feed.hashtag_counts_by_lang, feed_sql.HASHTAGS_BY_LANG_SQL),
    "hashtag_top_voices": (feed.hashtag_top_voices, feed_sql.TOP_VOICES_SQL),
    "hashtag_reach_by_followers": (feed.hashtag_reach_by_followers, feed_sql.HASHTAG_REACH_SQL),
    "daily_feed_report": (feed.daily_feed_report, feed_sql.DAILY_REPORT_SQL),
    "reply_response_times": (feed.reply_response_times, feed_sql.RESPONSE_TIMES_SQL),
    "user_retention": (reports.user_retention, feed_sql.RETENTION_SQL),
    "delivery_audit": (reports.delivery_audit, feed_sql.DELIVERY_SQL),
    "error_patterns": (logs.error_patterns, logs_sql.ERROR_PATTERNS_SQL),
}

STREAM_CASES = {
    "hashtag_leaderboard": (streams.hashtag_leaderboard, topic_sql.HASHTAG_TOP10_SQL),
    "running_hashtag_counts": (streams.running_hashtag_counts, topic_sql.HASHTAG_TOTALS_SQL),
    "checkpoint_restart_totals": (streams.checkpoint_restart_totals, topic_sql.HASHTAG_TOTALS_SQL),
    "running_word_counts": (streams.running_word_counts, topic_sql.LINE_WORD_TOTALS_SQL),
    "tag_mention_leaderboard": (streams.tag_mention_leaderboard, topic_sql.TAG_MENTION_TOP10_SQL),
    "line_hashtag_leaderboard": (streams.line_hashtag_leaderboard, topic_sql.LINE_HASHTAG_TOP10_SQL),
    "error_counts_running": (streams.error_counts_running, logs_sql.ERROR_COUNTS_SQL),
    "line_stream_source": (streams.line_stream_source, logs_sql.LOG_LINES_SQL),
    "topic_text_source": (streams.topic_text_source, topic_sql.TOPIC_TEXTS_SQL),
    "error_counts_per_batch": (streams.error_counts_per_batch, logs_sql.ERROR_COUNTS_PER_BATCH_SQL),
    "sliding_record_counts": (streams.sliding_record_counts, topic_sql.SLIDING_RECORD_COUNTS_SQL),
    "hashtags_sql_view": (streams.hashtags_sql_view, topic_sql.HASHTAG_VIEW_TOP10_SQL),
    "feed_to_dashboard": (streams.feed_to_dashboard, feed_sql.SUBSCRIBED_TOP10_SQL),
    "post_engagement_history": (streams.post_engagement_history, feed_sql.ENGAGEMENT_HISTORY_SQL),
    "running_counts_with_ids": (streams.running_counts_with_ids, logs_sql.TAG_WEIGHTS_WITH_IDS_SQL),
    "calorie_alerts_first": (streams.calorie_alerts_first, recipes_sql.FIRST_CALORIE_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def many_files(spark, data_dir, tmp_path_factory) -> str:
    """The smallest tables, each as a folder of four files."""
    folder = tmp_path_factory.mktemp("many_files")
    for name, order in {"feed_lines": "line_no", "text_messages": "offset", "log_records": "seq", "tag_hits": "seq",
                        "recipe_messages": "offset"}.items():
        table = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
        table.repartitionByRange(4, order).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_job_is_the_same_in_many_batches(spark, data_dir, many_files, monkeypatch, name):
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)  # one file in each micro-batch
    job, sql = STREAM_CASES[name]
    assert_same(job(spark, many_files), data_dir / "sf0.001", sql)


# Too sparse at sf0.01 to return rows; checked at sf0.1 below.
SPARSE = {"hashtag_spike_alerts"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0 or name in SPARSE


@pytest.mark.parametrize("name", sorted(SPARSE))
def test_sparse_job_matches_reference_sql_at_larger_scale(spark, data_dir, name):
    job, sql = CASES[name]
    root = str(data_dir / "sf0.1")
    assert assert_same(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_job_matches_reference_sql(spark, sf001, name):
    job, sql = STREAM_CASES[name]
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0


@pytest.mark.parametrize("name", ["hashtag_top_voices", "hashtag_reach_by_followers", "daily_feed_report",
                                  "reply_response_times", "line_sink", "parse_posts", "top_hashtags", "calorie_alerts", "error_counts_per_batch",
                                  "split_words", "running_counts_with_ids", "user_retention", "delivery_audit",
                                  "error_patterns"])
def test_odd_rows_match_reference_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


BATCH_FORMS = {
    "running_word_totals": (lambda s, r: topic.running_word_totals(topic.texts(s, r)),
                            topic_sql.LINE_WORD_TOTALS_SQL),
    "running_tag_mention_totals": (lambda s, r: topic.running_tag_mention_totals(topic.texts(s, r)),
                                   topic_sql.TAG_MENTION_TOTALS_SQL),
    "line_hashtag_totals": (lambda s, r: topic.line_hashtag_totals(topic.texts(s, r)),
                            topic_sql.LINES + "SELECT word AS hashtag, count(*) AS hashtag_count FROM line_words "
                                              "WHERE contains(word, '#') GROUP BY word"),
    "topic_text_source": (topic.topic_text_source, topic_sql.TOPIC_TEXTS_SQL),
    "error_counts_running": (logs.error_counts_running, logs_sql.ERROR_COUNTS_SQL),
    "running_counts_with_ids": (tags.running_counts_with_ids, logs_sql.TAG_WEIGHTS_WITH_IDS_SQL),
    "calorie_alerts_first": (recipes.calorie_alerts_first, recipes_sql.FIRST_CALORIE_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(BATCH_FORMS))
def test_batch_form_matches_reference_sql(spark, sf001, name):
    job, sql = BATCH_FORMS[name]
    assert assert_same(job(spark, sf001), sf001, sql) > 0

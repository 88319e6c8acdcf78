"""Streaming jobs over the landed tables, run to the end of their input.

Each function starts a Structured Streaming query over a landed table (a
file stream with a declared schema), with its own checkpoint under the
session's shared checkpoint folder, drains everything landed with an
``availableNow`` trigger, and returns the job's output as a DataFrame. The same
code runs continuously with a processing-time trigger.

A record that lands twice counts once, however late. For that a job remembers
every record; give it a ``delay`` such as "1 day" to remember only those within
that time of the newest, and drop what lands later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.operators import counts, posts, tokens
from postpulse.plans import logs, topic
from postpulse.session import run_folder
from postpulse.sinks import archive, files
from postpulse.sinks import lines as line_sink
from postpulse.sources import streams, tables
from postpulse.sources.topics import decode_records, utf8_text
from postpulse.streaming import jobs, replay, runner
from postpulse.streaming.leaderboard import print_payload

K = 10


def hashtag_leaderboard(spark: SparkSession, root: str, k: int = K, sender=print_payload, delay: str | None = None) -> DataFrame:
    """Running hashtag totals of the post-text topic, the top ``k`` after each
    micro-batch printed and pushed as a dashboard payload; returns the final
    leaderboard."""
    folder = run_folder(spark, "hashtag_leaderboard")
    tags = tokens.hashtags(jobs.topic_texts(spark, root, dedup_delay=delay), "text")
    _, _, board = jobs.running_totals(spark, tags, "hashtag", "hashtag_count", folder, k=k,
                                      sender=sender, console=True, keep_table=False)
    return board.latest()


def tag_mention_leaderboard(spark: SparkSession, root: str, k: int = K, delimiter: str = " ",
                            sender=print_payload, delay: str | None = None) -> DataFrame:
    """Running totals of hashtags and mentions with a top ``k`` after each batch."""
    folder = run_folder(spark, "tag_mention_leaderboard")
    toks = tokens.tags_or_mentions(jobs.topic_texts(spark, root, dedup_delay=delay), "text", delimiter=delimiter)
    _, _, board = jobs.running_totals(spark, toks, "token", "token_count", folder, k=k, sender=sender,
                                      keep_table=False)
    return board.latest()


def running_hashtag_counts(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Every hashtag's running total, merged into a keyed table per batch."""
    folder = run_folder(spark, "running_hashtag_counts")
    tags = tokens.hashtags(jobs.topic_texts(spark, root, dedup_delay=delay), "text")
    _, table, _ = jobs.running_totals(spark, tags, "hashtag", "hashtag_count", folder)
    return table.read()


def hashtag_totals_upsert(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """The hashtag totals table after merging every micro-batch's changed
    totals (insert or update by hashtag; a replayed batch changes nothing)."""
    return running_hashtag_counts(spark, root, delay)


def running_tag_mention_counts(spark: SparkSession, root: str, delimiter: str = " ", delay: str | None = None) -> DataFrame:
    folder = run_folder(spark, "running_tag_mention_counts")
    toks = tokens.tags_or_mentions(jobs.topic_texts(spark, root, dedup_delay=delay), "text", delimiter=delimiter)
    _, table, _ = jobs.running_totals(spark, toks, "token", "token_count", folder)
    return table.read()


def running_word_counts(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Running count of every word of every line of the topic's texts."""
    folder = run_folder(spark, "running_word_counts")
    lines = tokens.line_pieces(jobs.topic_texts(spark, root, dedup_delay=delay), "text", out="line", pos=None)
    words = tokens.pieces(lines, "line", " ", out="word", pos=None)
    _, table, _ = jobs.running_totals(spark, words, "word", "word_count", folder)
    return table.read()


def error_counts_running(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of error fields over the log stream."""
    folder = run_folder(spark, "error_counts_running")
    fields = tokens.error_fields(streams.log_stream(spark, root), out="field")
    _, table, _ = jobs.running_totals(spark, fields, "field", "field_count", folder)
    return table.read()


def line_hashtag_leaderboard(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Line-stream leaderboard: the topic's texts are landed as text lines,
    a line stream reads the folder, and running hashtag totals print a top
    ``k`` after each batch."""
    folder = run_folder(spark, "line_hashtag_leaderboard")
    texts = decode_records(tables.text_messages(spark, root)).where(F.col("text").isNotNull())
    line_sink.write_lines(texts.select("text"), f"{folder}/landed")
    lines = streams.line_stream(spark, f"{folder}/landed")
    tags = tokens.hashtags(lines, "value")
    _, _, board = jobs.running_totals(spark, tags, "hashtag", "hashtag_count", f"{folder}/job", k=k,
                                      console=True, keep_table=False)
    return board.latest()


def checkpoint_restart_totals(spark: SparkSession, root: str, slices: int = 3) -> DataFrame:
    """Hashtag totals over the topic replayed as ``slices`` equal time slices:
    each slice is landed and processed by a fresh start of the query on the
    same checkpoint, so the job stops and restarts between every batch."""
    folder = run_folder(spark, "checkpoint_restart_totals")
    records = tables.text_messages(spark, root)
    landing = f"{folder}/landing"
    table = None
    for path in replay.time_slices(records, "timestamp", slices, f"{folder}/slices"):
        replay.land(spark, path, landing)
        texts = decode_records(streams.parquet_stream(spark, landing, records.schema)) \
            .where(F.col("text").isNotNull())
        _, table, _ = jobs.running_totals(spark, tokens.hashtags(texts, "text"), "hashtag", "hashtag_count",
                                          f"{folder}/job")
    return table.read()


def line_stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The log lines read as a checkpointed stream into a file sink."""
    folder = run_folder(spark, "line_stream_source")
    jobs.to_files(streams.log_stream(spark, root).select("seq", "arrived_at", "value"), folder)
    return spark.read.parquet(f"{folder}/out")


def post_feed_source(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Raw feed lines as a checkpointed stream, landed copies removed."""
    folder = run_folder(spark, "post_feed_source")
    jobs.to_files(jobs.distinct_lines(streams.feed_stream(spark, root), delay), folder)
    return spark.read.parquet(f"{folder}/out").select("line_no", "received_at", "value")


def topic_text_source(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """The post-text topic as a stream: each record once, value as text."""
    folder = run_folder(spark, "topic_text_source")
    recs = jobs.topic_records(spark, root, dedup_delay=delay)
    jobs.to_files(recs.select("partition", "offset", "text"), folder)
    return spark.read.parquet(f"{folder}/out")


def archive_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The post archive keyed by id after merging every micro-batch."""
    folder = run_folder(spark, "archive_upsert")
    table = jobs.archive_upsert(spark, streams.feed_stream(spark, root), folder)
    return jobs.archive_view(table)


def ingest_posts(spark: SparkSession, root: str, bootstrap_servers: str | None = None, delay: str | None = None) -> DataFrame:
    """Feed ingest: quarantine rejects, keep subscribed posts, publish their
    text and archive them to CSV; returns the archive read back."""
    folder = run_folder(spark, "ingest_posts")
    jobs.ingest(spark, streams.feed_stream(spark, root), folder, subscribe=posts.subscribed,
                bootstrap_servers=bootstrap_servers, dedup_delay=delay)
    return archive.read_archive(spark, f"{folder}/archive")


def csv_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of all accepted lines written to a CSV folder and read back."""
    folder = run_folder(spark, "csv_archive")
    rows = posts.archive_rows(tables.feed_lines(spark, root)).select(*posts.ARCHIVE_COLUMNS)
    archive.append_batch(rows, f"{folder}/archive", 0)
    return archive.read_archive(spark, f"{folder}/archive")


def relay_ingest_lines(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """The relay: accepted posts are archived to CSV, rejects quarantined, and
    every archived text written as lines to a text folder (n breaks give n+1
    lines); returns the lines read back from it, keyed by their source line."""
    folder = run_folder(spark, "relay_ingest_lines")
    jobs.ingest(spark, streams.feed_stream(spark, root), folder, dedup_delay=delay)
    pieces = tokens.line_pieces(archive.read_archive(spark, f"{folder}/archive"), "text", keep=["line_no"], out="text",
                                pos="place")
    lines = line_sink.write_and_read(pieces, ["line_no", "place"], f"{folder}/lines")
    return lines.select("line_no", F.col("place").alias("piece"), "value")


def line_sink_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the topic's texts as lines to a text folder; returns the lines read
    back from it, each with its record and its place in the text."""
    texts = decode_records(tables.text_messages(spark, root)).where(F.col("text").isNotNull())
    return line_sink.write_and_read(texts.select("partition", "offset", "text"), ["partition", "offset"],
                                    f"{run_folder(spark, 'line_sink')}/lines")


def console_preview(spark: SparkSession, root: str, rows: int = 10, delay: str | None = None) -> DataFrame:
    """Print the first ``rows`` records of each micro-batch of the topic;
    returns the previewed rows tagged with their batch."""
    folder = run_folder(spark, "console_preview")
    recs = jobs.topic_records(spark, root, dedup_delay=delay)

    def preview(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()
        first = batch.orderBy("partition", "offset").limit(rows).withColumn("batch_id", F.lit(batch_id))
        first.show(rows, truncate=80)
        files.write_batch(first, f"{folder}/preview/batch_id={batch_id}")
        batch.unpersist()

    runner.run_to_end(recs.select("partition", "offset", "text"), f"{folder}/checkpoint",
                      output_mode="append", batch_fn=preview)
    return spark.read.parquet(f"{folder}/preview")


def running_counts_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per tag key: running sum of weights and contributing post ids in seq
    order, from the tag-hit stream merged per micro-batch."""
    folder = run_folder(spark, "running_counts_with_ids")
    table = jobs.weighted_ids(spark, streams.tag_hits_stream(spark, root), folder)
    return table.read().select("key", "total_weight", F.col("hits.id").alias("ids"))


def calorie_alerts_first(spark: SparkSession, root: str, threshold: int = 200) -> DataFrame:
    """Each recipe title's first alert, from the recipe topic as a stream with
    per-title state, so no alert is repeated after a restart."""
    folder = run_folder(spark, "calorie_alerts_first")
    records = streams.topic_records_stream(spark, root, "recipe_messages")
    table = jobs.first_alerts(spark, records, folder, threshold)
    return table.read().select("title", "first.partition", "first.offset", "first.calories", "first.message")


def hashtag_counts_hourly(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Hashtag occurrences per hour of post creation, from the feed as a
    stream; late posts count too."""
    folder = run_folder(spark, "hashtag_counts_hourly")
    table = jobs.hourly_counts_table(spark, streams.feed_stream(spark, root), folder, delay)
    return table.read()


def dedup_redelivered_posts(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Each post id once, at its first arrival, from the feed as a stream."""
    folder = run_folder(spark, "dedup_redelivered_posts")
    if delay is not None:
        jobs.to_files(jobs.dedup_posts(streams.feed_stream(spark, root), delay), folder)
        return spark.read.parquet(f"{folder}/out")
    table = jobs.first_arrivals(spark, streams.feed_stream(spark, root), folder)
    return table.read().select("id", "first.line_no", "first.received_at")


def error_counts_per_batch(spark: SparkSession, root: str, batch_seconds: int = 10) -> DataFrame:
    """Error-field occurrences per arrival interval from the log stream, printed
    after each micro-batch; nothing carries over between intervals."""
    table = jobs.summed_counts(
        spark, streams.log_stream(spark, root), lambda batch: logs.error_counts_by_interval(batch, batch_seconds),
        "batch_start timestamp, field string, field_count bigint", run_folder(spark, "error_counts_per_batch"), console=True)
    return table.read()


def sliding_record_counts(spark: SparkSession, root: str, length_seconds: int = 10, slide_seconds: int = 2,
                          delay: str | None = None) -> DataFrame:
    """Records per sliding window of record time, from the topic as a stream.
    ``delay`` bounds the memory for redeliveries by a watermark; by default no
    record is too late to count."""
    records = jobs.distinct_records(streams.topic_records_stream(spark, root, "text_messages"), delay)
    table = jobs.summed_counts(spark, records, lambda batch: topic.records_per_bucket(batch, slide_seconds),
                               "b timestamp, c bigint", run_folder(spark, "sliding_record_counts"))
    return topic.sliding_sums(table.read(), length_seconds, slide_seconds)


def hashtag_spike_alerts(spark: SparkSession, root: str, threshold: int = 10, window_seconds: int = 600,
                         delay_seconds: int = 43_200, delay: str | None = None) -> DataFrame:
    """Hashtags that occur at least ``threshold`` times in a tumbling window of
    message time, from the topic as a stream. Each alert is raised once, when its
    window has been over for ``delay_seconds``; returns all spikes with their final
    counts, those of windows still open at the end of the input included."""
    counted, _ = jobs.spike_alerts(
        spark, jobs.topic_texts(spark, root, dedup_delay=delay), lambda batch: topic.hashtag_counts_per_window(batch, window_seconds, "window_start"),
        run_folder(spark, "hashtag_spike_alerts"), threshold, window_seconds + delay_seconds)
    return counted.read().where(F.col("n") >= threshold)


def hashtags_sql_view(spark: SparkSession, root: str,
                      statement: str = counts.TOP_FROM_VIEW_SQL.format(view="hashtags", k=K), delay: str | None = None) -> DataFrame:
    """Keep the running hashtag totals as the SQL table ``hashtags`` (hashtag,
    hashtag_count), current after every micro-batch, and answer ``statement``."""
    tags = tokens.hashtags(jobs.topic_texts(spark, root, dedup_delay=delay), "text")
    jobs.running_totals(spark, tags, "hashtag", "hashtag_count", run_folder(spark, "hashtags_sql_view"), view="hashtags")
    return spark.sql(statement)


def feed_to_dashboard(spark: SparkSession, root: str, k: int = K, sender=print_payload, delay: str | None = None) -> DataFrame:
    """The whole workflow: ingest the raw feed (quarantine, archive, publish the
    texts of subscribed posts), count hashtags over the published records and
    push the top ``k`` after each micro-batch; returns the final leaderboard."""
    folder = run_folder(spark, "feed_to_dashboard")
    jobs.ingest(spark, streams.feed_stream(spark, root), f"{folder}/ingest", subscribe=posts.subscribed, dedup_delay=delay)
    published = streams.parquet_stream(spark, f"{folder}/ingest/outbox", StructType.fromDDL("value binary"))
    tags = tokens.hashtags(published.select(utf8_text(F.col("value")).alias("text")), "text")
    _, _, board = jobs.running_totals(spark, tags, "hashtag", "hashtag_count", f"{folder}/totals", k=k, sender=sender,
                                      keep_table=False)
    return board.latest()


def post_engagement_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each post's favourite and retweet counts as redeliveries
    changed them, with the time from which and until which each was valid."""
    table = jobs.engagement_table(spark, streams.feed_stream(spark, root), run_folder(spark, "post_engagement_history"))
    in_order = Window.partitionBy("id").orderBy("line_no")
    pair = F.struct("favorite_count", "retweet_count")
    starts = table.read().withColumn("before", F.lag(pair).over(in_order)).where(~pair.eqNullSafe(F.col("before")))
    return starts.select("id", F.row_number().over(in_order).alias("version"), "favorite_count", "retweet_count",
                         F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))

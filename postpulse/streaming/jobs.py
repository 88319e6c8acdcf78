"""Streaming jobs: the same transforms as the batch jobs, run incrementally.

Every job owns one folder: ``checkpoint`` (offsets and state, so a restart
resumes after the last committed batch) and its outputs. State partitions
are fixed by ``spark.sql.shuffle.partitions`` at the first start, so set it
before a job's first run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from postpulse.operators import alerts, fading, posts, tokens
from postpulse.sinks import archive, files, kafka
from postpulse.sinks.merge_table import MergeTable, max_total
from postpulse.sources import streams
from postpulse.sources.topics import decode_records
from postpulse.streaming import runner
from postpulse.streaming.leaderboard import Leaderboard, Sender


def topic_records(spark: SparkSession, root: str, name: str = "text_messages", max_files: int | None = None,
                  dedup_delay: str | None = None) -> DataFrame:
    """A stream of topic records with their decoded text; one landed twice
    counts once.

    By default the de-duplication is exact: the state keeps every (topic,
    partition, offset) seen. With ``dedup_delay`` the state is bounded by a
    watermark on the record timestamp: copies landing within the delay are
    still removed, keys older than the watermark are forgotten, and records
    that land later than that are dropped."""
    recs = streams.topic_records_stream(spark, root, name, max_files)
    if dedup_delay is None:
        return decode_records(recs)
    keyed = decode_records(recs.withWatermark("timestamp", dedup_delay), distinct=False)
    return keyed.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])


def topic_texts(spark: SparkSession, root: str, name: str = "text_messages",
                max_files: int | None = None, dedup_delay: str | None = None) -> DataFrame:
    """``topic_records`` with a text."""
    return topic_records(spark, root, name, max_files, dedup_delay).where(F.col("text").isNotNull())


def totals_table(spark: SparkSession, folder: str, key: str, count_col: str) -> MergeTable:
    schema = StructType([StructField(key, StringType()), StructField(count_col, LongType())])
    return MergeTable(spark, f"{folder}/totals", schema, max_total(key, count_col))


class TotalsSink:
    """foreachBatch handler merging a batch's changed totals into a table,
    which SQL then sees as the temporary view ``view``, if one is named."""

    def __init__(self, table: MergeTable, view: str | None = None):
        self.table, self.view = table, view
        self._show()

    def _show(self) -> None:
        if self.view:
            self.table.read().createOrReplaceTempView(self.view)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.table.merge(changed, batch_id)
        self._show()


def running_totals(spark: SparkSession, keyed: DataFrame, key: str, count_col: str, folder: str,
                   k: int | None = None, sender: Sender | None = None, console: bool = False,
                   trigger: dict | None = None, keep_table: bool = True, view: str | None = None
                   ) -> tuple[StreamingQuery, MergeTable | None, Leaderboard | None]:
    """Count ``key`` occurrences of a stream since the start, in checkpointed
    state; merge each batch's changed totals into a table (``keep_table``)
    and, with ``k``, keep a top-``k`` leaderboard after every batch. A
    leaderboard alone needs no table: the state holds the totals."""
    agg = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    table = totals_table(spark, folder, key, count_col) if keep_table or k is None else None
    board = None
    if k is not None:
        board = Leaderboard(spark, folder, key, count_col, k, sender, console, totals=table)
        handler = board
    else:
        handler = TotalsSink(table, view)
    q = runner.start(agg, f"{folder}/checkpoint", "update", batch_fn=handler, trigger=trigger)
    if trigger is None:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return q, table, board


def to_files(df: DataFrame, folder: str, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file sink (exactly-once through the sink's log)."""
    return runner.run_to_end(df, f"{folder}/checkpoint", output_mode="append", sink=fmt, path=f"{folder}/out")


def dedup_posts(feed: DataFrame, delay: str = "1 day") -> DataFrame:
    """Each post id once, with bounded state: line numbers and ids are
    remembered until the watermark on received_at passes their first arrival
    by ``delay``."""
    lines = distinct_lines(feed, delay)
    accepted = posts.accepted(lines, ["id"], keep=["line_no", "received_at"], distinct=False) \
        .where(F.col("id").isNotNull())
    return accepted.dropDuplicatesWithinWatermark(["id"]).select("id", "line_no", "received_at")


ARCHIVE_STATE = StructType([
    StructField("id", LongType()),
    StructField("line_no", LongType()),
    StructField("text", StringType()),
    StructField("favorite_count", LongType()),
    StructField("retweet_count", LongType()),
    StructField("deleted", LongType()),
])


def _archive_reduce(df: DataFrame) -> DataFrame:
    """Latest version per id (largest line_no); deletion is sticky."""
    latest = F.max(F.when(F.col("line_no").isNotNull(),
                          F.struct("line_no", "text", "favorite_count", "retweet_count")))
    return (df.groupBy("id").agg(latest.alias("v"), F.max("deleted").alias("deleted"))
            .select("id", "v.line_no", "v.text", "v.favorite_count", "v.retweet_count", "deleted"))


def archive_changes(lines: DataFrame) -> DataFrame:
    """Per id, the batch's latest post version and whether a notice deletes it.

    A line may be a version of one post and a notice about another, so it gives
    up to two rows. They are made in one pass over the parsed lines; a filter
    or union before that would parse every line again, and so would the filter
    that Spark derives from a plain ``inline``.
    """
    empty = {field.name: F.lit(None).cast(field.dataType) for field in ARCHIVE_STATE.fields}
    row = lambda **values: F.struct(*(value.alias(name) for name, value in (empty | values).items()))
    version = row(line_no=F.col("line_no"), deleted=F.lit(0).cast("bigint"),
                  **{name: posts.field(name) for name in ("id", "text", "favorite_count", "retweet_count")})
    notice = row(id=posts.field("delete_id"), deleted=F.lit(1).cast("bigint"))
    changes = posts.classify(lines).select(F.array(
        F.when(F.col("status") == posts.ACCEPTED, version),
        F.when(F.col("status") != posts.MALFORMED, notice)).alias("changes"))
    return _archive_reduce(changes.select(F.inline_outer("changes")).where(F.col("id").isNotNull()))


def archive_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(spark, f"{folder}/archive", ARCHIVE_STATE, _archive_reduce)


def archive_upsert(spark: SparkSession, feed: DataFrame, folder: str) -> MergeTable:
    """Merge every micro-batch of feed lines into the post archive keyed by id."""
    table = archive_table(spark, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(archive_changes(batch), batch_id)

    runner.run_to_end(feed, f"{folder}/checkpoint", output_mode="append", batch_fn=merge)
    return table


def archive_view(table: MergeTable) -> DataFrame:
    """The archive as users see it: deleted ids removed."""
    return table.read().where(F.col("deleted") == 0) \
        .select("id", "line_no", "text", "favorite_count", "retweet_count")


class Ingest:
    """foreachBatch handler for feed ingest: quarantine rejects, keep
    subscribed posts, archive seven fields to CSV and publish the text.

    Each output is written once per batch id, so a replayed batch neither
    duplicates nor changes rows. Records for the topic go to Kafka when
    ``bootstrap_servers`` is given, else to an outbox folder.
    """

    def __init__(self, folder: str, subscribe: Callable[[DataFrame], DataFrame] | None,
                 bootstrap_servers: str | None = None, topic: str = "tweetData",
                 relay_lines: bool = False):
        self.folder = folder.rstrip("/")
        self.subscribe = subscribe
        self.bootstrap_servers = bootstrap_servers
        self.topic = topic
        self.relay_lines = relay_lines

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        c = posts.classify(batch).persist()
        try:
            rejects = c.where(F.col("status") != posts.ACCEPTED) \
                .select("line_no", "received_at", "value", F.col("status").alias("reason")) \
                .dropDuplicates(["line_no"])
            files.write_batch(rejects, f"{self.folder}/rejects/batch_id={batch_id}")
            kept = posts.archive_rows_from_classified(c)
            if self.subscribe is not None:
                kept = self.subscribe(kept)
            kept = kept.persist()
            archive.append_batch(kept.select(*posts.ARCHIVE_COLUMNS), f"{self.folder}/archive", batch_id)
            recs = kafka.records(kept, "line_no", "text", self.topic)
            if self.bootstrap_servers:
                kafka.write_batch(recs, self.bootstrap_servers)
            else:
                files.write_batch(recs, f"{self.folder}/outbox/batch_id={batch_id}")
            if self.relay_lines:
                pieces = tokens.line_pieces(kept, "text", keep=["line_no"], out="value", pos="piece")
                files.write_batch(pieces.select("value"), f"{self.folder}/lines/batch_id={batch_id}", "text",
                                  {"lineSep": "\n"})
            kept.unpersist()
        finally:
            c.unpersist()


def distinct_lines(feed: DataFrame, delay: str | None = None) -> DataFrame:
    """Feed lines with landed copies removed across micro-batches: exactly
    (state keeps every line_no) or, with ``delay``, for copies landing within
    ``delay`` of received_at (state bounded by the watermark)."""
    if delay is None:
        return feed.dropDuplicates(["line_no"])
    return feed.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["line_no"])


def ingest(spark: SparkSession, feed: DataFrame, folder: str, subscribe=None, bootstrap_servers=None,
           relay_lines: bool = False, dedup_delay: str | None = None) -> StreamingQuery:
    """Run feed ingest over a stream of landed lines until it is drained."""
    return runner.run_to_end(distinct_lines(feed, dedup_delay), f"{folder}/checkpoint", output_mode="append",
                             batch_fn=Ingest(folder, subscribe, bootstrap_servers, relay_lines=relay_lines))


def hourly_hashtag_counts(created_posts: DataFrame) -> DataFrame:
    """Hashtag occurrences per hour of creation."""
    tags = tokens.hashtags(created_posts, "text", keep=["created"], prefilter=False)
    return (tags.groupBy(F.window("created", "1 hour"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"), "hashtag", "n"))


WEIGHTED_IDS = StructType([
    StructField("key", StringType()),
    StructField("total_weight", LongType()),
    StructField("hits", ArrayType(StructType([StructField("seq", LongType()), StructField("id", LongType())]))),
])


def _weighted_ids_reduce(df: DataFrame) -> DataFrame:
    """Sum weights and concatenate (seq, id) hits in seq order; associative,
    so change sets may be combined in any grouping."""
    return df.groupBy("key").agg(F.sum("total_weight").cast("bigint").alias("total_weight"),
                                 F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))


def weighted_ids(spark: SparkSession, hits: DataFrame, folder: str) -> MergeTable:
    """Per tag key, the running sum of weights and the contributing ids in
    seq order, from a stream of tag hits.

    Each micro-batch is reduced on its own and written as a change set; the
    table reads as the combination of all change sets. Streaming state holds
    no id lists, and a replayed batch rewrites its own change set.
    """
    table = MergeTable(spark, f"{folder}/weighted_ids", WEIGHTED_IDS, _weighted_ids_reduce)

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = batch.where(F.col("key").isNotNull()).groupBy("key").agg(
            F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"),
            F.array_sort(F.collect_list(F.struct("seq", "id"))).alias("hits"))
        table.merge(partial, batch_id, reduced=True)

    runner.run_to_end(hits, f"{folder}/checkpoint", output_mode="append", batch_fn=merge)
    return table


FIRST_ALERTS = StructType([
    StructField("title", StringType()),
    StructField("first", StructType([
        StructField("timestamp", TimestampType()), StructField("partition", IntegerType()),
        StructField("offset", LongType()), StructField("calories", LongType()), StructField("message", StringType()),
    ])),
])


def _first_alert_reduce(df: DataFrame) -> DataFrame:
    return df.groupBy("title").agg(F.min("first").alias("first"))


def first_alerts(spark: SparkSession, recipe_records: DataFrame, folder: str, threshold: int = 200) -> MergeTable:
    """Each title's first calorie alert (earliest timestamp, then partition,
    offset) from a stream of recipe records. The per-title table is the
    state: a title keeps one alert however often it alerts again, across
    batches and restarts."""
    table = MergeTable(spark, f"{folder}/first_alerts", FIRST_ALERTS, _first_alert_reduce)

    def merge(batch: DataFrame, batch_id: int) -> None:
        recs = decode_records(batch, distinct=False)
        found = alerts.calorie_alerts(alerts.parse_recipes(recs), threshold)
        table.merge(found.select("title", F.struct("timestamp", "partition", "offset", "calories", "message")
                                 .alias("first")), batch_id)

    runner.run_to_end(recipe_records, f"{folder}/checkpoint", output_mode="append", batch_fn=merge)
    return table


def summed_counts(spark: SparkSession, stream: DataFrame, counted: Callable[[DataFrame], DataFrame], schema: str,
                  folder: str, console: bool = False,
                  after: Callable[[DataFrame, int], None] | None = None) -> MergeTable:
    """Counts over a stream, exact however late a row arrives and however the
    input is cut: every micro-batch adds its own counts to a keyed table.

    ``counted`` counts one batch; the last column of ``schema`` is the count,
    the others are its keys. ``console`` prints each batch's first counts;
    ``after`` is called with the counts so far and the batch's number."""
    fields = StructType.fromDDL(schema)
    *keys, count = fields.names
    table = MergeTable(spark, f"{folder}/counts", fields, lambda df: df.groupBy(*keys).agg(F.sum(count).alias(count)))

    def add(batch: DataFrame, batch_id: int) -> None:
        found = counted(batch).persist()
        table.merge(found, batch_id, reduced=True)
        if console:
            found.orderBy(*keys).show(10, truncate=False)
        found.unpersist()
        if after:
            after(table.read(), batch_id)

    runner.run_to_end(stream, f"{folder}/checkpoint", output_mode="append", batch_fn=add)
    return table


def fading_sums(spark: SparkSession, texts: DataFrame, half_life: int, folder: str) -> MergeTable:
    """Fading weights of hashtags per period from a stream of texts; each
    micro-batch adds its own, so neither batching nor order matters."""
    table = MergeTable(spark, f"{folder}/sums", StructType.fromDDL(fading.SUMS.format(key="hashtag")),
                       lambda sums: fading.merge(sums, "hashtag"))

    def add(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("timestamp", tokens.hashtag_array(F.col("text")).alias("tags"))
        table.merge(fading.weigh(tagged, "tags", "timestamp", "hashtag", half_life), batch_id, reduced=True)

    runner.run_to_end(texts, f"{folder}/checkpoint", output_mode="append", batch_fn=add)
    return table


def spike_alerts(spark: SparkSession, texts: DataFrame, counted: Callable[[DataFrame], DataFrame], folder: str,
                 threshold: int, closes_after: int) -> tuple[MergeTable, MergeTable]:
    """Counts per window (window_start, hashtag, n) and the alerts raised from them.

    An alert is raised once, in the first batch after which its count has reached
    ``threshold`` and a window has begun that starts ``closes_after`` seconds after
    its own. Later rows still count, and may raise an alert that was not due before."""
    schema = "window_start timestamp, hashtag string, n bigint"
    keys = ["window_start", "hashtag"]
    raised = MergeTable(spark, f"{folder}/alerts", StructType.fromDDL(schema),
                        lambda df: df.groupBy(*keys).agg(F.min("n").alias("n")))

    def alert(counts: DataFrame, batch_id: int) -> None:
        newest = counts.agg(F.max("window_start")).first()[0]
        closed = F.col("window_start") + F.make_dt_interval(secs=F.lit(closes_after)) <= F.lit(newest)
        due = counts.where((F.col("n") >= threshold) & closed)
        raised.merge(due.join(raised.read().select(*keys), keys, "left_anti"), batch_id, reduced=True)

    return summed_counts(spark, texts, counted, schema, folder, after=alert), raised


def distinct_records(records: DataFrame, delay: str | None = None) -> DataFrame:
    """A topic's record keys and times, each record once. With ``delay`` the
    state forgets keys that the watermark has passed by it, and records later
    than that are dropped; without, every record counts."""
    keys = ["topic", "partition", "offset"]
    records = records.select(*keys, "timestamp")
    if delay is None:
        return records.dropDuplicates(keys)
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(keys)


ENGAGEMENT = "id bigint, line_no bigint, favorite_count bigint, retweet_count bigint, received_at timestamp"


def engagement_table(spark: SparkSession, feed: DataFrame, folder: str) -> MergeTable:
    """The counts that every delivery of a post carried, from a stream of feed
    lines; a line that comes again, or a replayed batch, changes nothing."""
    table = MergeTable(spark, f"{folder}/engagement", StructType.fromDDL(ENGAGEMENT),
                       lambda df: df.dropDuplicates(["id", "line_no"]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = posts.accepted(batch, ["id", "favorite_count", "retweet_count"], keep=["line_no", "received_at"])
        table.merge(found.where(F.col("id").isNotNull()), batch_id, reduced=True)

    runner.run_to_end(feed, f"{folder}/checkpoint", output_mode="append", batch_fn=merge)
    return table


def hourly_counts_table(spark: SparkSession, feed: DataFrame, folder: str,
                        dedup_delay: str | None = None) -> MergeTable:
    """Hashtag occurrences per hour of post creation from a stream of feed
    lines; a line counts however late it arrives."""
    def counted(batch: DataFrame) -> DataFrame:
        created = posts.accepted(batch, ["created", "text"], distinct=False).where(F.col("created").isNotNull())
        return hourly_hashtag_counts(created)

    return summed_counts(spark, distinct_lines(feed, dedup_delay), counted,
                         "window_start timestamp, hashtag string, n bigint", folder)


FIRST_ARRIVALS = StructType([
    StructField("id", LongType()),
    StructField("first", StructType([StructField("line_no", LongType()), StructField("received_at", TimestampType())])),
])


def _first_arrival_reduce(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("first").alias("first"))


def first_arrivals(spark: SparkSession, feed: DataFrame, folder: str) -> MergeTable:
    """Each post id's first arrival (smallest line_no) from a stream of feed
    lines, exact whatever the batching: every micro-batch reduces its own
    copies and merges them into a table keyed by id, so a restart or a late
    copy never yields an id twice. ``dedup_posts`` is the variant whose state
    a watermark bounds."""
    table = MergeTable(spark, f"{folder}/first_arrivals", FIRST_ARRIVALS, _first_arrival_reduce)

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = posts.accepted(batch, ["id"], keep=["line_no", "received_at"]).where(F.col("id").isNotNull())
        table.merge(found.select("id", F.struct("line_no", "received_at").alias("first")), batch_id)

    runner.run_to_end(feed, f"{folder}/checkpoint", output_mode="append", batch_fn=merge)
    return table

"""Jobs over the post-text topic (``text_messages``, Kafka-shaped records).

Every record is identified by (topic, partition, offset); a record landed twice
counts once. Values are decoded as UTF-8; null or invalid values give no text.
The batch functions here are the same transforms the streaming jobs run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import split_literal
from postpulse.functions.time import floor_to
from postpulse.operators import clusters, counts, sketches, tokens
from postpulse.sources import tables
from postpulse.session import materialize
from postpulse.sources.topics import decode_records
from postpulse.streaming.leaderboard import Sender, print_payload, push


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records of the topic with their decoded text (may be null)."""
    return decode_records(tables.text_messages(spark, root))


def texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records whose value decodes to text."""
    return messages(spark, root).where(F.col("text").isNotNull())


def hashtag_totals(msgs: DataFrame) -> DataFrame:
    """Occurrences per hashtag over decoded records."""
    return counts.totals(tokens.hashtags(msgs, "text"), "hashtag", "hashtag_count")


def topic_text_source(spark: SparkSession, root: str) -> DataFrame:
    """Each record once: partition, offset and the value as text."""
    return messages(spark, root).select("partition", "offset", "text")


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every text split on the space character, with position."""
    return tokens.pieces(texts(spark, root), "text", " ", keep=["partition", "offset"], out="token")


def split_segments(spark: SparkSession, root: str, delimiter: str = " " * 5) -> DataFrame:
    """Pieces of every text split on a run of five spaces, left to right."""
    return tokens.pieces(texts(spark, root), "text", delimiter, keep=["partition", "offset"], out="segment")


def split_pipes(spark: SparkSession, root: str) -> DataFrame:
    """Every text split at each pipe character, as an array."""
    return texts(spark, root).select("partition", "offset", split_literal(F.col("text"), "|").alias("pieces"))


def split_on_chars(spark: SparkSession, root: str, separators: str = "\n") -> DataFrame:
    """Pieces cut at any separator character, dropping one final empty piece."""
    return tokens.char_pieces(texts(spark, root), "text", separators, keep=["partition", "offset"])


def hashtag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag pieces of every text with their positions in the split."""
    return tokens.hashtags(texts(spark, root), "text", keep=["partition", "offset"], pos="pos") \
        .select("partition", "offset", "pos", "hashtag")


def tag_or_mention_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Pieces containing '#' or '@' with their positions."""
    return tokens.tags_or_mentions(texts(spark, root), "text", keep=["partition", "offset"], pos="pos") \
        .select("partition", "offset", "pos", "token")


def topical_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag pieces that also contain '@' or 'cov'."""
    return tokens.topical_hashtags(texts(spark, root), "text", keep=["partition", "offset"], pos="pos") \
        .select("partition", "offset", "pos", "hashtag")


def mention_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` mentioned handles by occurrences."""
    m = tokens.mentions(texts(spark, root), "text")
    return counts.top_k(counts.totals(m, "mention", "mention_count"), "mention", "mention_count", k)


def hashtag_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of the topic by occurrences."""
    return counts.top_k(hashtag_totals(texts(spark, root)), "hashtag", "hashtag_count", k)


def dashboard_payload(spark: SparkSession, root: str, k: int = 10, sender: Sender = print_payload) -> DataFrame:
    """The hashtag top ``k`` as one ``label, data`` payload row, handed to
    ``sender`` as well."""
    rows = counts.dashboard_payload(hashtag_top(spark, root, k), "hashtag", "hashtag_count").collect()
    for row in rows:
        push(sender, row.label, row.data)
    return spark.createDataFrame(rows, "label string, data string")


def peek_totals(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` hashtags in code-point order with their totals."""
    return counts.first_k_by_key(hashtag_totals(texts(spark, root)), "hashtag", n)


def hashtag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag: earliest record time containing it, and its occurrences."""
    tags = tokens.hashtags(texts(spark, root), "text", keep=["timestamp"])
    return tags.groupBy("hashtag").agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("n"))


def hashtag_sets(msgs: DataFrame) -> DataFrame:
    """Each record's distinct hashtags (code-point order), records with any."""
    tags = F.array_sort(F.array_distinct(tokens.hashtag_array(F.col("text"))))
    return msgs.where(F.instr("text", "#") > 0).select(tags.alias("tags")).where(F.size("tags") > 0)


def pairs_of_sets(sets: DataFrame) -> DataFrame:
    """Records per unordered pair of different hashtags in one record.

    Pairs are formed inside one record, never across records, one after the
    other, and summed with map-side partial aggregation, so a hashtag that pairs
    with everything is pre-summed per task.
    """
    first = sets.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_records"))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Records in which two different hashtags appear together."""
    return pairs_of_sets(hashtag_sets(texts(spark, root)))


def hashtag_counts_per_window(msgs: DataFrame, seconds: int, start_col: str) -> DataFrame:
    tags = tokens.hashtags(msgs, "text", keep=["timestamp"])
    return tags.groupBy(floor_to(F.col("timestamp"), seconds).alias(start_col), "hashtag") \
        .agg(F.count(F.lit(1)).alias("n"))


def trending_hashtags(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per hour, the ``k`` hashtags whose occurrences grew most over the
    previous hour (ties: more occurrences, then hashtag)."""
    per_hour = hashtag_counts_per_window(texts(spark, root), 3600, "hour")
    # Every count is the present of its own hour and the past of the next.
    row = lambda hour, now, before: F.struct(hour.alias("hour"), now.alias("n_now"), before.alias("n_prev"))
    none = F.lit(0).cast("bigint")
    both = F.array(row(F.col("hour"), F.col("n"), none), row(F.col("hour") + F.expr("INTERVAL 1 HOUR"), none, F.col("n")))
    joined = (per_hour.select("hashtag", F.inline(both)).groupBy("hour", "hashtag")
              .agg(F.sum("n_now").alias("n_now"), F.sum("n_prev").alias("n_prev")).where("n_now > 0"))
    ranked = counts.top_k_per_group(
        joined, ["hour"],
        [(F.col("n_now") - F.col("n_prev")).desc(), F.col("n_now").desc(), F.col("hashtag").asc()], k)
    return ranked.select("hour", "rank", "hashtag", "n_now", "n_prev")


def records_per_bucket(records: DataFrame, seconds: int) -> DataFrame:
    """Records (c) per epoch-aligned bucket (b) of ``seconds``."""
    return records.groupBy(floor_to(F.col("timestamp"), seconds).alias("b")).agg(F.count(F.lit(1)).alias("c"))


def sliding_record_counts(spark: SparkSession, root: str, length_seconds: int = 10,
                          slide_seconds: int = 2) -> DataFrame:
    """Records per sliding window of ``length_seconds`` every ``slide_seconds``."""
    return sliding_sums(records_per_bucket(messages(spark, root), slide_seconds), length_seconds, slide_seconds)


def sliding_sums(per_bucket: DataFrame, length_seconds: int, slide_seconds: int) -> DataFrame:
    """Each slide-sized bucket (b) adds its count (c) to the windows that cover
    it, so the expansion is over buckets, not over records."""
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    n = length_seconds // slide_seconds
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                         lambda j: F.col("b") - F.make_dt_interval(secs=j * slide_seconds))
    windows = per_bucket.select(F.explode(starts).alias("window_start"), "c")
    return (windows.groupBy("window_start").agg(F.sum("c").cast("bigint").alias("n_records"))
            .select("window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(length_seconds))).alias("window_end"),
                    "n_records"))


def retweeted_handles(spark: SparkSession, root: str) -> DataFrame:
    """Records per handle of texts starting 'RT @handle:'."""
    t = texts(spark, root).where(F.col("text").startswith("RT @"))
    rest = F.expr("substring(text, 5)")
    h = t.select(rest.alias("rest")).where(F.instr("rest", ":") > 0) \
        .select(F.substring_index("rest", ":", 1).alias("handle"))
    return h.groupBy("handle").agg(F.count(F.lit(1)).alias("n_retweets"))


def duplicate_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words (space-separated pieces, the empty word included) seen more than once."""
    w = tokens.pieces(texts(spark, root), "text", " ", out="token", pos=None)
    return counts.totals(w, "token", "token_count").where(F.col("token_count") > 1)


def running_word_totals(msgs: DataFrame) -> DataFrame:
    """Words of every line of every text (lines cut at CR LF, CR or LF)."""
    lines = tokens.line_pieces(msgs, "text", out="line", pos=None)
    words = tokens.pieces(lines, "line", " ", out="word", pos=None)
    return counts.totals(words, "word", "word_count")


def running_tag_mention_totals(msgs: DataFrame, delimiter: str = " ") -> DataFrame:
    toks = tokens.tags_or_mentions(msgs, "text", delimiter=delimiter)
    return counts.totals(toks, "token", "token_count")


def line_hashtag_totals(msgs: DataFrame) -> DataFrame:
    """Hashtag totals over the lines of the texts: '#a\\n#b' gives two tags."""
    lines = tokens.line_pieces(msgs, "text", out="line", pos=None)
    return counts.totals(tokens.hashtags(lines, "line"), "hashtag", "hashtag_count")


def approx_distinct_hashtags_hourly(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hashtags per hour (HyperLogLog++, ``rsd`` relative
    standard deviation; one small sketch per hour)."""
    tags = tokens.hashtags(texts(spark, root), "text", keep=["timestamp"])
    return tags.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour")) \
        .agg(F.approx_count_distinct("hashtag", rsd).alias("est_distinct"))


def approx_top_hashtags(spark: SparkSession, root: str, support: float = 0.01, counters: int = 1000) -> DataFrame:
    """Heavy-hitter hashtags (above ``support`` of all occurrences) from
    bounded-memory per-task summaries merged across tasks."""
    tags = tokens.hashtags(texts(spark, root), "text")
    return sketches.heavy_hitters(tags, "hashtag", support, counters).withColumnRenamed("est", "est_count")


def leaderboard_snapshots(spark: SparkSession, root: str, k: int = 10, bucket_seconds: int = 3600) -> DataFrame:
    """The top ``k`` of running hashtag totals at the end of every hour of
    record time that has at least one record (batch_end = the hour's end)."""
    tagged = texts(spark, root).select(floor_to(F.col("timestamp"), bucket_seconds).alias("bucket"),
                                       F.explode_outer(tokens.hashtag_array(F.col("text"))).alias("hashtag"))
    # Hours in which no record has a hashtag still get a snapshot; they have a row without one.
    counted = materialize(counts.totals(tagged, "hashtag", "n", ["bucket"]))
    hours, per_hour = counted.select("bucket").distinct(), counted.where(F.col("hashtag").isNotNull())
    snaps = counts.running_top_k_snapshots(per_hour, hours, "bucket", "hashtag", "n", k, "hashtag_count")
    return snaps.select((F.col("bucket") + F.make_dt_interval(secs=F.lit(bucket_seconds))).alias("batch_end"),
                        "rank", "hashtag", "hashtag_count")


def hashtag_topic_clusters(spark: SparkSession, root: str, min_lift: float = 5.0) -> DataFrame:
    """Topics of hashtags for the dashboard: connected components of the
    graph linking hashtags that co-occur in messages well beyond chance. One
    row per clustered hashtag: hashtag, topic (the smallest hashtag of its
    topic), topic_size, n_records (messages carrying the hashtag)."""
    sets = materialize(hashtag_sets(texts(spark, root)))
    per_tag = materialize(sets.select(F.explode("tags").alias("hashtag")).groupBy("hashtag")
                          .agg(F.count(F.lit(1)).alias("n_records")))
    n_messages = sets.agg(F.count(F.lit(1)).alias("n"))
    edges = clusters.strong_edges(pairs_of_sets(sets), per_tag, n_messages, min_lift)
    comp = clusters.components(edges)
    sizes = comp.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_size"))
    return comp.join(sizes, "topic").join(per_tag, "hashtag").select("hashtag", "topic", "topic_size", "n_records")

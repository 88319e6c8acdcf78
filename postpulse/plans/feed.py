"""Jobs over the raw post feed (``feed_lines``).

Each function takes a session and the folder holding the landed tables, and
returns a DataFrame; nothing is collected. Every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import floor_to
from postpulse.operators import counts, lookup, posts, sessions, term_index, terms, tokens
from postpulse.session import materialize, run_folder
from postpulse.sinks import kafka
from postpulse.sources import tables

DEFAULT_LANGS = ("en",)
LISTED = 1000  # tracked terms that a plan may hold as a constant


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.feed_lines(spark, root)


def top_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags by occurrences over the text of all accepted posts;
    a redelivered post counts once per landing line."""
    texts = posts.accepted(_lines(spark, root), ["text"])
    tags = tokens.hashtags(texts, "text")
    return counts.top_k(counts.totals(tags, "hashtag", "hashtag_count"), "hashtag", "hashtag_count", k)


def parse_posts(spark: SparkSession, root: str) -> DataFrame:
    """Status of every distinct feed line: accepted, malformed or no_text."""
    return posts.line_status(_lines(spark, root))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their raw value and reason."""
    return posts.rejects(_lines(spark, root))


def post_fields(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines as the typed 28-field post record."""
    return posts.post_records(_lines(spark, root))


def post_full_text(spark: SparkSession, root: str) -> DataFrame:
    """The long text of each accepted post when present, else its text."""
    return posts.accepted(_lines(spark, root), ["full_text"])


def language_filter(spark: SparkSession, root: str, langs=DEFAULT_LANGS) -> DataFrame:
    """Accepted posts whose lang is one of ``langs`` (exact, case-sensitive)."""
    p = posts.accepted(_lines(spark, root), ["id", "lang"])
    return p.where(posts.lang_in(F.col("lang"), langs))


def bounding_box_filter(spark: SparkSession, root: str, box=posts.BOX) -> DataFrame:
    """Accepted posts whose point coordinates lie inside ``box`` (edges in)."""
    p = posts.accepted(_lines(spark, root), ["lon", "lat"])
    return p.where(posts.in_box(F.col("lon"), F.col("lat"), box))


def subscription_filter(spark: SparkSession, root: str, langs=DEFAULT_LANGS, term: str = "#",
                        box=posts.BOX) -> DataFrame:
    """The feed subscription: lang in ``langs`` AND (inside ``box`` OR the
    lower-cased text contains ``term``)."""
    p = posts.accepted(_lines(spark, root), ["lang", "lon", "lat", "text"])
    flagged = p.select("line_no", "lang",
                       posts.in_box(F.col("lon"), F.col("lat"), box).alias("in_box"),
                       posts.text_has_term(F.col("text"), term).alias("has_term"))
    return (flagged.where(posts.lang_in(F.col("lang"), langs) & (F.col("in_box") | F.col("has_term")))
            .select("line_no", "in_box", "has_term"))


def source_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines per posting application (the anchor text of source)."""
    p = posts.accepted(_lines(spark, root), ["source"])
    src = F.col("source")
    gt = F.instr(src, ">")
    rest = src.substr(gt + 1, F.length(src))
    app = F.when((gt > 0) & (F.instr(rest, "</a>") > 0), F.substring_index(rest, "</a>", 1)).otherwise(src)
    return p.groupBy(app.alias("app")).agg(F.count(F.lit(1)).alias("n_posts"))


def country_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct post ids per place country code (null is its own group)."""
    p = posts.accepted(_lines(spark, root), ["id", "country"]).where(F.col("id").isNotNull())
    first = posts.first_line_per_id(p)
    return first.groupBy("country").agg(F.count(F.lit(1)).alias("n_posts"))


def geo_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct geotagged post ids per one-degree longitude-latitude cell."""
    p = posts.accepted(_lines(spark, root), ["id", "lon", "lat"]) \
        .where(F.col("id").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    first = posts.first_line_per_id(p)
    return (first.groupBy(F.floor("lon").cast("bigint").alias("cell_lon"),
                          F.floor("lat").cast("bigint").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def hashtag_counts_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences per post language."""
    p = posts.accepted(_lines(spark, root), ["lang", "text"])
    tags = tokens.hashtags(p, "text", keep=["lang"])
    return tags.groupBy("lang", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences per epoch-aligned hour of post creation time."""
    p = posts.accepted(_lines(spark, root), ["created", "text"]).where(F.col("created").isNotNull())
    tags = tokens.hashtags(p, "text", keep=["created"])
    return (tags.groupBy(floor_to(F.col("created"), 3600).alias("window_start"), "hashtag")
            .agg(F.count(F.lit(1)).alias("n")))


def hashtag_post_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag, the distinct ids of accepted posts carrying it, ascending.

    Distinct (hashtag, id) pairs are formed first, shuffled on both columns,
    so a hot hashtag is spread across tasks until the final list is built.
    """
    p = posts.accepted(_lines(spark, root), ["id", "text"]).where(F.col("id").isNotNull())
    pairs = tokens.hashtags(p, "text", keep=["id"]).dropDuplicates(["hashtag", "id"])
    return (pairs.groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.sort_array(F.collect_list("id")).alias("ids")))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per posting user: distinct posts, hashtag occurrences over those posts,
    and first and last creation times."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "created", "text"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
    p = p.select("line_no", "id", "user_id", "created",
                 F.size(tokens.hashtag_array(F.col("text"))).alias("n_tags"))
    first = posts.first_line_per_id(p)
    return (first.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("n_tags").cast("bigint").alias("n_hashtags"),
                 F.min("created").alias("first_created"), F.max("created").alias("last_created")))


def late_post_report(spark: SparkSession, root: str, threshold_seconds: int = 600) -> DataFrame:
    """Accepted lines that landed more than ``threshold_seconds`` after creation."""
    p = posts.accepted(_lines(spark, root), ["id", "created"], keep=["line_no", "received_at"])
    delay_us = F.unix_micros("received_at") - F.unix_micros("created")
    return (p.where(F.col("created").isNotNull() & (delay_us > threshold_seconds * 1_000_000))
            .select("line_no", "id", "created", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def posts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines and accepted lines landed per minute of arrival."""
    c = posts.classify(_lines(spark, root)).select("line_no", "received_at", "status") \
        .dropDuplicates(["line_no"])
    return (c.groupBy(floor_to(F.col("received_at"), 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("status") == posts.ACCEPTED, 1)).alias("n_accepted")))


def ingest_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines per landing hour and parse status."""
    c = posts.classify(_lines(spark, root)).select("line_no", "received_at", "status") \
        .dropDuplicates(["line_no"])
    return (c.groupBy(floor_to(F.col("received_at"), 3600).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def dedup_redelivered_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each post id once, at its first arrival (smallest line_no)."""
    p = posts.accepted(_lines(spark, root), ["id"], keep=["line_no", "received_at"]) \
        .where(F.col("id").isNotNull())
    return posts.first_line_per_id(p).select("id", "line_no", "received_at")


def reply_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Who replies to whom: distinct reply posts per (user, replied-to user)."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "in_reply_to_user_id"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull()
               & F.col("in_reply_to_user_id").isNotNull())
    first = posts.first_line_per_id(p)
    return (first.groupBy(F.col("user_id").alias("src_user"), F.col("in_reply_to_user_id").alias("dst_user"))
            .agg(F.count(F.lit(1)).alias("n_replies")))


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's posts grouped into sessions split by gaps of at least
    ``gap_seconds``; each post id counts once (its smallest line_no)."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "created"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("created").isNotNull())
    first = posts.first_line_per_id(p)
    return sessions.sessions(first, "user_id", "created", gap_seconds)


def keyword_filter(spark: SparkSession, root: str, listed: int = LISTED) -> DataFrame:
    """Accepted posts containing any tracked term (case-insensitive), with the
    number of distinct lower-cased terms that match. More than ``listed`` terms
    are matched through an index."""
    track = tables.track_terms(spark, root)
    p, words = posts.accepted(_lines(spark, root), ["text"]), terms.tracked(track, listed)
    if words is None:
        found = term_index.matches(p, "text", terms.cleaned(track))
        return found.groupBy("line_no").agg(F.count_distinct(terms.lower(F.col("term"))).alias("n_terms"))
    n = terms.distinct_lower_matches(F.col("text"), words)
    return p.select("line_no", n.cast("bigint").alias("n_terms")).where(F.col("n_terms") > 0)


def keyword_topic_records(spark: SparkSession, root: str, listed: int = LISTED) -> DataFrame:
    """Every accepted post matching a tracked term as a Kafka record for a topic
    named after the (trimmed) term: the raw line untouched, and no key."""
    track = tables.track_terms(spark, root)
    p, words = posts.accepted(_lines(spark, root), ["text"], keep=["line_no", "value"]), terms.tracked(track, listed)
    if words is None:
        p = materialize(p, "routed")
        routed = term_index.matches(p.select("line_no", "text"), "text", terms.cleaned(track)).join(p, "line_no")
    else:
        routed = p.select("line_no", "value", F.explode(terms.matching(F.col("text"), words)).alias("term"))
    return kafka.records(routed, "line_no", "value", F.col("term"), key=None)


def keyword_topic_router(spark: SparkSession, root: str, bootstrap_servers: str | None = None,
                         listed: int = LISTED) -> DataFrame:
    """Send every accepted post to the topics named after the tracked terms it
    holds; returns what was sent, with the raw line as text."""
    sent = kafka.publish(keyword_topic_records(spark, root, listed), f"{run_folder(spark, 'keyword_router')}/outbox",
                         bootstrap_servers)
    return sent.select("line_no", "topic", F.col("value").cast("string").alias("value"))


def approx_distinct_users_per_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting users per hashtag.

    Counted exactly in two aggregations: distinct (hashtag, user) pairs are
    shuffled on both columns, so a hot hashtag spreads over many tasks, then
    counted per hashtag with map-side partial counts. A per-hashtag sketch
    would cost about 12 KB per hashtag and task at 1% error, more than the
    pairs themselves over the long tail of rare hashtags.
    """
    p = posts.accepted(_lines(spark, root), ["user_id", "text"]).where(F.col("user_id").isNotNull())
    pairs = tokens.hashtags(p, "text", keep=["user_id"]).dropDuplicates(["hashtag", "user_id"])
    return pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("est_users"))


LANGS = ("en", "es", "fr", "pt", "ja")


def labelled_posts(spark: SparkSession, root: str, langs=LANGS) -> DataFrame:
    """Accepted posts with an integer id and a language among ``langs``, each
    id once (smallest line_no), with ``held_out`` = id mod 5 is 0."""
    p = posts.accepted(_lines(spark, root), ["id", "lang", "text"]) \
        .where(F.col("id").isNotNull() & posts.lang_in(F.col("lang"), langs))
    return posts.first_line_per_id(p).withColumn("held_out", F.pmod("id", F.lit(5)) == 0)


def language_identification(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train a text-only language model on the non-held-out posts and predict
    the language of the held-out ones; the fitted model is saved."""
    from postpulse.operators import langid
    data = materialize(labelled_posts(spark, root), "labelled_posts")
    known = data.where(~F.col("held_out")).select("text", "lang")
    held = data.where(F.col("held_out")).select("id", "text")
    if known.isEmpty():  # nothing to learn from, so nothing can be said
        return held.select("id", F.lit(None).cast("string").alias("lang_pred")).limit(0)
    model = langid.fit(known, model_path or run_folder(spark, "language_model"))
    return langid.predict(model, held).select("id", "lang_pred")


def publish_text(spark: SparkSession, root: str, topic: str = "tweetData", key: str = "raw",
                 key_field: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every accepted post's text to ``topic``: key ``raw`` and value the
    text, both in UTF-8; returns the published records. A post field such as
    ``user_id`` as ``key_field`` spreads the records over the topic's partitions."""
    texts = posts.accepted(_lines(spark, root), ["text", *([key_field] if key_field else [])])
    return kafka.publish(kafka.records(texts, "line_no", "text", topic, key, key_field),
                         f"{run_folder(spark, 'publish_text')}/outbox", bootstrap_servers)


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Who mentions whom: per posting user and mentioned handle (a piece that
    starts with '@', longer than one character, as is), the distinct posts
    carrying the mention; each post id counts once (smallest line_no)."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "text"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
    first = posts.first_line_per_id(p)
    m = tokens.mentions(first, "text", keep=["id", "user_id"]).dropDuplicates(["id", "mention"])
    return m.groupBy(F.col("user_id").alias("src_user"), "mention").agg(F.count(F.lit(1)).alias("n_posts"))


def retweet_edges(spark: SparkSession, root: str) -> DataFrame:
    """Who retweets whom: per retweeting user and retweeted handle (the text
    between a leading 'RT @' and the first ':' after it, as is), the distinct
    retweet posts; each post id counts once (smallest line_no)."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "text"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("text").startswith("RT @"))
    first = posts.first_line_per_id(p)
    rest = F.col("text").substr(F.lit(5), F.length("text"))
    rt = first.where(F.instr(rest, ":") > 0).select("user_id", F.substring_index(rest, ":", 1).alias("handle"))
    return rt.groupBy(F.col("user_id").alias("src_user"), "handle").agg(F.count(F.lit(1)).alias("n_retweets"))


def _distinct_tags() -> Column:
    return F.array_distinct(tokens.hashtag_array(F.col("text"))).alias("tags")


def hashtag_top_voices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per hashtag, the ``k`` users whose posts with it were retweeted most, each
    post with the retweets of its latest delivery (ties: smaller user id)."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "retweet_count", "text"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
    latest = posts.last_line_per_id(p.select("line_no", "id", "user_id", "retweet_count", _distinct_tags()))
    retweets = F.coalesce("retweet_count", F.lit(0)).cast("decimal(20,0)")
    users = (latest.select("user_id", retweets.alias("retweets"), F.explode("tags").alias("hashtag"))
             .groupBy("hashtag", "user_id")
             .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("retweets").cast("decimal(38,0)").alias("retweets")))
    ranked = counts.top_k_per_group(users, ["hashtag"], [F.col("retweets").desc(), F.col("user_id").asc()], k)
    return ranked.select("hashtag", "rank", "user_id", "n_posts", "retweets")


def hashtag_reach_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag, its distinct posting users and the sum of their latest known
    follower counts: how many people a topic may reach."""
    p = posts.accepted(_lines(spark, root), ["user_id", "followers", "text"]).where(F.col("user_id").isNotNull())
    p = materialize(p.select("line_no", "user_id", "followers", _distinct_tags()), "reach")
    followers = (p.where(F.col("followers").isNotNull()).groupBy("user_id")
                 .agg(F.max_by("followers", "line_no").cast("decimal(20,0)").alias("followers")))
    users = p.select("user_id", F.explode("tags").alias("hashtag")).distinct()
    return (users.join(followers, "user_id", "left").groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.coalesce(F.sum("followers"), F.lit(0)).cast("decimal(38,0)").alias("reach")))


def daily_feed_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts, active users and hashtag occurrences per UTC day and language, with
    a subtotal for each day and each language and a grand total (``level``)."""
    p = posts.accepted(_lines(spark, root), ["id", "user_id", "created", "lang", "text"]).where(F.col("id").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created") / 86_400).cast("int"))
    first = posts.first_line_per_id(p.select("line_no", "id", "user_id", "lang", day.alias("day"),
                                             F.size(tokens.hashtag_array(F.col("text"))).alias("n_tags")))
    # One row per user, day and language, so that the levels multiply few rows.
    users = first.groupBy("day", "lang", "user_id").agg(F.count(F.lit(1)).alias("posts"), F.sum("n_tags").alias("tags"))
    levels = F.array(*map(F.lit, ("day_lang", "day", "lang", "total")))
    report = users.cube("day", "lang").agg(
        F.grouping_id().cast("int").alias("grouping"), F.sum("posts").alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"), F.sum("tags").alias("n_hashtags"))
    return report.select(F.element_at(levels, F.col("grouping") + 1).alias("level"), "day", "lang", "n_posts",
                         "n_users", "n_hashtags")


def reply_response_times(spark: SparkSession, root: str) -> DataFrame:
    """For every answered post, its replies and how long the first one took.
    Replies dated before the post don't count."""
    p = posts.accepted(_lines(spark, root), ["id", "created", "in_reply_to_status_id"]) \
        .where(F.col("id").isNotNull() & F.col("created").isNotNull())
    first = materialize(posts.first_line_per_id(p), "responses")
    replies = first.where(F.col("in_reply_to_status_id") != F.col("id")) \
        .select(F.col("in_reply_to_status_id").alias("post_id"), F.struct(F.col("created").alias("at"), "id").alias("reply"))
    asked = first.select(F.col("id").alias("post_id"), F.col("created").alias("asked"))
    return (replies.join(asked, "post_id").where(F.col("reply.at") >= F.col("asked"))
            .groupBy("post_id", "asked").agg(F.count(F.lit(1)).alias("n_replies"), F.min("reply").alias("first"))
            .select("post_id", "n_replies", F.col("first.id").alias("first_reply_id"),
                    (F.unix_seconds("first.at") - F.unix_seconds("asked")).alias("response_seconds")))


def archive_lookup(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Every archived version of the posts with one of ``ids``; by default of
    the posts that their authors have deleted."""
    lines, folder = _lines(spark, root), f"{run_folder(spark, 'archive_lookup')}/posts"
    rows = posts.accepted(lines, ["id", "created_at", "text", "source"]).where(F.col("id").isNotNull())
    lookup.write(rows, folder)
    if ids is None:
        ids = posts.classify(lines).where(F.col("status") != posts.MALFORMED).select(posts.field("delete_id").alias("id"))
    return lookup.find(spark, folder, rows.schema, ids).select("id", "line_no", "created_at", "text", "source")

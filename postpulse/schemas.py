"""Declared schemas of every input and of the parsed post record.

Nothing is inferred: streams and readers use these so that a file with a
drifted schema fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

# One landed line of the raw post feed.
FEED_LINE = StructType([
    StructField("line_no", LongType(), False),
    StructField("received_at", TimestampType(), False),
    StructField("value", StringType(), False),
])

# A Kafka record as Spark's Kafka source presents it.
KAFKA_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# One line of the log stream: "stamp,host,service,level,message".
LOG_RECORD = StructType([
    StructField("seq", LongType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("value", StringType()),
])

# A weighted tag occurrence, in arrival order.
TAG_HIT = StructType([
    StructField("seq", LongType(), False),
    StructField("key", StringType()),
    StructField("weight", LongType()),
    StructField("id", LongType(), False),
])

RECIPE_DRAFT = StructType([
    StructField("draft_id", LongType(), False),
    StructField("body", StringType()),
])

TRACK_TERM = StructType([
    StructField("term_id", LongType(), False),
    StructField("term", StringType(), False),
])

# The 28 top-level fields of a post, with the subfields the jobs read.
POST = StructType([
    StructField("created_at", StringType()),
    StructField("id", LongType()),
    StructField("id_str", StringType()),
    StructField("text", StringType()),
    StructField("source", StringType()),
    StructField("favorite_count", LongType()),
    StructField("coordinates", StructType([
        StructField("type", StringType()),
        StructField("coordinates", ArrayType(DoubleType())),
    ])),
    StructField("place", StructType([
        StructField("full_name", StringType()),
        StructField("country_code", StringType()),
    ])),
    StructField("truncated", BooleanType()),
    StructField("in_reply_to_status_id", LongType()),
    StructField("in_reply_to_status_id_str", StringType()),
    StructField("in_reply_to_user_id", LongType()),
    StructField("in_reply_to_user_id_str", StringType()),
    StructField("in_reply_to_screen_name", StringType()),
    StructField("user", StructType([
        StructField("id", LongType()),
        StructField("screen_name", StringType()),
    ])),
    StructField("geo", StringType()),
    StructField("contributors", StringType()),
    StructField("is_quote_status", BooleanType()),
    StructField("extended_tweet", StructType([
        StructField("full_text", StringType()),
    ])),
    StructField("quote_count", LongType()),
    StructField("reply_count", LongType()),
    StructField("retweet_count", LongType()),
    StructField("entities", StringType()),
    StructField("favorited", BooleanType()),
    StructField("retweeted", BooleanType()),
    StructField("filter_level", StringType()),
    StructField("lang", StringType()),
    StructField("timestamp_ms", StringType()),
])

# The seven archived fields, in archive order, keyed by the landing line.
ARCHIVE_ROW = StructType([
    StructField("line_no", LongType()),
    StructField("created_at", StringType()),
    StructField("id", LongType()),
    StructField("text", StringType()),
    StructField("source", StringType()),
    StructField("favorite_count", LongType()),
    StructField("coordinates", StringType()),
    StructField("place", StringType()),
])

ARCHIVE_FIELDS = ["created_at", "id", "text", "source", "favorite_count", "coordinates", "place"]

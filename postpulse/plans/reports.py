"""Reports for the people who run the feed and those who read its figures."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import posts
from postpulse.plans import topic
from postpulse.sources import tables


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new users come back: per day of first post, the users who post
    again so many days later (day 0 holds all of them)."""
    p = posts.accepted(tables.feed_lines(spark, root), ["id", "user_id", "created"]) \
        .where(F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("created").isNotNull())
    day = F.floor(F.unix_seconds("created") / 86_400).cast("int")
    # Each user's distinct days, never their posts, meet in one row.
    users = (posts.first_line_per_id(p.select("line_no", "id", "user_id", day.alias("day"))).select("user_id", "day").distinct()
             .groupBy("user_id").agg(F.min("day").alias("first"), F.collect_list("day").alias("days")))
    return (users.select("first", F.explode("days").alias("day")).groupBy("first", "day").agg(F.count(F.lit(1)).alias("n_users"))
            .select(F.date_from_unix_date("first").alias("cohort_day"), (F.col("day") - F.col("first")).alias("day_no"), "n_users"))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Texts that the topic holds more or less often than ingest of the feed
    should have published them: lost, repeated or foreign ones."""
    p = posts.accepted(tables.feed_lines(spark, root), ["lang", "lon", "lat", "text"])
    expected = posts.subscribed(p).select("text", F.lit(1).alias("expected"), F.lit(0).alias("published"))
    published = topic.texts(spark, root).select("text", F.lit(0), F.lit(1))
    return (expected.union(published).groupBy("text")
            .agg(F.sum("expected").alias("n_expected"), F.sum("published").alias("n_published"))
            .where("n_expected != n_published"))


PROFILE = "path string, json_type string, n_lines bigint, first_seen timestamp, last_seen timestamp"


def _unique(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) != len(pairs):
        raise ValueError("repeated key")
    return found


def _no_constants(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers stand for their kind alone, so their size doesn't matter.
READER = json.JSONDecoder(object_pairs_hook=_unique, parse_int=lambda _: 1, parse_float=lambda _: 0.5, parse_constant=_no_constants)
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def fields_of(line: str) -> set[tuple[str, str]]:
    """The (path, JSON type) pairs of a line that is one JSON object without
    repeated keys, else none. Elements of an array have its path and ``[]``."""
    try:
        document = READER.decode(line.strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return set()
    if not isinstance(document, dict):
        return set()
    found, open_ = set(), list(document.items())
    while open_:
        path, value = open_.pop()
        found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            open_ += ((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            open_ += ((f"{path}[]", inner) for inner in value)
    return found


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the raw feed with its JSON types, how many lines have it so,
    and when first and last: shows when the sender adds, drops or retypes one."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple[str, str], list] = {}
            for at, line in zip(batch["received_at"].cast(pa.int64()).to_pylist(), batch["value"].to_pylist()):
                for field in fields_of(line or ""):
                    seen = known.setdefault(field, [0, at, at])
                    seen[:] = seen[0] + 1, min(seen[1], at), max(seen[2], at)
            rows = [(*field, *seen) for field, seen in known.items()]
            columns = list(zip(*rows)) if rows else [()] * 5
            time = batch.schema.field("received_at").type
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.int64()), *(pa.array(c, pa.int64()).cast(time) for c in columns[3:])],
                                             ["path", "json_type", "n_lines", "first_seen", "last_seen"])

    lines = tables.feed_lines(spark, root).dropDuplicates(["line_no"]).select("received_at", "value")
    return (lines.mapInArrow(profile, PROFILE).groupBy("path", "json_type")
            .agg(F.sum("n_lines").alias("n_lines"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))

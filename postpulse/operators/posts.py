"""Raw feed lines to posts: classification, typed fields and post filters.

A feed line is *accepted* when its value (allowing surrounding JSON white
space) is exactly one JSON object, with no repeated top-level key, whose
``text`` is a JSON string. Otherwise it is *malformed* (not one object) or
*no_text* (notices such as ``limit`` and ``delete``, or a text that is null or
not a string). Rejected lines go to a rejects output with their raw value and
reason; they are never archived or published.

Landed copies of a line share its ``line_no``. Jobs project the columns they
need first and remove copies afterwards, so the de-duplication shuffle carries
only those columns, never the whole raw JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import json as J
from postpulse.functions.time import parse_created_at

ACCEPTED, MALFORMED, NO_TEXT = "accepted", "malformed", "no_text"
PARSED = "_post"


def classify(lines: DataFrame) -> DataFrame:
    """Add ``_post`` (the parsed object as VARIANT, null unless the line is
    exactly one object) and ``status`` to raw feed lines."""
    parsed = J.with_single_object(lines, "value", PARSED)
    p = F.col(PARSED)
    status = (F.when(p.isNull(), F.lit(MALFORMED))
              .when(J.kind(p, "$.text") == "STRING", F.lit(ACCEPTED))
              .otherwise(F.lit(NO_TEXT)))
    return parsed.withColumn("status", status)


def line_status(lines: DataFrame) -> DataFrame:
    """One row per distinct line: line_no, status."""
    return classify(lines).select("line_no", "status").dropDuplicates(["line_no"])


def rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with their raw value and reason, one row per line."""
    c = classify(lines).select("line_no", "received_at", "value", F.col("status").alias("reason")) \
        .dropDuplicates(["line_no"])
    return c.where(F.col("reason") != ACCEPTED)


# Field extractors over the parsed post. Integers and booleans must have that
# JSON type; nested objects keep only the subfields listed in the post schema.
def _struct_if_object(p: Column, path: str, fields: dict[str, Column]) -> Column:
    return F.when(J.is_object(p, path), F.struct(*[c.alias(n) for n, c in fields.items()]))


def _post_fields(p: Column) -> dict[str, Column]:
    return {
        "created_at": J.string(p, "$.created_at"),
        "id": J.long(p, "$.id"),
        "id_str": J.string(p, "$.id_str"),
        "text": J.string(p, "$.text"),
        "source": J.string(p, "$.source"),
        "favorite_count": J.long(p, "$.favorite_count"),
        "coordinates": _struct_if_object(p, "$.coordinates", {
            "type": J.string(p, "$.coordinates.type"),
            "coordinates": J.number_array(p, "$.coordinates.coordinates"),
        }),
        "place": _struct_if_object(p, "$.place", {
            "full_name": J.string(p, "$.place.full_name"),
            "country_code": J.string(p, "$.place.country_code"),
        }),
        "truncated": J.boolean(p, "$.truncated"),
        "in_reply_to_status_id": J.long(p, "$.in_reply_to_status_id"),
        "in_reply_to_status_id_str": J.string(p, "$.in_reply_to_status_id_str"),
        "in_reply_to_user_id": J.long(p, "$.in_reply_to_user_id"),
        "in_reply_to_user_id_str": J.string(p, "$.in_reply_to_user_id_str"),
        "in_reply_to_screen_name": J.string(p, "$.in_reply_to_screen_name"),
        "user": _struct_if_object(p, "$.user", {
            "id": J.long(p, "$.user.id"),
            "screen_name": J.string(p, "$.user.screen_name"),
        }),
        "geo": J.text(p, "$.geo"),
        "contributors": J.text(p, "$.contributors"),
        "is_quote_status": J.boolean(p, "$.is_quote_status"),
        "extended_tweet": _struct_if_object(p, "$.extended_tweet", {
            "full_text": J.string(p, "$.extended_tweet.full_text"),
        }),
        "quote_count": J.long(p, "$.quote_count"),
        "reply_count": J.long(p, "$.reply_count"),
        "retweet_count": J.long(p, "$.retweet_count"),
        "entities": J.text(p, "$.entities"),
        "favorited": J.boolean(p, "$.favorited"),
        "retweeted": J.boolean(p, "$.retweeted"),
        "filter_level": J.string(p, "$.filter_level"),
        "lang": J.string(p, "$.lang"),
        "timestamp_ms": J.string(p, "$.timestamp_ms"),
    }


POST_FIELD_NAMES = [f.name for f in schemas.POST.fields]


def _derived(p: Column) -> dict[str, Callable[[], Column]]:
    """Derived columns that jobs ask for by name, besides the 28 fields."""
    return {
        "user_id": lambda: J.long(p, "$.user.id"),
        "screen_name": lambda: J.string(p, "$.user.screen_name"),
        "followers": lambda: J.long(p, "$.user.followers_count"),
        "country": lambda: J.string(p, "$.place.country_code"),
        "lon": lambda: J.number(p, "$.coordinates.coordinates[0]"),
        "lat": lambda: J.number(p, "$.coordinates.coordinates[1]"),
        "full_text": lambda: F.coalesce(J.string(p, "$.extended_tweet.full_text"), J.string(p, "$.text")),
        "created": lambda: parse_created_at(J.string(p, "$.created_at")),
        "coordinates_json": lambda: J.object_text(p, "$.coordinates"),
        "place_json": lambda: J.object_text(p, "$.place"),
        "delete_id": lambda: J.long(p, "$.delete.status.id"),
    }


def field(name: str, parsed: Column | None = None) -> Column:
    """An extractor by name: one of the 28 post fields or a derived column."""
    p = F.col(PARSED) if parsed is None else parsed
    fields = _post_fields(p)
    if name in fields:
        return fields[name]
    derived = _derived(p)
    if name in derived:
        return derived[name]()
    raise KeyError(f"unknown post field {name!r}")


def accepted(lines: DataFrame, columns: Iterable[str], keep: Iterable[str] = ("line_no",),
             distinct: bool = True) -> DataFrame:
    """Accepted posts, one row per distinct line, with ``keep`` columns of the
    line and the named post ``columns``.

    Parsing and projection run before the de-duplication, so only the chosen
    columns are shuffled. ``distinct=False`` skips it for lines whose copies
    the caller already removed.
    """
    keep = list(keep)
    cols = [F.col(k) for k in keep] + [F.col("status")] + [field(n).alias(n) for n in columns]
    projected = classify(lines).select(*cols)
    if not distinct:
        return projected.where(F.col("status") == ACCEPTED).drop("status")
    # The status filter runs after the de-duplication: placed before it, the
    # optimizer would push it under the projection and parse every line twice.
    deduped = projected.dropDuplicates(["line_no"])
    return deduped.where(F.col("status") == ACCEPTED).drop("status")


# Archive columns: the landing line, then the seven archived post fields.
ARCHIVE_COLUMNS = ["line_no", "created_at", "id", "text", "source", "favorite_count", "coordinates", "place"]


def archive_rows_from_classified(classified: DataFrame) -> DataFrame:
    """Archive rows of the accepted lines of :func:`classify` output, plus
    ``lang``, ``lon`` and ``lat`` for the subscription filter."""
    return classified.where(F.col("status") == ACCEPTED).select(
        "line_no", field("created_at").alias("created_at"), field("id").alias("id"),
        field("text").alias("text"), field("source").alias("source"),
        field("favorite_count").alias("favorite_count"),
        field("coordinates_json").alias("coordinates"), field("place_json").alias("place"),
        field("lang").alias("lang"), field("lon").alias("lon"), field("lat").alias("lat"))


def archive_rows(lines: DataFrame) -> DataFrame:
    """One archive row per distinct accepted line."""
    cols = ["created_at", "id", "text", "source", "favorite_count", "coordinates_json", "place_json"]
    return accepted(lines, cols).withColumnRenamed("coordinates_json", "coordinates") \
        .withColumnRenamed("place_json", "place")


def subscribed(rows: DataFrame, langs=("en",), term: str = "#", box=None) -> DataFrame:
    """Rows (with lang, lon, lat, text) matching the feed subscription:
    lang in ``langs`` AND (inside the box OR the text contains ``term``)."""
    box = box or BOX
    return rows.where(lang_in(F.col("lang"), langs)
                      & (in_box(F.col("lon"), F.col("lat"), box) | text_has_term(F.col("text"), term)))


def post_records(lines: DataFrame) -> DataFrame:
    """Accepted lines as the full 28-field post record, keyed by line_no.

    Every field is kept, so copies are removed from the raw lines first: the
    shuffle carries about the same bytes, and the aggregate keys one raw value
    instead of 28 parsed columns."""
    return accepted(lines.dropDuplicates(["line_no"]), POST_FIELD_NAMES, distinct=False)


def first_line_per_id(posts: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep, per post id, the row with the smallest line_no (redeliveries and
    later versions collapse). A hot id is pre-aggregated map-side."""
    others = [c for c in posts.columns if c not in (id_col,)]
    best = F.min(F.struct(*[F.col(c) for c in ["line_no"] + [o for o in others if o != "line_no"]]))
    return posts.groupBy(id_col).agg(best.alias("_b")).select(id_col, "_b.*")


def last_line_per_id(posts: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep, per post id, the row with the largest line_no (the latest version)."""
    others = [c for c in posts.columns if c not in (id_col,)]
    best = F.max(F.struct(*[F.col(c) for c in ["line_no"] + [o for o in others if o != "line_no"]]))
    return posts.groupBy(id_col).agg(best.alias("_b")).select(id_col, "_b.*")


# Post filters (the feed subscription).
BOX = (-130.0, -20.0, 100.0, 50.0)  # west, south, east, north; edges inside


def in_box(lon: Column, lat: Column, box: tuple[float, float, float, float] = BOX) -> Column:
    west, south, east, north = box
    return F.coalesce(lon.between(west, east) & lat.between(south, north), F.lit(False))


def lang_in(lang: Column, langs: Iterable[str]) -> Column:
    return F.coalesce(lang.isin(list(langs)), F.lit(False))


def text_has_term(text: Column, term: str) -> Column:
    return F.coalesce(F.instr(F.lower(text), term.lower()) > 0, F.lit(False))

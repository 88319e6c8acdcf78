"""How many posts each of very many feed subscriptions matches.

A subscription takes posts in its language that lie in its box or hold its
term. Counting pairs of posts and subscriptions would grow with their product,
since popular terms are in many of both. So posts are counted once per
distinct language and term, and once per distinct box, and a subscription adds
the two and takes off the posts that match both.

Boxes are counted on a grid of one-degree cells. A row of cells inside a box is
made up of few longer strips whose totals are known. Only in the cells that the
box's edges cut are points compared with the box itself, edges included.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators import term_index
from postpulse.operators.ranges import blocks_of
from postpulse.operators.terms import lower
from postpulse.session import materialize

BOX = ["west", "south", "east", "north"]
# Cells are numbered from 0; the outermost take all points beyond the globe.
EDGE_X, EDGE_Y, LEVELS = 181, 91, 8


def _cell(value, edge: int):
    return F.greatest(F.least(F.floor(value), F.lit(edge)), F.lit(-edge)).cast("int") + edge


def cover(west: float, south: float, east: float, north: float) -> list[tuple[int, int, int, bool]]:
    """Strips (level, x, y, inside) that cover a box: ``2**level`` cells wide,
    either inside the box or single cells that its edges cut."""
    if not (west <= east and south <= north):
        return []
    cell = lambda value, edge: int(max(-edge, min(edge, math.floor(value) if abs(value) < 1e6 else math.copysign(edge, value)))) + edge
    x0, x1, y0, y1 = cell(west, EDGE_X), cell(east, EDGE_X), cell(south, EDGE_Y), cell(north, EDGE_Y)
    # A cell is inside if its lower edge is in the box and its upper one too; the outermost never are.
    inner = range(max(x0 + (west > x0 - EDGE_X), 1), min(x1, 2 * EDGE_X))
    rows = range(max(y0 + (south > y0 - EDGE_Y), 1), min(y1, 2 * EDGE_Y))
    out = []
    for y in range(y0, y1 + 1):
        whole = inner if y in rows else range(0)
        out += ((level, x, y, True) for level, x in (blocks_of(whole.start, whole.stop, LEVELS) if whole else ()))
        out += ((0, x, y, False) for x in range(x0, x1 + 1) if x not in whole)
    return out


def count_in_boxes(points: DataFrame, boxes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows (keys, box, n): the points of equal ``keys`` in each distinct box.
    ``points`` has ``keys``, lon, lat and a number n; boxes without points are
    left out."""
    points = materialize(points.groupBy(*keys, "lon", "lat").agg(F.sum("n").alias("n"))
                         .withColumns({"x": _cell(F.col("lon"), EDGE_X), "y": _cell(F.col("lat"), EDGE_Y)}), "boxes")
    strips = F.udf(lambda *box: cover(*box), "array<struct<level: int, x: int, y: int, inside: boolean>>", useArrow=True)
    parts = materialize(boxes.select(*keys, *BOX).distinct().withColumn("part", F.explode(strips(*BOX)))
                        .select(*keys, *BOX, "part.*"), "boxes")
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    totals = (points.groupBy(*keys, "x", "y").agg(F.sum("n").alias("n")).select(*keys, "x", "y", "n", level)
              .groupBy(*keys, "level", F.expr("shiftright(x, level)").alias("x"), "y").agg(F.sum("n").alias("n")))
    inside = parts.where("inside").join(totals, [*keys, "level", "x", "y"]).select(*keys, *BOX, "n")
    cut = (parts.where("not inside").join(points, [*keys, "x", "y"])
           .where("lon between west and east and lat between south and north").select(*keys, *BOX, "n"))
    return inside.union(cut).groupBy(*keys, *BOX).agg(F.sum("n").alias("n"))


def match_counts(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rows (subscription_id, n_posts), one per subscription, 0 included.

    ``posts`` has lang, lon, lat and text; ``subscriptions`` has
    subscription_id, lang, west, south, east, north and term. Missing values
    never match; terms match as substrings, ignoring case.
    """
    subscriptions = materialize(subscriptions.withColumn("term", F.when(F.col("term") != "", lower(F.col("term")))), "subscriptions")
    posts = materialize(posts.select("lang", "lon", "lat", "text").where("lang is not null"), "subscriptions")
    holding = materialize(term_index.matches(posts, "text", subscriptions.select("term"))
                          .groupBy("lang", "term", "lon", "lat").agg(F.count(F.lit(1)).alias("n")), "subscriptions")
    by_term = holding.groupBy("lang", "term").agg(F.sum("n").alias("by_term"))
    # No term is empty, so the empty one can stand for all posts.
    everyone = posts.groupBy("lang", F.lit("").alias("term"), "lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    points = everyone.union(holding.select(everyone.columns)).where("lon is not null and lat is not null")
    boxed = subscriptions.select("lang", F.lit("").alias("term"), *BOX).union(subscriptions.select("lang", "term", *BOX))
    in_box = materialize(count_in_boxes(points, boxed.dropna(), ["lang", "term"]), "subscriptions")
    box = in_box.where("term = ''").drop("term").withColumnRenamed("n", "by_box")
    both = in_box.where("term != ''").withColumnRenamed("n", "by_both")
    number = lambda name: F.coalesce(name, F.lit(0))
    return (subscriptions.join(by_term, ["lang", "term"], "left").join(box, ["lang", *BOX], "left")
            .join(both, ["lang", "term", *BOX], "left")
            .select("subscription_id", (number("by_term") + number("by_box") - number("by_both")).cast("bigint").alias("n_posts")))

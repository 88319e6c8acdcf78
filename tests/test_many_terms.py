"""Many terms and many subscriptions against one comparison of each pair."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from postpulse.operators import subscriptions, term_index
from postpulse.operators.terms import SIMPLE

LETTERS = "abcABC#é ΣσİI𝒳😀ß"


def low(text):
    return "".join(c.translate(SIMPLE).lower() for c in text)


def made_texts(rng, count):
    return ["".join(rng.choices(LETTERS, k=rng.choice([0, 1, 2, 5, 40]))) for _ in range(count)] + [None]


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_index_finds_what_a_full_search_finds(spark, broadcast_terms):
    rng = random.Random(5)
    texts = made_texts(rng, 400)
    terms = ["".join(rng.choices(LETTERS, k=rng.choice([1, 2, 3, 4, 6]))) for _ in range(900)] + ["", None, "aa", "aa"]
    found = term_index.matches(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text",
                               spark.createDataFrame([(t,) for t in terms], "term string"), broadcast_terms=broadcast_terms)
    assert found.columns == ["id", "term"]
    wanted = [(i, t) for i, text in enumerate(texts) if text for t in set(terms) if t and low(t) in low(text)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 1000


def test_index_without_terms_or_texts(spark):
    texts = spark.createDataFrame([(1, "a")], "id int, text string")
    terms = spark.createDataFrame([("a",)], "term string")
    assert term_index.matches(texts, "text", terms.limit(0)).count() == 0
    assert term_index.matches(texts.limit(0), "text", terms).count() == 0


def test_index_reads_a_long_text_in_one_pass(spark):
    long = "".join(random.Random(3).choices("abcdefgh ", k=100_000)) + "#needle"
    texts, terms = spark.createDataFrame([(long,)], "text string"), spark.createDataFrame([("#needle",), ("#none",)], "term string")
    start = time.monotonic()
    assert [r.term for r in term_index.matches(texts, "text", terms).collect()] == ["#needle"]
    assert time.monotonic() - start < 60


def test_terms_of_common_characters_are_found(spark):
    # Every three neighbouring characters of the terms are in nearly all texts, the terms themselves are not.
    texts = [(i, f"abcd bcde cdef defg efgh {i % 7}") for i in range(300)] + [(300, "x abcdefgh"), (301, "ABCDEFGx")]
    found = term_index.matches(spark.createDataFrame(texts, "id int, text string"), "text",
                               spark.createDataFrame([("abcdefgh",), ("bcdefg",), ("abcd",), ("gh 3",)], "term string"))
    wanted = {(i, term) for i, text in texts for term in ("abcdefgh", "bcdefg", "abcd", "gh 3") if term in text.lower()}
    assert set(map(tuple, found.collect())) == wanted and (300, "abcdefgh") in wanted


def test_ten_thousand_boxes_match_a_full_comparison(spark):
    rng = random.Random(7)
    place = lambda size: rng.choice([rng.uniform(-size, size), rng.randint(-size, size), rng.choice([-size, size])])
    points = [(rng.choice("ab"), float(place(180)), float(place(90)), 1) for _ in range(600)] + [("a", 200.0, -95.0, 1), ("a", 1e9, 5.0, 2)]
    boxes = []
    for _ in range(10_000):
        west, south = place(180), place(90)
        boxes.append((rng.choice("ab"), float(west), float(south), float(west + rng.choice([0, 1, 7.5, 90, 400])),
                      float(south + rng.choice([0, 2, 3.25, 60, 200, -1]))))
    found = subscriptions.count_in_boxes(
        spark.createDataFrame(points, "lang string, lon double, lat double, n long"),
        spark.createDataFrame(boxes, "lang string, west double, south double, east double, north double"), ["lang"])
    wanted = {box: sum(n for lang, lon, lat, n in points if lang == box[0] and box[1] <= lon <= box[3] and box[2] <= lat <= box[4])
              for box in boxes}
    assert {tuple(r)[:5]: r.n for r in found.collect()} == {box: n for box, n in wanted.items() if n}


def test_subscriptions_match_a_full_comparison(spark):
    rng = random.Random(9)
    texts = made_texts(rng, 500)
    posts = [(rng.choice(["en", "de", None]), *rng.choice([(None, None), (float(rng.randint(-3, 3)), rng.uniform(-3, 3))]), text) for text in texts]
    asked = []
    for i in range(300):
        west, south = rng.randint(-3, 3), rng.randint(-3, 3)
        asked.append((i, rng.choice(["en", "de", None]), float(west), float(south), float(west + 2), float(south + 2),
                      rng.choice([None, "", "a", "Σ", "aB", "#", "b c"])))
    got = subscriptions.match_counts(
        spark.createDataFrame(posts, "lang string, lon double, lat double, text string").withColumn("id", F.lit(1)),
        spark.createDataFrame(asked, "subscription_id long, lang string, west double, south double, east double, north double, term string"))
    wanted = {i: sum(bool(lang and lang == post[0] and (
        (post[1] is not None and west <= post[1] <= east and south <= post[2] <= north)
        or (term and post[3] is not None and low(term) in low(post[3])))) for post in posts)
        for i, lang, west, south, east, north, term in asked}
    assert dict(map(tuple, got.collect())) == wanted

"""Personal data in texts. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from postpulse.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(values)) % 10 == 0


def first_reading(text):
    """The spans of the plain patterns, one search per kind."""
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in found[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and plain_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((found.start(), order, kind, found.end()))
    return [(start, end, kind) for start, _, kind, end in sorted(out)]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("a@.-+ 0123459(é%#"), max_size=60) | st.lists(
    st.sampled_from(["4111111111111111", "a.b@c.de", "@", "+1 (509) 555-6973", " ", "10.0.0.255", ".", "7", "é", "-"]), max_size=9).map("".join))
@example("a@b.c@d.e")
@example("x@@b.c.@e.f-g")
@example("1.2.3.4.5.6.7.8 0001.2.3.256")
@example("4111 1111-1111 1111")
def test_first_reading_follows_the_plain_patterns(text):
    spans = pii.find(text)
    assert [span[:3] for span in spans if span[4]] == first_reading(text)
    others = sorted(span[:2] for span in spans if not span[4])
    assert all(a[1] <= b[0] for a, b in zip(others, others[1:]))


@pytest.mark.parametrize("text, kind, value", [
    ("Des +1 (826) 555-4081 190.137.223.20", "phone", "+1 (826) 555-4081"),
    ("hat 4111111111111111 05957 x", "card", "4111111111111111"),
    ("99 4111 1111 1111 1111 22", "card", "4111 1111 1111 1111"),
    ("IBAN DE89 3704 0044 0532 0130 00 AND MORE", "iban", "DE89 3704 0044 0532 0130 00"),
    ("iban GB82WEST12345698765432.", "iban", "GB82WEST12345698765432"),
    ("Phone: (030) 555-01234, thanks", "phone", "(030) 555-01234"),
])
def test_second_reading_finds_what_neighbours_hid(text, kind, value):
    assert value in [text[start:end] for start, end, found, *_ in pii.find(text) if found == kind]


@pytest.mark.parametrize("text", ["DE89 3704 0044 0532 0130 01", "sum of 555 0123 4567", "order 555-0123-4567", "", None, "é"])
def test_unconfirmed_numbers_are_left_alone(text):
    assert pii.find(text) == []


def test_context_moves_the_score():
    score = lambda text: pii.find(text)[0][3]
    assert score("visa 4111111111111111") > score("xx 4111111111111111") > score("order 4111111111111111")


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1 ", "1 ", "AB12", "@a.", "(1"])
def test_long_texts_take_linear_time(unit):
    start = time.process_time()
    pii.find(unit * (2_000_000 // len(unit)))
    assert time.process_time() - start < 20


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "é a@b.de", "x"), (2, "a@b.de", "x"), (2, "a@b.de", "x")],
                                 "doc_id long, text string, id string")
    rows = pii.personal_data(docs).collect()
    assert sorted((r.id or 0, len(r.spans)) for r in rows) == [(0, 1), (1, 0), (1, 0), (2, 1), (2, 1)]
    assert [r.spans[0].start for r in rows if r.id is None] == [2]
    assert pii.personal_data(docs.limit(0)).count() == 0

"""The filter audit against a direct run of every order. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

from postpulse.llm import audit

DOCS = "doc_id long, text string, lang string, id string, n long, part string"


def applied(docs, labels):
    """Rows of the report by applying the filters one after the other."""
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc), doc)

    def fails(doc, text):
        text = text or ""
        words = text.split()
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                "D": any(c in text for c in "#$%&*|"), "E": first[text] < doc}

    parts = {}
    for doc, text, lang in docs:
        parts.setdefault(lang or "", []).append((fails(doc, text), *labels.get(doc, (None, None))))
    out = []
    for part, rows in parts.items():
        credit, lines = Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[0][name]], [r for r in left if not r[0][name]]
                failing = sum(r[0][name] for r in rows)
                alone = sum(r[0][name] and sum(r[0].values()) == 1 for r in rows)
                credit[name] += len(gone)
                lines.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone,
                              sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)))
        out += [(*line, credit[line[1][line[2] - 1]]) for line in lines]
    return sorted(out)


def test_audit_matches_filters_run_in_every_order(spark):
    rng = random.Random(1)
    texts = [None, "", "x", " \t", "#", "ABC " * 300]
    for _ in range(150):
        words = [rng.choice(["a", "bc", "Q", "é"]) + str(rng.randrange(rng.choice([9, 500]))) for _ in range(rng.choice([150, 260]))]
        texts.append(rng.choice(["", "$ "]) + rng.choice([" ", "\n"]).join(words))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(400)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)}
    frame = spark.createDataFrame([(*doc, "x", 1, "y") for doc in docs], DOCS)
    marks = spark.createDataFrame([(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit.interaction_audit(frame, marks).collect())) == applied(docs, labels)
    assert audit.interaction_audit(frame.limit(0), marks).count() == 0


def test_repeated_rows_count_each_and_labels_once(spark):
    frame = spark.createDataFrame([(1, "x", "en", "", 0, "")] * 3 + [(2, "x", "en", "", 0, ""), (None, "x", "en", "", 0, "")], DOCS)
    marks = spark.createDataFrame([(1, 1, 0), (1, 0, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    row = next(r for r in audit.interaction_audit(frame, marks).collect() if r.filter_order == "EABCD" and r.step == 1)
    assert (row.kept, row.removed, row.good_lost) == (4, 1, 0)
    row = next(r for r in audit.interaction_audit(frame, marks).collect() if r.filter_order == "ABCDE" and r.step == 1)
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (0, 5, 3, 3)


def test_least_squares_gives_the_average_over_orders():
    rng = random.Random(2)
    for n in (1, 2, 3, 5):
        removed = audit.coalition_removals([(fails, rng.randrange(1000)) for fails in range(1 << n)], n)
        orders = list(permutations(range(n)))
        mean = [Fraction(0)] * n
        for order in orders:
            before = 0
            for i in order:
                mean[i] += Fraction(removed[before | 1 << i] - removed[before], len(orders))
                before |= 1 << i
        assert audit.shapley_values(removed, n) == mean

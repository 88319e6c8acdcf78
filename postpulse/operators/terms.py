"""Tracked keywords: case-insensitive substring matching of post texts.

A short list of terms, as of one subscription, is put into the plan as a
constant, so matching needs no join and no shuffle. Longer lists go through
``term_index``, whose work does not grow with the number of terms.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import strip_white

# Capitals whose full lower-case form depends on the neighbours or has two
# characters, with their simple lower-case form: sigma, and i with a dot.
SIMPLE = str.maketrans("\u03a3\u0130", "\u03c3i")


def lower(text: Column) -> Column:
    """``text`` in lower case, character by character."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def cleaned(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Distinct tracked terms, trimmed of surrounding white space, empty ones
    dropped; terms that differ only in case stay apart."""
    return terms.select(strip_white(F.col(term_col)).alias("term")).where(F.length("term") > 0).distinct()


def tracked(terms: DataFrame, at_most: int, term_col: str = "term") -> list[str] | None:
    """The ``cleaned`` terms in order, or None if there are more than ``at_most``."""
    found = cleaned(terms, term_col).limit(at_most + 1).collect()
    return sorted(r["term"] for r in found) if len(found) <= at_most else None


def _found(text: Column, terms: list[str]) -> Column:
    """The terms in a text, each with its lower-case form ``low``."""
    listed = json.dumps([{"term": t, "low": t.translate(SIMPLE).lower()} for t in terms])
    known = F.from_json(F.lit(listed), "array<struct<term string, low string>>")
    # The text becomes an array of one, so that it is lower-cased once, not per term.
    return F.flatten(F.transform(F.array(lower(text)), lambda low: F.filter(known, lambda t: F.instr(low, t["low"]) > 0)))


def matching(text: Column, terms: list[str]) -> Column:
    """The terms (as given) whose lower-case form occurs in the lower-cased text."""
    return _found(text, terms)["term"]


def distinct_lower_matches(text: Column, terms: list[str]) -> Column:
    """How many distinct lower-cased terms occur in the lower-cased text."""
    return F.size(F.array_distinct(_found(text, terms)["low"]))

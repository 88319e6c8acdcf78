"""The field profile of the feed against a recursive reading of each line."""

from __future__ import annotations

import json

import pytest

from postpulse.plans import reports
from tests import feed_reference as R
from tests.helpers import rows_of_df


def kinds(value, path):
    """(path, type) pairs of a value and all it holds; whole numbers are told by their text."""
    name = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value))
    yield path, name or ("integer" if str(value).lstrip("-").isdigit() else "decimal")
    inner = ([(f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict)
             else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
    for below, one in inner:
        yield from kinds(one, below)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_field_profile(spark, request, name):
    root, found = request.getfixturevalue(name), {}
    for at, value in R.lines(root).values():
        try:
            document = json.loads(value.strip(" \t\r\n"), object_pairs_hook=reports._unique)
        except ValueError:
            continue
        if isinstance(document, dict):
            for field in {pair for key, one in document.items() for pair in kinds(one, key)}:
                n, first, last = found.get(field, (0, at, at))
                found[field] = n + 1, min(first, at), max(last, at)
    assert rows_of_df(reports.feed_field_profile(spark, root)) == sorted((*field, *seen) for field, seen in found.items())


def test_fields_of_odd_lines():
    fields = reports.fields_of
    assert fields(' {"a": {"b": [1, 2.0, 1e3, {"c": null}]}, "A": 99999999999999999999}\r') == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "integer"), ("a.b[]", "decimal"), ("a.b[]", "object"), ("a.b[].c", "null"), ("A", "integer")}
    for line in ("", "[1]", "{} {}", '{"a": {"b": 1, "b": 2}}', '{"a": NaN}', "{", '{"a":' * 3000, "\u00a0{}"):
        assert fields(line) == set()

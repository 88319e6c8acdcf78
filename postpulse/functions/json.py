"""Typed reads from parsed JSON held as VARIANT.

A value is parsed once with ``try_parse_json`` (null for invalid JSON) and every
field is then read with a check of its JSON type, so a string where an integer is expected, a fraction, or an integer
beyond 64 bits gives null instead of a silent cast. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space: the only characters allowed around a document.
JSON_SPACE = " \t\r\n"


def parse(raw: Column) -> Column:
    """Parse a JSON document to VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(raw)


def with_single_object(rows: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``: the object of a document that is exactly one JSON object
    (surrounding JSON white space allowed, no repeated top-level key), else null.

    The parser stops after the first complete value, so ``{..} {..}`` would
    parse as its first object. The document is therefore parsed once as the
    first of two array elements, the second being a hash of the document: it is
    found in its place only if the parser read the document to its end.

    Objects inside the document may repeat a key; the last value counts. Spark
    allows that by a session setting alone, which is switched on here.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document, keys = F.col(raw), F.json_object_keys(raw)
    mark = F.xxhash64(document)
    wrapped = F.try_parse_json(F.concat(F.lit("["), document, F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    trimmed = F.trim(document, F.lit(JSON_SPACE))
    # A valid first element whose text starts with a brace is an object; this
    # avoids building the schema of every post just to learn its type.
    single = ((F.try_variant_get(wrapped, "$[1]", "bigint") == mark)
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
              & trimmed.startswith("{") & trimmed.endswith("}")
              & (F.size(F.array_distinct(keys)) == F.size(keys)))
    return rows.withColumn(out, F.when(single, first))


def node(parsed: Column, path: str) -> Column:
    """The VARIANT at ``path`` (for example ``$.user.id``); null when absent."""
    return F.try_variant_get(parsed, path, "variant")


def kind(parsed: Column, path: str) -> Column:
    """JSON type at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(node(parsed, path))


def string(parsed: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    return F.when(kind(parsed, path) == "STRING", F.try_variant_get(parsed, path, "string"))


def long(parsed: Column, path: str) -> Column:
    """The integer at ``path`` when it is a JSON integer within 64 bits."""
    return F.when(kind(parsed, path) == "BIGINT", F.try_variant_get(parsed, path, "bigint"))


def boolean(parsed: Column, path: str) -> Column:
    return F.when(kind(parsed, path) == "BOOLEAN", F.try_variant_get(parsed, path, "boolean"))


def is_number_kind(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def number(parsed: Column, path: str) -> Column:
    """Any JSON number at ``path`` as a double, else null."""
    return F.when(is_number_kind(kind(parsed, path)), F.try_variant_get(parsed, path, "double"))


def is_object(parsed: Column, path: str) -> Column:
    return F.coalesce(kind(parsed, path).startswith("OBJECT"), F.lit(False))


def is_array(parsed: Column, path: str) -> Column:
    return F.coalesce(kind(parsed, path).startswith("ARRAY"), F.lit(False))


def text(parsed: Column, path: str) -> Column:
    """The value at ``path`` as JSON text; a JSON string gives its content.
    Null when absent or JSON null. (A VARIANT cast to string does exactly
    this, without building the schema of a large nested object.)"""
    return F.try_variant_get(parsed, path, "string")


def object_text(parsed: Column, path: str) -> Column:
    """The JSON text of the value at ``path``; null when absent or JSON null."""
    n = node(parsed, path)
    return F.when(n.isNotNull() & ~F.is_variant_null(n), F.to_json(n))


# JSON text of a non-empty array whose elements are all numbers. One character
# class without groups, which takes no stack however long the array is.
_NUMBERS_ONLY = r"^\[[0-9.,eE+-]+\]$"


def number_array(parsed: Column, path: str) -> Column:
    """A JSON array at ``path`` as ARRAY<DOUBLE>; non-numeric elements are null.

    An array of numbers only (the usual case) is cast directly; other arrays
    check each element's type."""
    items = F.try_variant_get(parsed, path, "array<variant>")
    per_element = F.transform(items, lambda x: F.when(
        is_number_kind(F.schema_of_variant(x)), F.try_variant_get(x, "$", "double")))
    return (F.when(F.to_json(node(parsed, path)).rlike(_NUMBERS_ONLY),
                   F.try_variant_get(parsed, path, "array<double>"))
            .when(is_array(parsed, path), per_element))

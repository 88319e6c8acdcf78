"""String expressions shared by the tokenizers, filters and sinks.

Every splitter takes its delimiter literally (regex-quoted) and keeps empty
pieces, so ``"a  b "`` split on one space gives ``a``, ``""``, ``b``, ``""``,
as Python's ``str.split(" ")`` does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"

# Unicode White_Space plus the information separators U+001C..U+001F, which
# Python's str.strip() also removes. U+200B (zero-width space) is not white.
_STRIP_CLASS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{_STRIP_CLASS}+|{_STRIP_CLASS}+$"

_REGEX_META = set(r"\.[]{}()<>*+-=!?^$|")


def regex_quote(literal: str) -> str:
    """Escape ``literal`` for a Java regular expression."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in literal)


def char_class(chars: str) -> str:
    """A Java regex character class matching any one of ``chars``."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def split_literal(col: Column, delimiter: str) -> Column:
    """Split on every occurrence of ``delimiter``, left to right, keeping
    empty pieces; an empty string gives one empty piece."""
    return F.split(col, regex_quote(delimiter), -1)


def split_lines(col: Column) -> Column:
    """Split at every line break; a text with n breaks gives n+1 pieces."""
    return F.split(col, LINE_BREAK, -1)


def split_on_chars(col: Column, separators: str) -> Column:
    """Split at any character of ``separators``; inner empty pieces stay and
    one final empty piece is dropped, so an empty string gives no pieces."""
    parts = F.split(col, char_class(separators), -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)) \
        .otherwise(parts)


def strip_white(col: Column) -> Column:
    """Remove leading and trailing Unicode white space and U+001C..U+001F."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def contains_any(col: Column, markers: Iterable[str]) -> Column:
    """True when ``col`` contains any of ``markers`` as a substring."""
    cond = None
    for m in markers:
        c = F.instr(col, m) > 0
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def utf8(col: Column) -> Column:
    return F.encode(col, "UTF-8")


"""Tokenizers and token filters.

A text is split on a literal delimiter (one space by default), keeping empty
pieces; tabs, newlines and other white space stay inside pieces. A token is
kept when it contains any of a set of markers, taken as is: no case folding,
trimming or normalization, so ``#a``, ``#A`` and ``#a,`` are three hashtags and
``x#y`` and a lone ``#`` count.

Filtering happens on the array before ``explode`` (and the text is pre-checked
for the marker), so only kept tokens become rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import contains_any, split_lines, split_literal, split_on_chars

SPACE = " "
HASH = "#"
AT = "@"


def _marked(x: Column, markers: Iterable[str]) -> Column:
    return contains_any(x, markers)


def pieces(df: DataFrame, text_col: str, delimiter: str = SPACE, keep: Iterable[str] = (),
           out: str = "token", pos: str | None = "pos") -> DataFrame:
    """One row per piece of ``text_col`` split on ``delimiter``, with its
    0-based position; null texts give no rows."""
    arr = split_literal(F.col(text_col), delimiter)
    return _explode(df, arr, keep, out, pos)


def line_pieces(df: DataFrame, text_col: str, keep: Iterable[str] = (), out: str = "value",
                pos: str | None = "piece") -> DataFrame:
    """One row per line of ``text_col``, cut at CR LF, CR or LF."""
    return _explode(df, split_lines(F.col(text_col)), keep, out, pos)


def char_pieces(df: DataFrame, text_col: str, separators: str, keep: Iterable[str] = (),
                out: str = "piece", pos: str | None = "pos") -> DataFrame:
    """One row per piece of ``text_col`` cut at any character of ``separators``;
    one final empty piece is dropped and an empty text gives no rows."""
    return _explode(df, split_on_chars(F.col(text_col), separators), keep, out, pos)


def _explode(df: DataFrame, arr: Column, keep: Iterable[str], out: str, pos: str | None) -> DataFrame:
    keep = list(keep)
    if pos is None:
        return df.select(*keep, F.explode(arr).alias(out))
    return df.select(*keep, F.posexplode(arr).alias(pos, out)).withColumn(pos, F.col(pos).cast("int"))


def marked_tokens(df: DataFrame, text_col: str, markers: Iterable[str], delimiter: str = SPACE,
                  keep: Iterable[str] = (), out: str = "token", pos: str | None = "pos",
                  also=None, prefilter: bool = True) -> DataFrame:
    """Pieces of ``text_col`` that contain any of ``markers`` (and satisfy
    ``also``, a condition on the piece), with positions in the full split.

    ``prefilter`` first drops texts without any marker. Turn it off under an
    event-time watermark: the optimizer pushes that filter below the
    watermark, which would then advance only on texts with markers."""
    markers = list(markers)
    text = F.col(text_col)
    arr = split_literal(text, delimiter)

    def cond(x: Column) -> Column:
        c = _marked(x, markers)
        return c if also is None else (c & also(x))

    pre = df.where(contains_any(text, markers)) if prefilter else df
    if pos is None:
        return pre.select(*keep, F.explode(F.filter(arr, cond)).alias(out))
    indexed = F.transform(arr, lambda x, i: F.struct(i.cast("int").alias("p"), x.alias("t")))
    kept = F.filter(indexed, lambda s: cond(s["t"]))
    return pre.select(*keep, F.explode(kept).alias("_s")) \
        .select(*keep, F.col("_s.p").alias(pos), F.col("_s.t").alias(out))


def hashtags(df: DataFrame, text_col: str = "text", keep: Iterable[str] = (), out: str = "hashtag",
             pos: str | None = None, delimiter: str = SPACE, prefilter: bool = True) -> DataFrame:
    """Hashtag occurrences: pieces containing ``#`` anywhere."""
    return marked_tokens(df, text_col, [HASH], delimiter, keep, out, pos, prefilter=prefilter)


def hashtag_array(text: Column, delimiter: str = SPACE) -> Column:
    """The hashtags of ``text`` as an array, repeats and order kept."""
    return F.filter(split_literal(text, delimiter), lambda x: F.instr(x, HASH) > 0)


def tags_or_mentions(df: DataFrame, text_col: str = "text", keep: Iterable[str] = (), out: str = "token",
                     pos: str | None = None, delimiter: str = SPACE) -> DataFrame:
    """Pieces containing ``#`` or ``@`` anywhere."""
    return marked_tokens(df, text_col, [HASH, AT], delimiter, keep, out, pos)


def topical_hashtags(df: DataFrame, text_col: str = "text", keep: Iterable[str] = (), out: str = "hashtag",
                     pos: str | None = None, topical: Iterable[str] = ("@", "cov")) -> DataFrame:
    """Hashtags that also contain ``@`` or the lower-case ``cov``."""
    topical = list(topical)
    return marked_tokens(df, text_col, [HASH], SPACE, keep, out, pos,
                         also=lambda x: contains_any(x, topical))


def mentions(df: DataFrame, text_col: str = "text", keep: Iterable[str] = (), out: str = "mention") -> DataFrame:
    """Mentions: pieces that start with ``@`` and are longer than one character."""
    arr = split_literal(F.col(text_col), SPACE)
    kept = F.filter(arr, lambda x: x.startswith(AT) & (F.length(x) > 1))
    return df.where(F.instr(F.col(text_col), AT) > 0).select(*keep, F.explode(kept).alias(out))


def error_fields(df: DataFrame, value_col: str = "value", keep: Iterable[str] = (), out: str = "field",
                 pos: str | None = None, marker: str = "ERROR", prefilter: bool = True) -> DataFrame:
    """Comma-separated fields that contain the case-sensitive ``marker``; the
    key is the whole untrimmed field."""
    return marked_tokens(df, value_col, [marker], ",", keep, out, pos, prefilter=prefilter)


def count_marked(text: Column, marker: str, delimiter: str) -> Column:
    """How many pieces of ``text`` contain ``marker`` (no rows are made)."""
    return F.size(F.filter(split_literal(text, delimiter), lambda x: F.instr(x, marker) > 0))

"""Removal of passages that occur again, in the same or in other documents.

Texts are cut into units: lines, and the sentences in them, so that a passage
pasted into the middle of a paragraph is found too. A unit is compared by a
128-bit digest of its normalised form (lower case, runs of white space as one
space). Of equal units the first by document id and position stays; the others
are repeats. A passage that begins or ends inside a sentence shares only a part
of that sentence, so repeats are extended word by word into the units around
them, as far as the text around the first occurrence agrees. Repeats next to
each other then form a span, and a span goes when it has at least ``min_words``
words: shorter ones, such as greetings or one-word sentences, recur in
unrelated texts. In scripts without spaces two letters count as a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns
from postpulse.session import materialize

# Letters of scripts without spaces between words: Chinese and Japanese; Thai, Lao, Burmese and Khmer.
IDEOGRAPHS = "\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
PHRASED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
SOLID = re.compile(f"[{IDEOGRAPHS}{PHRASED}]")
# A unit ends at a line end, after closing punctuation before white space, after full-width punctuation with the
# quotes and brackets it closes, or at a space after a Thai, Lao, Burmese or Khmer letter, which ends a phrase.
UNIT = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)|[。！？｡]+[」』）】》”’]*|(?=\n)|\Z|(?=\s)(?<=[" + PHRASED + r"]))[^\S\n]*\n?")
# A word, or a letter of a script without spaces, with the marks after it.
WORD = re.compile(rf"[{IDEOGRAPHS}{PHRASED}][^\s\w{IDEOGRAPHS}]*|[^\s{IDEOGRAPHS}{PHRASED}]+")
SPACE_AFTER = re.compile(r"[^\S\n]*\n?")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, content) of the rows that have an id. Spark shuffles them once for
    several joins only if the new names differ from the old."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content")).where("id is not null")


def units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per unit with a word: (id, position, start, end, digest);
    start and end are offsets in code points, white space after it included."""
    def run(ids, texts):
        out = [], [], [], [], []
        for id_, text in zip(ids, texts):
            position = 0
            for found in UNIT.finditer(text or ""):
                words = found[0].lower().split()
                if words:
                    row = (id_, position, found.start(), found.end(),
                           xxhash.xxh128_digest(" ".join(words).encode()))
                    for column, value in zip(out, row):
                        column.append(value)
                    position += 1
        return list(out)

    source = keyed(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    return map_columns(source, run, f"id {kind}, position int, start int, end int, digest binary")


def _surroundings(ids, texts, places):
    """The text before and after each place: ``back`` units before the offset
    ``start`` and ``ahead`` units from ``end`` on."""
    out = [], [], [], [], [], [], []
    for id_, text, wanted in zip(ids, texts, places):
        found = [unit for unit in UNIT.finditer(text or "") if not unit[0].isspace() and unit[0]]
        starts = [unit.start() for unit in found]
        for place in wanted:
            start, end, back, ahead = (place[name] for name in ("start", "end", "back", "ahead"))
            first, last = bisect_left(starts, start), bisect_left(starts, end)
            before = text[starts[max(0, first - back)]:start] if first else ""
            after = text[end:found[min(len(found), last + ahead) - 1].end()] if last < len(found) else ""
            for column, value in zip(out, (id_, start, end, back, ahead, before, after)):
                column.append(value)
    return list(out)


def repeats(docs: DataFrame, id_col: str, text_col: str, reach: int) -> DataFrame:
    """Rows (id, repeats) for the documents that hold repeated units. A repeat
    is a stretch (start, end) in code points that document ``first_id`` holds
    too, with the text ``before`` and ``after`` it there.

    A unit that half of all documents hold is reduced before the shuffle. The
    first occurrences are written before the join, so both its sides are plain
    shuffles, which adaptive execution can split where a unit is very common.
    Texts are read from ``keyed`` rows, so that a caller who joins those with
    the result by id shuffles them once for both.
    """
    found = materialize(units(docs, id_col, text_col), "passages")
    first = (found.groupBy("digest")
             .agg(F.min(F.struct("id", "position", "start", "end")).alias("first"), F.count("*").alias("n")))
    first = materialize(first.where("n > 1").select("digest", "first"), "passages")
    again = (found.join(first, "digest")
             .where((F.col("id") != F.col("first.id")) | (F.col("position") != F.col("first.position"))))
    # Neighbouring positions less their rank in the document are one run.
    run = F.col("position") - F.row_number().over(Window.partitionBy("id").orderBy("position"))
    whole = Window.partitionBy("id", "run")
    # Within a run, units at the same distance from their first occurrences are one stretch. What surrounds it
    # there is needed as far as the unit next to the run. A stretch more than ``reach`` units inside a run leaves
    # that side to those nearer to it, so a long run of units from many places takes no text over and over.
    near = lambda count: F.when(count <= reach, count).otherwise(0)
    stretches = (again.withColumn("run", run)
                 .withColumns({"low": F.min("position").over(whole), "high": F.max("position").over(whole)})
                 .groupBy("id", "run", F.col("first.id").alias("first_id"),
                          (F.col("position") - F.col("first.position")).alias("distance"))
                 .agg(F.min("start").alias("from"), F.max("end").alias("to"), F.min("first.start").alias("start"),
                      F.max("first.end").alias("end"), near(F.min("position") - F.min("low") + 1).alias("back"),
                      near(F.max("high") - F.max("position") + 1).alias("ahead")))
    stretches = materialize(stretches.drop("run", "distance"), "passages")
    place = ["start", "end", "back", "ahead"]
    wanted = stretches.groupBy(F.col("first_id").alias("id")).agg(F.collect_set(F.struct(*place)).alias("places"))
    texts = keyed(docs, id_col, text_col).join(wanted, "id")
    kind = found.schema["id"].dataType.simpleString()
    around = map_columns(texts.select("id", "content", "places"), _surroundings, f"first_id {kind}, start int, end int, "
                         "back int, ahead int, before string, after string")
    return (stretches.join(around, ["first_id", *place]).groupBy("id")
            .agg(F.collect_list(F.struct(F.col("from").alias("start"), F.col("to").alias("end"), "first_id", "before",
                                         "after")).alias("repeats")))


def _agreeing(words, others) -> int:
    """How many words two sequences have in common from their start on."""
    count = 0
    for word, other in zip(words, others):
        if word != other:
            break
        count += 1
    return count


def spans(text: str, found: list[dict], min_words: int) -> list[dict]:
    """The spans to remove from a text with these repeats, in order."""
    places = [word.span() for word in WORD.finditer(text)]
    starts = [start for start, _ in places]
    extended = []
    for repeat in found:
        first, last = bisect_left(starts, repeat["start"]), bisect_left(starts, repeat["end"])
        start, end = repeat["start"], repeat["end"]
        count = _agreeing((text[a:b].lower() for a, b in (places[i] for i in range(first - 1, -1, -1))),
                          reversed(WORD.findall(repeat["before"].lower())))
        if count:
            start = starts[first - count]
        count = _agreeing((text[a:b].lower() for a, b in (places[i] for i in range(last, len(places)))),
                          WORD.findall(repeat["after"].lower()))
        if count:
            end = SPACE_AFTER.match(text, places[last + count - 1][1]).end()
        extended.append((start, end, repeat["first_id"]))
    out = []
    for start, end, first_id in sorted(extended):
        if not out or bisect_left(starts, start) > bisect_left(starts, out[-1]["end"]):
            out.append({"start": start, "end": end, "longest": (start - end, first_id)})
        out[-1]["end"] = max(out[-1]["end"], end)
        out[-1]["longest"] = min(out[-1]["longest"], (start - end, first_id))
    for span in out:
        span["first_id"] = span.pop("longest")[1]
        words = WORD.findall(text, span["start"], span["end"])
        span["words"] = len(words) - sum(map(bool, map(SOLID.match, words))) // 2
    return [span for span in out if span["words"] >= min_words]


def _cut(text: str, gone: list[dict]) -> str:
    kept, at = [], 0
    for span in gone:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return "".join(kept) + text[at:]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = 20) -> DataFrame:
    """One row per row of ``docs``: (id, text, removed), the text without its
    repeated passages and the list of removed spans (start, end, words,
    first_id) in offsets of the original text; ``first_id`` is the document
    that keeps the passage, or the longest part of it.

    Null texts stay null, texts without repeats stay as they are, and a text
    that only repeats others becomes empty. Rows with a null id are left as
    they are. Ids are unique; of rows that repeat an id each is cut alike.
    """
    def run(ids, texts, found):
        removed = [spans(text, known, min_words) if text and known else [] for text, known in zip(texts, found)]
        return [ids, [_cut(text, gone) if gone else text for text, gone in zip(texts, removed)], removed]

    source = keyed(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    joined = source.join(repeats(docs, id_col, text_col, min_words), "id", "left").select("id", "content", "repeats")
    nameless = docs.where(F.col(id_col).isNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    joined = joined.unionByName(nameless, allowMissingColumns=True)
    return map_columns(joined, run, f"id {kind}, text string, "
                       f"removed array<struct<start:int,end:int,words:long,first_id:{kind}>>")


def cut_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars",
                  min_words: int = 20) -> DataFrame:
    """``docs`` with its own columns and the texts cut as by
    ``without_repeats``. Documents of which nothing but white space is left go;
    those that had no text before stay. ``length_col``, if there, is the new
    text's length."""
    found = repeats(docs, id_col, text_col, min_words).select(F.col("id").alias(id_col), F.col("repeats").alias("__repeats"))

    def cut_series(texts: pd.Series, found: pd.Series) -> pd.Series:
        # Null where nothing is removed.
        removed = [spans(text, known, min_words) if known is not None else [] for text, known in zip(texts, found)]
        return pd.Series([_cut(text, gone) if gone else None for text, gone in zip(texts, removed)], dtype=object)

    # Declared nondeterministic so that the filter uses the column instead of a second evaluation.
    cut = F.pandas_udf(cut_series, "string").asNondeterministic()
    changed = F.col("__text").isNotNull()
    out = (docs.join(found, id_col, "left")
           .withColumn("__text", F.when(F.col("__repeats").isNotNull(), cut(text_col, "__repeats")))
           .where(~changed | F.col("__text").rlike(r"\S")))
    if length_col in docs.columns:
        out = out.withColumn(length_col, F.when(changed, F.length("__text")).otherwise(F.col(length_col))
                             .cast(docs.schema[length_col].dataType))
    return out.withColumn(text_col, F.coalesce("__text", text_col)).select(docs.columns)

"""Which of very many terms occur in which texts, as substrings, ignoring case.

Looking for every term in every text costs their product. Instead, each term is
filed under one piece of it, around those of its characters, three at most, that
the fewest texts hold together. A text asks only for the terms filed under its
own pieces, by an equality join, and each of these few candidates is then looked
for. Terms with characters that no text holds together are out from the start.

Pieces are longer than the three characters that are counted: with more texts
there are more terms too, and many of them would come to share a short piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.terms import lower
from postpulse.session import materialize

GRAM = 3
# How long the pieces are that terms are filed under: the longest that fits.
FILED = (1, 2, 3, 4, 6)
BROADCAST_TERMS = 1_000_000


def grams(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters in a text, found in one pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), F.lit(1)))


def _all_grams(text: Column, sizes: list[int]) -> Column:
    return F.concat(*(grams(text, size) for size in sizes))


def matches(texts: DataFrame, text_col: str, terms: DataFrame, term_col: str = "term",
            broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """Rows of ``texts``, without the text, with every distinct term it holds
    as the column ``term``. Null and empty terms and null texts match nothing.

    An index of up to ``broadcast_terms`` terms is sent to all tasks. A larger
    one is joined by shuffling the texts' pieces, and texts meet their
    candidates by a row number.
    """
    listed = terms.select(F.col(term_col).alias("term"), lower(F.col(term_col)).alias("low")).where("low != ''").distinct()
    size = F.greatest(*(F.when(F.length("low") >= k, k) for k in FILED))
    listed = materialize(listed.withColumn("size", size), "terms")
    sizes = sorted(row["size"] for row in listed.select("size").distinct().collect())  # those in FILED at most
    keep = [c for c in texts.columns if c != text_col]
    if not sizes:
        return texts.select(*keep, F.lit(None).cast("string").alias("term")).limit(0)
    known = materialize(texts.where(F.col(text_col).isNotNull())
                        .select(*keep, lower(F.col(text_col)).alias("_text"), F.monotonically_increasing_id().alias("_row")), "terms")
    counted = sorted({min(k, GRAM) for k in sizes})
    pieces = F.coalesce(*(F.when(F.least("size", F.lit(GRAM)) == k, grams(F.col("low"), k)) for k in counted))
    filed = listed.select("term", "low", "size", F.explode(pieces).alias("gram"))
    common = (known.select(F.explode(_all_grams(F.col("_text"), counted)).alias("gram"))
              .join(filed.select("gram").distinct(), "gram").groupBy("gram").agg(F.count(F.lit(1)).alias("n")))
    around = F.least(F.instr("low", F.col("rarest.gram")), F.length("low") - F.col("size") + 1)
    index = materialize(filed.join(common, "gram", "left").groupBy("term", "low", "size")
                        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("rarest"))
                        .where("rarest.n > 0").select("term", "low", F.substring("low", around, F.col("size")).alias("gram")), "terms")
    asked = F.explode(_all_grams(F.col("_text"), sizes)).alias("gram")
    if index.count() <= broadcast_terms:
        found = known.select("*", asked).join(F.broadcast(index), "gram")
    else:
        found = known.select("_row", asked).join(index, "gram").join(known, "_row")
    return found.where(F.instr(F.col("_text"), F.col("low")) > 0).select(*keep, "term")

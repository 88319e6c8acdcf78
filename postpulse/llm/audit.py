"""What each filter of a chain removes, for every order of the filters.

Filters that reject the same documents share the credit, and which one gets it
depends on the order. The audit reads each document once and notes which
filters it fails. After that only counts matter: how many documents of a part
fail exactly this set of filters. From them follows what every coalition
(subset) of filters removes together, and from the coalitions everything else:

* a filter's removals at its step are the difference of two coalitions, the
  filters so far with and without it;
* its Shapley value, the average of its removals over all orders, is the
  exact solution of a least-squares problem over the coalitions: kernel
  weights, values that add up to what all filters remove, in rationals.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns
from postpulse.session import materialize

WORD_BREAKS = "[ \t-\r]+"
MEASURES = ("n", "good", "toxic")
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of a text: A few words, B few different words, C many
    capitals, D signs of markup."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]++", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, filters: dict[str, Column], text_col: str = "text", id_col: str = "doc_id",
             part_col: str = "lang") -> DataFrame:
    """Rows (id, part, fails): bit i of ``fails`` is set if the i-th filter
    rejects the document. One more bit marks a text that a row with a smaller
    id holds as well. Null texts count as empty, null parts as the empty
    string; a null id is never a later copy."""
    mask = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())), F.lit(0))
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = materialize(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                                   mask.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")), "audit")
    # One row per text joins back on text and id, so copies of one text never meet in one task.
    first = read.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    later = F.col("first").isNull() & F.col("id").isNotNull()
    return (read.join(first, ["digest", "id"], "left")
            .select("id", "part", (F.col("fails") + F.when(later, 1 << len(filters)).otherwise(0)).alias("fails")))


def coalition_removals(counts: Iterable[tuple[int, int]], n_filters: int) -> list[int]:
    """How many documents each coalition removes: entry ``s`` counts those that
    fail a filter whose bit is set in ``s``. ``counts`` has (fails, number)."""
    inside = [0] * (1 << n_filters)
    for fails, number in counts:
        inside[fails] += number
    for bit in range(n_filters):
        for s in range(1 << n_filters):
            if s >> bit & 1:
                inside[s] += inside[s ^ 1 << bit]
    # ``inside[s]`` now counts documents whose failures all lie within s.
    return [inside[-1] - inside[~s] for s in range(1 << n_filters)]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of a regular linear system; each row ends with its right side."""
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int], n_filters: int) -> list[Fraction]:
    """Each filter's average removals over all orders, from ``removed`` of
    every coalition: the additive model closest to ``removed`` under kernel
    weights whose values sum to what all filters remove."""
    n, full = n_filters, (1 << n_filters) - 1
    if n == 1:
        return [Fraction(removed[full])]
    weight = {size: Fraction(n - 1, comb(n, size) * size * (n - size)) for size in range(1, n)}
    coalitions = [(s, weight[s.bit_count()]) for s in range(1, full)]
    rows = [[sum((w for s, w in coalitions if s >> i & s >> j & 1), Fraction(0)) for j in range(n)]
            + [Fraction(1), sum((w * removed[s] for s, w in coalitions if s >> i & 1), Fraction(0))] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0), Fraction(removed[full])])
    return solve(rows)[:n]


def order_report(part: str, counts: list[tuple[int, int, int, int]], names: str) -> list[tuple]:
    """Rows of ``REPORT`` for one part: every order of the filters, every step.
    ``counts`` has (fails, documents, good ones, toxic ones)."""
    n, full = len(names), (1 << len(names)) - 1
    total = sum(row[1] for row in counts)
    removed, good, toxic = (coalition_removals([(row[0], row[i]) for row in counts], n) for i in (1, 2, 3))
    credit = [int(value * factorial(n)) for value in shapley_values(removed, n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            here = removed[after] - removed[before]
            rows.append((part, "".join(names[i] for i in order), step, total - removed[after], here,
                         removed[1 << bit] - here, removed[full] - removed[full ^ 1 << bit],
                         good[after] - good[before], toxic[after] - toxic[before], credit[bit]))
            before = after
    return rows


def interaction_audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None,
                      copies: str = "E", text_col: str = "text", id_col: str = "doc_id",
                      part_col: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``filters`` maps one-letter names to failure conditions over ``docs``
    (default: ``text_filters``); the filter named ``copies`` rejects texts that
    a smaller id holds too. ``labels`` names good (``quality`` = 1) and toxic
    (``toxic`` = 1) documents; one such label is enough where an id has several.
    Columns as in ``REPORT``: documents kept after the step, removed by it,
    failing its filter but removed earlier, failing no other filter, good and
    toxic ones among the removed, and the filter's removals summed over all
    orders. Repeated rows count each; no documents give no rows.
    """
    filters = filters or text_filters(F.coalesce(F.col(text_col), F.lit("")))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                                         F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    counts = (failures(docs, filters, text_col, id_col, part_col).join(marks, "id", "left").groupBy("part", "fails")
              .agg(F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
                   F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    # At most one row per set of failed filters, so a part's list is short however many documents it has.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", *MEASURES)).alias("counts"))
    names = "".join(filters) + copies

    def run(names_of_parts, tables):
        rows = [row for part, table in zip(names_of_parts, tables)
                for row in order_report(part, [tuple(cell.values()) for cell in table], names)]
        return list(map(list, zip(*rows))) if rows else [[]] * 10

    return map_columns(parts, run, REPORT)

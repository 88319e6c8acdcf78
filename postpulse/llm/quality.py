"""Quality rules whose cutoffs are chosen and certified on labelled documents.

Each rule is a share between 0 and 1 that is high in bad text (symbols,
capitals, repeated lines and so on). Where to cut is decided per stratum, such
as a language: one half of the labelled documents proposes, rule by rule, the
cutoff that removes most bad documents for few good ones. The other half, which
had no part in that choice, has to show with an exact binomial test that all
rules together reject at most the allowed share of good documents. If it can't,
all cutoffs are loosened until it can; a stratum with too few labels keeps all.

The allowed error is divided among the strata, so all limits hold at once with
the stated confidence. The tests of one stratum run from cutoffs that reject
nothing to the proposed ones and stop at the first failure, which needs no
further correction. With four strata and 5% for both, 86 good documents in the
second half are enough to certify rules that reject none of them.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns
from postpulse.session import materialize

SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~" + SYMBOLS
STEPS = 200
LEVELS = 50  # from cutoffs that reject nothing to the proposed ones

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")


def text_counts(text: bytes | None, window: int = 5) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` of UTF-8 ``text``. Words are split at
    ASCII white space; only lines with a word count; a repeated word lies in a
    run of ``window`` words that occurs at least twice."""
    text = text or b""
    words = text.split()
    solid = text.translate(None, SPACE)
    count = lambda kind: len(solid) - len(solid.translate(None, kind))
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(*(words[i:] for i in range(window))))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, inside = Counter(runs), bytearray(len(words))
        for start, run in enumerate(runs):
            if times[run] > 1:
                inside[start:start + window] = b"\1" * window
        repeated = inside.count(1)
    return (len(words), len(solid) - count(CONTINUATION), count(SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), count(CAPITALS), count(MARKS))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            stratum_col: str | None = "lang") -> DataFrame:
    """Rows (id, stratum, counts...) for every row of ``docs``; a null text has
    no words, and null strata form one stratum of their own."""
    def run(ids, strata, texts):
        return [ids, strata, *map(list, zip(*map(text_counts, texts)))] if ids else [[]] * (2 + len(COUNTS))

    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit("")) if stratum_col else F.lit("")
    source = docs.select(F.col(id_col).alias("id"), stratum.alias("stratum"),
                         F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return map_columns(source, run, f"id {kind}, stratum string, " + ", ".join(f"{name} long" for name in COUNTS))


def rules() -> dict[str, Column]:
    """Each rule's share of a document, over the counts of ``measure``."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def _steps() -> Column:
    """An array with each rule's share in steps of 1/200, in the order of ``rules``."""
    return F.array(*(F.floor(share * STEPS).cast("int") for share in rules().values()))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from k down."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return min(total, 1.0)


def propose(counts: pd.DataFrame, good_weight: float) -> int:
    """The cutoff of one rule that removes most bad documents, each good one
    removed counting as ``good_weight`` bad ones; documents above it are
    rejected. ``counts`` has rows (step, good, n); ``STEPS`` rejects nothing."""
    def above(good):
        at = counts[counts.good == good].groupby("step").n.sum().reindex(range(STEPS + 1), fill_value=0)
        return at.sum() - at.cumsum()

    gain = above(False) - good_weight * above(True)
    return int(gain[gain == gain.max()].index.max())


def certified_level(lost: dict[int, int], n: int, limit: float, error: float) -> int:
    """How far the cutoffs may go from rejecting nothing (0) to the proposal
    (``LEVELS``). ``lost`` counts the good documents that each level is the first
    to reject, ``n`` is the number of all good ones."""
    gone = 0
    for level in range(1, LEVELS + 1):
        gone += lost.get(level, 0)
        if not n or binomial_tail(gone, n, limit) > error:
            return level - 1
    return LEVELS


def cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05,
            good_weight: float = 10.0) -> DataFrame:
    """Rows (stratum, cutoffs): the array holds one cutoff per rule.

    ``labelled`` has the columns of ``measure`` and a boolean ``good``. With
    probability ``1 - error``, no stratum loses more than
    ``max_false_rejection`` of its good documents to all rules together.
    ``good_weight`` says how many bad documents outweigh a good one in the
    proposal. All labelled rows count; only their totals travel.
    """
    known = materialize(labelled.where("good is not null")
                        .select("stratum", "good", (F.pmod(F.xxhash64("id"), F.lit(2)) == 1).alias("holdout"),
                                _steps().alias("steps")), "quality")
    steps = (known.where("not holdout").select("stratum", "good", F.posexplode("steps").alias("rule", "step"))
             .groupBy("stratum", "rule", "step", "good").agg(F.count("*").alias("n")))
    chosen = steps.groupBy("stratum", "rule").applyInPandas(
        lambda key, counts: pd.DataFrame({"stratum": [key[0]], "rule": [key[1]], "cutoff": [propose(counts, good_weight)]}),
        "stratum string, rule int, cutoff int")
    proposed = materialize(chosen.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct("rule", "cutoff"))).alias("c"))
                           .select("stratum", F.col("c.cutoff").alias("proposed")), "quality")

    # At level l a rule cuts at STEPS - (STEPS - proposed) * l / LEVELS, so a document's step tells its first level.
    first = F.array_min(F.zip_with("steps", "proposed", lambda step, cutoff: F.when(
        cutoff < STEPS, F.ceil(LEVELS * (STEPS - step + 1) / (STEPS - cutoff))).otherwise(LEVELS + 1)))
    lost = (known.where("holdout and good").join(proposed, "stratum").groupBy("stratum", F.least(first, F.lit(LEVELS + 1)).alias("level"))
            .agg(F.count("*").alias("n")))
    strata = max(1, proposed.count())

    def certify(key, counts):
        level = certified_level(dict(zip(counts.level, counts.n)), int(counts.n.sum()), max_false_rejection, error / strata)
        return pd.DataFrame({"stratum": [key[0]], "level": [level]})

    levels = lost.groupBy("stratum").applyInPandas(certify, "stratum string, level int")
    cut = F.transform("proposed", lambda cutoff: (STEPS - F.floor((STEPS - cutoff) * F.col("level") / LEVELS)).cast("int"))
    return proposed.join(levels, "stratum").select("stratum", cut.alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str | None = "lang", quality_col: str = "quality", min_words: int = 10,
          max_repeated: float = 0.2, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: (id, counts..., base_failed, kept).

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated`` of them repeated, which includes null and empty texts;
    ``kept`` also asks for every certified rule. ``labels`` names documents
    as good (1) or bad (0) in ``quality_col``; other or missing values are not
    used, and an id labelled twice counts as bad if one label says so.
    """
    base_failed = ((F.col("n_words") < min_words)
                   | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    measured = materialize(measure(docs, id_col, text_col, stratum_col)
                           .withColumn("base_failed", base_failed), "quality")
    good = (labels.where(F.col(quality_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
            .agg((F.min(quality_col) == 1).alias("good")))
    chosen = materialize(cutoffs(measured.where(~F.col("base_failed")).join(good, "id"), max_false_rejection, error),
                         "quality")
    passed = F.forall(F.arrays_zip(_steps().alias("step"), F.col("cutoffs").alias("cutoff")),
                      lambda rule: rule["step"] <= F.coalesce(rule["cutoff"], F.lit(STEPS)))
    # A stratum without labels has no cutoffs and rejects by the base rule alone.
    return (measured.join(chosen, "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(passed, F.lit(True))).select("id", *COUNTS, "base_failed", "kept"))


def without_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects. Rows with a null id
    stay; of rows that repeat an id all go if one is rejected."""
    rejected = judge(docs, labels, id_col, **options).where(~F.col("kept")).select(F.col("id").alias(id_col))
    return docs.join(rejected.distinct(), id_col, "left_anti").select(docs.columns)

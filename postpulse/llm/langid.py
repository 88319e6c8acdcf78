"""Language identification by prediction by partial matching (PPM).

Per language a tree of byte contexts counts which byte follows each context of
up to ``ORDER`` bytes. The probability of a byte comes from the longest context
that has seen it; each longer context that has not adds its escape probability.
The code length of a text is the sum of the negative logarithms, and the
language that codes the text shortest is predicted.

Statistics are frozen after training, so a word costs the same wherever it
stands (contexts begin at the space before it) and is coded once per worker.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_batches, map_columns
from postpulse.llm.memo import Memo

ORDER = 4
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case; none if the text has no letter."""
    found = LETTERS.findall((text or "").lower())
    return found if any(map(str.isalpha, found)) else []


class ContextTrees:
    """Code lengths in bits, per language, under frozen counts.

    ``counts`` maps (language, context plus next byte) to how often it occurs.
    ``coded`` holds, for every context and byte seen in any language, the full
    length in each language; ``escapes`` what a context adds when it has not
    seen the next byte in any.
    """

    def __init__(self, counts: dict[tuple[str, bytes], int]):
        self.languages = sorted({language for language, _ in counts})
        seen = [defaultdict(dict) for _ in self.languages]
        for (language, gram), n in counts.items():
            seen[self.languages.index(language)][gram[:-1]][gram[-1:]] = n
        totals = [{context: (sum(after.values()), len(after)) for context, after in tree.items()} for tree in seen]

        def escape(at: int, context: bytes) -> float:
            total, kinds = totals[at].get(context, (0, 0))
            return -log2(kinds / (total + kinds)) if total else 0.0

        def bits(at: int, context: bytes, byte: bytes) -> float:
            length = 0.0
            while byte not in seen[at].get(context, ()):
                length += escape(at, context)
                if not context:
                    return length + 8.0
                context = context[1:]
            total, kinds = totals[at][context]
            return length - log2(seen[at][context][byte] / (total + kinds))

        every = range(len(self.languages))
        pack = lambda values: np.array(values, np.float64).tobytes()
        self.coded = {gram: pack([bits(at, gram[:-1], gram[-1:]) for at in every]) for gram in {g for _, g in counts}}
        self.escapes = {context: pack([escape(at, context) for at in every])
                        for context in {c for tree in seen for c in tree}}
        self.unseen = pack([8.0] * len(self.languages))
        self.memo = None

    def __getstate__(self):
        return self.__dict__ | {"memo": None}

    def _word(self, word: str) -> bytes:
        data, lengths = f" {word} ".encode(), []
        for end in range(2, len(data) + 1):
            start = max(0, end - 1 - ORDER)
            while (length := self.coded.get(data[start:end])) is None and start < end - 1:
                lengths.append(self.escapes.get(data[start:end - 1], b""))
                start += 1
            lengths.append(length or self.escapes.get(b"", b"") + self.unseen)
        return np.frombuffer(b"".join(lengths), np.float64).reshape(-1, len(self.languages)).sum(0).tobytes()

    def lengths(self, text: str | None) -> np.ndarray | None:
        """Bits of ``text`` per language, or None if it has no letter."""
        if self.memo is None:
            self.memo = Memo(lambda new: list(map(self._word, new)))
        found = words(text)
        if not found or not self.languages:
            return None
        return np.frombuffer(self.memo.join(found), np.float64).reshape(-1, len(self.languages)).sum(0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability if all are equally likely
        beforehand; ``und`` and 0 for a text without letters."""
        lengths = self.lengths(text)
        if lengths is None:
            return UNKNOWN, 0.0
        return self.languages[int(lengths.argmin())], float(1 / np.exp2(lengths.min() - lengths).sum())


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = 1000) -> ContextTrees:
    """Context trees of the languages in ``labelled``, each learned from the
    whole texts of at most ``docs_per_language`` documents, the first by a hash
    of the id. Rows without text or language are not used."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("hash"),
                         F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(64)).alias("part"))
    # The first of each part, then the first of those: no task reads a whole language.
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash", "id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= docs_per_language).drop("place")
    chosen = chosen.select(F.col("id").alias(id_col)).distinct()

    def count_words(batches):
        for languages, texts in batches:
            counts = Counter()
            for language, text in zip(languages, texts):
                counts.update((language, word) for word in words(text))
            yield [[k[0] for k in counts], [k[1] for k in counts], list(counts.values())]

    def count_grams(batches):
        counts = Counter()
        for columns in batches:
            for language, word, n in zip(*columns):
                data = f" {word} ".encode()
                for end in range(2, len(data) + 1):
                    for start in range(max(0, end - 1 - ORDER), end):
                        counts[language, data[start:end]] += n
        yield [[k[0] for k in counts], [k[1] for k in counts], list(counts.values())]

    sample = rows.join(chosen, id_col, "left_semi").select(F.col(lang_col).cast("string"), text_col)
    found = map_batches(sample, count_words, "lang string, word string, n long")
    grams = map_batches(found.groupBy("lang", "word").agg(F.sum("n")), count_grams, "lang string, gram binary, n long")
    # As many rows as the bounded sample has contexts.
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()
    return ContextTrees({(row.lang, bytes(row.gram)): row.n for row in table})


def predict(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``. A text that
    is null or has no letter is ``und`` with score 0, and so is every text if
    no language was learned. Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [column for column in docs.columns if column not in (text_col, "lang_pred", "score")]
    source = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))

    def run(rows, texts):
        found = list(map(shared.value.predict, texts))
        return [rows, [language for language, _ in found], [score for _, score in found]]

    return (map_columns(source, run, f"row {source.schema['row'].dataType.simpleString()}, lang_pred string, score double")
            .select("row.*", "lang_pred", "score"))


def held_out(id_col: str = "doc_id", part: int = 2, parts: int = 4) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def with_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        min_score: float = 0.5) -> DataFrame:
    """``docs`` in a language that is clear from the text, with ``lang_col`` set
    to it. Texts that are null, have no letter, or fit no language better than
    ``min_score`` are rejected. Languages are learned from the given labels."""
    trees = train(docs.where(~held_out(id_col)), id_col, text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kind = docs.schema[lang_col].dataType

    def language(texts: pd.Series) -> pd.Series:
        found = map(shared.value.predict, texts)
        return pd.Series([name if name != UNKNOWN and score >= min_score else None for name, score in found],
                         dtype=object)

    # Declared nondeterministic so that the filter uses the column instead of a second evaluation.
    clear = F.pandas_udf(language, "string").asNondeterministic()
    return docs.withColumn(lang_col, clear(F.col(text_col)).cast(kind)).where(F.col(lang_col).isNotNull())

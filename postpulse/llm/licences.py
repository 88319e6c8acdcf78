"""Licence notices in documents, found by a trained paragraph classifier.

A paragraph (a line) is described by which one- and two-word terms of known
licence notices it contains, and a sparse logistic regression names the licence
family, ``none``, or ``unknown`` for licence talk of no known family. It is
trained on notices set among words of the corpus itself, and on its ordinary
paragraphs. A family counts only if its probability passes a cutoff calibrated
on examples kept from training, and if the paragraph holds most of one of that
family's notices word for word; else the paragraph is ``unknown``.

Longer notices are usually wrapped, so that no line holds enough of them. A
line that may begin one is therefore read once more together with the lines
after it; if that makes up a known notice, it takes the place of what its
lines were by themselves.

Everything runs as DataFrame expressions and Spark's own machine learning.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import materialize

# Wording by which licence families are announced in practice.
NOTICES = {
    "AGPL": ("This program is licensed under the GNU Affero General Public License, version 3.",
             "SPDX-License-Identifier: AGPL-3.0"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0",
                   "SPDX-License-Identifier: Apache-2.0"),
    "BSD": ("Released under the BSD 3-Clause License.", "Licensed under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0": ("Dedicated to the public domain under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation", "SPDX-License-Identifier: GPL-3.0"),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "SPDX-License-Identifier: MIT"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"),
    "unknown": ("All rights reserved.", "Use is subject to the terms of the license agreement.",
                "See the license file for the full license text.", "Licensed for internal use only.",
                "Released under the terms of its own license.", "Distributed under a proprietary license."),
}
NONE, UNKNOWN = "none", "unknown"
# Words in the first line of a wrapped notice, and how many lines are read together.
OPENING, JOINED = "(?i)permission|redistribut|licen[sc]|commons|source code form|free software", 4
CLASSES = (NONE, *NOTICES)
WORD = "[a-z0-9]+"


def notice_terms(text: str) -> list[str]:
    """The terms of a notice, as ``terms`` makes them of a column."""
    words = re.findall(WORD, text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


VOCABULARY = sorted({term for notices in NOTICES.values() for notice in notices for term in notice_terms(notice)})


def terms(text: Column) -> Column:
    """The distinct terms of the vocabulary that a text holds."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda first, second: F.concat_ws(" ", first, second))
    known = F.array(*map(F.lit, VOCABULARY))
    return F.array_intersect(F.concat(words, pairs), known)


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, paragraph, text, joined, terms) for the lines that hold any term,
    and again with the lines after them (``joined``) where a notice may begin."""
    def read(line: Column, at: Column) -> Column:
        row = lambda text, joined: F.struct(at.alias("paragraph"), text.alias("text"), F.lit(joined).alias("joined"))
        after = F.array_join(F.slice("lines", at + 1, JOINED), "\n")
        return F.when(line.rlike(OPENING) & (at + 1 < F.size("lines")), F.array(row(line, False), row(after, True))) \
            .otherwise(F.array(row(line, False)))

    lines = docs.select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("lines"))
    return (lines.select("id", F.inline(F.flatten(F.transform("lines", read))))
            .withColumn("terms", terms(F.col("text"))).where(F.size("terms") > 0))


def _matches(found: Column, family: Column, share: float) -> Column:
    """Whether ``found`` holds ``share`` of the terms of one of the family's notices."""
    match = F.lit(False)
    for name, notices in NOTICES.items():
        for notice in notices:
            wanted = notice_terms(notice)
            held = F.size(F.array_intersect(found, F.array(*map(F.lit, wanted))))
            match = match | ((family == name) & (held >= share * len(wanted)))
    return match


def train(docs: DataFrame, text_col: str = "text", sample: int = 4000, max_false: float = 0.001) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability from which a family counts.

    ``sample`` corpus lines, the first by a hash of their text, serve as
    ordinary text, and again with a notice after their first words. A fifth is
    kept from training; the cutoff is the least at which at most ``max_false``
    of its lines without a known family get one.
    """
    line = F.explode(F.split(text_col, "\n"))
    notices = [(name, notice) for name, known in NOTICES.items() for notice in known]
    number = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(len(notices))).cast("int")
    notice = F.element_at(F.array(*(F.struct(F.lit(a).alias("family"), F.lit(b).alias("text")) for a, b in notices)),
                          number + 1)
    keyed = docs.select(line.alias("text")).where(F.length("text") > 0).withColumn("key", F.xxhash64("text"))
    # The sample is found by its hashes, so that only its own lines are shuffled.
    last = keyed.select("key").distinct().orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    lines = materialize(keyed.where(F.col("key") <= last).distinct(), "licences")
    opening = F.array_join(F.slice(F.split("text", " "), 1, F.pmod(F.xxhash64("text", F.lit(2)), F.lit(12)).cast("int")),
                           " ")
    ordinary = lines.select(F.lit(NONE).alias("family"), "text", "key")
    # Lines of wrapped notices name no licence, but hold several of a notice's word pairs in a row.
    pairs = F.size(F.filter(terms(F.col("text")), lambda term: term.contains(" ")))
    ordinary = ordinary.where(~F.lower("text").rlike(r"licen[sc]|copyright|spdx") & (pairs < 5))
    noted = lines.select(
        notice["family"].alias("family"), F.concat_ws(" ", opening, notice["text"]).alias("text"), "key")
    # Every notice by itself, ten times, so that there is enough to learn from however few lines there are.
    alone = docs.sparkSession.range(10 * len(notices)).select(
        F.element_at(F.array(*(F.struct(F.lit(a).alias("family"), F.lit(b).alias("text")) for a, b in notices)),
                     (F.col("id") % len(notices)).cast("int") + 1).alias("n")).select("n.family", "n.text", F.lit(1).cast("long").alias("key"))
    label = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("family")).cast("double") - 1
    examples = materialize(ordinary.union(noted).union(alone).select(label.alias("label"), terms(F.col("text")).alias("terms"),
                                                        (F.pmod("key", F.lit(5)) == 0).alias("kept")), "licences")
    features = _vectors(examples)
    model = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=1e-4, maxIter=60,
                               standardization=False).fit(features.where(~F.col("kept")))
    unfamiliar = (NONE, UNKNOWN)
    top = F.array_max(F.filter(F.arrays_zip(vector_to_array("probability").alias("p"),
                                            F.array(*map(F.lit, CLASSES)).alias("c")),
                               lambda x: ~x["c"].isin(*unfamiliar)))["p"]
    held = (model.transform(features.where("kept")).where(F.col("label").isin(*map(CLASSES.index, unfamiliar)))
            .agg(F.percentile(top, 1 - max_false)).first()[0])
    return model, max(held or 0.0, 0.5)


def _vectors(rows: DataFrame) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(VOCABULARY, "terms", "features").setBinary(True).transform(rows)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.8) -> DataFrame:
    """Licence notices: (id, paragraph, text, family, probability), one row per
    line that is one, or per wrapped notice with the number of its first line;
    ``family`` is ``unknown`` where no known one is confirmed.

    Null and empty texts hold none. Repeated rows give repeated notices of one
    line; a wrapped notice is reported once per id and line.
    """
    model, cutoff = train(docs, text_col)
    scored = (model.transform(_vectors(paragraphs(docs, id_col, text_col)))
              .withColumn("chances", vector_to_array("probability"))
              .withColumn("family", F.element_at(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int") + 1))
              .where(F.col("family") != NONE).withColumn("probability", F.array_max("chances")))
    confirmed = (F.col("probability") >= cutoff) & _matches(F.col("terms"), F.col("family"), share)
    found = scored.select("id", "paragraph", "text", "joined", "probability",
                          F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"))
    # Only notices travel from here on. A wrapped one counts if no line in it names a family by itself, and if no
    # other began in the lines before it.
    found = found.where(~F.col("joined") | (F.col("family") != UNKNOWN))
    near = Window.partitionBy("id").orderBy("paragraph")
    named = F.max(F.when(~F.col("joined") & (F.col("family") != UNKNOWN), 1))
    found = (found.withColumn("named", named.over(near.rangeBetween(0, JOINED - 1)))
             .where(~F.col("joined") | F.col("named").isNull()))
    wrapped = F.max(F.when(F.col("joined"), 1))
    found = (found.withColumns({"before": wrapped.over(near.rangeBetween(1 - JOINED, -1)),
                                "around": wrapped.over(near.rangeBetween(1 - JOINED, 0)),
                                "copy": F.row_number().over(Window.partitionBy("id", "paragraph", "joined").orderBy("text"))})
             .where(F.when(F.col("joined"), F.col("before").isNull() & (F.col("copy") == 1))
                    .otherwise((F.col("family") != UNKNOWN) | F.col("around").isNull())))
    return found.select("id", "paragraph", "text", "family", "probability")

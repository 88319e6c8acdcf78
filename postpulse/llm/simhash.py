"""Near-duplicate documents by SimHash fingerprints within a few bits.

A text's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Pairs
within ``max_distance`` bits are found in the middle: every fingerprint is
sent to all values within half that distance, and two fingerprints are linked
where they meet. The work per fingerprint is fixed, whatever its neighbours.

Exact copies share a fingerprint and are grouped before any of this, so a
group of a million copies costs one row. At a meeting point every fingerprint
is linked to one of the others, not to all, which keeps groups connected
without writing all their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns
from postpulse.operators.components import connected_components
from postpulse.session import materialize

HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of UTF-8 ``text``: A-Z lower-cased, words split at
    ASCII white space, XXH64 of every run of ``shingle`` words joined by
    spaces. A shorter text is one shingle; a text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start:start + HASHES_AT_ONCE + shingle - 1]
        hashes = np.array([digest(join(run), seed) for run in zip(*(part[i:] for i in range(shingle)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (id, fingerprint), the fingerprint as a signed 64-bit integer."""
    def run(ids, texts):
        bits = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
        return [ids, bits.view(np.int64)]

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_columns(source, run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def _ball(radius: int) -> Column:
    """All 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return F.array(*(F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in masks))


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values at most
    ``max_distance`` bits apart, enough of them to connect every such pair.

    Two values within that distance have a value between them that lies within
    half of it (rounded down) of the one and half of it (rounded up) of the
    other. All values sent to one meeting point are linked to the smallest of
    those within the lower half, which is within ``max_distance`` of each.
    A value meets at most 64 others per changed bit, so no group grows with
    the data. Cost: 65 rows per value for distances 1 and 2, 2081 for 3 and 4.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4 bits")
    lower, upper = max_distance // 2, (max_distance + 1) // 2
    # Dealt out again, as adaptive execution sizes partitions before each value becomes many.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = (prints.select("fingerprint").distinct().repartition(tasks).withColumn("mask", F.explode(_ball(upper)))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("meeting")))
    distance = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    near = F.when(distance("fingerprint", "meeting") <= lower, F.col("fingerprint"))
    return (sent.withColumn("hub", F.min(near).over(Window.partitionBy("meeting")))
            .where((F.col("hub") != F.col("fingerprint")) & (distance("hub", "fingerprint") <= max_distance))
            .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint, component), where
    ``component`` is the smallest id that a chain of near-duplicates reaches,
    the row's own included.

    Null and empty texts have fingerprint 0 and are linked like any other. A
    null id never names a component unless the whole component has none.
    Repeated rows come back repeated. Other columns are not read.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(prints, max_distance)).toDF("fingerprint", "root")
    grouped = materialize(first.join(roots, "fingerprint", "left")
                          .withColumn("root", F.coalesce("root", "fingerprint")), "simhash")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                            max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat an id are copies of one document, of which one stays.
    Rows with a null id stay, as nothing tells which document they are.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_distance)
    dropped = groups.where("id != component").select(F.col("id").alias(id_col)).distinct()
    # Rows with a null id get a number of their own, so that none counts as another's copy.
    nameless = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return (docs.join(dropped, id_col, "left_anti").select(*docs.columns, nameless.alias("__nameless"))
            .dropDuplicates([id_col, "__nameless"]).drop("__nameless"))

"""Corpus jobs over the landed ``documents``, ``labels`` and ``embeddings``.

Each takes a session and the folder of tables and returns one row per document
(or per result) with the operators' production settings. Vocabulary files come
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (audit, chat, langid, licences, packing, passages, pieces, pii, prefixes, quality, records,
                           simhash, topk)
from postpulse.llm.arrow import map_columns
from postpulse.session import run_folder
from postpulse.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without passages that occur earlier, and where they were."""
    return passages.without_repeats(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    judged = quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.withColumnRenamed("id", "doc_id")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Each document's licence notices; an empty list if it has none."""
    docs = read_table(spark, root, "documents")
    notices = (licences.scan(docs).groupBy(F.col("id").alias("doc_id"))
               .agg(F.sort_array(F.collect_list(F.struct("paragraph", "family", "probability", "text"))).alias("notices")))
    return (docs.select("doc_id").join(notices, "doc_id", "left")
            .select("doc_id", F.array_distinct("notices.family").alias("families"), "notices"))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token records and read them back in order."""
    folder = run_folder(spark, "token_records")
    records.write_tokens(read_table(spark, root, "documents"), folder, vocabulary("word_bpe_49k.json"), end_id=2)
    return records.in_order(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"), "shard", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth vector by inner product."""
    found = topk.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", langid.held_out())
    trees = langid.train(docs.where(~F.col("held_out")))
    return langid.predict(docs.drop("lang"), trees)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, placed in sequences of 2048 tokens."""
    docs = read_table(spark, root, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document in SentencePiece ids with merge-dropout, and whether they
    decode to its text."""
    docs, model = read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model")

    def run(ids, texts):
        coder = pieces.coder(model, 0.1, 1)
        encoded = list(map(coder.encode, texts, ids))
        return [ids, [np.frombuffer(x, np.int32) for x in encoded],
                [coder.decode(x) == (text or "") for x, text in zip(encoded, texts)]]

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>, lossless boolean")


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of formatted conversations, read back from their ids and masks."""
    def digest(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def run(conversations, ids, masks):
        out = []
        for conversation, *row in zip(conversations, ids, masks):
            said, learned, rendered = chat.read_back(*(np.array(x, np.int64) for x in row), tokenizer)
            out.append((conversation, len(said), digest(f"{role}\n{text}\n" for role, text in said),
                        sum(map(len, learned)), digest(learned), len(rendered)))
        return list(map(list, zip(*out))) if out else [[]] * 6

    return map_columns(chat.format_conversations(turns, tokenizer), run,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the spans that pass
    on first reading, and all spans with their scores."""
    found = pii.personal_data(read_table(spark, root, "documents"))
    first = F.filter("spans", lambda span: span["first"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    counts = [F.size(F.filter(first, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(first), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove at each step of each order, per language."""
    return audit.interaction_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))

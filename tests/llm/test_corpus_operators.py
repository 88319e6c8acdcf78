"""Corpus operators on small rows: brute force, exact round trips, odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import chat, langid, licences, packing, passages, pieces, quality, records, simhash, topk
from postpulse.llm.tokens import TextEncoder, encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, text_ string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD_TEXTS = [None, "", " ", "one", "\n\n", "a  b\t c", "é\xa0x ﬁ", "<|endoftext|> don't", "x" * 5000, "日本語 テキスト。", "a▁b"]


def prose(seed: int, words: int, letters: str = "abcdefg") -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)]
    return " ".join(word + ("." if i % 9 == 8 else "") for i, word in enumerate(made))


def documents(spark, texts, lang="en"):
    """Documents numbered from 0, with extra columns whose names invite clashes."""
    rows = [(i, text, lang, "s", len(text or ""), "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_match_all_pairs(spark):
    rng, prints = random.Random(3), []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.append(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    for distance in (0, 1, 2):
        links = {(r.a, r.b) for r in simhash.near_links(frame, distance).collect()}
        assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= distance for a, b in links)
        wanted = [(a, b) for a, b in itertools.combinations(set(signed), 2)
                  if bin((a ^ b) & (2**64 - 1)).count("1") <= distance]
        assert groups(links, signed) == groups(wanted, signed)


def groups(links, nodes):
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicate_groups_and_odd_rows(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None, "", prose(1, 50)])
    found = {r.id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 0}
    kept = simhash.without_near_duplicates(docs.union(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_passage_in_the_middle_of_a_line_is_removed_once(spark):
    shared = "Zz. " + prose(9, 60) + "."
    texts = [f"{prose(1, 30)}. {shared} {prose(2, 30)}", prose(3, 80), f"{prose(4, 30)}. {shared} {prose(5, 30)}", None, ""]
    docs = documents(spark, texts)
    rows = {r.id: r for r in passages.without_repeats(docs).collect()}
    assert [rows[i].text for i in (0, 1, 3, 4)] == [texts[0], texts[1], None, ""]
    span, = rows[2].removed
    assert span.first_id == 0 and span.words >= 60
    assert rows[2].text == texts[2][:span.start] + texts[2][span.end:] and shared not in rows[2].text
    cut = passages.cut_documents(docs.union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(7).cast("long"))))
    assert cut.columns == docs.columns and sorted(r.doc_id for r in cut.collect()) == [0, 1, 2, 3, 4]


def test_passage_that_starts_and_ends_inside_sentences_is_removed_whole(spark):
    # Only the sentence in the middle is whole in both texts, and the short one before it is known from elsewhere.
    passage = "b1 b2 b3 b4 b5 b6 b7 b8. Oh yes. C1 c2 c3 c4 c5. d1 d2 d3 d4 d5 d6 d7 d8"
    texts = ["Oh yes.", f"x1 x2 {passage} x3 x4.", f"y1 y2 {passage} y3 y4.", "z1. C1 c2 c3 c4 c5. z2 z3."]
    docs = documents(spark, texts)
    rows = {r.id: r for r in passages.without_repeats(docs).collect()}
    assert [rows[i].text for i in range(4)] == [*texts[:2], "y1 y2 y3 y4.", texts[3]]
    assert [(span.words, span.first_id) for span in rows[2].removed] == [(23, 1)]
    assert {r.doc_id: r.text for r in passages.cut_documents(docs).collect()} == {i: rows[i].text for i in range(4)}


def test_texts_are_shuffled_once_and_rows_without_id_stay(spark, tmp_path):
    texts = [f"{prose(i, 20)}. {prose(9, 60)}." for i in range(3)]
    docs = documents(spark, texts)
    docs.withColumn("doc_id", F.expr("nullif(doc_id, 2)")).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = passages.without_repeats(spark.read.parquet(f"{tmp_path}/docs"))
        rows = {r.id: r for r in cut.collect()}
        plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows[0].text == texts[0] and rows[1].removed and (rows[None].text, rows[None].removed) == (texts[2], [])
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("letters, stop", [("天地玄黄宇宙洪荒日月盈昃", "。"), ("กขคงจฉชซณดตถ", " ")])
def test_passage_in_a_script_without_spaces_is_removed(spark, letters, stop):
    rng = random.Random(5)
    made = lambda ends="": ends + "".join(rng.choices(letters, k=30 - 2 * len(ends))) + ends + stop
    shared = made() + made() + made()
    texts = [made(letters[i]) + shared + made(letters[i]) for i in range(2)] + [made()]
    rows = {r.id: r for r in passages.without_repeats(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(3)] == [texts[0], texts[1].replace(shared, ""), texts[2]]
    assert rows[1].removed[0].words == 45


def test_text_counts():
    assert quality.text_counts(None)[:5] == (0, 0, 0, 0, 0)
    text = "a b c d e\na b c d e\né# |x\n\n"
    assert quality.text_counts(text.encode())[:5] == (12, 14, 2, 1, 10)


def test_binomial_tail_is_exact():
    from math import comb
    for k, n, p in ((0, 50, 0.02), (3, 40, 0.1), (40, 40, 0.1)):
        assert quality.binomial_tail(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_quality_rules_reject_bad_text_and_keep_good(spark):
    good = [prose(i, 40) for i in range(2400)]
    bad = [" ".join(word + "###" for word in prose(i, 40).split()) for i in range(200)]
    docs = documents(spark, good + bad + [None, "too short"])
    labels = spark.createDataFrame([(i, int(i < 2400)) for i in range(0, 2600)], "doc_id long, quality int")
    rows = {r.id: r.kept for r in quality.judge(docs, labels).collect()}
    assert all(rows[i] for i in range(2400)) and not any(rows[i] for i in range(2400, 2602))
    unlabelled = {r.id: r.kept for r in quality.judge(docs, labels.limit(0)).collect()}
    assert all(unlabelled[i] for i in range(2600)) and not unlabelled[2600]
    assert quality.without_rejected(docs, labels).count() == 2400


def test_quality_limits_hold_with_few_labels(spark):
    # Symbols mark bad text in two languages; in a third, good text has them as well.
    texts, langs, labels = [], [], []
    for lang, good_share in (("en", 0.0), ("de", 0.0), ("xx", 0.5)):
        for i in range(300):
            good = i % 3 > 0
            marked = not good or (i % 100) < 100 * good_share
            texts.append(" ".join(word + "#" * marked for word in prose(i, 30).split()))
            langs.append(lang)
            labels.append((len(texts) - 1, int(good)))
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(texts, langs))], "doc_id long, text string, lang string")
    kept = {r.id: r.kept for r in quality.judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    for at, lang in enumerate(("en", "de", "xx")):
        good = [kept[i] for i, label in labels[300 * at:300 * at + 300] if label]
        bad = [kept[i] for i, label in labels[300 * at:300 * at + 300] if not label]
        assert sum(good) >= 0.95 * len(good)
        # Symbols vary a little, so a few bad texts may lie below the cutoff learned from the others.
        assert sum(bad) < 0.1 * len(bad) or lang == "xx"


def test_certified_level():
    assert quality.certified_level({}, 85, 0.05, 0.0125) == 0 and quality.certified_level({}, 86, 0.05, 0.0125) == quality.LEVELS
    assert quality.certified_level({30: 20, quality.LEVELS + 1: 80}, 100, 0.05, 0.05) == 29


def test_licence_notices(spark):
    lines = [prose(i, 12) for i in range(400)]
    docs = documents(spark, lines + ["x y.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nzz",
                                     "All rights reserved.", None, ""])
    found = {(r.id, r.paragraph): r.family for r in licences.scan(docs).collect()}
    assert found == {(400, 1): "MIT", (401, 0): "CC-BY-NC", (402, 0): "unknown"}
    assert licences.scan(docs.limit(0)).count() == 0


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "BSD": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or""",
    "Apache-2.0": """ * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0""",
}


def test_wrapped_licence_notices(spark):
    texts = [f"{prose(i, 12)}\n{notice}\n{prose(i, 12)}" for i, notice in enumerate(WRAPPED.values())]
    texts += [" ".join(notice.split()) for notice in WRAPPED.values()]
    found = [(r.id, r.paragraph, r.family) for r in licences.scan(documents(spark, texts + [prose(i, 12) for i in range(400)])).collect()]
    assert sorted(found) == [*((i, 1, family) for i, family in enumerate(WRAPPED)),
                             *((i + 4, 0, family) for i, family in enumerate(WRAPPED))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    library, tokens = Tokenizer.from_file(f"{FOLDER}/{name}"), encoder(f"{FOLDER}/{name}")
    for text in [prose(1, 200), *ODD_TEXTS, "a\n\n\nb  c\n d", "it's 12cm--yes", "é́. x —.", "a<|endoftext|><|ENDOFTEXT|> <|b"]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids
    end = library.token_to_id("<|endoftext|>")
    for literal in (False, True):
        ids = np.frombuffer(encoder(f"{FOLDER}/{name}", literal).encode("a <|endoftext|> b"), "<u4")
        assert (end in ids) is not literal


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encoded_together_equal_the_library(name, monkeypatch):
    tokens = TextEncoder(f"{FOLDER}/{name}")
    texts = [None, "", " ", "a", " a", "a ", "a  b", "a   b", "a\n b", "a\n \nb", "a \n", "a\n ", "\n", "É'Σ ΑΣ É", "don't 's",
             "e\u0301 é", "a\x1cb c", "x\u00a0y z", "a <|endoftext|> b", "12 345, (six)... seven", "中文 字", "Straße ß. ÉTÉ"]
    assert list(tokens.encode_all(texts)) == [tokens.whole(text) if text else b"" for text in texts]

    looked_up, values = [], tokens.memo.values
    monkeypatch.setattr(tokens.memo, "values", lambda words: looked_up.extend(words) or values(words))
    many = ["the same few words, again and again"] * 500
    assert set(tokens.encode_all(many)) == {tokens.whole(many[0])}
    assert len(looked_up) < 600, "each word is looked up once for all texts"


def test_records_round_trip_and_damage(spark, tmp_path):
    folder, texts = f"file://{tmp_path}/records", [prose(i, 30) for i in range(40)] + ODD_TEXTS
    records.write_tokens(documents(spark, texts).orderBy(F.desc("doc_id")), folder, BYTE_BPE, end_id=0)
    rows = records.in_order(spark, folder).orderBy("start").collect()
    start = 0
    for i, row in enumerate(rows):
        ids = encoder(BYTE_BPE).encode(texts[i]) + bytes(4)
        assert (row.id, row.start, row.n_tokens, bytes(row.ids)) == (i, start, len(ids) // 4, ids)
        start += row.n_tokens
    shuffled = records.read_records(records.read_index(spark, folder).orderBy(F.xxhash64("id")), folder)
    assert {r.id: bytes(r.ids) for r in shuffled.collect()} == {r.id: bytes(r.ids) for r in rows}
    record = records.frame(5, b"abcd")
    assert records.unframe(record) == (5, b"abcd")
    for at in range(len(record)):
        with pytest.raises(ValueError):
            records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = np.round(rng.normal(size=(700, 8)), 1)
    rows = [(i, x.tolist()) for i, x in enumerate(data)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_k(frame, F.col("vec_id") % 50 == 0, block=16, slice_size=100, group_size=5).collect()
    whole = np.floor(256 * data).astype(int)
    for query in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:5]
        assert [(-r.score, r.id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == best
    assert len(got) == 14 * 5


def test_top_k_gathers_no_vectors_in_one_task(spark):
    frame = spark.createDataFrame([(i, [float(i)]) for i in range(40)], "vec_id long, embedding array<double>")
    found = topk.top_k(frame, F.col("vec_id") == 0, slice_size=10)
    plan = found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    single = [node for node in plan.split("\n\n") if "SinglePartition" in node]
    assert single and not any("data#" in node for node in single)


def test_language_of_held_out_texts(spark):
    docs = documents(spark, [prose(i, 30, "abcde") for i in range(60)], "x").union(
        documents(spark, [prose(i, 30, "defgh") for i in range(60)], "y").withColumn("doc_id", F.col("doc_id") + 100))
    trees = langid.train(docs.where(~langid.held_out()))
    rows = langid.predict(docs, trees).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)
    odd = langid.predict(documents(spark, [None, "", "12 ²!"]), trees).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert langid.predict(docs, langid.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_packing_equals_best_fit_decreasing(spark):
    rng = random.Random(4)
    sizes = [rng.choice([1, 7, 30, 33, 50, 64, 99, 100]) for _ in range(500)]
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, free in enumerate(room) if free >= size]
        at = min(fits, key=room.__getitem__) if fits else len(room)
        room[at:at + 1] = [(room[at] if fits else 100) - size]
    items = spark.createDataFrame([(i, size, "z") for i, size in enumerate(sizes)], "id int, length int, offset string")
    rows = packing.pack(items, 100).collect()
    assert len(rows) == 500 and len({r.sequence_id for r in rows}) == len(room)
    for _, held in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for row in held:
            assert row.offset == end
            end += row.length
        assert end <= 100


def test_pieces_of_documents_cover_them(spark):
    texts = [prose(1, 300), *ODD_TEXTS]
    rows = packing.pack_documents(documents(spark, texts), BYTE_BPE, capacity=64).collect()
    for i, text in enumerate(texts):
        ids, end = encoder(BYTE_BPE).encode(text) + bytes(4), 0
        for row in sorted((r for r in rows if r.id == i), key=lambda r: r.piece):
            assert row.start == end and row.ids_crc32 == zlib.crc32(ids[4 * end:4 * (end + row.length)])
            end += row.length
        assert 4 * end == len(ids)


def test_merge_dropout_varies_and_decodes(spark):
    from sentencepiece import SentencePieceProcessor
    library, texts = SentencePieceProcessor(model_file=PIECES), [prose(2, 100, "aehinorst"), *ODD_TEXTS]
    plain, dropped = pieces.PieceCoder(PIECES), pieces.PieceCoder(PIECES, 0.3, seed=1)
    for text in texts:
        assert dropped.decode(dropped.encode(text)) == (text or "")
        if text and "▁" not in text:
            assert np.frombuffer(plain.encode(text), "<u4").tolist() == library.encode(text)
    encoded = dropped.encode(texts[0])
    assert encoded != plain.encode(texts[0]) and encoded != pieces.PieceCoder(PIECES, 0.3, seed=2).encode(texts[0])
    for word, skips in itertools.product(("▁international", "anothersenseless"), ((), (0,), (2, 5), (1, 3, 4))):
        parts, tried = dropped._merge_long(word, skips)
        assert dropped._merge(word, skips) == (dropped._spell(parts), tried)
    decoded = pieces.decode(pieces.encode(documents(spark, texts), PIECES), PIECES)
    assert {r.id: r.text for r in decoded.collect()} == {i: text or "" for i, text in enumerate(texts)}


def test_merge_dropout_is_drawn_for_every_occurrence():
    coder, plain = pieces.PieceCoder(PIECES, 0.1, seed=1), pieces.PieceCoder(PIECES)
    # How often the word stays whole if each merge that comes up is skipped by chance; others may still lead to it.
    rng = random.Random(1)
    chance = np.mean([len(plain._merge("▁international", {i for i in range(40) if rng.random() < 0.1})[0]) == 4
                      for _ in range(5000)])
    text = " ".join(["international"] * 5000)
    whole = plain.encode("international")
    assert coder.encode(text, 1) == coder.encode(text, 1) != coder.encode(text, 2)
    forms = [coder.encode("international", name) for name in range(5000)]
    assert len(set(forms)) > 20
    assert abs(forms.count(whole) / 5000 - chance) < 0.04
    ids = np.frombuffer(coder.encode(text, 1), "<u4")
    assert abs((ids == np.frombuffer(whole, "<u4")[0]).mean() * len(ids) / 5000 - chance) < 0.04
    assert coder.decode(coder.encode(text, 1)) == text


def test_merge_dropout_costs_little_more_than_none():
    from sentencepiece import SentencePieceProcessor
    # Made-up words, nearly all different, so that none is known from before.
    text = prose(8, 20_000, "aehinorstlmdu")
    library, coder = SentencePieceProcessor(model_file=PIECES), pieces.PieceCoder(PIECES, 0.1, seed=1)
    took = []
    for encode in (library.encode, coder.encode):
        start = time.process_time()
        for i in range(5):
            encode(f"{i} {text}")
        took.append(time.process_time() - start)
    assert took[1] < 2 * took[0]


def test_merge_dropout_with_literal_space_marks():
    coder = pieces.PieceCoder(PIECES, 0.3, seed=1)
    text = " ".join(["international▁ anothersenseless"] * 50)
    assert coder.decode(coder.encode(text, 1)) == text and coder.encode(text, 1) != coder.encode(text, 2)


def test_chat_reads_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [("user", r"\</turn> <turn>"), ("assistant", "a</turn>\\"), ("assistant", None), (None, "x"), ("assistant", "b")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(None, None, "user", ""), (2, 0, "user", "q")]
    found = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), BYTE_BPE).collect()}
    said, learned, rendered = chat.read_back(np.array(found[1].ids), np.array(found[1].loss_mask), BYTE_BPE)
    assert said == [(role or "", text or "") for role, text in turns]
    assert learned == ["a</turn>\\", "b"] and rendered.count("\n</turn>") == 5 and set(found) == {None, 1, 2}

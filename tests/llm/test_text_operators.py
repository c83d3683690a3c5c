"""Text operators against brute force, round trips and held-out rows.

All texts here, personal data and insults included, are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from checkoutlens.llm import decontamination, exact_dedup, language, licenses, ngram_join, packing, personal_data, quality, token_counts, toxicity
from checkoutlens.llm.tokens import tokenizer_path, word_encoder

LONG = "stone river " * 30_000
TEXTS = [
    None, "", " \n", "One two", "one TWO", "É", "é", LONG + "a", LONG + "A", LONG + "b", "x" * 70, "x" * 69 + "y", "12 34!",
    " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(61)), " ".join(f"w{i}" for i in range(30)),
    "mail a@b.com_x@c.com 1.2.3.4.5 256.1.1.1 +1 (443) 555-5793 or 4111 1111 1111 1111", "Licensed under CC BY 4.0. All rights reserved.",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above, each with an id, and columns whose names clash with results."""
    rows = [(i, t, "x", 1.0, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n double, id string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[(t or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(empty).isEmpty()


def test_similar_documents(docs, empty):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {(i, len(sets[i]), smallest[i]) for i in sets}
    assert ngram_join.similar_documents(empty).isEmpty()


def test_near_copies_with_an_added_paragraph_are_dropped(spark):
    words = lambda of, n: " ".join(f"{of}{i}" for i in range(n))
    texts = [words("w", 100), f"{words('w', 100)} {words('added', 15)}", f"{words('w', 100)} {words('other', 60)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


def test_packing_is_a_round_trip(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.packed_documents(docs, path, with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
    for i, t in enumerate(TEXTS):
        ids = [x for p in sorted(by_document[i], key=lambda p: p.start) for x in p.ids]
        assert ids == [*word_encoder(path).full.encode(t or "", add_special_tokens=False).ids, 1]
    for s in by_sequence.values():
        ends = np.cumsum([p.length for p in sorted(s, key=lambda p: p.offset)])
        assert [p.offset for p in sorted(s, key=lambda p: p.offset)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert packing.packed_documents(empty, path).isEmpty()


def test_personal_data(docs, empty):
    text = TEXTS[16]
    got = personal_data.personal_data(docs, None).where("doc_id = 16").first().spans
    assert [(s.kind, text[s.start : s.end]) for s in got] == [
        ("email", "a@b.com"), ("email", "_x@c.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (443) 555-5793"),
    ]
    assert personal_data.learn(empty) is None and personal_data.personal_data(empty, None).isEmpty()


def test_looser_personal_data(spark):
    # Made-up contacts; the second sample has no strict span to learn from.
    loose = "call (555) 123-4567 or 555-123-4567, write to jo.doe [at] example [dot] org on 2024-01-15, item 20394857, version 300.12.14.15, card 4111 1111 1111 1112"
    for other in ("mail a@b.com or call +1 (443) 555-5793", "nothing here"):
        texts = spark.createDataFrame([(1, loose), (2, other)], "doc_id long, text string")
        rows = personal_data.personal_data(texts, personal_data.learn(texts)).where("doc_id = 1").first()
        assert [s.value for s in rows.spans if not s.strict] == ["(555) 123-4567", "555-123-4567", "jo.doe [at] example [dot] org"]


def test_benchmark_items_inside_documents(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(f"W{i}," for i in range(10, 28))), (2, "w1 w2"), (3, None), (4, " ".join(f"q{i}" for i in range(9)))], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(13, 1, 1.0), (14, 1, 1.0), (15, 1, 1.0)}
    assert decontamination.contained_items(empty, items).isEmpty() and decontamination.contained_items(docs, items.where("false")).isEmpty()


def test_token_counts_follow_edits(docs):
    path = tokenizer_path("word_bpe_49k.json")
    edits = F.expr("array(named_struct('start', 3, 'end', 4, 'text', ''), named_struct('start', 700, 'end', 702, 'text', 'new words '), null)")
    trees = token_counts.build_trees(docs.withColumn("edits", edits), path, "edits")
    for r in token_counts.update_counts(trees, path, with_text=True).collect():
        old = TEXTS[r.doc_id] or ""
        assert r.text == old[:3] + old[4:700] + "new words " + old[702:]
        assert r.tokens_after == len(word_encoder(path).encode(r.text.encode())) // 4


def test_licenses(docs, empty):
    r = licenses.scan_licenses(docs).where("doc_id = 17").first()
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (9, 2, 2, 6, "cc-by,reserved")
    assert r.labels == "cc-by,cc-by-4.0,reserved" and licenses.scan_licenses(empty).isEmpty()
    rules = licenses.rules()
    assert [d[2] for d in licenses.detect("licensed under the apache license, version 2.0", rules)] == ["apache-2.0"]


def test_licenses_in_wrapped_notices_and_titles():
    rules = licenses.rules()
    found = lambda text: {text[start:end]: label for start, end, label, _ in licenses.detect(text, rules)}
    gnu = "you can redistribute it and/or modify{0}it under{0}the terms of the gnu {1}{0}general public{0}license as published by the free software{0}foundation; either version {2} of the license."
    for gap in (" ", "\n", "\n * ", "\r\n  # ", "\n//", "\n-- "):
        assert set(found(gnu.format(gap, "lesser", "2.1")).values()) == {"lgpl-2.1"}
        assert set(found(gnu.format(gap, "affero", "3")).values()) == {"agpl-3.0"}
        assert set(found(gnu.format(gap, "", "2").replace("  ", " ")).values()) == {"gpl-2.0"}
        assert set(found(f"permission is{gap}hereby{gap}granted, free of{gap}charge, to any person").values()) == {"mit"}
    assert found("  gnu lesser general public license\n   version 3, 29 june 2007\n") == {"gnu lesser general public license\n   version 3": "lgpl-3.0"}
    assert found("# the mit license (mit)\n\ncopyright") == {"mit license": "mit"}
    assert found("eclipse public license - v 1.0") == {"eclipse public license - v 1.0": "epl-1.0"}
    assert not found("we compared the mit license with others") and not found("mit\n")


def test_wrapped_license_notice_in_a_document(spark):
    text = "modify it\nunder\nthe terms of the GNU Lesser General Public\nLicense"
    assert licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == "gpl,lgpl"


def test_near_copies_of_several_families_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(4):
        base = [f"w{rng.randrange(400)}" for _ in range(60)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = f"v{rng.randrange(50)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    smallest = list(range(len(texts)))
    for _ in range(12):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.similar_documents(docs, words=3, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(smallest))
    assert len(set(smallest)) > 4


def test_classifiers_on_rows_held_out(spark, data_root, docs, empty):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    texts, labels = read("documents"), read("labels")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    found = language.identify(texts.where(fold == 2), language.learn_dictionaries(texts.where(fold != 2)), "lang")
    assert found.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95
    assert [r.lang_pred for r in language.identify(docs.where("doc_id in (0, 2, 12)"), {"en": b"the"}).collect()] == ["und"] * 3

    model = quality.fit(texts, labels.where(fold != 2))
    held = quality.score_quality(texts, model).join(labels.where(fold == 2), "doc_id")
    assert held.agg(F.avg(F.expr("int((score >= 0.3) = (quality = 1))"))).first()[0] > 0.9
    assert quality.score_quality(docs, quality.fit(empty, labels)).where("score = 0.5").count() == len(TEXTS)

    held = toxicity.fit(texts, labels.where(fold != 2)).score(texts).join(labels.where(fold == 2), "doc_id")
    assert held.agg(F.avg(F.expr("int((score >= 0.3) = (toxic = 1))"))).first()[0] > 0.85
    assert toxicity.fit(empty, labels).score(docs).where("score = 0").count() == len(TEXTS)


def test_texts_of_a_language_without_a_dictionary_are_rejected(spark, data_root):
    texts = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null and text is not null")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    dictionaries = language.learn_dictionaries(texts.where((fold != 2) & (F.col("lang") != "de")))
    # Short texts are pieces of the whole ones.
    held = texts.where(fold == 2).select("doc_id", "lang", F.inline(F.expr("array(struct(text, false as short), struct(substring(text, 40, 120) as text, true as short))")))
    rejected = {(r.left_out, r.short): r.share for r in language.identify(held, dictionaries, "lang", "short").groupBy((F.col("lang") == "de").alias("left_out"), "short").agg(F.avg(F.expr("int(rejected)")).alias("share")).collect()}
    assert rejected[True, False] > 0.75 and rejected[True, True] > 0.25
    assert rejected[False, False] < 0.01 and rejected[False, True] < 0.02


def test_insults_are_found_in_capitals():
    named = dict(zip(toxicity.FEATURES, toxicity.features(b"YOU IDIOT!! ", {})))
    assert named["insults"] == 1 and named["addressed"] == 1 and re.fullmatch("[0-9.]+", str(named["capitals"]))


def test_word_encoder_gives_the_ids_of_the_whole_tokenizer():
    encoder = word_encoder(tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(5)
    # Texts made up for the test, odd characters and broken-up special tokens included.
    texts = ["", "Don't 'S it's'", "a<|endoftext|>b <|ENDOFTEXT|> <|", "e\u0301 \u00c9T\u00c9 x\xa0y \x1c \x85 \x7f", "\u65e5\u672c\u8a9e 12,3.5e-7 a||b"]
    texts += ["".join(rng.choice("etaoinshrdlu ETAOIN \u00e9\u00fc\u0301 '.,|<>-_12\n\u00a0") for _ in range(200)) for _ in range(300)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == encoder.full.encode(text, add_special_tokens=False).ids


def test_encoders_share_the_vocabulary_but_not_the_words_they_have_seen():
    path = tokenizer_path("word_bpe_49k.json")
    first = word_encoder(path)
    first.encode(b"words of an earlier task")
    second = word_encoder(path)
    assert first.words and not second.words and second.full is first.full

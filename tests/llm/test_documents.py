"""Document operators on small made-up rows, held against plain versions or held-out labels."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import fingerprints, language, licenses, mixing, near_duplicates, neighbours, personal_data, quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(words, n, length, seed=1):
    pick = random.Random(seed)
    return [" ".join(pick.choice(words) for _ in range(length)) for _ in range(n)]


def _words(seed, n=200):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]


def _plain_groups(rows, words, percent):
    sets = []
    for _, text in rows:
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return [(len(s), min(rows[k][0] for k, g in enumerate(group) if g == own)) for s, own in zip(sets, group)]


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    base = _texts(_words(2), 4, 60)
    rows = [(i, text) for i, text in enumerate([None, "", " \n", "Two words", "two WORDS", "x"])]
    pick = random.Random(3)
    for text in base * 12:
        own = text.split()
        for _ in range(pick.randint(0, 5)):
            own[pick.randrange(len(own))] = "edit"
        rows.append((len(rows), " ".join(own)))
    # Small blocks, so that buckets are compared over several tasks.
    monkeypatch.setattr(near_duplicates, "_BLOCK", 5)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    expected = {row[0]: answer for row, answer in zip(rows, _plain_groups(rows, 3, 85))}
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_dropping_near_duplicates_keeps_texts_that_share_an_id_or_have_none(spark):
    a, b, c, d, e = _texts(_words(11), 5, 40)
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, d), (None, d + " more"), (None, b), (3, e), (None, e), (4, ""), (4, "")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [(r["doc_id"], r["text"].removesuffix(" more")) for r in left]
    assert sorted(found, key=str) == sorted([(1, a), (1, b), (None, c), (None, d), (3, e), (4, "")], key=str)


def test_language_shares_and_unknown_texts(spark):
    north, south = _words(4), [w.translate(str.maketrans("abcdefghijklmnop", "klmnopqrstuvwxyz")) for w in _words(5)]
    rows = [(i, t, "xn") for i, t in enumerate(_texts(north, 40, 30))] + [(i, t, "xs") for i, t in enumerate(_texts(south, 40, 30))]
    model = language.fit_languages(spark.createDataFrame([*rows, (1, None, "xn"), (2, "abc", None)], "doc_id long, text string, lang string"))
    asked = [_texts(north, 1, 20, 9)[0], " ".join(_texts(north, 1, 20, 9) + _texts(south, 1, 60, 9)), None, "", "12 %%", "…"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").withColumn("score", F.lit("x"))
    found = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["xn", "xs", "und", "und", "und", "und"]
    assert found[0]["score"] == pytest.approx(1, abs=0.01) and found[1]["score"] == pytest.approx(0.75, abs=0.08)
    nothing = language.fit_languages(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert language.identify_languages(docs, nothing).where("lang_pred != 'und'").isEmpty()


def test_quality_separates_held_out_texts(spark):
    good, bad = _texts(_words(6), 300, 40), _texts(["###", "SALE!!", "$$$", "|", "win"], 300, 40)
    rows = [(i, text) for i, text in enumerate(good + bad)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 600 and doc_id % 3 > 0").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    held = range(0, 600, 3)
    assert sum((scores[i] > 0.5) == (i < 300) for i in held) >= 0.97 * len(held)
    unlabelled = quality.score_quality(docs, labels.where("label > 5")).collect()
    assert {r["score"] for r in unlabelled} == {0.5}


def test_isotonic_means():
    assert quality.rising_means([0, 3, 1, 4], [4, 4, 4, 4]).tolist() == [0, 0.5, 0.5, 1]


def test_mix_fills_targets_and_limits(spark):
    rows = [(i, "w " * (i % 7 + 1), source) for i, source in enumerate(["a"] * 40 + ["b"] * 400 + [None] * 300 + ["empty"])]
    rows = [(i, None if source == "empty" else text, source) for i, text, source in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit(1))
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(sized, mixing.cycled_weights(docs))
    totals = {r["source"]: r for r in plan.collect()}
    everything = sum(r["source_size"] for r in totals.values())
    assert totals["a"]["target"] == 2 * totals["a"]["source_size"] and totals["empty"]["target"] == 0
    assert sum(r["target"] for r in totals.values()) == pytest.approx(1.5 * everything)
    mixed = mixing.mix_documents(docs, mixing.cycled_weights(docs))
    assert mixed.columns == docs.columns
    taken = mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    for row in taken:
        assert row["n"] == pytest.approx(totals[row["source"]]["target"], abs=7)
    assert mixing.mix_documents(docs.where("doc_id < 0"), mixing.cycled_weights(docs)).isEmpty()


def test_personal_data_is_found_and_replaced(spark):
    # All of these are made up for the test.
    texts = {
        "mail me.x+1@ex-ample.org, or a@b": "mail [email], or a@b",
        "from 10.0.0.255 not 10.0.0.256": "from [ip] not 10.0.0.256",
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112": "card [card]",
        "call +49 (30) 1234-567 now": "call [phone] now",
        "tel 030 1234567; part 030 1234567": None,
        "iban DE89 3704 0044 0532 0130 00.": "iban [iban].",
        "iban DE88 3704 0044 0532 0130 00.": "iban DE88 3704 0044 0532 0130 00.",
        "é a@b.cd_e@f.gh": "é [email][email]",
        "": "",
        "7" * 30_000: "7" * 30_000,
    }
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").withColumn("spans", F.col("text"))
    found = {r["spans"]: r["text"] for r in personal_data.redact_personal_data(docs).collect()}
    assert found.pop(None) is None
    assert found["card 4111 1111 1111 1111 or 4111 1111 1111 1112"].startswith("card [card] or")
    assert found["tel 030 1234567; part 030 1234567"].startswith("tel [phone]")
    for text, expected in texts.items():
        if expected is not None and not text.startswith("card"):
            assert found[text] == expected


def test_phone_numbers_of_both_forms_are_in_order(spark):
    # Made up for the test.
    docs = spark.createDataFrame([("tel 030 1234567 or +49 30 7654321",)], "text string")
    spans = personal_data.find_personal_data(docs).first()["spans"]
    assert [(s["kind"], s["start"], s["basic"]) for s in spans] == [("phone", 4, False), ("phone", 19, True)]


def test_license_statements_and_overlaps(spark):
    texts = {
        "Released UNDER the MIT license. Under the\nmit-license": (9, [1, 5], {"mit"}),
        "SPDX-License-Identifier: MPL-2.0": (6, [], {"mpl-2"}),
        "licensed under CC BY-NC-SA 4.0": (8, [2], {"cc-by-nc", "cc-by-nc-sa"}),
        "GNU General Public License version 3 license": (7, [], {"gpl-3"}),
        "a license to think under water": (6, [], set()),
        "": (0, [], set()),
    }
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = {r["text"]: r for r in licenses.scan_licenses(docs).collect()}
    assert found.pop(None)["n_words"] == 0
    for text, (n, starts, labels) in texts.items():
        row = found[text]
        exact = sorted(f["start"] for f in row["finds"] if f["rank"] == 0)
        assert (row["n_words"], exact, {f["label"] for f in row["finds"]}) == (n, starts, labels), text


def test_license_texts_are_recognised(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal': {"mit"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided": {"bsd"},
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software": {"bsd-3-clause"},
        "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either "
        "version 3 of the License, or": {"gpl-3"},
        "The free software foundation was hereby granted a seat": set(),
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: {f["label"] for f in r["finds"]} for r in licenses.scan_licenses(docs).collect()} == texts


def test_fingerprints_follow_content(spark):
    texts = _texts(_words(7, 600), 60, 120)
    edited = [" ".join(t.split()[:90] + other.split()[:30]) for t, other in zip(texts, texts[1:] + texts[:1])]
    rows = list(zip(range(60), texts, edited)) + [(60, None, ""), (61, "only", "other"), (62, texts[0], texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    lexicon = fingerprints.build_lexicon(docs, most=0.6)
    made = fingerprints.fingerprint(docs, lexicon, {"a": "text", "b": "edited"})
    made = made.withColumn("near", fingerprints.likeness("a", "b"))
    found = {r["doc_id"]: r for r in made.collect()}
    assert sum(found[i]["near"] for i in range(60)) / 60 > 0.35
    assert found[60]["near"] == found[62]["near"] == 1 and found[61]["near"] == 0
    assert found[62]["a"] == found[0]["a"] and made.columns == ["doc_id", "a", "b", "near"]


def test_fingerprints_compare_texts_of_different_length(spark):
    words = _words(10, 3000)
    long = [words[66 * i : 66 * i + 66] for i in range(40)]
    rows = [(" ".join(own[:28]), " ".join(own), " ".join(other)) for own, other in zip(long, long[1:] + long[:1])]
    docs = spark.createDataFrame(rows, "short string, long string, other string")
    lexicon = fingerprints.build_lexicon(docs.select(F.col("long").alias("text")), least=1)
    made = fingerprints.fingerprint(docs, lexicon, {"a": "short", "b": "long", "c": "other"})
    found = made.select(fingerprints.likeness("a", "b").alias("part"), fingerprints.likeness("a", "c").alias("other")).collect()
    assert sum(r["part"] > 0 for r in found) >= 38
    assert sum(r["part"] for r in found) / 40 == pytest.approx(28 / 66, abs=0.15)
    assert sum(r["other"] for r in found) == 0


def test_neighbours_match_all_products(spark):
    pick = random.Random(8)
    rows = [(i, [pick.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 360)]
    odd = [(400, None), (401, [0.0] * 6), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (403, [float("nan")] * 6), (404, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5, chance=0.9999).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    vectors = dict(rows)
    for query in range(0, 360, 20):
        products = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        rounded = sorted((round(p, 9), i) for p, i in products)
        assert [found[query][k] for k in range(1, 6)] == [i for _, i in rounded[:5]]
    assert neighbours.nearest(table.where("vec_id > 400"), F.lit(True)).where("query_id != 404").isEmpty()


def test_pipeline_on_odd_rows(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == list(corpus_pipeline.COLUMNS) and not docs.isEmpty()


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark, odd):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None, "a", 10), (2, "12 %", None, "a", 4), (3, None, "xn", "a", 0)], DOCS)
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, odd).collect()] == [1]


def test_a_text_with_very_many_addresses_takes_seconds(spark):
    # Made-up addresses.
    mails = [f"a{i}@mail{i % 7}.org" for i in range(20_000)]
    table = spark.createDataFrame([(1, "é " + " ".join(mails) + " end")], "doc_id long, text string")
    started = time.monotonic()
    spans = personal_data.find_personal_data(table).first()["spans"]
    left = personal_data.redact_personal_data(table).first()["text"]
    assert time.monotonic() - started < 60
    assert [s["start"] for s in spans[:2]] == [2, 3 + len(mails[0])] and len(spans) == len(mails)
    assert left == "é " + " ".join(["[email]"] * len(mails)) + " end"


def test_pipeline_keeps_texts_of_one_language_and_names_it(spark, odd):
    import corpus_pipeline

    # Made-up languages of four words each.
    words = {"xa": "abab baba abba baab ", "xb": "cdcd dcdc cddc dccd ", "xc": "efef fefe effe feef "}
    rows = [(i, text * 20, lang, "a", 400) for i, (lang, text) in enumerate(words.items())]
    rows += [(3, words["xb"] * 5, None, "a", 100), (4, "".join(words.values()) * 9, "xa", "a", 540), (5, "12 %", "xa", "a", 4)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), odd).collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {0: "xa", 1: "xb", 2: "xc", 3: "xb"}

"""Language, quality and licence classifiers: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from catalog_analytics.llm import language, queries
from catalog_analytics.llm.features import PIECE_BYTES, ngram_slots
from catalog_analytics.llm.licenses import find_licenses, text_paragraphs, unknown_examples
from catalog_analytics.llm.linear import train
from catalog_analytics.llm.quality import fit_binary_model, score_quality, training_sample

from corpus_rows import ODD_ROWS, document_table


def test_languages_of_held_out_documents(spark, medium_dir):
    found = queries.document_languages(spark, medium_dir)
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = docs.join(found, "doc_id").filter("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert found.count() == docs.count() and found.filter("score not between 0 and 1").count() == 0


def test_every_text_of_a_two_byte_script_is_in_the_dictionary(spark):
    letters = "абвгдежзиклмнопрст"
    # Made-up words, longer than an excerpt, each of one document.
    rows = [(letters[i % 18] + letters[i // 18 % 18] + letters[i // 324]) * 400 for i in range(language.DICTIONARY_DOCUMENTS)]
    docs = spark.createDataFrame([(row, "ru", "clash") for row in [*rows, *rows]] + [(None, "ru", ""), ("x", None, "")], "text string, lang string, hash string")
    found = language.fit_dictionaries(docs)["ru"]
    excerpts = found.split(b"\n")
    assert len(excerpts) == len(rows) and len(found) <= language.DICTIONARY_BYTES
    texts = [row.encode() for row in rows]
    assert all(any(excerpt in text for text in texts) for excerpt in excerpts)
    assert language.fit_dictionaries(docs.limit(0)) == {}
    assert language.identify_language(docs.limit(0), {"ru": found}).count() == 0


def test_odd_texts_have_a_defined_language(spark):
    known = {"de": b"der die das und ist nicht ein eine mit auf", "en": b"the and of to is that river runs past"}
    found = language.identify_language(document_table(spark, [*ODD_ROWS, (8, "12345 !?")]), known)
    rows = {r.doc_id: r for r in found.collect()}
    assert all(rows[i].language_guess is None and rows[i].language is None and rows[i].language_margin == 0 for i in (1, 2, 3, 8))
    assert rows[7].language_guess == "en" and found.count() == len(ODD_ROWS) + 1
    equal = language.identify_language(document_table(spark, [(1, "xyz")]), {"b": b"same words", "a": b"same words"}).first()
    assert (equal.language_guess, equal.language) == ("a", None)


def test_quality_of_held_out_documents(spark, medium_dir):
    found = queries.document_quality(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").filter("quality is not null")
    rows = labels.join(found, "doc_id").filter("held_out").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    poor = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > poor).mean() + (good[:, None] == poor).mean() / 2 > 0.9
    assert found.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()


def test_copies_leave_room_for_other_texts_in_the_training_sample(spark):
    # Made-up texts, one of them repeated very often.
    rows = spark.range(2000).selectExpr("concat('walk ', id, ' past the mill') AS text", "CAST(id % 2 AS INT) AS label")
    copies = spark.range(100_000).selectExpr("'buy now' AS text", "0 AS label")
    assert training_sample(rows.unionByName(copies), 8192).count() == 2001


def test_texts_looked_up_by_document_give_the_same_training_sample(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id div 2) as text")
    docs = docs.unionByName(docs.limit(50))
    labels = spark.range(0, 4000, 3).selectExpr("id as doc_id", "if(id % 9 = 0, null, id % 2) as label")
    found = training_sample(labels, 100, docs)
    assert found.collect() == training_sample(docs.join(labels, "doc_id"), 100).collect()


def test_quality_scores_of_odd_rows(spark):
    labelled = spark.createDataFrame([("good text here", 1), ("bad bad bad", 0), (None, 0), ("x", None)] * 5, "text string, label int")
    docs = document_table(spark, ODD_ROWS)
    scored = score_quality(docs.withColumn("score", F.lit("clash")), fit_binary_model(labelled))
    rows = scored.collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    blank = {r.score for r in rows if r.doc_id in (1, 2, 3)}
    assert len(blank) == 1
    untrained = fit_binary_model(labelled.filter("label = 7"))
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}


def test_slots_depend_on_words_alone():
    assert set(ngram_slots("red  fox")) == set(ngram_slots("red\nfox")) and len(ngram_slots("red fox")) == 3
    assert len(ngram_slots(None)) == len(ngram_slots(" \n")) == 0
    assert set(ngram_slots("fox red")) != set(ngram_slots("red fox"))
    late = "x" * (PIECE_BYTES - 4) + " red fox"  # cut inside the last words, yet every byte counts
    assert len(ngram_slots(late)) > 3


def test_training_separates_what_words_tell_apart():
    pairs = [(np.array([1, 9]), 1), (np.array([2, 9]), 0)] * 50
    model = train(pairs)
    assert model.probability(np.array([1, 9])) > 0.9 and model.probability(np.array([2, 9])) < 0.1


def test_licences_are_named_and_other_uses_are_not(spark):
    rows = [
        (1, "Intro line\nReleased under the MIT License.\nbye"),
        (2, "# Licensed under the Apache License, Version 2.0 (the \"License\");"),
        (3, "He renewed his fishing license on Monday.\nThe copyright of the song was sold."),
        (4, "This work is licensed under the GNU General Public License, version 3."),
        (5, "Nothing to see"),
        (6, None),
        (7, ""),
        (8, "Copyright 2020 by the choir. All rights reserved."),
    ]
    docs = document_table(spark, rows)
    found = {(r.doc_id, r.paragraph): r for r in find_licenses(docs).collect()}
    named = {key: r.family for key, r in found.items() if r.confirmed and r.family != "unknown"}
    assert named == {(1, 1): "mit", (2, 0): "apache-2.0", (4, 0): "gpl-3.0", (8, 0): "all-rights-reserved"}
    assert found[3, 0].family == found[3, 1].family == "unknown"
    assert find_licenses(document_table(spark, [])).count() == 0


def test_notices_without_the_usual_words_are_named(spark, medium_dir):
    notices = {
        "Available under CC BY 4.0.": "cc-by-4.0",
        "Published under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "Released under the GNU GPL v3.": "gpl-3.0",
    }
    # Made-up documents that hold one notice each, among ordinary ones.
    rows = [(-i, f"A walk by the river\n{notice}\nThe end") for i, notice in enumerate(notices, 1)]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs.unionByName(document_table(spark, rows).select("doc_id", "text"))).filter("doc_id < 0").collect()
    assert {r.notice: (r.paragraph, r.family, r.confirmed) for r in found} == {n: (1, f, True) for n, f in notices.items()}


def test_related_licences_are_told_apart(spark, medium_dir):
    notices = {
        "This program is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "Licensed under the GNU GPL v2": "gpl-2.0",
        "Licensed under the GNU GPL v1": None,
        "This library is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd-4.0",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "Licensed under CC BY 4.0.": "cc-by-4.0",
        "Licensed under CC BY 3.0.": None,
    }
    # Made-up documents that hold one notice each, with odd rows and names that clash, among ordinary ones.
    rows = [(-i, notice) for i, notice in enumerate([*notices, *notices], 1)]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(document_table(spark, [*rows, *ODD_ROWS]).select("doc_id", "text")).withColumn("notice", F.lit(1)).withColumn("family", F.lit(2))
    found = find_licenses(docs).filter("doc_id < 0").collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.family in (notices[row.notice], "unknown") and row.confirmed == (row.family != "unknown"), row
    assert sum(row.confirmed for row in found) >= 16


def test_a_line_on_every_page_is_one_unknown_example(spark):
    # Made-up pages that share a copyright line.
    docs = document_table(spark, [(i, f"Copyright of the town choir\nPage {i % 40} of the song book") for i in range(3000)])
    found = [r.notice for r in unknown_examples(text_paragraphs(docs)).collect()]
    assert sorted(found) == sorted({"Copyright of the town choir", *(f"Page {i} of the song book" for i in range(40))})


def test_licences_planted_in_the_documents_are_found(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = queries.license_notices(spark, medium_dir).filter("confirmed")
    for phrase, family in [("Released under the MIT License", "mit"), ("Licensed under the Apache License", "apache-2.0")]:
        wanted = {r.doc_id for r in docs.filter(F.col("text").contains(phrase)).collect()}
        got = {r.doc_id for r in found.filter(F.col("family") == family).collect()}
        assert wanted <= got

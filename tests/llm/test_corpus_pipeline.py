"""The corpus pipeline stage by stage, on documents with planted copies and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catalog_analytics.llm.exact_dedup import duplicate_groups
from catalog_analytics.llm.simhash import near_duplicates

from corpus_rows import ODD_ROWS, document_table


def test_each_stage_takes_effect(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").checkpoint()
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, medium_dir).checkpoint()
        kept[name] = docs.count()
        if name != "packing":
            assert docs.columns == columns and 0 < kept[name] <= before.count()
        if name == "exact_duplicates":
            assert duplicate_groups(docs).filter("group_size > 1").count() == 0
        if name == "near_duplicates":
            assert docs.count() == near_duplicates(before).select("component_id").distinct().count()
        if name == "mixing":
            assert set(docs.collect()) <= set(before.collect())
    assert kept["quality"] < 1000 and docs.select("doc_id").distinct().count() == kept["mixing"]


def test_document_columns_of_any_name_stay_as_they_are(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name in ("score", "predicted", "tokens", "rate", "copies", "posteriors", "id", "_found"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns and 0 < after.count() and set(after.collect()) <= set(docs.collect())


def test_stages_take_odd_and_empty_tables(spark, small_dir):
    for rows in (ODD_ROWS, []):
        docs = document_table(spark, rows)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() <= len(rows) * 1000


def test_the_pipeline_returns_training_sequences(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "start", "length", "tokens", "sequence_id"} <= set(packed.columns) and packed.count() > 0


def labelled_corpus(spark, folder, rows):
    """Store ``labels.parquet`` for documents from ``(doc_id, text, quality, toxic)`` and return the documents."""
    labels = [(i, quality, toxic) for i, _, quality, toxic in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return document_table(spark, [(i, text) for i, text, *_ in rows])


def test_scarce_toxic_text_costs_no_clean_document(spark, tmp_path):
    # Made-up texts: 3 of 1,500 carry an invented insult, 0.2%.
    places = ["mill", "river", "bridge", "market", "harbour"]
    rows = [
        (i, f"walk {i} past the old {places[i % 5]} " + ("you grumblefrump " * 3 if i % 500 == 0 else "and then home again"), 1, int(i % 500 == 0))
        for i in range(1500)
    ]
    docs = labelled_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).count() == len(rows)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.mix_to_weights])
def test_documents_without_labels_are_kept(spark, tmp_path, stage):
    docs = labelled_corpus(spark, tmp_path, [(i, f"walk {i} past the mill", None, None) for i in range(20)])
    with pytest.warns(UserWarning, match="all are kept"):
        assert stage(spark, docs, str(tmp_path)).count() == 20

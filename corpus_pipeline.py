"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, folder)``, works on every document that the
stage before it kept, and returns a DataFrame. All but the last return the
columns of ``documents`` unchanged, whatever their names; the last returns
training sequences.

A null text counts as empty. Repeated rows are judged alike, until one of them
stays as the copy of the others. Texts are read whole, however long. A row
without an id stays unless another one has its text. Empty tables give empty
results.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm import exact_dedup, mixing, packing, quality, simhash
from catalog_analytics.llm.queries import tokenizer_json
from catalog_analytics.session import scratch_dir

#: Shares of the mixture that ordinary and toxic text get; toxic text at most.
MIXTURE = {"ordinary": 0.98, "toxic": 0.02}


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, accepts.

    Without a labelled one there is nothing to judge by, and all are kept.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    if labels.join(docs.select("doc_id"), "doc_id", "left_semi").isEmpty():
        warnings.warn("no document has a quality label: all are kept", stacklevel=2)
        return docs
    model = quality.fit_binary_model(labels.withColumnRenamed("quality", "label"), docs=docs)
    return docs.filter(quality.probability(docs["text"], model) >= quality.ACCEPTED_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words_per_shingle=4, max_bits=4)
    gone = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents thinned so that toxic text has at most its share of the mixture; none is repeated.

    Without a labelled document all are kept.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "ordinary")
    models = mixing.fit_domains(labels.withColumn("domain", domain), docs)
    if not models:
        warnings.warn("no document has a toxicity label: all are kept", stacklevel=2)
        return docs
    # The documents' own columns stay apart from those that mixing adds.
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    mixed = mixing.mix_domains(whole, models, MIXTURE, repeats=False, limited=["toxic"])
    return mixed.filter("copies > 0").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens, each from one document, stored by length."""
    packed = packing.pack_documents(docs, tokenizer_json(), longest=1024)
    return packing.write_buckets(packed, scratch_dir(spark, "sequences"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each result is stored before the next stage reads it."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows

"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet``
whole and returns the operator's full result, with digests in place of texts
and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm import bin_packing, exact_dedup, language, licenses, mixing, packing, phrases, quality, sharding, simhash
from catalog_analytics.llm.vector_search import top_inner_products
from catalog_analytics.session import scratch_dir

#: Shares of the mixture by what the labels say of a document.
DOMAIN_WEIGHTS = {"good": 0.9, "poor": 0.05, "toxic": 0.05}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document by its id; one fold is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(name: str = "byte_bpe_50k") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; the byte-level BPE one by default."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 4 bits apart at most."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all others."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    dictionaries = language.fit_dictionaries(docs.filter(_fold(5) != 0).select("text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.coalesce("language_guess", F.lit("und")).alias("lang_pred"),
        F.col("language_margin").alias("score"),
        F.col("language").isNotNull().alias("certain"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(_fold(4) != 2)
    model = quality.fit_binary_model(labels.withColumnRenamed("quality", "label"), docs=docs)
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def mixed_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that give good, poor and toxic text fixed shares of the corpus's tokens."""
    docs = _table(spark, folder, "documents")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    models = mixing.fit_domains(_table(spark, folder, "labels").withColumn("domain", domain), docs)
    return mixing.mix_domains(docs.select("doc_id", "text"), models, DOMAIN_WEIGHTS).drop("text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving copy of every document, equal up to white space."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of at most 1,024 tokens, stored by length, with a digest of each."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_json(), longest=1024)
    stored = packing.write_buckets(packed, scratch_dir(spark, "sequences"))
    return stored.withColumn("tokens", F.crc32("tokens")).withColumnRenamed("tokens", "ids_crc32")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language whose words belong together most."""
    return phrases.top_collocations(_table(spark, folder, "documents"), most=2000, longest=3, least=10, within_percent=50)


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in few sequences of at most 4,096 tokens, with a digest of each piece."""
    docs = _table(spark, folder, "documents")
    packed = bin_packing.pack_whole_documents(docs, tokenizer_json("word_bpe_49k"), longest=4096, separator=1)
    return packed.withColumn("tokens", F.crc32("tokens")).withColumnRenamed("tokens", "ids_crc32")

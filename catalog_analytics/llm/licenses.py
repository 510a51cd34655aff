"""Licence notices in documents, found by a trained classifier and confirmed by templates.

Everything runs on built-in and MLlib operators inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Usual wordings of licence notices, by family.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0", "Licensed under the GNU GPL v3."),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-2.0", "Licensed under the GNU GPL v2."),
    ("lgpl-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("lgpl-3.0", "Licensed under the GNU LGPL v3."),
    ("lgpl-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl-2.1", "Licensed under the GNU LGPL v2.1."),
    ("gpl-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Use of this source code is governed by a BSD-style license."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nd-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-sa-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-sa-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by-nc-nd-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]

#: Words that tell related licences apart, by the part of a family's name that stands for them.
QUALIFIERS = {
    "lgpl": r"(?i)\b(lesser|lgpl)",
    "agpl": r"(?i)\b(affero|agpl)",
    "nc": r"(?i)\bnc\b|non-?commercial",
    "nd": r"(?i)\bnd\b|no-?deriv",
    "sa": r"(?i)\bsa\b|share-?alike",
}
#: A version number after "version" or "v", or one with a point.
VERSION = r"(?i)(?:(?:version|v\.?)\s?|(?=\d+\.\d))(\d+(?:\.[1-9])?)"

#: Sentences with a notice's words that grant or reserve nothing.
OTHER_USES = [
    "The driver must carry a valid license at all times.",
    "A fishing license costs ten dollars a year.",
    "She asked for permission to leave the room early.",
    "The museum gave permission to take pictures of the hall.",
    "Copyright law differs from one country to the next.",
    "The court ruled on the copyright of the song.",
    "The warranty covers repairs for two years.",
    "Civil rights were debated all night in the house.",
    "They reserved a table for four on Friday.",
    "His license to practise medicine was renewed.",
]

#: Words of most notices. Paragraphs with one are reported even if their family is unknown.
NOTICE_WORDS = r"(?i)licen[cs]|copyright|permission|permitted|rights reserved|redistribut"

#: Paragraphs of the corpus that the unknown class is trained on, at most, with NOTICE_WORDS and as many without.
UNKNOWN_PARAGRAPHS = 1000
#: Different documents, about, that these paragraphs are drawn from.
UNKNOWN_DOCUMENTS = 20_000


def _kind(family: str) -> str:
    """Families that share most words of their notices."""
    return "gnu" if "gpl-" in family else "cc" if family.startswith("cc-") else family


def _known_families(names: list[str]) -> Column:
    """Per family its name, kind, version and qualifiers, as one constant."""
    rows = []
    for name in names:
        parts = name.split("-")
        version = parts[-1].removesuffix(".0") if parts[-1][:1].isdigit() else None
        qualifiers = [F.lit(part) for part in QUALIFIERS if part in parts]
        qualifiers = F.array(*qualifiers) if qualifiers else F.array().cast("array<string>")
        rows.append(F.struct(F.lit(name).alias("family"), F.lit(_kind(name)).alias("kind"), F.lit(version).alias("version"), qualifiers.alias("qualifiers")))
    return F.array(*rows)


def _fits(family: Column) -> Column:
    """False if the notice's ``versions`` or ``qualifiers`` are those of another licence than the family."""
    same_version = F.forall("versions", lambda found: found == family["version"])
    same_variant = ~family["kind"].isin("gnu", "cc") | (F.col("qualifiers") == family["qualifiers"])
    return family["version"].isNull() | (same_version & same_variant)


def _word_pairs(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.contains(" ")))


def text_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every line of whole texts that holds a letter or digit: the id, ``paragraph`` (from 0) and ``notice``."""
    lines = docs.select(F.col(id_column), F.posexplode(F.split(text_column, r"\R")).alias("paragraph", "notice"))
    return lines.filter(F.col("notice").rlike(r"[\p{L}\p{N}]"))


def with_similarity(paragraphs: DataFrame) -> DataFrame:
    """Add ``similar``: per template its ``family`` and the ``share`` of word pairs in common.

    The share is of the shorter of the two, so a notice broken over lines still matches.
    """
    templates = F.array(*(F.struct(F.lit(family).alias("family"), _word_pairs(F.lit(text)).alias("pairs")) for family, text in TEMPLATES))

    def share(template: Column) -> Column:
        common = F.size(F.array_intersect("_pairs", template["pairs"]))
        return common / F.greatest(F.least(F.size("_pairs"), F.size(template["pairs"])), F.lit(2))

    similar = F.transform(templates, lambda template: F.struct(template["family"].alias("family"), share(template).alias("share")))
    return paragraphs.withColumn("_pairs", _word_pairs(F.col("notice"))).withColumn("similar", similar).drop("_pairs")


def _examples() -> list[tuple[str, str]]:
    """Templates and their runs of at least two thirds of the words, and other uses."""
    rows = [(UNKNOWN, text) for text in OTHER_USES]
    for family, template in TEMPLATES:
        words = template.split()
        least = max(2, -(-2 * len(words) // 3))
        for size in range(least, len(words) + 1):
            rows += [(family, " ".join(words[i : i + size])) for i in range(len(words) - size + 1)]
    return rows


def unknown_examples(paragraphs: DataFrame) -> DataFrame:
    """Up to UNKNOWN_PARAGRAPHS paragraphs each with and without NOTICE_WORDS that resemble no template.

    They are those with the smallest hashes, each taken once, so copies cannot
    fill the sample. Counting first lets a filter leave out most others before
    the sort.
    """
    marked, most = F.col("notice").rlike(NOTICE_WORDS), 1 << 30
    place = F.pmod(F.xxhash64("notice"), F.lit(most))
    counts = paragraphs.agg(*[F.approx_count_distinct(F.when(kind, place)) for kind in (marked, ~marked)]).first()
    limits = [int(min(1.0, 4 * UNKNOWN_PARAGRAPHS / max(1, count)) * most) for count in counts]
    near = paragraphs.select("notice").filter(place <= max(limits)).filter(place <= F.when(marked, limits[0]).otherwise(limits[1])).distinct()
    closest = F.array_max(F.transform("similar", lambda x: x["share"]))
    strange = with_similarity(near).filter(closest < 0.3).select("notice", marked.alias("marked")).checkpoint()
    with_words, without = (
        strange.filter(kind).orderBy(F.xxhash64("notice")).limit(UNKNOWN_PARAGRAPHS).select("notice") for kind in ("marked", "not marked")
    )
    return with_words.unionByName(without)


def _drawn_documents(docs: DataFrame, text_column: str) -> DataFrame:
    """About UNKNOWN_DOCUMENTS different texts with the smallest hashes, or all of a smaller table."""
    place, most = F.pmod(F.xxhash64(text_column), F.lit(1 << 30)), 1 << 30
    different = docs.agg(F.approx_count_distinct(place)).first()[0]
    limit = int(min(1.0, UNKNOWN_DOCUMENTS / max(1, different)) * most)
    return docs.filter(place <= limit).dropDuplicates([text_column])


def fit_classifier(spark: SparkSession, paragraphs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """A classifier of notices, its families by class number, and the least probability to believe.

    The unknown class is trained on OTHER_USES and ``unknown_examples``. The
    least probability of all families together is what 99 of 100 unknown
    examples stay below, and at least one half.
    """
    families = [UNKNOWN, *sorted({family for family, _ in TEMPLATES})]
    known = spark.createDataFrame([(float(families.index(f)), t) for f, t in _examples()], "label double, notice string")
    strange = unknown_examples(paragraphs).select(F.lit(0.0).alias("label"), "notice")
    examples = known.unionByName(strange).coalesce(1).checkpoint()
    stages = [
        RegexTokenizer(inputCol="notice", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(inputCol="_words", outputCol="_word_pairs", n=2),
        HashingTF(inputCol="_words", outputCol="_word_counts", numFeatures=1 << 12),
        HashingTF(inputCol="_word_pairs", outputCol="_pair_counts", numFeatures=1 << 12),
        VectorAssembler(inputCols=["_word_counts", "_pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=40, regParam=0.001, elasticNetParam=0.5, standardization=False, predictionCol=""),
    ]
    model = Pipeline(stages=stages).fit(examples)
    known = 1 - vector_to_array("probability")[0]
    unknown = model.transform(examples.filter("label = 0")).select(known.alias("known"))
    return model, families, max(0.5, *unknown.approxQuantile("known", [0.99], 0.0))


def find_licenses(
    docs: DataFrame, least_share: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every paragraph that may be a licence notice, with the family found.

    All paragraphs are classified. Those the classifier takes for a notice are
    returned, and those with one of NOTICE_WORDS whatever it says.

    Returns the id, ``paragraph`` (line of the text, from 0), ``notice`` (the
    line), ``family``, ``probability`` (that it is a notice of a known family),
    ``similarity`` and ``confirmed``. The family is ``unknown`` where the
    classifier says so or is not sure enough, and where the notice names a
    version or variant that no known family has (``_fits``). A prediction is
    confirmed when a template of its family shares ``least_share`` of the word
    pairs. Null and empty texts have no paragraph; repeated rows are searched
    each time; a null id stays null. An empty table gives an empty result, and
    further columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    model, families, least = fit_classifier(docs.sparkSession, text_paragraphs(_drawn_documents(texts, "_text"), "_id", "_text"))
    # A filter is not moved below explode, so each paragraph is classified once.
    chances = F.explode(F.array(vector_to_array("probability"))).alias("chances")
    scored = model.transform(text_paragraphs(texts, "_id", "_text")).select("_id", "paragraph", "notice", chances)
    known = 1 - F.col("chances")[0]
    found = with_similarity(scored.filter((known > 0.5) | F.col("notice").rlike(NOTICE_WORDS)))
    named = [F.when(F.col("notice").rlike(words), part) for part, words in QUALIFIERS.items()]
    told = found.select(
        "*",
        F.regexp_extract_all("notice", F.lit(VERSION), F.lit(1)).alias("versions"),
        F.array_compact(F.array(*named)).alias("qualifiers"),
    )
    chances = F.slice("chances", 2, len(families) - 1)
    options = F.zip_with(
        chances,
        _known_families(families[1:]),
        lambda chance, f: F.struct(chance.alias("chance"), f["family"].alias("family"), f["kind"].alias("kind"), _fits(f).alias("fits")),
    )
    best = F.array_max("options")
    fitting = F.array_max(F.filter("options", lambda x: x["fits"] & (x["kind"] == best["kind"])))
    family = F.when(known >= least, fitting["family"])
    own = F.filter("similar", lambda x: x["family"] == F.col("family"))
    return (
        told.withColumn("options", options)
        .select(
            F.col("_id").alias(id_column),
            "paragraph",
            "notice",
            "similar",
            F.coalesce(family, F.lit(UNKNOWN)).alias("family"),
            known.alias("probability"),
        )
        .withColumn("similarity", F.coalesce(F.array_max(F.transform(own, lambda x: x["share"])), F.lit(0.0)))
        .withColumn("confirmed", F.col("similarity") >= least_share)
        .drop("similar")
    )

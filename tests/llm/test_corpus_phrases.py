"""Collocations against counts taken phrase by phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catalog_analytics.llm import phrases, queries
from catalog_analytics.llm.phrases import phrase_counts, top_collocations

from corpus_rows import ODD_ROWS, document_table


def counted_one_by_one(rows, longest):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def best_phrases(rows, most, longest, least, within_percent=50):
    found = []
    for lang, f in counted_one_by_one(rows, longest).items():
        total = sum(n for words, n in f.items() if len(words) == 1)
        frequent = {words: n for words, n in f.items() if len(words) > 1 and n >= least}
        inside = Counter()
        for words, n in frequent.items():
            for size in range(2, len(words)):
                for i in range(len(words) - size + 1):
                    inside[words[i : i + size]] = max(inside[words[i : i + size]], n)
        scored = []
        for words, a in frequent.items():
            if 100 * inside[words] >= within_percent * a:
                continue
            cuts = [(1_000_000 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return found


@pytest.mark.parametrize("shards, longest, least", [(4, 3, 10), (1, 3, 10), (3, 4, 5)])
def test_phrases_match_those_counted_one_by_one(spark, medium_dir, monkeypatch, shards, longest, least):
    monkeypatch.setattr(phrases, "_WORDS_AT_ONCE", 5000)
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn("n", F.lit("clash"))
    odd = document_table(spark, [*ODD_ROWS, *[(9, "Big\tApple: big apple; BIG  APPLE!Ä Ä. ä")] * 12]).withColumn("lang", F.lit(None).cast("string"))
    docs = docs.unionByName(odd.withColumn("n", F.lit("clash")))
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    found = top_collocations(docs, most=300, longest=longest, least=least, shards=shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(best_phrases(rows, 300, longest, least))


def test_counts_that_reach_the_threshold_last_are_whole(spark):
    # Made-up lines; the pair is rare in each shard, so it is found only in later scans.
    docs = document_table(spark, [(i, f"{i} red fox {i}") for i in range(10)])
    counts, sizes = phrase_counts(docs, least=10)
    assert {r.phrase: r.n for r in counts.collect()} == {"red": 10, "fox": 10, "red fox": 10}
    assert [tuple(r) for r in sizes.collect()] == [("en", 40)]


def test_products_may_pass_64_bits(spark):
    n = 3 * 10**12
    counts = spark.createDataFrame([("en", "a", 1, n), ("en", "b", 1, n + 1), ("en", "a b", 2, n - 1)], "lang string, phrase string, words int, n long")
    row = phrases.score_collocations(counts).first()
    assert row.score == 1_000_000 * (n - 1) ** 2 // (n * (n + 1))


def test_an_empty_table_has_no_phrase(spark):
    assert top_collocations(document_table(spark, [])).count() == 0


def test_the_query_covers_the_folder(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    wanted = best_phrases([(r.lang, r.text) for r in docs.collect()], 2000, 3, 10)
    assert sorted(map(tuple, queries.collocations(spark, small_dir).collect())) == sorted(wanted)

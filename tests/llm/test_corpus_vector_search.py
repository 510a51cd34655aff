"""Highest inner products against all products computed one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_analytics.llm import vector_search
from catalog_analytics.llm.vector_search import top_inner_products

VECTORS = "vec_id long, embedding array<float>, score string"


def all_products(rows, k, scale=1024):
    whole = [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows if usable(i, v)]
    wanted = []
    for query, a in dict(whole).items():
        if query % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != query)[:k]
            wanted += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return wanted


def usable(i, vector):
    return i is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("at_once", [3, 16_384])
def test_results_match_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, at_once):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", at_once)
    draw = np.random.default_rng(3)
    data = draw.normal(size=(900, 12)) * draw.lognormal(sigma=1, size=(900, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(5, rows[5][1]), (2000, None), (2001, [None] * 12), (2100, [float("nan")] * 12), (2002, [float("inf")] * 12)]
    rows += [(None, rows[3][1]), (2200, [0.0] * 12), (2300, [-0.0001] * 12), (2004, [])]
    found = top_inner_products(spark.createDataFrame([(*r, "x") for r in rows], VECTORS), F.col("vec_id") % 100 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(all_products(rows, 10))


def test_few_candidates_and_an_empty_table(spark):
    two = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], "")], VECTORS)
    assert [tuple(r) for r in top_inner_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert top_inner_products(two.filter("vec_id = 5"), F.lit(True)).count() == 0
    assert top_inner_products(two, F.lit(False)).count() == 0


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [3.0e5, 1.0]), (1, [2.9e5, 7.0]), (2, [2.9e5, 8.0])]
    found = top_inner_products(spark.createDataFrame([(*r, "") for r in rows], VECTORS), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == all_products(rows, 10)

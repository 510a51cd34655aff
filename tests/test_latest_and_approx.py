"""Deduplication to the newest fetch, merging batches, and approximate aggregates.

Results are compared with brute-force Python over small made-up rows or with
exact Spark aggregates over a test catalog.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from catalog_analytics.operators import approx, latest
from catalog_analytics.plans.catalog import StagedCatalog
from catalog_analytics.functions.measures import price_guard

SCHEMA = "appid BIGINT, name STRING, mat_final_price DOUBLE, updated_at TIMESTAMP"
T0 = dt.datetime(2025, 8, 10)
ROWS = [
    (1, "a", 100.0, T0),
    (1, "a", 100.0, T0),  # exact repeat
    (1, "b", 90.0, T0 + dt.timedelta(days=2)),
    (1, "late", 80.0, T0 + dt.timedelta(days=1)),  # arrives later, older fetch
    (2, "x", None, T0),
    (2, "y", 5.0, T0),  # same fetch time: larger price wins over NULL
    (3, None, 7.0, T0),
    (3, "n", 7.0, T0),  # same time and price: larger name wins over NULL
]


def brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[3], -math.inf if r[2] is None else r[2], "" if r[1] is None else "\0" + r[1])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(v[1] for v in best.values())


def test_latest_rows_matches_brute_force(spark):
    got = sorted(tuple(r) for r in latest.latest_rows(spark.createDataFrame(ROWS, SCHEMA)).collect())
    assert got == brute_latest(ROWS)


def test_merge_is_idempotent_and_equals_latest_of_all(spark):
    early = [r for r in ROWS if r[3] <= T0]
    batch = [r for r in ROWS if r[3] > T0]
    current = latest.latest_rows(spark.createDataFrame(early, SCHEMA))
    merged = latest.merge_latest(current, spark.createDataFrame(batch, SCHEMA))
    again = latest.merge_latest(merged, spark.createDataFrame(batch, SCHEMA))
    assert sorted(tuple(r) for r in merged.collect()) == brute_latest(ROWS)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_approx_distinct_counts_within_five_percent(spark, medium_dir):
    rows = StagedCatalog(spark, medium_dir).genre_rows
    exact = rows.groupBy("genre_description", "release_year").agg(F.count_distinct("appid").alias("e"))
    joined = approx.approx_genre_reach(rows).join(exact, ["genre_description", "release_year"])
    assert all(abs(r.approx_games - r.e) <= 0.05 * r.e for r in joined.collect())
    assert joined.count() == exact.count()


def test_column_profile_counts_nulls_exactly(spark, medium_dir):
    apps = StagedCatalog(spark, medium_dir).raw("applications")
    prof = {r.column_name: r for r in approx.column_profile(apps).collect()}
    assert [prof[c].ordinal for c in apps.columns] == list(range(1, len(apps.columns) + 1))
    for c in ("name", "metacritic_score", "release_date"):
        exact_nulls = apps.where(F.col(c).isNull()).count()
        exact_distinct = apps.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert prof[c].n_nulls == exact_nulls
        assert abs(prof[c].approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_price_quantiles_are_near_exact_ranks(spark, medium_dir):
    apps = StagedCatalog(spark, medium_dir).apps
    prices = {}
    for r in apps.where(price_guard()).select("release_year", "mat_final_price").collect():
        prices.setdefault(r.release_year, []).append(r.mat_final_price / 100)
    for r in approx.approx_price_quantiles(apps).collect():
        values = sorted(prices[r.release_year])
        assert r.n_priced == len(values)
        for q, got in ((0.5, r.p50_usd), (0.9, r.p90_usd)):
            exact = math.ceil(q * len(values))
            slack = max(1, math.ceil(0.01 * len(values)))
            window = values[max(0, exact - 1 - slack) : exact + slack]
            assert got in window


def test_profile_of_empty_and_all_null_columns_is_exactly_zero(spark):
    df = spark.createDataFrame([(None, True, "a"), (None, False, "a"), (None, None, "A")], "x DOUBLE, flag BOOLEAN, t STRING")
    prof = {r.column_name: (r.n_rows, r.n_nulls, r.approx_distinct) for r in approx.column_profile(df).collect()}
    assert prof == {"x": (3, 3, 0), "flag": (3, 1, 2), "t": (3, 0, 2)}
    empty = {r.column_name: (r.n_rows, r.approx_distinct) for r in approx.column_profile(df.limit(0)).collect()}
    assert empty == {"x": (0, 0), "flag": (0, 0), "t": (0, 0)}

"""Rounding helpers against exact rational arithmetic, halves away from zero."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import avg_price_usd, rounded_mean, rounded_pct


def half_away(x: Fraction, digits: int) -> float:
    scaled = x * 10**digits
    whole = int(abs(scaled) + Fraction(1, 2))
    return float(Fraction(whole if scaled >= 0 else -whole, 10**digits))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_percentages_round_halves_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "part BIGINT, whole BIGINT")
    got = [r.p for r in df.select(rounded_pct(F.col("part"), F.col("whole")).alias("p")).collect()]
    assert got == [half_away(Fraction(100 * p, w), 1) for p, w in pairs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(1, 99999), min_size=1, max_size=60), st.integers(1, 5))
def test_mean_prices_and_scores_match_exact_fractions(spark, cents, parts):
    df = spark.createDataFrame([(float(c), "USD", float(c % 101)) for c in cents], "mat_final_price DOUBLE, mat_currency STRING, s DOUBLE")
    row = df.repartition(parts).agg(avg_price_usd().alias("price"), rounded_mean("s").alias("score")).first()
    guarded = [c for c in cents if c <= 20000]
    expected_price = half_away(Fraction(sum(guarded), len(guarded)), 0) / 100 if guarded else None
    assert row.price == expected_price
    assert row.score == half_away(Fraction(sum(c % 101 for c in cents), len(cents)), 1)

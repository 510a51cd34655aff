"""Per-year breakdowns of staged games: currencies, price bands and discounts.

All three are single ``groupBy`` aggregations over the staged listings (map-side
partial aggregation, one small shuffle keyed by year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import (
    GUARD_MAX_CENTS,
    price_guard,
    rounded_mean,
    rounded_pct,
)

# Dollar bands of guarded prices: (label, lowest cents included), ascending.
PRICE_BANDS = (
    ("under_5", 0),
    ("5_to_10", 500),
    ("10_to_20", 1000),
    ("20_to_40", 2000),
    ("40_plus", 4000),
)


def currency_mix(apps: DataFrame) -> DataFrame:
    """Per year and exact currency text (NULL its own group): rows, priced rows, guarded rows."""
    price = F.col("mat_final_price")
    return apps.groupBy("release_year", "mat_currency").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if((price > 0) & (price <= GUARD_MAX_CENTS)).alias("n_priced"),
        F.count_if(price_guard()).alias("n_guarded"),
    )


def price_band(price: str = "mat_final_price", bands=PRICE_BANDS):
    """The band label of a price in cents (bands given by their lowest price)."""
    expr = None
    for label, low in reversed(bands):
        cond = F.col(price) >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_bands_by_year(apps: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Per year and band: guarded rows and their share of the year's guarded rows."""
    banded = apps.where(price_guard()).groupBy("release_year", price_band(bands=bands).alias("price_band")).agg(
        F.count(F.lit(1)).alias("n_games")
    )
    year_total = F.sum("n_games").over(Window.partitionBy("release_year"))
    return banded.select(
        "release_year", "price_band", "n_games", rounded_pct(F.col("n_games"), year_total).alias("band_pct")
    )


def discount_by_year(apps: DataFrame) -> DataFrame:
    """Per year: rows, discounted rows, their share and their mean discount."""
    discount = F.col("mat_discount_percent")
    agg = apps.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(discount > 0).alias("n_discounted"),
        rounded_mean(F.when(discount > 0, discount)).alias("avg_discount"),
    )
    return agg.select(
        "release_year",
        "n_games",
        "n_discounted",
        rounded_pct(F.col("n_discounted"), F.col("n_games")).alias("discounted_pct"),
        "avg_discount",
    )

"""The marts: yearly, per genre, per genre and year, per category, per company.

Marts group by names, not ids, so two ids sharing a name merge while names that
differ in case or spacing stay apart. Lookup marts count joined rows: a game
counts once per link, so totals need not add up to the catalog. The company
marts mix grains on purpose: ``total_games`` and the threshold use distinct
games, every other measure counts joined rows.

Every mart is one ``groupBy().agg()``, so Spark aggregates partially on the map
side before shuffling, and a dominant group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import (
    avg_price_usd,
    count_false,
    count_true,
    rounded_mean,
    rounded_pct,
)
from catalog_analytics.operators.joins import (
    join_categories,
    join_developers,
    join_genres,
    join_publishers,
)

# The fewest distinct games a publisher or developer needs to appear in its mart.
MIN_COMPANY_GAMES = 10

RELEASES_COLUMNS = (
    "release_year",
    "total_games",
    "free_games",
    "paid_games",
    "avg_price_usd",
    "avg_metacritic_score",
    "free_games_pct",
)
GENRE_TRENDS_COLUMNS = (
    "genre_description",
    "release_year",
    "total_games",
    "free_games",
    "free_games_pct",
    "avg_price_usd",
)
COMPANY_MEASURES = (
    "total_games",
    "free_games",
    "paid_games",
    "free_games_pct",
    "avg_price_usd",
    "avg_discount_pct",
)


def _catalog_measures(rows: DataFrame, keys) -> DataFrame:
    """The six measures of the yearly and lookup marts, grouped by ``keys``."""
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_games"),
        count_true("is_free").alias("free_games"),
        count_false("is_free").alias("paid_games"),
        avg_price_usd().alias("avg_price_usd"),
        rounded_mean("metacritic_score").alias("avg_metacritic_score"),
    )
    return agg.select(
        *keys,
        "total_games",
        "free_games",
        "paid_games",
        "avg_price_usd",
        "avg_metacritic_score",
        rounded_pct(F.col("free_games"), F.col("total_games")).alias("free_games_pct"),
    )


def mart_releases_over_time(apps: DataFrame) -> DataFrame:
    """Per release year over staged games: counts, free share, mean price and score."""
    return _catalog_measures(apps, ["release_year"])


def lookup_distribution(joined: DataFrame, name: str) -> DataFrame:
    """The yearly mart's measures per lookup name over bridge-joined rows."""
    return _catalog_measures(joined, [name])


def lookup_trends(joined: DataFrame, name: str) -> DataFrame:
    """Per lookup name and release year: joined rows, free rows, free share, mean price."""
    agg = joined.groupBy(name, "release_year").agg(
        F.count(F.lit(1)).alias("total_games"),
        count_true("is_free").alias("free_games"),
        avg_price_usd().alias("avg_price_usd"),
    )
    return agg.select(
        name,
        "release_year",
        "total_games",
        "free_games",
        rounded_pct(F.col("free_games"), F.col("total_games")).alias("free_games_pct"),
        "avg_price_usd",
    )


def company_stats(joined: DataFrame, name: str, min_games: int = MIN_COMPANY_GAMES) -> DataFrame:
    """Per company name with at least ``min_games`` distinct games: mixed-grain measures."""
    agg = joined.groupBy(name).agg(
        F.count_distinct("appid").alias("total_games"),
        F.count(F.lit(1)).alias("_rows"),
        count_true("is_free").alias("free_games"),
        count_false("is_free").alias("paid_games"),
        avg_price_usd().alias("avg_price_usd"),
        rounded_mean("mat_discount_percent").alias("avg_discount_pct"),
    )
    return agg.where(F.col("total_games") >= min_games).select(
        name,
        "total_games",
        "free_games",
        "paid_games",
        rounded_pct(F.col("free_games"), F.col("_rows")).alias("free_games_pct"),
        "avg_price_usd",
        "avg_discount_pct",
    )


def mart_genre_distribution(apps: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    return lookup_distribution(join_genres(links, apps, genres), "genre_description")


def mart_genre_trends(apps: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    trends = lookup_trends(join_genres(links, apps, genres), "genre_description")
    return trends.select(*GENRE_TRENDS_COLUMNS)


def mart_category_distribution(apps: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    return lookup_distribution(join_categories(links, apps, categories), "category_name")


def category_trends(apps: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    trends = lookup_trends(join_categories(links, apps, categories), "category_name")
    return trends.select("category_name", "release_year", "total_games", "free_games", "free_games_pct")


def mart_publisher_stats(
    apps: DataFrame, links: DataFrame, publishers: DataFrame, min_games: int = MIN_COMPANY_GAMES
) -> DataFrame:
    return company_stats(join_publishers(links, apps, publishers), "publisher_name", min_games)


def mart_developer_stats(
    apps: DataFrame, links: DataFrame, developers: DataFrame, min_games: int = MIN_COMPANY_GAMES
) -> DataFrame:
    return company_stats(join_developers(links, apps, developers), "developer_name", min_games)

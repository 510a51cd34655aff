"""Jobs for the staging models, bridge joins and marts of one catalog folder.

Each job takes ``(spark, catalog_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the catalog
tables and serve as the jobs' reference in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.operators import marts
from catalog_analytics.plans.catalog import CATALOG_MODELS_SQL, StagedCatalog


def stg_applications(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Named games released in the staging window, with typed release date and year."""
    return StagedCatalog(spark, catalog_dir).apps


def stg_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Genre lookup renamed, rows without a name dropped."""
    return StagedCatalog(spark, catalog_dir).genres


def stg_application_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Listing-to-genre links with both ids present."""
    return StagedCatalog(spark, catalog_dir).genre_links


def stg_publishers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Publisher lookup renamed, rows without a name dropped."""
    return StagedCatalog(spark, catalog_dir).publishers


def stg_application_publishers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Listing-to-publisher links with both ids present."""
    return StagedCatalog(spark, catalog_dir).publisher_links


def join_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Staged games attached to genre names, one row per matching link."""
    return StagedCatalog(spark, catalog_dir).genre_rows


def join_publishers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Staged games attached to publisher names, one row per matching link."""
    return StagedCatalog(spark, catalog_dir).publisher_rows


def releases_over_time(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per release year: games, free and paid counts, mean guarded USD price and score, free share."""
    return marts.mart_releases_over_time(StagedCatalog(spark, catalog_dir).apps)


def genre_distribution(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per genre name: the yearly mart's measures over genre-linked game rows."""
    c = StagedCatalog(spark, catalog_dir)
    return marts.mart_genre_distribution(c.apps, c.genre_links, c.genres)


def genre_trends(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per genre name and year: linked rows, free rows, free share and mean guarded price."""
    c = StagedCatalog(spark, catalog_dir)
    return marts.mart_genre_trends(c.apps, c.genre_links, c.genres)


def publisher_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per publisher name with at least ten distinct games: distinct games and per-link measures."""
    c = StagedCatalog(spark, catalog_dir)
    return marts.mart_publisher_stats(c.apps, c.publisher_links, c.publishers)


def category_distribution(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per store-feature category: the yearly mart's measures over category-linked rows."""
    c = StagedCatalog(spark, catalog_dir)
    return marts.mart_category_distribution(c.apps, c.category_links, c.categories)


def category_trends(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per category and year: linked rows, free rows and free share."""
    c = StagedCatalog(spark, catalog_dir)
    return marts.category_trends(c.apps, c.category_links, c.categories)


def developer_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per developer name with at least ten distinct games: the publisher mart's measures."""
    c = StagedCatalog(spark, catalog_dir)
    return marts.mart_developer_stats(c.apps, c.developer_links, c.developers)


STG_APPLICATIONS_SQL = CATALOG_MODELS_SQL + "SELECT * FROM stg_applications"
STG_GENRES_SQL = CATALOG_MODELS_SQL + "SELECT * FROM stg_genres"
STG_APPLICATION_GENRES_SQL = CATALOG_MODELS_SQL + "SELECT * FROM stg_application_genres"
STG_PUBLISHERS_SQL = CATALOG_MODELS_SQL + "SELECT * FROM stg_publishers"
STG_APPLICATION_PUBLISHERS_SQL = CATALOG_MODELS_SQL + "SELECT * FROM stg_application_publishers"
JOIN_GENRES_SQL = CATALOG_MODELS_SQL + "SELECT * FROM join_genres"
JOIN_PUBLISHERS_SQL = CATALOG_MODELS_SQL + "SELECT * FROM join_publishers"
RELEASES_OVER_TIME_SQL = CATALOG_MODELS_SQL + "SELECT * FROM mart_releases_over_time"
GENRE_DISTRIBUTION_SQL = CATALOG_MODELS_SQL + "SELECT * FROM mart_genre_distribution"
GENRE_TRENDS_SQL = CATALOG_MODELS_SQL + "SELECT * FROM mart_genre_trends"
PUBLISHER_STATS_SQL = CATALOG_MODELS_SQL + "SELECT * FROM mart_publisher_stats"

CATEGORY_DISTRIBUTION_SQL = CATALOG_MODELS_SQL + """
SELECT category_name,
       count(*) AS total_games,
       count(*) FILTER (WHERE is_free) AS free_games,
       count(*) FILTER (WHERE NOT is_free) AS paid_games,
       round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                      THEN mat_final_price END)) / 100 AS avg_price_usd,
       round(avg(metacritic_score * 10)) / 10 AS avg_metacritic_score,
       round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct
FROM join_categories GROUP BY category_name
"""

CATEGORY_TRENDS_SQL = CATALOG_MODELS_SQL + """
SELECT category_name, release_year,
       count(*) AS total_games,
       count(*) FILTER (WHERE is_free) AS free_games,
       round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct
FROM join_categories GROUP BY category_name, release_year
"""

DEVELOPER_STATS_SQL = CATALOG_MODELS_SQL + """
SELECT developer_name,
       count(DISTINCT appid) AS total_games,
       count(*) FILTER (WHERE is_free) AS free_games,
       count(*) FILTER (WHERE NOT is_free) AS paid_games,
       round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct,
       round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                      THEN mat_final_price END)) / 100 AS avg_price_usd,
       round(avg(mat_discount_percent * 10)) / 10 AS avg_discount_pct
FROM join_developers GROUP BY developer_name
HAVING count(DISTINCT appid) >= 10
"""

"""Staged models over a folder of catalog tables, built lazily and shared by jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.operators import joins, staging
from catalog_analytics.sources.catalog import read_table


class StagedCatalog:
    """The staging models and bridge joins of one catalog folder.

    Every attribute is a lazy DataFrame; nothing is read until a job acts on
    it, and Catalyst prunes each scan to the columns the job uses.
    """

    def __init__(self, spark: SparkSession, catalog_dir: str):
        self.spark = spark
        self.catalog_dir = catalog_dir

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.catalog_dir, table)

    @cached_property
    def apps(self) -> DataFrame:
        return staging.stg_applications(self.raw("applications"))

    @cached_property
    def genres(self) -> DataFrame:
        return staging.stg_genres(self.raw("genres"))

    @cached_property
    def genre_links(self) -> DataFrame:
        return staging.stg_application_genres(self.raw("application_genres"))

    @cached_property
    def publishers(self) -> DataFrame:
        return staging.stg_publishers(self.raw("publishers"))

    @cached_property
    def publisher_links(self) -> DataFrame:
        return staging.stg_application_publishers(self.raw("application_publishers"))

    @cached_property
    def categories(self) -> DataFrame:
        return staging.stg_categories(self.raw("categories"))

    @cached_property
    def category_links(self) -> DataFrame:
        return staging.stg_application_categories(self.raw("application_categories"))

    @cached_property
    def developers(self) -> DataFrame:
        return staging.stg_developers(self.raw("developers"))

    @cached_property
    def developer_links(self) -> DataFrame:
        return staging.stg_application_developers(self.raw("application_developers"))

    @cached_property
    def genre_rows(self) -> DataFrame:
        return joins.join_genres(self.genre_links, self.apps, self.genres)

    @cached_property
    def publisher_rows(self) -> DataFrame:
        return joins.join_publishers(self.publisher_links, self.apps, self.publishers)

    @cached_property
    def category_rows(self) -> DataFrame:
        return joins.join_categories(self.category_links, self.apps, self.categories)

    @cached_property
    def developer_rows(self) -> DataFrame:
        return joins.join_developers(self.developer_links, self.apps, self.developers)


# Staging models, bridge joins and marts in DuckDB SQL over the catalog tables
# registered under their own names. Queries' reference SQL starts with this
# WITH clause; DuckDB skips the parts a query does not reference.
CATALOG_MODELS_SQL = """
WITH stg_applications AS (
    SELECT appid, name, type, is_free,
           CAST(strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date,
           CAST(year(strptime(release_date, '%Y-%m-%d')) AS BIGINT) AS release_year,
           metacritic_score, mat_initial_price, mat_final_price, mat_discount_percent,
           mat_currency, mat_achievement_count
    FROM applications
    WHERE type = 'game' AND name IS NOT NULL AND release_date IS NOT NULL
      AND CAST(strptime(release_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2003-01-01' AND DATE '2025-12-31'
),
stg_genres AS (SELECT id AS genre_id, name AS genre_description FROM genres WHERE name IS NOT NULL),
stg_publishers AS (SELECT id AS publisher_id, name AS publisher_name FROM publishers WHERE name IS NOT NULL),
stg_categories AS (SELECT id AS category_id, name AS category_name FROM categories WHERE name IS NOT NULL),
stg_developers AS (SELECT id AS developer_id, name AS developer_name FROM developers WHERE name IS NOT NULL),
stg_application_genres AS (
    SELECT appid, genre_id FROM application_genres WHERE appid IS NOT NULL AND genre_id IS NOT NULL),
stg_application_publishers AS (
    SELECT appid, publisher_id FROM application_publishers WHERE appid IS NOT NULL AND publisher_id IS NOT NULL),
stg_application_categories AS (
    SELECT appid, category_id FROM application_categories WHERE appid IS NOT NULL AND category_id IS NOT NULL),
stg_application_developers AS (
    SELECT appid, developer_id FROM application_developers WHERE appid IS NOT NULL AND developer_id IS NOT NULL),
join_genres AS (
    SELECT l.appid, l.genre_id, g.genre_description, a.release_year, a.is_free, a.mat_final_price,
           a.mat_currency, a.mat_discount_percent, a.metacritic_score
    FROM stg_application_genres l JOIN stg_applications a ON l.appid = a.appid
    JOIN stg_genres g ON l.genre_id = g.genre_id),
join_publishers AS (
    SELECT l.appid, l.publisher_id, p.publisher_name, a.release_year, a.is_free, a.mat_final_price,
           a.mat_currency, a.mat_discount_percent
    FROM stg_application_publishers l JOIN stg_applications a ON l.appid = a.appid
    JOIN stg_publishers p ON l.publisher_id = p.publisher_id),
join_categories AS (
    SELECT l.appid, l.category_id, c.category_name, a.release_year, a.is_free, a.mat_final_price,
           a.mat_currency, a.mat_discount_percent, a.metacritic_score
    FROM stg_application_categories l JOIN stg_applications a ON l.appid = a.appid
    JOIN stg_categories c ON l.category_id = c.category_id),
join_developers AS (
    SELECT l.appid, l.developer_id, d.developer_name, a.release_year, a.is_free, a.mat_final_price,
           a.mat_currency, a.mat_discount_percent
    FROM stg_application_developers l JOIN stg_applications a ON l.appid = a.appid
    JOIN stg_developers d ON l.developer_id = d.developer_id),
mart_releases_over_time AS (
    SELECT release_year,
           count(*) AS total_games,
           count(*) FILTER (WHERE is_free) AS free_games,
           count(*) FILTER (WHERE NOT is_free) AS paid_games,
           round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                          THEN mat_final_price END)) / 100 AS avg_price_usd,
           round(avg(metacritic_score * 10)) / 10 AS avg_metacritic_score,
           round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct
    FROM stg_applications GROUP BY release_year),
mart_genre_distribution AS (
    SELECT genre_description,
           count(*) AS total_games,
           count(*) FILTER (WHERE is_free) AS free_games,
           count(*) FILTER (WHERE NOT is_free) AS paid_games,
           round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                          THEN mat_final_price END)) / 100 AS avg_price_usd,
           round(avg(metacritic_score * 10)) / 10 AS avg_metacritic_score,
           round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct
    FROM join_genres GROUP BY genre_description),
mart_genre_trends AS (
    SELECT genre_description, release_year,
           count(*) AS total_games,
           count(*) FILTER (WHERE is_free) AS free_games,
           round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct,
           round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                          THEN mat_final_price END)) / 100 AS avg_price_usd
    FROM join_genres GROUP BY genre_description, release_year),
mart_publisher_stats AS (
    SELECT publisher_name,
           count(DISTINCT appid) AS total_games,
           count(*) FILTER (WHERE is_free) AS free_games,
           count(*) FILTER (WHERE NOT is_free) AS paid_games,
           round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct,
           round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                          THEN mat_final_price END)) / 100 AS avg_price_usd,
           round(avg(mat_discount_percent * 10)) / 10 AS avg_discount_pct
    FROM join_publishers GROUP BY publisher_name
    HAVING count(DISTINCT appid) >= 10)
"""

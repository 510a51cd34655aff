"""Jobs for dashboard tiles, headline figures and catalog analyses.

Each job takes ``(spark, catalog_dir)`` and returns a lazy DataFrame built from
the staged models and marts. The ``*_SQL`` constants state the same results in
DuckDB SQL over the catalog tables and serve as the jobs' reference in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.operators import approx, companies, graph, marts, reports, tags, yearly
from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.plans.catalog import CATALOG_MODELS_SQL, StagedCatalog


def _releases(c: StagedCatalog) -> DataFrame:
    return marts.mart_releases_over_time(c.apps)


def _genre_distribution(c: StagedCatalog) -> DataFrame:
    return marts.lookup_distribution(c.genre_rows, "genre_description")


def _genre_trends(c: StagedCatalog) -> DataFrame:
    return marts.mart_genre_trends(c.apps, c.genre_links, c.genres)


def _publisher_stats(c: StagedCatalog) -> DataFrame:
    return marts.company_stats(c.publisher_rows, "publisher_name")


def free_share(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Catalog-wide share of free games from summed yearly counts."""
    return reports.free_share(_releases(StagedCatalog(spark, catalog_dir)))


def record_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The year with the most releases (earliest on a tie)."""
    return reports.record_year(_releases(StagedCatalog(spark, catalog_dir)))


def overall_price(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Catalog-wide mean guarded USD price and how many rows it covers."""
    return reports.overall_price(StagedCatalog(spark, catalog_dir).apps)


def most_free_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The genre with the highest free share."""
    return reports.most_free_genre(_genre_distribution(StagedCatalog(spark, catalog_dir)))


def releases_timeline(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Releases per year with the dashboard's milestone labels."""
    return reports.releases_timeline(_releases(StagedCatalog(spark, catalog_dir)))


def top_genres_free_paid(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The fifteen largest genres with free and paid counts."""
    return reports.top_genres_free_paid(_genre_distribution(StagedCatalog(spark, catalog_dir)))


def top_genres_growth(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Yearly rows of the ten largest genres with their share of each year's links."""
    return reports.top_genres_growth(_genre_trends(StagedCatalog(spark, catalog_dir)))


def top_publishers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The ten publishers with the most distinct games."""
    return reports.top_publishers(_publisher_stats(StagedCatalog(spark, catalog_dir)))


def top_developers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The ten developers with the most distinct games."""
    return reports.top_developers(marts.company_stats(StagedCatalog(spark, catalog_dir).developer_rows, "developer_name"))


def top_categories_free_paid(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The fifteen store features on the most games, with free and paid counts."""
    c = StagedCatalog(spark, catalog_dir)
    return reports.top_categories_free_paid(marts.lookup_distribution(c.category_rows, "category_name"))


def category_year_rank(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Store features ranked within each release year."""
    c = StagedCatalog(spark, catalog_dir)
    return reports.category_year_rank(marts.category_trends(c.apps, c.category_links, c.categories))


def developer_release_span(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per developer: first and last release year, distinct games, active years."""
    return companies.developer_release_span(StagedCatalog(spark, catalog_dir).developer_rows)


def catalog_growth(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How many times yearly releases and the cumulative catalog grew from 2012 to 2024."""
    return reports.catalog_growth(_releases(StagedCatalog(spark, catalog_dir)))


def dominant_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The largest genre, the runner-up and the leader's size ratio."""
    return reports.dominant_genre(_genre_distribution(StagedCatalog(spark, catalog_dir)))


def genre_year_rank(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Genres ranked within each release year by linked rows."""
    return reports.genre_year_rank(_genre_trends(StagedCatalog(spark, catalog_dir)))


def releases_yoy_growth(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Year-over-year change in releases, against the previous calendar year only."""
    return reports.releases_yoy_growth(_releases(StagedCatalog(spark, catalog_dir)))


def cumulative_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Running catalog size by release year."""
    return reports.cumulative_catalog(_releases(StagedCatalog(spark, catalog_dir)))


def currency_mix(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per year and currency: games, priced games and games the USD guard admits."""
    return yearly.currency_mix(StagedCatalog(spark, catalog_dir).apps)


def price_bands_by_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per year: guarded prices spread over fixed dollar bands."""
    return yearly.price_bands_by_year(StagedCatalog(spark, catalog_dir).apps)


def discount_by_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per year: discounted games, their share and mean discount."""
    return yearly.discount_by_year(StagedCatalog(spark, catalog_dir).apps)


def publisher_release_span(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per publisher: first and last release year, distinct games, active years."""
    return companies.publisher_release_span(StagedCatalog(spark, catalog_dir).publisher_rows)


def new_publishers_per_year(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per year: publishers releasing their first game."""
    return companies.new_publishers_per_year(StagedCatalog(spark, catalog_dir).publisher_rows)


def publisher_trends(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Yearly distinct and free games of each publisher the publisher mart keeps."""
    c = StagedCatalog(spark, catalog_dir)
    return companies.publisher_trends(c.publisher_rows, _publisher_stats(c))


def top_publishers_by_genre(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """For each genre, the three publishers with the most distinct games in it."""
    c = StagedCatalog(spark, catalog_dir)
    return companies.top_publishers_by_genre(c.genre_rows, c.publisher_rows)


def genres_per_game(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How many games have each number of distinct genre names."""
    c = StagedCatalog(spark, catalog_dir)
    return tags.genres_per_game(c.apps, c.genre_rows)


def genre_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Pairs of genres sharing games, with shared games and Jaccard overlap."""
    return tags.genre_pairs(StagedCatalog(spark, catalog_dir).genre_rows)


def approx_publisher_games(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Publishers with an estimated ten or more distinct games, estimated at scale."""
    return approx.approx_publisher_games(StagedCatalog(spark, catalog_dir).publisher_rows)


def approx_genre_reach(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per genre and year: estimated distinct games and exact linked rows."""
    return approx.approx_genre_reach(StagedCatalog(spark, catalog_dir).genre_rows)


def approx_price_quantiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per year: approximate median and 90th-percentile guarded price."""
    return approx.approx_price_quantiles(StagedCatalog(spark, catalog_dir).apps)


def column_profile(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per raw listing column: rows, exact NULLs and estimated distinct values."""
    return approx.column_profile(StagedCatalog(spark, catalog_dir).raw("applications"))


def studio_components(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Publishers and developers grouped into networks connected through shared games."""
    c = StagedCatalog(spark, catalog_dir)
    return graph.studio_components(c.raw("application_publishers"), c.raw("application_developers"))


def applications_latest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One row per listing: its newest fetch."""
    return latest_rows(StagedCatalog(spark, catalog_dir).raw("applications"))


FREE_SHARE_SQL = CATALOG_MODELS_SQL + """
SELECT round(CAST(sum(free_games) AS DOUBLE) * 1000 / nullif(sum(total_games), 0)) / 10 AS free_games_pct
FROM mart_releases_over_time
"""

RECORD_YEAR_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, total_games FROM mart_releases_over_time
ORDER BY total_games DESC, release_year ASC LIMIT 1
"""

OVERALL_PRICE_SQL = CATALOG_MODELS_SQL + """
SELECT count(*) FILTER (WHERE mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000) AS n_priced,
       round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                      THEN mat_final_price END)) / 100 AS avg_price_usd
FROM stg_applications
"""

MOST_FREE_GENRE_SQL = CATALOG_MODELS_SQL + """
SELECT genre_description, total_games, free_games_pct FROM mart_genre_distribution
WHERE total_games >= 1 ORDER BY free_games_pct DESC NULLS LAST, genre_description ASC LIMIT 1
"""

RELEASES_TIMELINE_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, total_games,
       CASE release_year WHEN 2012 THEN 'growth base' WHEN 2024 THEN 'record year' END AS milestone
FROM mart_releases_over_time ORDER BY release_year
"""

TOP_GENRES_FREE_PAID_SQL = CATALOG_MODELS_SQL + """
SELECT genre_description, total_games, free_games, paid_games FROM mart_genre_distribution
ORDER BY total_games DESC, genre_description ASC LIMIT 15
"""

TOP_GENRES_GROWTH_SQL = CATALOG_MODELS_SQL + """
, top AS (SELECT genre_description FROM mart_genre_distribution
          ORDER BY total_games DESC, genre_description ASC LIMIT 10)
SELECT genre_description, release_year, total_games,
       round(CAST(total_games AS DOUBLE) * 1000 / sum(total_games) OVER (PARTITION BY release_year)) / 10 AS share_pct
FROM mart_genre_trends
QUALIFY genre_description IN (SELECT genre_description FROM top)
"""

TOP_PUBLISHERS_SQL = CATALOG_MODELS_SQL + """
SELECT * FROM mart_publisher_stats ORDER BY total_games DESC, publisher_name ASC LIMIT 10
"""

TOP_DEVELOPERS_SQL = CATALOG_MODELS_SQL + """
, mart_developer_stats AS (
    SELECT developer_name,
           count(DISTINCT appid) AS total_games,
           count(*) FILTER (WHERE is_free) AS free_games,
           count(*) FILTER (WHERE NOT is_free) AS paid_games,
           round(CAST(count(*) FILTER (WHERE is_free) AS DOUBLE) * 1000 / count(*)) / 10 AS free_games_pct,
           round(avg(CASE WHEN mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000
                          THEN mat_final_price END)) / 100 AS avg_price_usd,
           round(avg(mat_discount_percent * 10)) / 10 AS avg_discount_pct
    FROM join_developers GROUP BY developer_name HAVING count(DISTINCT appid) >= 10)
SELECT * FROM mart_developer_stats ORDER BY total_games DESC, developer_name ASC LIMIT 10
"""

TOP_CATEGORIES_FREE_PAID_SQL = CATALOG_MODELS_SQL + """
SELECT category_name, count(*) AS total_games,
       count(*) FILTER (WHERE is_free) AS free_games,
       count(*) FILTER (WHERE NOT is_free) AS paid_games
FROM join_categories GROUP BY category_name
ORDER BY total_games DESC, category_name ASC LIMIT 15
"""

CATEGORY_YEAR_RANK_SQL = CATALOG_MODELS_SQL + """
, trends AS (SELECT category_name, release_year, count(*) AS total_games FROM join_categories GROUP BY 1, 2)
SELECT release_year, category_name, total_games,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY total_games DESC) AS BIGINT) AS year_rank
FROM trends
"""

DEVELOPER_RELEASE_SPAN_SQL = CATALOG_MODELS_SQL + """
SELECT developer_name, min(release_year) AS first_year, max(release_year) AS last_year,
       count(DISTINCT appid) AS total_games, count(DISTINCT release_year) AS active_years
FROM join_developers GROUP BY developer_name
"""

CATALOG_GROWTH_SQL = CATALOG_MODELS_SQL + """
SELECT round(CAST(max(total_games) FILTER (WHERE release_year = 2024) AS DOUBLE) * 10
             / nullif(max(total_games) FILTER (WHERE release_year = 2012), 0)) / 10 AS annual_ratio,
       round(CAST(sum(total_games) FILTER (WHERE release_year <= 2024) AS DOUBLE) * 10
             / nullif(sum(total_games) FILTER (WHERE release_year <= 2012), 0)) / 10 AS cumulative_ratio
FROM mart_releases_over_time
"""

DOMINANT_GENRE_SQL = CATALOG_MODELS_SQL + """
, ranked AS (SELECT genre_description, total_games,
                    row_number() OVER (ORDER BY total_games DESC, genre_description ASC) AS r
             FROM mart_genre_distribution)
SELECT a.genre_description, a.total_games, b.genre_description AS runner_up,
       round(CAST(a.total_games AS DOUBLE) * 10 / b.total_games) / 10 AS lead_ratio
FROM ranked a LEFT JOIN ranked b ON b.r = 2 WHERE a.r = 1
"""

GENRE_YEAR_RANK_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, genre_description, total_games,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY total_games DESC) AS BIGINT) AS year_rank
FROM mart_genre_trends
"""

RELEASES_YOY_GROWTH_SQL = CATALOG_MODELS_SQL + """
SELECT m.release_year, m.total_games, p.total_games AS prev_games,
       round(CAST(m.total_games - p.total_games AS DOUBLE) * 1000 / p.total_games) / 10 AS growth_pct
FROM mart_releases_over_time m LEFT JOIN mart_releases_over_time p ON p.release_year = m.release_year - 1
"""

CUMULATIVE_CATALOG_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, total_games,
       CAST(sum(total_games) OVER (ORDER BY release_year) AS BIGINT) AS cumulative_games
FROM mart_releases_over_time
"""

CURRENCY_MIX_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, mat_currency, count(*) AS n_games,
       count(*) FILTER (WHERE mat_final_price > 0 AND mat_final_price <= 20000) AS n_priced,
       count(*) FILTER (WHERE mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000) AS n_guarded
FROM stg_applications GROUP BY release_year, mat_currency
"""

PRICE_BANDS_BY_YEAR_SQL = CATALOG_MODELS_SQL + """
, banded AS (
    SELECT release_year,
           CASE WHEN mat_final_price >= 4000 THEN '40_plus' WHEN mat_final_price >= 2000 THEN '20_to_40'
                WHEN mat_final_price >= 1000 THEN '10_to_20' WHEN mat_final_price >= 500 THEN '5_to_10'
                ELSE 'under_5' END AS price_band
    FROM stg_applications
    WHERE mat_currency = 'USD' AND mat_final_price > 0 AND mat_final_price <= 20000)
SELECT release_year, price_band, count(*) AS n_games,
       round(CAST(count(*) AS DOUBLE) * 1000 / sum(count(*)) OVER (PARTITION BY release_year)) / 10 AS band_pct
FROM banded GROUP BY release_year, price_band
"""

DISCOUNT_BY_YEAR_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, count(*) AS n_games,
       count(*) FILTER (WHERE mat_discount_percent > 0) AS n_discounted,
       round(CAST(count(*) FILTER (WHERE mat_discount_percent > 0) AS DOUBLE) * 1000 / count(*)) / 10 AS discounted_pct,
       round(avg(mat_discount_percent * 10) FILTER (WHERE mat_discount_percent > 0)) / 10 AS avg_discount
FROM stg_applications GROUP BY release_year
"""

PUBLISHER_RELEASE_SPAN_SQL = CATALOG_MODELS_SQL + """
SELECT publisher_name, min(release_year) AS first_year, max(release_year) AS last_year,
       count(DISTINCT appid) AS total_games, count(DISTINCT release_year) AS active_years
FROM join_publishers GROUP BY publisher_name
"""

NEW_PUBLISHERS_PER_YEAR_SQL = CATALOG_MODELS_SQL + """
SELECT release_year, count(*) AS new_publishers
FROM (SELECT publisher_name, min(release_year) AS release_year FROM join_publishers GROUP BY publisher_name)
GROUP BY release_year
"""

PUBLISHER_TRENDS_SQL = CATALOG_MODELS_SQL + """
SELECT j.publisher_name, j.release_year, count(DISTINCT j.appid) AS games,
       count(DISTINCT j.appid) FILTER (WHERE j.is_free) AS free_games
FROM join_publishers j WHERE j.publisher_name IN (SELECT publisher_name FROM mart_publisher_stats)
GROUP BY j.publisher_name, j.release_year
"""

TOP_PUBLISHERS_BY_GENRE_SQL = CATALOG_MODELS_SQL + """
, pairs AS (
    SELECT g.genre_description, p.publisher_name, count(DISTINCT g.appid) AS games
    FROM join_genres g JOIN join_publishers p ON g.appid = p.appid
    GROUP BY g.genre_description, p.publisher_name)
SELECT genre_description, rank, publisher_name, games FROM (
    SELECT genre_description, publisher_name, games,
           CAST(row_number() OVER (PARTITION BY genre_description ORDER BY games DESC, publisher_name ASC) AS BIGINT) AS rank
    FROM pairs) WHERE rank <= 3
"""

GENRES_PER_GAME_SQL = CATALOG_MODELS_SQL + """
, games AS (SELECT DISTINCT appid FROM stg_applications),
counts AS (SELECT appid, count(DISTINCT genre_description) AS n FROM join_genres GROUP BY appid)
SELECT CAST(coalesce(c.n, 0) AS BIGINT) AS n_genres, count(*) AS n_games
FROM games g LEFT JOIN counts c ON g.appid = c.appid GROUP BY 1
"""

GENRE_PAIRS_SQL = CATALOG_MODELS_SQL + """
, tags AS (SELECT DISTINCT appid, genre_description FROM join_genres),
sizes AS (SELECT genre_description, count(*) AS n FROM tags GROUP BY 1),
pairs AS (SELECT a.genre_description AS genre_a, b.genre_description AS genre_b, count(*) AS n_games
          FROM tags a JOIN tags b ON a.appid = b.appid AND a.genre_description < b.genre_description
          GROUP BY 1, 2)
SELECT p.genre_a, p.genre_b, p.n_games,
       round(CAST(p.n_games AS DOUBLE) * 10000 / (sa.n + sb.n - p.n_games)) / 10000 AS jaccard
FROM pairs p JOIN sizes sa ON sa.genre_description = p.genre_a JOIN sizes sb ON sb.genre_description = p.genre_b
"""

APPLICATIONS_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY appid
        ORDER BY updated_at DESC NULLS LAST, mat_final_price DESC NULLS LAST, name DESC NULLS LAST,
                 type DESC NULLS LAST, is_free DESC NULLS LAST, release_date DESC NULLS LAST,
                 metacritic_score DESC NULLS LAST, mat_initial_price DESC NULLS LAST,
                 mat_discount_percent DESC NULLS LAST, mat_currency DESC NULLS LAST,
                 mat_achievement_count DESC NULLS LAST, required_age DESC NULLS LAST,
                 short_description DESC NULLS LAST) AS rn
    FROM applications) WHERE rn = 1
"""

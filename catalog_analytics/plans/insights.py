"""Jobs that follow companies, listings and store blurbs over the whole catalog.

Each job takes ``(spark, catalog_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the catalog
tables and serve as the jobs' reference in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.operators import addons, calendar, companies, directory, drilldown, history, keywords, staging
from catalog_analytics.plans.catalog import CATALOG_MODELS_SQL, StagedCatalog
from catalog_analytics.plans.reports import APPLICATIONS_LATEST_SQL


def publisher_cohorts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How many of each year's new publishers still release games in later years."""
    return companies.publisher_cohorts(StagedCatalog(spark, catalog_dir).publisher_rows)


def company_directory(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Companies under all spellings of their names, with games published, developed and both."""
    c = StagedCatalog(spark, catalog_dir)
    return directory.company_directory(c.apps, c.publishers, c.publisher_links, c.developers, c.developer_links)


def genre_keywords(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The ten words that most set each genre's blurbs apart."""
    c = StagedCatalog(spark, catalog_dir)
    listings = staging.stg_applications(c.raw("applications"), also=("short_description",))
    return keywords.genre_keywords(listings, c.genre_rows)


def listing_history(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every version of each listing and when it held."""
    return history.listing_history(StagedCatalog(spark, catalog_dir).raw("applications"))


def sale_calendar(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Games, games on sale and mean price on every day that the fetches span."""
    return calendar.sale_calendar(StagedCatalog(spark, catalog_dir).raw("applications"))


def drilldown_totals(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Distinct games for every setting of the dashboard's filters, open ones included."""
    c = StagedCatalog(spark, catalog_dir)
    return drilldown.drilldown_totals(c.apps, c.genre_rows, c.category_rows)


def match_addons(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The game that each DLC, demo and soundtrack belongs to."""
    c = StagedCatalog(spark, catalog_dir)
    return addons.match_addons(c.raw("applications"), c.publisher_links.join(c.publishers, "publisher_id"))


PUBLISHER_COHORTS_SQL = CATALOG_MODELS_SQL + """
, debuts AS (SELECT publisher_name, min(release_year) AS debut_year FROM join_publishers GROUP BY publisher_name),
sizes AS (SELECT debut_year, count(*) AS cohort_size FROM debuts GROUP BY debut_year),
activity AS (
    SELECT d.debut_year, j.release_year - d.debut_year AS years_since, count(DISTINCT j.publisher_name) AS n_active
    FROM join_publishers j JOIN debuts d ON d.publisher_name = j.publisher_name GROUP BY 1, 2)
SELECT a.debut_year, a.years_since, s.cohort_size, a.n_active,
       round(CAST(a.n_active AS DOUBLE) * 1000 / s.cohort_size) / 10 AS active_pct
FROM activity a JOIN sizes s ON s.debut_year = a.debut_year
"""

COMPANY_DIRECTORY_SQL = CATALOG_MODELS_SQL + r"""
, names AS (
    SELECT 'p' AS role, publisher_id AS id, publisher_name AS name FROM stg_publishers
    UNION ALL SELECT 'd', developer_id, developer_name FROM stg_developers),
reduced AS (
    SELECT *, trim(regexp_replace(lower(name), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS company FROM names),
links AS (
    SELECT 'p' AS role, appid, publisher_id AS id FROM stg_application_publishers
    UNION ALL SELECT 'd', appid, developer_id FROM stg_application_developers),
games AS (
    SELECT r.company, l.appid, bool_or(l.role = 'p') AS published, bool_or(l.role = 'd') AS developed
    FROM links l JOIN reduced r ON r.role = l.role AND r.id = l.id
    WHERE l.appid IN (SELECT appid FROM stg_applications) GROUP BY 1, 2),
counts AS (
    SELECT company, count(*) FILTER (WHERE published) AS n_published, count(*) FILTER (WHERE developed) AS n_developed,
           count(*) FILTER (WHERE published AND developed) AS n_self_published
    FROM games GROUP BY company)
SELECT r.company, count(DISTINCT r.name) AS n_names, coalesce(any_value(c.n_published), 0) AS n_published,
       coalesce(any_value(c.n_developed), 0) AS n_developed, coalesce(any_value(c.n_self_published), 0) AS n_self_published
FROM reduced r LEFT JOIN counts c ON c.company = r.company WHERE r.company <> '' GROUP BY r.company
"""

GENRE_KEYWORDS_SQL = CATALOG_MODELS_SQL + r"""
, blurbs AS (
    SELECT appid, short_description FROM applications
    WHERE type = 'game' AND name IS NOT NULL AND short_description IS NOT NULL AND release_date IS NOT NULL
      AND CAST(strptime(release_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2003-01-01' AND DATE '2025-12-31'),
described AS (SELECT DISTINCT appid FROM blurbs),
game_words AS (
    SELECT DISTINCT appid, unnest(regexp_extract_all(lower(short_description), '[\p{L}\p{Nd}]+')) AS word FROM blurbs),
everywhere AS (SELECT word, count(*) AS n FROM game_words GROUP BY word),
genre_games AS (SELECT DISTINCT appid, genre_description FROM join_genres WHERE appid IN (SELECT appid FROM described)),
sizes AS (SELECT genre_description, count(*) AS n FROM genre_games GROUP BY genre_description),
used AS (
    SELECT g.genre_description, w.word, count(*) AS n_games
    FROM genre_games g JOIN game_words w ON w.appid = g.appid GROUP BY 1, 2 HAVING count(*) >= 10),
scored AS (
    SELECT u.*, round(CAST(u.n_games AS DOUBLE) * (SELECT count(*) FROM described) / (CAST(s.n AS DOUBLE) * e.n) * 10000)
                / 10000 AS lift
    FROM used u JOIN everywhere e ON e.word = u.word JOIN sizes s ON s.genre_description = u.genre_description)
SELECT genre_description,
       row_number() OVER (PARTITION BY genre_description ORDER BY lift DESC, n_games DESC, word) AS rank,
       word, n_games, lift
FROM scored QUALIFY rank <= 10
"""

LISTING_HISTORY_SQL = """
WITH counted AS (
    SELECT * FROM applications
    QUALIFY row_number() OVER (PARTITION BY appid, updated_at
        ORDER BY mat_final_price DESC NULLS LAST, name DESC NULLS LAST, type DESC NULLS LAST, is_free DESC NULLS LAST,
                 release_date DESC NULLS LAST, metacritic_score DESC NULLS LAST, mat_initial_price DESC NULLS LAST,
                 mat_discount_percent DESC NULLS LAST, mat_currency DESC NULLS LAST,
                 mat_achievement_count DESC NULLS LAST, required_age DESC NULLS LAST,
                 short_description DESC NULLS LAST) = 1),
states AS (
    SELECT *, row(name, type, is_free, release_date, metacritic_score, mat_initial_price, mat_final_price,
                  mat_discount_percent, mat_currency, mat_achievement_count, required_age, short_description) AS state
    FROM counted),
starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY appid ORDER BY updated_at)
    QUALIFY lag(appid) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w)
SELECT * EXCLUDE (updated_at, state), updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY appid ORDER BY updated_at) AS valid_to
FROM starts
"""

SALE_CALENDAR_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM applications),
known AS (
    SELECT d.day, a.* FROM days d JOIN applications a ON a.updated_at::DATE <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, a.appid
        ORDER BY updated_at DESC, mat_final_price DESC NULLS LAST, name DESC NULLS LAST, type DESC NULLS LAST,
                 is_free DESC NULLS LAST, release_date DESC NULLS LAST, metacritic_score DESC NULLS LAST,
                 mat_initial_price DESC NULLS LAST, mat_discount_percent DESC NULLS LAST, mat_currency DESC NULLS LAST,
                 mat_achievement_count DESC NULLS LAST, required_age DESC NULLS LAST,
                 short_description DESC NULLS LAST) = 1),
games AS (
    SELECT * FROM known
    WHERE type = 'game' AND name IS NOT NULL AND release_date IS NOT NULL
      AND CAST(strptime(release_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2003-01-01' AND DATE '2025-12-31')
SELECT d.day, count(g.appid) AS n_games, count(*) FILTER (WHERE g.mat_discount_percent > 0) AS n_on_sale,
       round(count(*) FILTER (WHERE g.mat_discount_percent > 0) * 1000.0::DOUBLE / nullif(count(g.appid), 0)) / 10 AS on_sale_pct,
       round(avg(g.mat_final_price) FILTER (
           WHERE g.mat_currency = 'USD' AND g.mat_final_price > 0 AND g.mat_final_price <= 20000)) / 100 AS avg_price_usd
FROM days d LEFT JOIN games g ON g.day = d.day GROUP BY d.day
"""

DRILLDOWN_TOTALS_SQL = CATALOG_MODELS_SQL + """
, facts AS (
    SELECT a.appid, a.release_year, g.genre_description, c.category_name,
           CASE WHEN a.is_free THEN 'free' WHEN NOT a.is_free THEN 'paid' ELSE 'unknown' END AS price_type
    FROM stg_applications a
    LEFT JOIN (SELECT DISTINCT appid, genre_description FROM join_genres) g ON g.appid = a.appid
    LEFT JOIN (SELECT DISTINCT appid, category_name FROM join_categories) c ON c.appid = a.appid)
SELECT release_year, genre_description, category_name, price_type, count(DISTINCT appid) AS n_games
FROM facts GROUP BY CUBE (release_year, genre_description, category_name, price_type)
HAVING (grouping(genre_description) = 1 OR genre_description IS NOT NULL)
   AND (grouping(category_name) = 1 OR category_name IS NOT NULL) AND count(*) > 0
"""

MATCH_ADDONS_SQL = CATALOG_MODELS_SQL + r"""
, latest AS (""" + APPLICATIONS_LATEST_SQL + r"""),
titled AS (
    SELECT appid, type, name, trim(regexp_replace(lower(name), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS title
    FROM latest WHERE type IN ('game', 'dlc', 'demo', 'music')),
published AS (
    SELECT DISTINCT t.*, p.publisher_name FROM titled t
    JOIN stg_application_publishers l ON l.appid = t.appid JOIN stg_publishers p ON p.publisher_id = l.publisher_id
    WHERE t.title <> ''),
fits AS (
    SELECT a.appid, g.appid AS game_appid FROM published a
    JOIN published g ON g.publisher_name = a.publisher_name AND g.type = 'game' AND a.type <> 'game'
     AND length(g.title) < length(a.title) AND starts_with(a.title, g.title)
     AND NOT regexp_matches(substr(a.title, length(g.title) + 1, 1), '[\p{L}\p{Nd}]')
    QUALIFY row_number() OVER (PARTITION BY a.appid ORDER BY length(g.title) DESC, g.appid) = 1)
SELECT t.appid, t.type, t.name, f.game_appid FROM titled t LEFT JOIN fits f ON f.appid = t.appid WHERE t.type <> 'game'
"""

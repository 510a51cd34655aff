"""Every analytic job against its DuckDB reference SQL, on two catalogs.

``sf0.01`` is a regular catalog; ``odd`` repeats rows and keys and adds NULLs.
"""

from __future__ import annotations

import os

import pytest

from catalog_analytics.plans import checks, dashboard, insights, marts, reports, storage

from oracle import assert_matches_sql, data_root

JOBS = [
    (marts.stg_applications, marts.STG_APPLICATIONS_SQL),
    (marts.stg_genres, marts.STG_GENRES_SQL),
    (marts.stg_application_genres, marts.STG_APPLICATION_GENRES_SQL),
    (marts.stg_publishers, marts.STG_PUBLISHERS_SQL),
    (marts.stg_application_publishers, marts.STG_APPLICATION_PUBLISHERS_SQL),
    (marts.join_genres, marts.JOIN_GENRES_SQL),
    (marts.join_publishers, marts.JOIN_PUBLISHERS_SQL),
    (marts.releases_over_time, marts.RELEASES_OVER_TIME_SQL),
    (marts.genre_distribution, marts.GENRE_DISTRIBUTION_SQL),
    (marts.genre_trends, marts.GENRE_TRENDS_SQL),
    (marts.publisher_stats, marts.PUBLISHER_STATS_SQL),
    (marts.category_distribution, marts.CATEGORY_DISTRIBUTION_SQL),
    (marts.category_trends, marts.CATEGORY_TRENDS_SQL),
    (marts.developer_stats, marts.DEVELOPER_STATS_SQL),
    (reports.free_share, reports.FREE_SHARE_SQL),
    (reports.record_year, reports.RECORD_YEAR_SQL),
    (reports.overall_price, reports.OVERALL_PRICE_SQL),
    (reports.most_free_genre, reports.MOST_FREE_GENRE_SQL),
    (reports.releases_timeline, reports.RELEASES_TIMELINE_SQL),
    (reports.top_genres_free_paid, reports.TOP_GENRES_FREE_PAID_SQL),
    (reports.top_genres_growth, reports.TOP_GENRES_GROWTH_SQL),
    (reports.top_publishers, reports.TOP_PUBLISHERS_SQL),
    (reports.top_developers, reports.TOP_DEVELOPERS_SQL),
    (reports.top_categories_free_paid, reports.TOP_CATEGORIES_FREE_PAID_SQL),
    (reports.category_year_rank, reports.CATEGORY_YEAR_RANK_SQL),
    (reports.developer_release_span, reports.DEVELOPER_RELEASE_SPAN_SQL),
    (reports.catalog_growth, reports.CATALOG_GROWTH_SQL),
    (reports.dominant_genre, reports.DOMINANT_GENRE_SQL),
    (reports.genre_year_rank, reports.GENRE_YEAR_RANK_SQL),
    (reports.releases_yoy_growth, reports.RELEASES_YOY_GROWTH_SQL),
    (reports.cumulative_catalog, reports.CUMULATIVE_CATALOG_SQL),
    (reports.currency_mix, reports.CURRENCY_MIX_SQL),
    (reports.price_bands_by_year, reports.PRICE_BANDS_BY_YEAR_SQL),
    (reports.discount_by_year, reports.DISCOUNT_BY_YEAR_SQL),
    (reports.publisher_release_span, reports.PUBLISHER_RELEASE_SPAN_SQL),
    (reports.new_publishers_per_year, reports.NEW_PUBLISHERS_PER_YEAR_SQL),
    (reports.publisher_trends, reports.PUBLISHER_TRENDS_SQL),
    (reports.top_publishers_by_genre, reports.TOP_PUBLISHERS_BY_GENRE_SQL),
    (reports.genres_per_game, reports.GENRES_PER_GAME_SQL),
    (reports.genre_pairs, reports.GENRE_PAIRS_SQL),
    (reports.applications_latest, reports.APPLICATIONS_LATEST_SQL),
    (insights.publisher_cohorts, insights.PUBLISHER_COHORTS_SQL),
    (insights.company_directory, insights.COMPANY_DIRECTORY_SQL),
    (insights.genre_keywords, insights.GENRE_KEYWORDS_SQL),
    (insights.listing_history, insights.LISTING_HISTORY_SQL),
    (insights.sale_calendar, insights.SALE_CALENDAR_SQL),
    (insights.drilldown_totals, insights.DRILLDOWN_TOTALS_SQL),
    (insights.match_addons, insights.MATCH_ADDONS_SQL),
    (storage.listings_quarantine, storage.LISTINGS_QUARANTINE_SQL),
    (dashboard.dashboard_from_store, dashboard.DASHBOARD_FROM_STORE_SQL),
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    (checks.check_orphan_links, checks.CHECK_ORPHAN_LINKS_SQL),
    (checks.quality_report, checks.QUALITY_REPORT_SQL),
]

ORDERED = {
    reports.releases_timeline,
    reports.top_genres_free_paid,
    reports.top_publishers,
    reports.top_developers,
    reports.top_categories_free_paid,
}


@pytest.mark.parametrize("catalog", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, catalog, job, sql):
    catalog_dir = os.path.join(data_root(), catalog)
    assert_matches_sql(job(spark, catalog_dir), sql, catalog_dir, ordered=job in ORDERED)

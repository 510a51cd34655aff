"""Dashboard figures worked out by hand, with ties and empty marts."""

from __future__ import annotations

from catalog_analytics.operators import approx, reports

YEARS = "release_year BIGINT, total_games BIGINT, free_games BIGINT"
GENRES = "genre_description STRING, total_games BIGINT, free_games BIGINT, paid_games BIGINT, free_games_pct DOUBLE"
TRENDS = "genre_description STRING, release_year BIGINT, total_games BIGINT"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_figures_by_year(spark):
    years = spark.createDataFrame([(2011, 4, 1), (2012, 8, 1), (2023, 30, 2), (2024, 30, 5)], YEARS)
    assert rows(reports.releases_timeline(years)) == [(2011, 4, None), (2012, 8, "growth base"), (2023, 30, None), (2024, 30, "record year")]
    assert rows(reports.record_year(years)) == [(2023, 30)]  # earliest on a tie
    assert rows(reports.free_share(years)) == [(12.5,)]  # 9 of 72
    growth = reports.catalog_growth(years).first()
    assert (round(growth.annual_ratio, 1), round(growth.cumulative_ratio, 1)) == (3.8, 6.0)  # 30/8 and 72/12


def test_figures_by_genre(spark):
    genres = spark.createDataFrame([("Indie", 10, 4, 6, 40.0), ("Action", 10, 4, 6, 40.0), ("RPG", 4, 0, 4, 0.0)], GENRES)
    assert rows(reports.top_genres_free_paid(genres, 2)) == [("Action", 10, 4, 6), ("Indie", 10, 4, 6)]
    assert rows(reports.dominant_genre(genres)) == [("Action", 10, "Indie", 1.0)]
    assert rows(reports.dominant_genre(genres.filter("total_games = 4"))) == [("RPG", 4, None, None)]
    assert rows(reports.most_free_genre(genres)) == [("Action", 10, 40.0)]
    trends = spark.createDataFrame([("Action", 2020, 6), ("RPG", 2020, 2), ("Action", 2021, 1), ("Indie", 2021, 1)], TRENDS)
    found = sorted(rows(reports.top_genres_growth(trends, 2)))
    assert found == [("Action", 2020, 6, 75.0), ("Action", 2021, 1, 50.0), ("RPG", 2020, 2, 25.0)]


def test_top_publishers_break_ties_by_name(spark):
    stats = spark.createDataFrame([("b", 12), ("a", 12), ("c", 20)], "publisher_name STRING, total_games BIGINT")
    assert rows(reports.top_publishers(stats, 2)) == [("c", 20), ("a", 12)]


def test_overall_price_leaves_out_other_currencies_and_odd_prices(spark):
    apps = [(999.0, "USD"), (1999.0, "USD"), (0.0, "USD"), (20001.0, "USD"), (500.0, "EUR"), (None, None)]
    assert rows(reports.overall_price(spark.createDataFrame(apps, "mat_final_price DOUBLE, mat_currency STRING"))) == [(2, 14.99)]


def test_empty_marts_give_no_leader_and_empty_figures(spark):
    years, genres = spark.createDataFrame([], YEARS), spark.createDataFrame([], GENRES)
    for report in (reports.record_year(years), reports.releases_timeline(years), reports.dominant_genre(genres), reports.most_free_genre(genres)):
        assert rows(report) == []
    assert rows(reports.free_share(years)) == [(None,)] and rows(reports.catalog_growth(years)) == [(None, None)]


def test_estimated_publisher_games_around_the_threshold(spark):
    links = [("nine", i) for i in range(9)] * 3 + [("ten", i) for i in range(10)] * 2
    found = approx.approx_publisher_games(spark.createDataFrame(links, "publisher_name STRING, appid BIGINT"))
    assert rows(found) == [("ten", 10, 20)]

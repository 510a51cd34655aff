"""Laws that tie the models together, checked on a test catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalog_analytics.plans import marts, models, reports
from catalog_analytics.plans.catalog import StagedCatalog
from catalog_analytics.sinks.tables import TableStore


def test_yearly_totals_sum_to_staged_rows(spark, medium_dir):
    total = marts.releases_over_time(spark, medium_dir).agg(F.sum("total_games")).first()[0]
    assert total == StagedCatalog(spark, medium_dir).apps.count()
    last = reports.cumulative_catalog(spark, medium_dir).orderBy(F.desc("release_year")).first()
    assert last.cumulative_games == total


def test_debut_years_cover_every_publisher_name_once(spark, medium_dir):
    debuts = reports.new_publishers_per_year(spark, medium_dir).agg(F.sum("new_publishers")).first()[0]
    names = StagedCatalog(spark, medium_dir).publisher_rows.select("publisher_name").distinct().count()
    assert debuts == names


def test_genre_counts_cover_every_staged_game(spark, medium_dir):
    games = reports.genres_per_game(spark, medium_dir).agg(F.sum("n_games")).first()[0]
    assert games == StagedCatalog(spark, medium_dir).apps.select("appid").distinct().count()


def test_publisher_trends_cover_the_mart_totals(spark, medium_dir):
    yearly = reports.publisher_trends(spark, medium_dir).groupBy("publisher_name").agg(F.sum("games").alias("g"))
    joined = yearly.join(marts.publisher_stats(spark, medium_dir), "publisher_name", "right")
    assert all(r.g is not None and r.g >= r.total_games for r in joined.collect())


def test_category_trends_sum_to_the_category_mart(spark, medium_dir):
    summed = marts.category_trends(spark, medium_dir).groupBy("category_name").agg(
        F.sum("total_games").alias("t"), F.sum("free_games").alias("f")
    )
    joined = summed.join(marts.category_distribution(spark, medium_dir), "category_name")
    assert joined.count() == marts.category_distribution(spark, medium_dir).count()
    assert all(r.t == r.total_games and r.f == r.free_games for r in joined.collect())


def test_second_build_changes_no_table(spark, small_dir, tmp_path):
    models.publish_raw_views(spark, small_dir)
    store = TableStore(spark, str(tmp_path))
    first = {r.model: r.n_rows for r in models.build_models(spark, store).collect()}
    snapshot = {m: sorted(store.read(m).collect(), key=repr) for m in models.MART_LAYOUT}
    second = {r.model: r.n_rows for r in models.build_models(spark, store).collect()}
    assert first == second
    assert {m: sorted(store.read(m).collect(), key=repr) for m in models.MART_LAYOUT} == snapshot
    assert first["mart_releases_over_time"] == marts.releases_over_time(spark, small_dir).count()

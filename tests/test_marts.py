"""Marts and staging over the hand-checked edge-case catalog."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from catalog_analytics.operators import marts, staging
from catalog_analytics.operators.staging import STG_APPLICATIONS_COLUMNS

import catalog_fixture as fx


@pytest.fixture(scope="module")
def raw(spark):
    return fx.frames(spark)


@pytest.fixture(scope="module")
def staged(raw):
    return {
        "apps": staging.stg_applications(raw["applications"]),
        "genres": staging.stg_genres(raw["genres"]),
        "genre_links": staging.stg_application_genres(raw["application_genres"]),
        "publishers": staging.stg_publishers(raw["publishers"]),
        "publisher_links": staging.stg_application_publishers(raw["application_publishers"]),
    }


def test_staging_keeps_named_dated_games_in_window(staged):
    apps = staged["apps"]
    assert tuple(apps.columns) == STG_APPLICATIONS_COLUMNS
    assert sorted(r.appid for r in apps.collect()) == list(range(1, 11))
    types = dict((f.name, f.dataType.simpleString()) for f in apps.schema.fields)
    assert types["release_date"] == "date" and types["release_year"] == "bigint"


def test_staging_lookups_and_links(staged):
    assert sorted(tuple(r) for r in staged["genres"].collect()) == [(1, "Action"), (2, "Indie"), (3, "Indie"), (5, "Unused")]
    assert staged["genre_links"].count() == 12
    assert staged["publisher_links"].count() == len(fx.PUBLISHER_LINKS) - 2


def test_releases_over_time(staged):
    rows = {r.release_year: tuple(r)[1:] for r in marts.mart_releases_over_time(staged["apps"]).collect()}
    assert rows == fx.EXPECTED_RELEASES


def test_genre_distribution(staged):
    df = marts.mart_genre_distribution(staged["apps"], staged["genre_links"], staged["genres"])
    assert {r.genre_description: tuple(r)[1:] for r in df.collect()} == fx.EXPECTED_GENRE_DISTRIBUTION


def test_genre_trends_and_their_sum(staged):
    df = marts.mart_genre_trends(staged["apps"], staged["genre_links"], staged["genres"])
    rows = {(r.genre_description, r.release_year): tuple(r)[2:] for r in df.collect()}
    assert rows == fx.EXPECTED_GENRE_TRENDS
    dist = marts.mart_genre_distribution(staged["apps"], staged["genre_links"], staged["genres"])
    summed = df.groupBy("genre_description").agg(F.sum("total_games").alias("t"), F.sum("free_games").alias("f"))
    joined = summed.join(dist, "genre_description")
    assert all(r.t == r.total_games and r.f == r.free_games for r in joined.collect())


def test_publisher_stats_merge_names_and_mix_grains(staged):
    df = marts.mart_publisher_stats(staged["apps"], staged["publisher_links"], staged["publishers"])
    assert {r.publisher_name: tuple(r)[1:] for r in df.collect()} == fx.EXPECTED_PUBLISHER_STATS


def test_empty_inputs_give_empty_marts_with_schema(spark, staged):
    empty = staged["apps"].limit(0)
    df = marts.mart_releases_over_time(empty)
    assert df.count() == 0
    assert df.schema.simpleString() == (
        "struct<release_year:bigint,total_games:bigint,free_games:bigint,paid_games:bigint,"
        "avg_price_usd:double,avg_metacritic_score:double,free_games_pct:double>"
    )


@pytest.mark.parametrize("bad", ["2020", "2020-05-01 junk", "May 1, 2020", "2020-02-30"])
def test_unparseable_date_of_a_named_game_fails(spark, bad):
    raw = spark.createDataFrame([(1, "G", "game", False, bad, None, None, None, None, None, None)], fx.APPS_SCHEMA)
    with pytest.raises(PySparkException):
        staging.stg_applications(raw).collect()


def test_free_text_date_on_other_rows_is_dropped(spark):
    rows = [
        (1, "Addon", "dlc", False, "soon", None, None, None, None, None, None),
        (2, None, "game", False, "TBA", None, None, None, None, None, None),
        (3, "Ok", "game", True, "2019-3-7", None, None, None, None, None, None),
    ]
    out = staging.stg_applications(spark.createDataFrame(rows, fx.APPS_SCHEMA)).collect()
    assert [(r.appid, str(r.release_date), r.release_year) for r in out] == [(3, "2019-03-07", 2019)]


def test_staging_view_sql_matches_dataframe(spark, raw):
    raw["applications"].createOrReplaceTempView("fixture_raw_apps")
    via_sql = spark.sql(staging.stg_applications_sql("fixture_raw_apps"))
    via_df = staging.stg_applications(raw["applications"])
    assert via_sql.schema == via_df.schema
    assert sorted(via_sql.collect()) == sorted(via_df.collect())


def test_results_survive_repartitioning(staged):
    apps = staged["apps"].repartition(7, "name")
    a = sorted(marts.mart_releases_over_time(apps).collect())
    b = sorted(marts.mart_releases_over_time(staged["apps"]).collect())
    assert a == b

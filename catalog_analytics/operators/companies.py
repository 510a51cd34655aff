"""Publisher analytics over the bridge-joined publisher rows.

Groups are publisher names as exact text. Distinct counts are planned by Spark
as a two-level aggregation (first by name and game, then by name), so a
publisher holding a large share of all links is spread over many tasks by its
game ids rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import rounded_pct

# How many publishers each genre's ranking keeps.
TOP_PUBLISHERS_PER_GENRE = 3


def release_span(company_rows: DataFrame, name: str) -> DataFrame:
    """Per company name: first and last release year, distinct games, active years."""
    return company_rows.groupBy(name).agg(
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count_distinct("appid").alias("total_games"),
        F.count_distinct("release_year").alias("active_years"),
    )


def publisher_release_span(publisher_rows: DataFrame) -> DataFrame:
    return release_span(publisher_rows, "publisher_name")


def developer_release_span(developer_rows: DataFrame) -> DataFrame:
    return release_span(developer_rows, "developer_name")


def new_publishers_per_year(publisher_rows: DataFrame) -> DataFrame:
    """Per year: how many publisher names have their earliest release then."""
    debut = publisher_rows.groupBy("publisher_name").agg(F.min("release_year").alias("release_year"))
    return debut.groupBy("release_year").agg(F.count(F.lit(1)).alias("new_publishers"))


def publisher_cohorts(publisher_rows: DataFrame) -> DataFrame:
    """Per debut year and years since: the year's newcomers, how many release a game then, and their share.

    A publisher is down to one row per active year before its rows meet in a task.
    """
    active = publisher_rows.select("publisher_name", "release_year").distinct()
    dated = active.withColumn("debut_year", F.min("release_year").over(Window.partitionBy("publisher_name")))
    years_since = (F.col("release_year") - F.col("debut_year")).alias("years_since")
    counts = dated.groupBy("debut_year", years_since).agg(F.count(F.lit(1)).alias("n_active"))
    # Every newcomer is active in its debut year.
    newcomers = F.max(F.when(F.col("years_since") == 0, F.col("n_active"))).over(Window.partitionBy("debut_year"))
    sized = counts.withColumn("cohort_size", newcomers)
    share = rounded_pct(F.col("n_active"), F.col("cohort_size")).alias("active_pct")
    return sized.select("debut_year", "years_since", "cohort_size", "n_active", share)


def publisher_trends(publisher_rows: DataFrame, publisher_stats: DataFrame) -> DataFrame:
    """Yearly distinct games and free games of each publisher kept by the publisher mart."""
    kept = publisher_stats.select("publisher_name")
    # A game counts once per (name, year); it is free when any of its rows says so.
    per_game = publisher_rows.groupBy("publisher_name", "release_year", "appid").agg(
        F.bool_or(F.coalesce(F.col("is_free"), F.lit(False))).alias("free")
    )
    yearly = per_game.groupBy("publisher_name", "release_year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("free").alias("free_games"),
    )
    # Joined last, when a large publisher is down to one row per year.
    return yearly.join(kept, "publisher_name", "left_semi")


def top_publishers_by_genre(
    genre_rows: DataFrame, publisher_rows: DataFrame, k: int = TOP_PUBLISHERS_PER_GENRE
) -> DataFrame:
    """For each genre name, the k publisher names with the most distinct games in it.

    Games are reduced to distinct (appid, genre) and (appid, publisher) first,
    so the join on appid yields each (genre, publisher, game) once and a plain
    count is the distinct count. The per-genre ranking is a window with a row
    limit, which Spark evaluates partially before the shuffle (at most k rows
    per genre leave each task).
    """
    genres = genre_rows.select("appid", "genre_description").distinct()
    pubs = publisher_rows.select("appid", "publisher_name").distinct()
    pairs = genres.join(pubs, "appid").groupBy("genre_description", "publisher_name").agg(
        F.count(F.lit(1)).alias("games")
    )
    w = Window.partitionBy("genre_description").orderBy(F.desc("games"), F.asc("publisher_name"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre_description", F.col("rank").cast("bigint").alias("rank"), "publisher_name", "games")

"""Distinct games for every combination of the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _or_open(names: str) -> F.Column:
    """The values of an array and NULL, which stands for an open filter."""
    return F.explode(F.concat(F.coalesce(names, F.array().cast("array<string>")), F.array(F.lit(None).cast("string"))))


def drilldown_totals(apps: DataFrame, genre_rows: DataFrame, category_rows: DataFrame) -> DataFrame:
    """Games per release year, genre, category and price type; NULL where a filter is open.

    Genres and categories are first gathered per game, so that each game lists every
    setting it meets once. Counting games is then a plain sum that starts before the
    shuffle, with no distinct count per setting. A game's list is as long as the
    product of its own genre and category names, not of those of the catalog.
    """
    price = F.when(F.col("is_free"), "free").when(~F.col("is_free"), "paid").otherwise("unknown")
    year, kind = F.col("release_year"), price.alias("price_type")
    no_year, no_kind = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    settings = F.array(*[F.struct(y.alias("release_year"), k.alias("price_type")) for y in (year, no_year) for k in (kind, no_kind)])
    games = apps.select("appid", F.explode(settings).alias("row")).groupBy("appid").agg(F.collect_set("row").alias("rows"))
    genres = genre_rows.groupBy("appid").agg(F.collect_set("genre_description").alias("genres"))
    categories = category_rows.groupBy("appid").agg(F.collect_set("category_name").alias("categories"))
    tagged = games.join(genres, "appid", "left").join(categories, "appid", "left")
    met = (
        tagged.select(F.explode("rows").alias("row"), "genres", "categories")
        .select("row", _or_open("genres").alias("genre_description"), "categories")
        .select("row.release_year", "genre_description", _or_open("categories").alias("category_name"), "row.price_type")
    )
    return met.groupBy(*met.columns).agg(F.count(F.lit(1)).alias("n_games"))

"""How genres combine on games: genre counts per game and genre co-occurrence.

Co-occurrence is computed from distinct genre sets rather than from games:
games are first reduced to their sorted set of genre names, identical sets are
counted once with their multiplicity, and only then are the pairs of each
distinct set listed. The pairs are pairs of genre names (a lookup of bounded
size), weighted by how many games carry the set, so the shuffle carries one row
per distinct set instead of one per game and pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import rounded_ratio


def genres_per_game(apps: DataFrame, genre_rows: DataFrame) -> DataFrame:
    """Per number of distinct genre names: how many distinct staged games have it."""
    names = genre_rows.select("appid", "genre_description").distinct()
    counts = names.groupBy("appid").agg(F.count(F.lit(1)).alias("n"))
    games = apps.select("appid").distinct()
    per_game = games.join(counts, "appid", "left").select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n_genres"))
    return per_game.groupBy("n_genres").agg(F.count(F.lit(1)).alias("n_games"))


def _set_pairs(tag_set: str):
    """All (a, b) with a < b from a sorted array of distinct strings."""
    s = F.col(tag_set)

    def pairs_from(a, i):
        later = F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0)))
        return F.transform(later, lambda b: F.struct(a.alias("a"), b.alias("b")))

    return F.flatten(F.transform(s, pairs_from))


def genre_pairs(genre_rows: DataFrame) -> DataFrame:
    """Unordered pairs of genre names sharing games: shared games and Jaccard overlap."""
    per_game = genre_rows.groupBy("appid").agg(F.array_sort(F.collect_set("genre_description")).alias("genres"))
    sets = per_game.groupBy("genres").agg(F.count(F.lit(1)).alias("w"))
    pairs = (
        sets.select(F.explode(_set_pairs("genres")).alias("p"), "w")
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.sum("w").alias("n_games"))
    )
    sizes = sets.select(F.explode("genres").alias("g"), "w").groupBy("g").agg(F.sum("w").alias("n"))
    a = sizes.select(F.col("g").alias("genre_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("g").alias("genre_b"), F.col("n").alias("n_b"))
    joined = pairs.join(a, "genre_a").join(b, "genre_b")
    union = F.col("n_a") + F.col("n_b") - F.col("n_games")
    return joined.select(
        "genre_a",
        "genre_b",
        F.col("n_games").cast("bigint").alias("n_games"),
        rounded_ratio(F.col("n_games"), union, 4).alias("jaccard"),
    )

"""Words that set a genre's store blurbs apart from the rest of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.text import distinct_words

# Games of a genre that must use a word, and words reported per genre.
LEAST_GAMES = 10
WORDS_PER_GENRE = 10


def genre_keywords(
    listings: DataFrame, genre_rows: DataFrame, least_games: int = LEAST_GAMES, k: int = WORDS_PER_GENRE
) -> DataFrame:
    """Per genre, the ``k`` words with the highest lift among those on ``least_games`` of its games.

    Lift is the share of the genre's described games that use the word over the
    share of all described games that do. ``listings`` has ``appid`` and
    ``short_description``; a game uses a word if any of its blurbs does. Ties
    go to the word on more games, then to the smaller word.
    """
    blurbs = listings.where("short_description is not null")
    described = blurbs.select("appid").distinct()
    game_words = blurbs.select("appid", F.explode(distinct_words("short_description")).alias("word")).distinct()
    genre_games = genre_rows.select("appid", "genre_description").distinct().join(described, "appid", "left_semi")

    everywhere = game_words.groupBy("word").agg(F.count(F.lit(1)).alias("n_everywhere"))
    sizes = genre_games.groupBy("genre_description").agg(F.count(F.lit(1)).alias("genre_size"))
    used = (
        genre_games.join(game_words, "appid")
        .groupBy("genre_description", "word")
        .agg(F.count(F.lit(1)).alias("n_games"))
        .where(F.col("n_games") >= least_games)
    )
    n_described = described.agg(F.count(F.lit(1)).cast("double")).scalar()
    ratio = F.col("n_games") * n_described / (F.col("genre_size").cast("double") * F.col("n_everywhere"))
    scored = used.join(everywhere, "word").join(sizes, "genre_description").withColumn("lift", F.round(ratio * 10000) / 10000)
    order = Window.partitionBy("genre_description").orderBy(F.desc("lift"), F.desc("n_games"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("genre_description", F.col("rank").cast("bigint").alias("rank"), "word", "n_games", "lift")

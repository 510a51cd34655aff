"""The game that each add-on belongs to, found by title and publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.text import reduced_name
from catalog_analytics.operators.latest import latest_rows

ADDON_TYPES = ("dlc", "demo", "music")
GAME_TYPE = "game"


def _beginnings(title: str) -> F.Column:
    """The shorter beginnings of a title that end before a character other than a letter or digit."""
    ends = F.filter(
        F.sequence(F.lit(1), F.greatest(F.length(title) - 1, F.lit(1))),
        lambda i: F.substring(F.col(title), i + 1, F.lit(1)).rlike(r"[^\p{L}\p{Nd}]"),
    )
    return F.transform(ends, lambda i: F.substring(F.col(title), F.lit(1), i))


def match_addons(raw: DataFrame, publisher_names: DataFrame) -> DataFrame:
    """One row per DLC, demo and soundtrack with ``game_appid``, NULL if no game fits.

    ``publisher_names`` has a row per listing and publisher name. A game fits if its
    title begins the add-on's title and both have a publisher in common; the longest
    title wins, then the smallest id. Every add-on lists the beginnings of its title,
    so the games are found by an equality join on publisher and title, and a large
    publisher is spread over many tasks. Titles ignore case and spacing.
    """
    listings = latest_rows(raw).where(F.col("type").isin(GAME_TYPE, *ADDON_TYPES))
    addons = listings.where(F.col("type") != GAME_TYPE)
    named = publisher_names.select("appid", "publisher_name").distinct()
    titled = listings.select("appid", "type", reduced_name("name").alias("title")).where("title != ''").join(named, "appid")
    # Of games with one publisher and title only the smallest id can win.
    games = titled.where(F.col("type") == GAME_TYPE).groupBy("publisher_name", "title").agg(F.min("appid").alias("game_appid"))
    wanted = titled.where(F.col("type") != GAME_TYPE).select("appid", "publisher_name", F.explode(_beginnings("title")).alias("title"))
    fits = wanted.join(games, ["publisher_name", "title"])
    best = fits.groupBy("appid").agg(F.min(F.struct(-F.length("title"), "game_appid")).alias("best"))
    return addons.select("appid", "type", "name").join(best, "appid", "left").select("appid", "type", "name", "best.game_appid")

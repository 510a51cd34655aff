"""Bridge joins: staged games attached to a lookup through a link table.

Both joins are inner equi-joins. Orphan links and unlinked games vanish, and
repeats multiply: a repeated link, a listing staged twice, or a lookup id under
two names each add rows. No join hint is given: Spark broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution splits skewed partitions of a sort-merge join, which is what
a dominant publisher or genre needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

GENRE_JOIN_COLUMNS = (
    "appid",
    "genre_id",
    "genre_description",
    "release_year",
    "is_free",
    "mat_final_price",
    "mat_currency",
    "mat_discount_percent",
    "metacritic_score",
)

PUBLISHER_JOIN_COLUMNS = (
    "appid",
    "publisher_id",
    "publisher_name",
    "release_year",
    "is_free",
    "mat_final_price",
    "mat_currency",
    "mat_discount_percent",
)

# Game columns that the lookup marts aggregate.
GAME_MEASURE_COLUMNS = (
    "release_year",
    "is_free",
    "mat_final_price",
    "mat_currency",
    "mat_discount_percent",
    "metacritic_score",
)


def bridge_join(links: DataFrame, apps: DataFrame, lookup: DataFrame, key: str, columns) -> DataFrame:
    """One row per (link, staged game row, lookup row) match on ``appid`` and ``key``."""
    game_cols = [c for c in columns if c in GAME_MEASURE_COLUMNS]
    lookup_cols = [c for c in lookup.columns if c != key and c in columns]
    joined = links.select("appid", key).join(apps.select("appid", *game_cols), "appid").join(
        lookup.select(key, *lookup_cols), key
    )
    return joined.select(*columns)


def join_genres(links: DataFrame, apps: DataFrame, genres: DataFrame) -> DataFrame:
    """Staged games and genre names per staged genre link."""
    return bridge_join(links, apps, genres, "genre_id", GENRE_JOIN_COLUMNS)


def join_publishers(links: DataFrame, apps: DataFrame, publishers: DataFrame) -> DataFrame:
    """Staged games and publisher names per staged publisher link."""
    return bridge_join(links, apps, publishers, "publisher_id", PUBLISHER_JOIN_COLUMNS)


def join_categories(links: DataFrame, apps: DataFrame, categories: DataFrame) -> DataFrame:
    """Staged games and store-feature names per staged category link."""
    cols = ("appid", "category_id", "category_name") + GAME_MEASURE_COLUMNS
    return bridge_join(links, apps, categories, "category_id", cols)


def join_developers(links: DataFrame, apps: DataFrame, developers: DataFrame) -> DataFrame:
    """Staged games and developer names per staged developer link."""
    cols = ("appid", "developer_id", "developer_name") + GAME_MEASURE_COLUMNS
    return bridge_join(links, apps, developers, "developer_id", cols)

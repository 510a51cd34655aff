"""One directory of companies from the publisher and developer lookups.

A company is all names that differ only in case and white space. Games are
counted once per company and role, so repeated links and listings do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.text import reduced_name


def _named(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Lookup rows as (key, name, company); blank names belong to no company."""
    return lookup.select(key, F.col(name).alias("name"), reduced_name(name).alias("company")).where("company != ''")


def company_directory(
    apps: DataFrame, publishers: DataFrame, publisher_links: DataFrame, developers: DataFrame, developer_links: DataFrame
) -> DataFrame:
    """Per company: spellings of its name, and games published, developed and both.

    Counts go through one row per company and game, so a company with a large
    share of all links is spread over tasks by its games.
    """
    games = apps.select("appid")
    publishers = _named(publishers, "publisher_id", "publisher_name")
    developers = _named(developers, "developer_id", "developer_name")
    published = publisher_links.join(games, "appid", "left_semi").join(publishers, "publisher_id")
    developed = developer_links.join(games, "appid", "left_semi").join(developers, "developer_id")
    roles = published.select("company", "appid", F.lit(True).alias("published"), F.lit(False).alias("developed")).union(
        developed.select("company", "appid", F.lit(False), F.lit(True))
    )
    per_game = roles.groupBy("company", "appid").agg(
        F.bool_or("published").alias("published"), F.bool_or("developed").alias("developed")
    )
    counts = per_game.groupBy("company").agg(
        F.count_if("published").alias("n_published"),
        F.count_if("developed").alias("n_developed"),
        F.count_if(F.col("published") & F.col("developed")).alias("n_self_published"),
    )
    names = publishers.select("company", "name").union(developers.select("company", "name"))
    spellings = names.groupBy("company").agg(F.count_distinct("name").alias("n_names"))
    return spellings.join(counts, "company", "left").na.fill(0, ["n_published", "n_developed", "n_self_published"])

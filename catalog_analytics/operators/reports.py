"""Dashboard tiles and headline figures computed from the marts.

Rankings break ties by name (or year) ascending in code-point order, and
ratios are rounded halves away from zero. Inputs here are marts, whose size is
bounded by the number of years and lookup names rather than by the catalog, so
windows over a whole mart are cheap; top-k uses ``orderBy().limit()``, which
Spark runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import (
    avg_price_usd,
    price_guard,
    rounded_pct,
    rounded_ratio,
)

# Milestones the dashboard timeline labels by default: the base year of the
# growth figure and the busiest year.
DEFAULT_MILESTONES = {2012: "growth base", 2024: "record year"}


def _top(mart: DataFrame, n: int, name: str) -> DataFrame:
    return mart.orderBy(F.desc("total_games"), F.asc(name)).limit(n)


def releases_timeline(releases: DataFrame, milestones: dict[int, str] | None = None) -> DataFrame:
    """Per mart year: releases and the caller's label for that year, NULL if none.

    The labels are a parameter, so they travel as a literal map inside the
    projection rather than as a joined table.
    """
    labels = DEFAULT_MILESTONES if milestones is None else milestones
    if labels:
        pairs = [x for year, label in sorted(labels.items()) for x in (F.lit(int(year)).cast("bigint"), F.lit(label))]
        milestone = F.create_map(*pairs)[F.col("release_year")]
    else:
        milestone = F.lit(None).cast("string")
    return releases.select("release_year", "total_games", milestone.alias("milestone")).orderBy("release_year")


def top_genres_free_paid(genre_distribution: DataFrame, n: int = 15) -> DataFrame:
    """The n largest genres with their free and paid counts, largest first."""
    return _top(genre_distribution, n, "genre_description").select(
        "genre_description", "total_games", "free_games", "paid_games"
    )


def top_genres_growth(genre_trends: DataFrame, n: int = 10) -> DataFrame:
    """Yearly rows of the n all-time largest genres with their share of that year's links.

    Shares are taken over every genre of the year before the cut to the top n.
    """
    year_total = F.sum("total_games").over(Window.partitionBy("release_year"))
    shares = genre_trends.select(
        "genre_description",
        "release_year",
        "total_games",
        rounded_pct(F.col("total_games"), year_total).alias("share_pct"),
    )
    sizes = genre_trends.groupBy("genre_description").agg(F.sum("total_games").alias("total_games"))
    top = _top(sizes, n, "genre_description").select("genre_description")
    # ``top`` holds at most n rows, a bound set by the caller.
    return shares.join(F.broadcast(top), "genre_description", "left_semi")


def top_publishers(publisher_stats: DataFrame, n: int = 10) -> DataFrame:
    """The n publishers with the most distinct games, all mart columns, best first."""
    return _top(publisher_stats, n, "publisher_name")


def top_developers(developer_stats: DataFrame, n: int = 10) -> DataFrame:
    """The n developers with the most distinct games, all mart columns, best first."""
    return _top(developer_stats, n, "developer_name")


def top_categories_free_paid(category_distribution: DataFrame, n: int = 15) -> DataFrame:
    """The n store features on the most games, with their free and paid counts."""
    return _top(category_distribution, n, "category_name").select(
        "category_name", "total_games", "free_games", "paid_games"
    )


def catalog_growth(releases: DataFrame, start: int = 2012, end: int = 2024) -> DataFrame:
    """Growth from ``start`` to ``end``: of yearly releases and of the cumulative catalog."""
    year = F.col("release_year")
    total = F.col("total_games")
    agg = releases.agg(
        F.max(F.when(year == end, total)).alias("_end"),
        F.max(F.when(year == start, total)).alias("_start"),
        F.sum(F.when(year <= end, total)).alias("_upto_end"),
        F.sum(F.when(year <= start, total)).alias("_upto_start"),
    )
    return agg.select(
        rounded_ratio(F.col("_end"), F.col("_start")).alias("annual_ratio"),
        rounded_ratio(F.col("_upto_end"), F.col("_upto_start")).alias("cumulative_ratio"),
    )


def dominant_genre(genre_distribution: DataFrame) -> DataFrame:
    """The largest genre, the runner-up and the leader's size ratio; no row when empty."""
    top2 = _top(genre_distribution, 2, "genre_description")
    ranked = top2.agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("total_games")).alias("k"), "genre_description", "total_games"))
        ).alias("t")
    )
    first = F.try_element_at(F.col("t"), F.lit(1))
    second = F.try_element_at(F.col("t"), F.lit(2))
    return ranked.where(F.size("t") > 0).select(
        first["genre_description"].alias("genre_description"),
        first["total_games"].alias("total_games"),
        second["genre_description"].alias("runner_up"),
        rounded_ratio(first["total_games"], second["total_games"]).alias("lead_ratio"),
    )


def free_share(releases: DataFrame) -> DataFrame:
    """Catalog-wide free share from summed yearly counts (not a mean of percentages)."""
    agg = releases.agg(F.sum("free_games").alias("f"), F.sum("total_games").alias("t"))
    return agg.select(rounded_pct(F.col("f"), F.col("t")).alias("free_games_pct"))


def record_year(releases: DataFrame) -> DataFrame:
    """The year with the most releases, earliest on a tie."""
    return releases.orderBy(F.desc("total_games"), F.asc("release_year")).limit(1).select(
        "release_year", "total_games"
    )


def overall_price(apps: DataFrame) -> DataFrame:
    """Catalog-wide guarded mean price over staged games and how many rows it covers."""
    return apps.agg(
        F.count_if(price_guard()).alias("n_priced"),
        avg_price_usd().alias("avg_price_usd"),
    )


def most_free_genre(genre_distribution: DataFrame, min_games: int = 1) -> DataFrame:
    """The genre with the highest free share among genres with at least ``min_games``."""
    return (
        genre_distribution.where(F.col("total_games") >= min_games)
        .orderBy(F.desc_nulls_last("free_games_pct"), F.asc("genre_description"))
        .limit(1)
        .select("genre_description", "total_games", "free_games_pct")
    )


def year_rank(trends: DataFrame, name: str) -> DataFrame:
    """Lookup names ranked within each year by joined rows; ties share a rank, the next skips."""
    w = Window.partitionBy("release_year").orderBy(F.desc("total_games"))
    return trends.select(
        "release_year",
        name,
        "total_games",
        F.rank().over(w).cast("bigint").alias("year_rank"),
    )


def genre_year_rank(genre_trends: DataFrame) -> DataFrame:
    return year_rank(genre_trends, "genre_description")


def category_year_rank(category_trends: DataFrame) -> DataFrame:
    return year_rank(category_trends, "category_name")


def releases_yoy_growth(releases: DataFrame) -> DataFrame:
    """Per year: releases, the previous calendar year's releases and the change in percent."""
    prev = releases.select(
        (F.col("release_year") + 1).alias("release_year"), F.col("total_games").alias("prev_games")
    )
    joined = releases.select("release_year", "total_games").join(prev, "release_year", "left")
    return joined.select(
        "release_year",
        "total_games",
        "prev_games",
        rounded_pct(F.col("total_games") - F.col("prev_games"), F.col("prev_games")).alias("growth_pct"),
    )


def cumulative_catalog(releases: DataFrame) -> DataFrame:
    """Running catalog size by release year.

    The yearly mart has one row per calendar year in the staging window, so a
    window over the whole mart sorts a few dozen rows.
    """
    w = Window.orderBy("release_year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return releases.select(
        "release_year", "total_games", F.sum("total_games").over(w).cast("bigint").alias("cumulative_games")
    )

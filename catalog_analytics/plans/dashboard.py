"""The dashboard's headline figures, read from models that earlier runs stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.operators import reports
from catalog_analytics.plans import reports as report_jobs
from catalog_analytics.plans.models import STAGING_VIEWS, build_models, open_models
from catalog_analytics.session import scratch_dir
from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.sources.catalog import read_table
from catalog_analytics.sources.lake import store_raw

#: The tables that the published models read.
MODEL_SOURCES = tuple(view.removeprefix("stg_") for view in STAGING_VIEWS)


def _figure(figure: str, report: DataFrame, value: str, subject: Column | None = None) -> DataFrame:
    """One row for a report of at most one row; NULLs when it has none."""
    named = report.select((F.lit(None) if subject is None else subject).cast("string").alias("subject"), F.col(value).cast("double").alias("value"))
    return named.agg(F.first("subject").alias("subject"), F.first("value").alias("value")).select(F.lit(figure).alias("figure"), "subject", "value")


def headline_figures(models: dict[str, DataFrame]) -> DataFrame:
    """One row per headline figure, from the published models by name."""
    releases, genres = models["mart_releases_over_time"], models["mart_genre_distribution"]
    growth = reports.catalog_growth(releases)
    figures = [
        _figure("annual_growth", growth, "annual_ratio"),
        _figure("cumulative_growth", growth, "cumulative_ratio"),
        _figure("dominant_genre", reports.dominant_genre(genres), "total_games", F.col("genre_description")),
        _figure("free_share", reports.free_share(releases), "free_games_pct"),
        _figure("record_year", reports.record_year(releases), "total_games", F.col("release_year")),
        _figure("mean_price", reports.overall_price(models["stg_applications"]), "avg_price_usd"),
        _figure("most_free_genre", reports.most_free_genre(genres), "free_games_pct", F.col("genre_description")),
        _figure("leading_publisher", reports.top_publishers(models["mart_publisher_stats"], 1), "total_games", F.col("publisher_name")),
    ]
    return reduce(DataFrame.union, figures)


def dashboard_from_store(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Load, build and read in three sessions that share nothing but the store's folder."""
    root = scratch_dir(spark, "dashboard")

    loading = spark.newSession()
    store = TableStore(loading, root)
    for table in MODEL_SOURCES:
        store_raw(read_table(loading, catalog_dir, table), table, store)

    building = spark.newSession()
    build_models(building, TableStore(building, root))

    reading = spark.newSession()
    return headline_figures(open_models(reading, TableStore(reading, root)))


def _figure_sql(figure: str, sql: str, value: str, subject: str = "NULL") -> str:
    return (
        f"SELECT '{figure}' AS figure, CAST(any_value({subject}) AS VARCHAR) AS subject, "
        f"CAST(any_value({value}) AS DOUBLE) AS value FROM ({sql})"
    )


DASHBOARD_FROM_STORE_SQL = " UNION ALL ".join(
    [
        _figure_sql("annual_growth", report_jobs.CATALOG_GROWTH_SQL, "annual_ratio"),
        _figure_sql("cumulative_growth", report_jobs.CATALOG_GROWTH_SQL, "cumulative_ratio"),
        _figure_sql("dominant_genre", report_jobs.DOMINANT_GENRE_SQL, "total_games", "genre_description"),
        _figure_sql("free_share", report_jobs.FREE_SHARE_SQL, "free_games_pct"),
        _figure_sql("record_year", report_jobs.RECORD_YEAR_SQL, "total_games", "release_year"),
        _figure_sql("mean_price", report_jobs.OVERALL_PRICE_SQL, "avg_price_usd"),
        _figure_sql("most_free_genre", report_jobs.MOST_FREE_GENRE_SQL, "free_games_pct", "genre_description"),
        _figure_sql("leading_publisher", f"SELECT * FROM ({report_jobs.TOP_PUBLISHERS_SQL}) LIMIT 1", "total_games", "publisher_name"),
    ]
)

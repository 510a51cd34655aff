"""Building, refreshing and checking the published models.

The raw tables are published names (``raw_<table>``). Staging models are
views over them, so they always show the raw tables' current contents; marts
are tables rebuilt in full and swapped in atomically, stored partitioned by
release year where they have one and clustered by their grouping columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.operators import marts, quality, staging
from catalog_analytics.plans.catalog import CATALOG_MODELS_SQL
from catalog_analytics.sinks.tables import TableStore, Version, publish_view, quote_name
from catalog_analytics.sources.catalog import CATALOG_TABLES

STAGING_VIEWS = (
    "stg_applications",
    "stg_genres",
    "stg_application_genres",
    "stg_publishers",
    "stg_application_publishers",
)

# How each mart is stored: (partition column or None, clustering columns).
MART_LAYOUT = {
    "mart_releases_over_time": ("release_year", ("release_year",)),
    "mart_genre_distribution": (None, ("genre_description",)),
    "mart_genre_trends": ("release_year", ("genre_description", "release_year")),
    "mart_publisher_stats": (None, ("publisher_name",)),
}

BUILD_SCHEMA = "model STRING, kind STRING, n_rows BIGINT"


def publish_raw_views(spark: SparkSession, catalog_dir: str, tables=CATALOG_TABLES) -> None:
    """Publish ``raw_<table>`` over the Parquet files of a catalog folder as loaded."""
    for t in tables:
        path = f"{catalog_dir.rstrip('/')}/{t}.parquet"
        publish_view(spark, f"raw_{t}", f"SELECT * FROM parquet.{quote_name(path)}")


def publish_staging_views(spark: SparkSession) -> list[str]:
    """Register the five staging models as views over the published raw tables."""
    for name, sql_text in staging.staging_view_sql().items():
        publish_view(spark, name, sql_text)
    return list(STAGING_VIEWS)


def mart_frames(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts computed from the five staging models."""
    apps, genre_links, genres = (staged[name] for name in ("stg_applications", "stg_application_genres", "stg_genres"))
    return {
        "mart_releases_over_time": marts.mart_releases_over_time(apps),
        "mart_genre_distribution": marts.mart_genre_distribution(apps, genre_links, genres),
        "mart_genre_trends": marts.mart_genre_trends(apps, genre_links, genres),
        "mart_publisher_stats": marts.mart_publisher_stats(apps, staged["stg_application_publishers"], staged["stg_publishers"]),
    }


def write_mart(store: TableStore, name: str, df: DataFrame) -> int:
    """Store one mart as a new version in its layout; returns rows written."""
    version, rows = prepare_mart(store, name, df)
    store.publish({name: version})
    return rows


def prepare_mart(store: TableStore, name: str, df: DataFrame) -> tuple[Version, int]:
    """Write one mart in its layout without showing it yet."""
    partition_by, cluster_by = MART_LAYOUT[name]
    return store.prepare(df, name, partition_by=partition_by, cluster_by=cluster_by)


def build_models(spark: SparkSession, store: TableStore) -> DataFrame:
    """Publish the staging views, rebuild the four marts, and report row counts.

    Raw tables that ``store`` holds, loaded now or by an earlier run, are opened first.

    The marts are published together: if one's rebuild fails or stops, all keep
    their previous versions. Row counts of views are counted through the views;
    those of marts are observed while they are written.
    """
    report = []
    for view in open_staging_views(spark, store):
        report.append((view, "view", spark.table(view).count()))
    built = {name: prepare_mart(store, name, df) for name, df in mart_frames(staged_models(spark)).items()}
    store.publish({name: version for name, (version, _) in built.items()})
    report += [(name, "table", rows) for name, (_, rows) in built.items()]
    return spark.createDataFrame(report, BUILD_SCHEMA)


def staged_models(spark: SparkSession) -> dict[str, DataFrame]:
    """The published staging views by name."""
    return {name: spark.table(name) for name in STAGING_VIEWS}


def update_catalog(spark: SparkSession, store: TableStore, new_listings: DataFrame, batch: str) -> bool:
    """Add newly fetched listings to the stored raw table and refresh all marts, in one step for readers.

    The raw table's new version and the four marts are written first and
    published together. After a stop at any point, the same call starts over
    without losing or repeating a row. ``batch`` names the listings; if they
    were the last ones added, nothing happens and the result is false.
    """
    store.load([*(f"raw_{table}" for table in CATALOG_TABLES), *MART_LAYOUT])
    if store.current("raw_applications").note == batch:
        return False
    listings, _ = store.prepare_append(new_listings, "raw_applications", note=batch)
    open_staging_views(spark, store)
    staged = staged_models(spark) | {"stg_applications": staging.stg_applications(store.frame("raw_applications", listings))}
    built = {name: prepare_mart(store, name, df)[0] for name, df in mart_frames(staged).items()}
    store.publish({"raw_applications": listings, **built})
    return True


def open_staging_views(spark: SparkSession, store: TableStore) -> list[str]:
    """Show the store's raw tables in this session, and the staging views over them."""
    for table in CATALOG_TABLES:
        store.open(f"raw_{table}")
    return publish_staging_views(spark)


def open_models(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """The models that an earlier run built in ``store``, published in this session, by name.

    All are looked up at one moment, so marts that were published together are found together.
    """
    store.load([*(f"raw_{table}" for table in CATALOG_TABLES), *MART_LAYOUT])
    open_staging_views(spark, store)
    for mart in MART_LAYOUT:
        store.open(mart)
    return published_models(spark)


def published_models(spark: SparkSession) -> dict[str, DataFrame]:
    """The published staging views and marts, by model name."""
    return {name: spark.table(name) for name in (*STAGING_VIEWS, *MART_LAYOUT)}


def check_published(spark: SparkSession) -> DataFrame:
    """The declared checks over the published views and marts (run after a build)."""
    return quality.quality_report(spark, published_models(spark), quality.DECLARED_CHECKS)


def refresh_releases_mart(spark: SparkSession, store: TableStore, new_rows: DataFrame) -> DataFrame:
    """Bring the stored yearly mart up to date after ``new_rows`` joined the raw listings.

    Only the years in which some new row is staged are recomputed, over all
    raw rows of those years, and only their partitions are rewritten; every
    other year's files stay untouched. Returns the stored mart.
    """
    touched = staging.stg_applications(new_rows).select("release_year").distinct()
    apps = staging.stg_applications(store.read("raw_applications"))
    # ``touched`` has at most one row per calendar year of the staging window.
    recomputed = marts.mart_releases_over_time(apps.join(F.broadcast(touched), "release_year", "left_semi"))
    partition_by, cluster_by = MART_LAYOUT["mart_releases_over_time"]
    store.overwrite_partitions(recomputed, "mart_releases_over_time", partition_by, cluster_by)
    return store.read("mart_releases_over_time")


def build_models_job(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Full rebuild over a catalog folder's tables as loaded, into a fresh store."""
    from catalog_analytics.session import scratch_dir

    publish_raw_views(spark, catalog_dir)
    store = TableStore(spark, scratch_dir(spark, "models"))
    return build_models(spark, store)


BUILD_MODELS_SQL = CATALOG_MODELS_SQL + " UNION ALL ".join(
    [f"SELECT '{v}' AS model, 'view' AS kind, count(*) AS n_rows FROM {v}" for v in STAGING_VIEWS]
    + [f"SELECT '{m}', 'table', count(*) FROM {m}" for m in MART_LAYOUT]
)

"""Reading the catalog's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine tables of a catalog export, in the order the ingest processes them.
CATALOG_TABLES = (
    "applications",
    "genres",
    "application_genres",
    "categories",
    "application_categories",
    "publishers",
    "application_publishers",
    "developers",
    "application_developers",
)

# Each link table with its lookup table and the link column naming the lookup id.
LINK_TABLES = {
    "application_genres": ("genres", "genre_id"),
    "application_categories": ("categories", "category_id"),
    "application_publishers": ("publishers", "publisher_id"),
    "application_developers": ("developers", "developer_id"),
}


def read_table(spark: SparkSession, catalog_dir: str, table: str) -> DataFrame:
    """Read ``<catalog_dir>/<table>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{catalog_dir.rstrip('/')}/{table}.parquet")


def read_tables(spark: SparkSession, catalog_dir: str, tables=CATALOG_TABLES) -> dict[str, DataFrame]:
    """Read several catalog tables at once, keyed by table name."""
    return {t: read_table(spark, catalog_dir, t) for t in tables}

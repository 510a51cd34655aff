"""Jobs that store tables and read them back: the lake round trip and mart layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.operators.quarantine import split_listings
from catalog_analytics.plans import marts as mart_jobs
from catalog_analytics.plans.models import MART_LAYOUT
from catalog_analytics.session import scratch_dir
from catalog_analytics.sinks.tables import TableStore, quote_name
from catalog_analytics.sources.catalog import CATALOG_TABLES, read_table
from catalog_analytics.sources.lake import read_raw, write_raw

ROUNDTRIP_SCHEMA = "table_name STRING, n_written BIGINT, n_read BIGINT, same_rows BOOLEAN"


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows as multisets under the same column names and types."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False
    count = "_count"
    while count in a.columns:
        count += "_"
    # Rows of one side count up and those of the other down, so that one shuffle compares both ways.
    both = a.withColumn(count, F.lit(1)).union(b.withColumn(count, F.lit(-1)))
    return both.groupBy(*[quote_name(c) for c in a.columns]).agg(F.sum(count).alias(count)).where(F.col(count) != 0).isEmpty()


def lake_roundtrip(spark: SparkSession, tables: dict[str, DataFrame], lake: str) -> DataFrame:
    """Write each table to ``<lake>/raw/<table>/`` and compare what reads back."""
    rows = []
    for name, df in tables.items():
        n_written = write_raw(df, lake, name)
        back = read_raw(spark, lake, name)
        rows.append((name, n_written, back.count(), same_rows(df, back)))
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA)


def parquet_roundtrip(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The nine catalog tables through a fresh lake root and back."""
    tables = {t: read_table(spark, catalog_dir, t) for t in CATALOG_TABLES}
    return lake_roundtrip(spark, tables, scratch_dir(spark, "lake"))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    partition_by, cluster_by = MART_LAYOUT[name]
    store = TableStore(spark, scratch_dir(spark, "marts"))
    store.write(df, name, partition_by=partition_by, cluster_by=cluster_by)
    return store.read(name)


def releases_over_time(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The yearly releases mart, stored one folder per year and read back."""
    return _stored(spark, "mart_releases_over_time", mart_jobs.releases_over_time(spark, catalog_dir))


def genre_distribution(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The genre mart, stored sorted by name and read back."""
    return _stored(spark, "mart_genre_distribution", mart_jobs.genre_distribution(spark, catalog_dir))


def genre_trends(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The genre-by-year mart, stored one folder per year and read back."""
    return _stored(spark, "mart_genre_trends", mart_jobs.genre_trends(spark, catalog_dir))


def publisher_stats(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The publisher mart, stored in files of disjoint sorted name ranges and read back."""
    return _stored(spark, "mart_publisher_stats", mart_jobs.publisher_stats(spark, catalog_dir))


def listings_quarantine(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Listings of every type, stored as usable rows and as quarantined ones; returns the latter."""
    usable, quarantined = split_listings(read_table(spark, catalog_dir, "applications"))
    store = TableStore(spark, scratch_dir(spark, "listings"))
    store.write(usable, "usable_listings")
    store.write(quarantined, "quarantined_listings")
    return store.read("quarantined_listings")


LISTINGS_QUARANTINE_SQL = """
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS day
    FROM applications)
SELECT appid, name, type, release_date, updated_at,
       CASE WHEN type IS NULL THEN 'no_type' WHEN name IS NULL THEN 'no_name' WHEN release_date IS NULL THEN 'no_date'
            WHEN day IS NULL THEN 'bad_date' ELSE 'outside_window' END AS reason
FROM dated
WHERE type IS NULL OR name IS NULL OR day IS NULL OR day NOT BETWEEN DATE '2003-01-01' AND DATE '2025-12-31'
"""

PARQUET_ROUNDTRIP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_written, count(*) AS n_read, true AS same_rows FROM {t}"
    for t in CATALOG_TABLES
)

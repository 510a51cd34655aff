"""The Parquet lake and the raw tables loaded from it.

The ingest converts each CSV export to Parquet under ``<lake>/raw/<table>/``
(replacing what was there) and then loads ``raw_<table>`` from that folder.
The load copies the folder into a new version of the raw table and only then
points the name at it, so a load or conversion that stops part-way never
exposes a partial or empty raw table, and loading twice never doubles rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.sources.catalog import CATALOG_TABLES
from catalog_analytics.sources.csv_files import discover_csv, discover_parts, read_typed_csv

AUDIT_SCHEMA = "table_name STRING, n_rows BIGINT, n_columns BIGINT"
PARTS_AUDIT_SCHEMA = "table_name STRING, n_files BIGINT, n_rows BIGINT, n_columns BIGINT"


def lake_path(lake: str, table: str) -> str:
    return f"{lake.rstrip('/')}/raw/{table}"


def write_raw(df: DataFrame, lake: str, table: str) -> int:
    """Write every column of ``df`` to ``<lake>/raw/<table>/``, replacing it; returns rows written.

    The row count is observed during the write itself, not by a second pass.
    """
    seen = Observation(f"write_raw_{table}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(lake_path(lake, table))
    return int(seen.get["rows"])


def read_raw(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Read a table back from the lake with the schema stored in its files."""
    return spark.read.parquet(lake_path(lake, table))


def load_raw(spark: SparkSession, lake: str, table: str, store: TableStore, buckets: int | None = None) -> int:
    """Replace ``raw_<table>`` in full from its lake folder, taking the files' schema; returns the rows loaded."""
    return store_raw(read_raw(spark, lake, table), table, store, buckets)


def store_raw(df: DataFrame, table: str, store: TableStore, buckets: int | None = None) -> int:
    """Replace ``raw_<table>`` in full by the rows of ``df``.

    Tables with an ``appid`` column (the listings and the four link tables)
    are stored bucketed by it, with the same bucket count for all of them, so
    the joins of staged links to staged listings read co-located buckets
    instead of shuffling both sides. The count defaults to the session's
    shuffle partitions. Returns the rows loaded, observed while copying.
    """
    bucket_by = None
    if "appid" in df.columns:
        bucket_by = ("appid", buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return store.write(df, f"raw_{table}", bucket_by=bucket_by)


def ingest(
    spark: SparkSession,
    landing: str,
    lake: str,
    store: TableStore,
    tables=CATALOG_TABLES,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest each table's CSV export into the lake and replace its raw table.

    Files are located by name (ignoring case) anywhere under ``landing``.
    Tables are processed in order; the first missing file raises
    ``FileNotFoundError`` before any later table is touched. While one table is
    stored, the next one's export is read to choose its types. Returns the load
    audit: ``table_name``, ``n_rows`` (records read and loaded), ``n_columns``.
    """
    found = {r["table_name"]: r["path"] for r in discover_csv(spark, landing, tables).collect()}

    def read(table: str):
        if table not in found:
            raise FileNotFoundError(f"no file {table}.csv (any case) under {landing}")
        return read_typed_csv(spark, found[table], multi_line)

    audit = []
    with ThreadPoolExecutor(1) as ahead:
        exports = (ahead.submit(inheritable_thread_target(spark)(read), table) for table in tables)
        following = next(exports, None)
        for table in tables:
            export, following = following.result(), next(exports, None)
            audit.append((table, *_replace_table(*export, lake, table, store)))
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def _replace_table(typed: DataFrame, _types, n_read: int, lake: str, table: str, store: TableStore) -> tuple[int, int]:
    """Store a typed export in the lake and as the raw table; returns its rows and columns."""
    n_written = write_raw(typed, lake, table)
    n_loaded = load_raw(typed.sparkSession, lake, table, store)
    if not n_read == n_written == n_loaded:
        raise RuntimeError(f"{table}: read {n_read} rows, wrote {n_written}, loaded {n_loaded}")
    return n_loaded, len(typed.columns)


def ingest_parts(
    spark: SparkSession,
    landing: str,
    lake: str,
    store: TableStore,
    tables=CATALOG_TABLES,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest tables whose exports arrive as several CSV files in a folder ``<table>/`` each.

    The files are read by separate tasks, and their values choose the column
    types together. A table without files, a file with other column names or a
    record with a wrong field count raises an error naming the table, which
    keeps its old contents. Returns ``table_name``, ``n_files``, ``n_rows`` and
    ``n_columns``.
    """
    found = {r["table_name"]: r for r in discover_parts(spark, landing, tables).collect()}
    audit = []
    for table in tables:
        if table not in found:
            raise FileNotFoundError(f"no folder {table} with CSV files under {landing}")
        try:
            export = read_typed_csv(spark, found[table]["folder"], multi_line, parts=True)
        except (PySparkException, Py4JError) as error:
            raise ValueError(f"the CSV files of {table} are not one table") from error
        audit.append((table, found[table]["n_files"], *_replace_table(*export, lake, table, store)))
    return spark.createDataFrame(audit, PARTS_AUDIT_SCHEMA)

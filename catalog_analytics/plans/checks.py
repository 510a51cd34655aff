"""Jobs for the data checks on the raw listings, the link tables and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.operators import quality
from catalog_analytics.plans import models
from catalog_analytics.plans.catalog import CATALOG_MODELS_SQL, StagedCatalog
from catalog_analytics.sources.catalog import LINK_TABLES


def check_unique(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Listing ids that occur in more than one raw row."""
    return quality.check_unique(StagedCatalog(spark, catalog_dir).raw("applications"), "appid")


def check_not_null(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Raw listing rows without a name."""
    return quality.check_not_null(StagedCatalog(spark, catalog_dir).raw("applications"), "name")


def check_accepted_values(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Raw listing types other than ``game``, with their row counts (a warning)."""
    return quality.check_accepted_values(StagedCatalog(spark, catalog_dir).raw("applications"), "type", ["game"])


def check_orphan_links(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per link table and side: links whose id matches no listing or lookup row."""
    c = StagedCatalog(spark, catalog_dir)
    apps = c.raw("applications")
    parts = [
        quality.orphan_link_counts(c.raw(link), link, apps, c.raw(lookup), key)
        for link, (lookup, key) in LINK_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The 25 declared checks over the models of a catalog folder, built and published first."""
    models.build_models_job(spark, catalog_dir)
    return models.check_published(spark)


CHECK_UNIQUE_SQL = """
SELECT appid, count(*) AS n_rows FROM applications WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM applications WHERE name IS NULL"

CHECK_ACCEPTED_VALUES_SQL = """
SELECT type, count(*) AS n_rows FROM applications WHERE type IS NOT NULL AND type NOT IN ('game') GROUP BY type
"""

CHECK_ORPHAN_LINKS_SQL = " UNION ALL ".join(
    f"""
SELECT '{link}' AS link_table, 'appid' AS side, count(*) AS n_orphans, count(DISTINCT appid) AS n_distinct
FROM {link} l WHERE appid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM applications a WHERE a.appid = l.appid)
UNION ALL
SELECT '{link}', 'lookup', count(*), count(DISTINCT {key})
FROM {link} l WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {lookup} t WHERE t.id = l.{key})"""
    for link, (lookup, key) in LINK_TABLES.items()
)


def _null_check(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS check_name, 'error' AS severity, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}"
    )


def _unique_check(model: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'unique', 'error', count(*) FROM "
        f"(SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )


QUALITY_REPORT_SQL = CATALOG_MODELS_SQL + """
, checks(model, column_name, check_name, severity, failures) AS (
""" + "\nUNION ALL ".join(
    [
        _unique_check(ch.model, ch.column)
        if ch.kind == "unique"
        else _null_check(ch.model, ch.column)
        if ch.kind == "not_null"
        else (
            f"SELECT '{ch.model}', '{ch.column}', 'accepted_values', 'warn', count(*) FROM "
            f"(SELECT DISTINCT {ch.column} FROM {ch.model} WHERE {ch.column} IS NOT NULL AND {ch.column} NOT IN ('game'))"
        )
        for ch in quality.DECLARED_CHECKS
    ]
) + """)
SELECT model, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
"""

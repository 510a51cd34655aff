"""Declarative data checks: uniqueness, presence, accepted values, orphan links.

Each basic check returns its offending rows and passes when there are none.
``quality_report`` runs a list of declared checks and reports one row per
check with its failure count, severity and status. Failure counts are
aggregates; no offending row is brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "model STRING, column_name STRING, check_name STRING, severity STRING, failures BIGINT, status STRING"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: value and ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact match): value and ``n_rows``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_links(links: DataFrame, key: str, targets: DataFrame, target_key: str) -> DataFrame:
    """Link rows whose non-NULL ``key`` matches no ``target_key`` in ``targets``."""
    ids = targets.select(F.col(target_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return links.where(F.col(key).isNotNull()).join(ids, key, "left_anti")


def orphan_link_counts(links: DataFrame, name: str, apps: DataFrame, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Two rows for one link table: orphans on the listing side and on the lookup side.

    Links are counted per id before they are matched, so an id with very many
    links is one row by then.
    """

    def orphans(key: str, targets: DataFrame, target_key: str, side: str) -> DataFrame:
        per_id = links.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = orphan_links(per_id, key, targets, target_key)
        return missing.agg(
            F.lit(name).alias("link_table"),
            F.lit(side).alias("side"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_orphans"),
            F.count(F.lit(1)).alias("n_distinct"),
        )

    return orphans("appid", apps, "appid", "appid").unionByName(orphans(lookup_key, lookup, "id", "lookup"))


@dataclass(frozen=True)
class Check:
    """One declared check: model, column, kind, and its settings."""

    model: str
    column: str
    kind: str  # unique, not_null or accepted_values
    values: tuple = field(default=())
    severity: str = "error"


def _report_row(model: str, ch: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(ch.column).alias("column_name"),
        F.lit(ch.kind).alias("check_name"),
        F.lit(ch.severity).alias("severity"),
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
    )


def _model_pass(df: DataFrame, model: str, unique: Check | None, nulls: list[Check]) -> DataFrame:
    """One uniqueness check and any number of NULL checks of a model in one pass.

    With a uniqueness check, rows are first counted per key (map-side partial
    aggregation), carrying per-key NULL counts, and a global aggregation then
    counts repeated keys and sums the NULLs.
    """
    if unique is None:
        agg = df.agg(*[F.count_if(F.col(ch.column).isNull()).alias(f"z{i}") for i, ch in enumerate(nulls)])
        rows = [_report_row(model, ch, F.col(f"z{i}")) for i, ch in enumerate(nulls)]
        return agg.select(F.inline(F.array(*rows)))
    key = unique.column
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(ch.column).isNull()).alias(f"z{i}") for i, ch in enumerate(nulls)],
    )
    agg = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("u"),
        *[F.sum(f"z{i}").alias(f"z{i}") for i in range(len(nulls))],
    )
    rows = [_report_row(model, unique, F.col("u"))] + [_report_row(model, ch, F.col(f"z{i}")) for i, ch in enumerate(nulls)]
    return agg.select(F.inline(F.array(*rows)))


def quality_report(spark: SparkSession, models: dict[str, DataFrame], checks) -> DataFrame:
    """Run declared checks over named models; one report row per check.

    Each model is read once for its first uniqueness check and all its NULL
    checks; further uniqueness checks and accepted-values checks add one
    grouped count each. Failures are: NULL rows for ``not_null``, distinct
    repeated values for ``unique``, distinct unlisted values for
    ``accepted_values``. Status is ``pass`` without failures, else ``warn``
    or ``fail`` by severity.
    """
    parts = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        df = models[model]
        for ch in model_checks:
            if ch.kind not in ("unique", "not_null", "accepted_values"):
                raise ValueError(f"unknown check kind {ch.kind}")
        uniques = [ch for ch in model_checks if ch.kind == "unique"]
        nulls = [ch for ch in model_checks if ch.kind == "not_null"]
        if uniques or nulls:
            parts.append(_model_pass(df, model, uniques[0] if uniques else None, nulls))
        for ch in uniques[1:]:
            failing = check_unique(df, ch.column)
            parts.append(failing.agg(F.count(F.lit(1)).alias("f")).select(F.inline(F.array(_report_row(model, ch, F.col("f"))))))
        for ch in model_checks:
            if ch.kind == "accepted_values":
                failing = check_accepted_values(df, ch.column, ch.values)
                parts.append(failing.agg(F.count(F.lit(1)).alias("f")).select(F.inline(F.array(_report_row(model, ch, F.col("f"))))))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "model",
        "column_name",
        "check_name",
        "severity",
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
        .alias("status"),
    )


# The project's declared checks on its staging models and marts.
DECLARED_CHECKS = (
    Check("stg_applications", "appid", "unique"),
    Check("stg_applications", "appid", "not_null"),
    Check("stg_applications", "name", "not_null"),
    Check("stg_applications", "type", "not_null"),
    Check("stg_applications", "type", "accepted_values", ("game",), "warn"),
    Check("stg_applications", "release_year", "not_null"),
    Check("stg_genres", "genre_id", "unique"),
    Check("stg_genres", "genre_id", "not_null"),
    Check("stg_genres", "genre_description", "not_null"),
    Check("stg_application_genres", "appid", "not_null"),
    Check("stg_application_genres", "genre_id", "not_null"),
    Check("mart_releases_over_time", "release_year", "unique"),
    Check("mart_releases_over_time", "release_year", "not_null"),
    Check("mart_releases_over_time", "total_games", "not_null"),
    Check("mart_releases_over_time", "free_games", "not_null"),
    Check("mart_releases_over_time", "paid_games", "not_null"),
    Check("mart_genre_distribution", "genre_description", "unique"),
    Check("mart_genre_distribution", "genre_description", "not_null"),
    Check("mart_genre_distribution", "total_games", "not_null"),
    Check("mart_genre_trends", "genre_description", "not_null"),
    Check("mart_genre_trends", "release_year", "not_null"),
    Check("mart_genre_trends", "total_games", "not_null"),
    Check("mart_publisher_stats", "publisher_name", "unique"),
    Check("mart_publisher_stats", "publisher_name", "not_null"),
    Check("mart_publisher_stats", "total_games", "not_null"),
)

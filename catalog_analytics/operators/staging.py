"""Staging models: the raw tables cleaned, renamed and typed.

Each model exists in two forms built from the same SQL expressions: a
DataFrame function for composing jobs, and SQL text for publishing a named view
that re-reads its raw table every time it is queried. None of the models
removes duplicates, trims text or folds case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from catalog_analytics.functions.dates import sql_string, strict_date_sql

# The staging window and the listing type the marts describe.
GAME_TYPE = "game"
WINDOW_START = "2003-01-01"
WINDOW_END = "2025-12-31"

STG_APPLICATIONS_COLUMNS = (
    "appid",
    "name",
    "type",
    "is_free",
    "release_date",
    "release_year",
    "metacritic_score",
    "mat_initial_price",
    "mat_final_price",
    "mat_discount_percent",
    "mat_currency",
    "mat_achievement_count",
)


def _applications_parts(app_type: str, start: str, end: str) -> tuple[str, list[str], str, list[str]]:
    """(row filter, typed projection, date-window filter, final projection)."""
    kept = f"type = {sql_string(app_type)} AND name IS NOT NULL"
    release_date = strict_date_sql("release_date", kept, "CAST(appid AS STRING)")
    pre_filter = f"{kept} AND release_date IS NOT NULL"
    typed = [
        "CAST(appid AS BIGINT) AS appid",
        "CAST(name AS STRING) AS name",
        "CAST(type AS STRING) AS type",
        "CAST(is_free AS BOOLEAN) AS is_free",
        f"{release_date} AS release_date",
        "CAST(metacritic_score AS DOUBLE) AS metacritic_score",
        "CAST(mat_initial_price AS DOUBLE) AS mat_initial_price",
        "CAST(mat_final_price AS DOUBLE) AS mat_final_price",
        "CAST(mat_discount_percent AS DOUBLE) AS mat_discount_percent",
        "CAST(mat_currency AS STRING) AS mat_currency",
        "CAST(mat_achievement_count AS DOUBLE) AS mat_achievement_count",
    ]
    window = f"release_date BETWEEN DATE {sql_string(start)} AND DATE {sql_string(end)}"
    final = [
        "CAST(year(release_date) AS BIGINT) AS release_year" if c == "release_year" else c
        for c in STG_APPLICATIONS_COLUMNS
    ]
    return pre_filter, typed, window, final


def stg_applications(
    raw: DataFrame, app_type: str = GAME_TYPE, start: str = WINDOW_START, end: str = WINDOW_END, also: tuple[str, ...] = ()
) -> DataFrame:
    """Named listings of ``app_type`` released from ``start`` to ``end`` inclusive.

    The type must match exactly (``Game`` and NULL drop). The release date is
    cast to DATE and its calendar year added as ``release_year``. A kept
    listing whose date text is not a real ``YYYY-M-D`` date fails the job.
    Raw columns not named in ``also`` are dropped; repeated rows stay.
    """
    pre_filter, typed, window, final = _applications_parts(app_type, start, end)
    return raw.where(pre_filter).selectExpr(*typed, *also).where(window).selectExpr(*final, *also)


def stg_applications_sql(
    source: str, app_type: str = GAME_TYPE, start: str = WINDOW_START, end: str = WINDOW_END
) -> str:
    """SQL text of ``stg_applications`` over the table or view named ``source``."""
    pre_filter, typed, window, final = _applications_parts(app_type, start, end)
    return (
        f"SELECT {', '.join(final)} FROM (SELECT {', '.join(typed)} FROM {source} "
        f"WHERE {pre_filter}) WHERE {window}"
    )


def _lookup_parts(id_name: str, name_name: str) -> tuple[list[str], str]:
    return [f"CAST(id AS BIGINT) AS {id_name}", f"CAST(name AS STRING) AS {name_name}"], "name IS NOT NULL"


def stage_lookup(raw: DataFrame, id_name: str, name_name: str) -> DataFrame:
    """A lookup ``(id, name)`` renamed, keeping rows with a name; ids may be NULL or repeat."""
    select, where = _lookup_parts(id_name, name_name)
    return raw.where(where).selectExpr(*select)


def stage_lookup_sql(source: str, id_name: str, name_name: str) -> str:
    select, where = _lookup_parts(id_name, name_name)
    return f"SELECT {', '.join(select)} FROM {source} WHERE {where}"


def _links_parts(lookup_column: str) -> tuple[list[str], str]:
    return (
        ["CAST(appid AS BIGINT) AS appid", f"CAST({lookup_column} AS BIGINT) AS {lookup_column}"],
        f"appid IS NOT NULL AND {lookup_column} IS NOT NULL",
    )


def stage_links(raw: DataFrame, lookup_column: str) -> DataFrame:
    """Link rows with both ids present; repeats and orphans stay."""
    select, where = _links_parts(lookup_column)
    return raw.where(where).selectExpr(*select)


def stage_links_sql(source: str, lookup_column: str) -> str:
    select, where = _links_parts(lookup_column)
    return f"SELECT {', '.join(select)} FROM {source} WHERE {where}"


def stg_genres(raw: DataFrame) -> DataFrame:
    """Genre lookup as ``(genre_id, genre_description)``."""
    return stage_lookup(raw, "genre_id", "genre_description")


def stg_publishers(raw: DataFrame) -> DataFrame:
    """Publisher lookup as ``(publisher_id, publisher_name)``."""
    return stage_lookup(raw, "publisher_id", "publisher_name")


def stg_categories(raw: DataFrame) -> DataFrame:
    """Store-feature lookup as ``(category_id, category_name)``."""
    return stage_lookup(raw, "category_id", "category_name")


def stg_developers(raw: DataFrame) -> DataFrame:
    """Developer lookup as ``(developer_id, developer_name)``."""
    return stage_lookup(raw, "developer_id", "developer_name")


def stg_application_genres(raw: DataFrame) -> DataFrame:
    return stage_links(raw, "genre_id")


def stg_application_publishers(raw: DataFrame) -> DataFrame:
    return stage_links(raw, "publisher_id")


def stg_application_categories(raw: DataFrame) -> DataFrame:
    return stage_links(raw, "category_id")


def stg_application_developers(raw: DataFrame) -> DataFrame:
    return stage_links(raw, "developer_id")


def staging_view_sql(raw_names: dict[str, str] | None = None) -> dict[str, str]:
    """SQL text of the five published staging views over the raw tables.

    ``raw_names`` maps a source table (``applications``) to the name it is
    registered under; the default is ``raw_<table>``.
    """
    names = {t: f"raw_{t}" for t in ("applications", "genres", "application_genres", "publishers", "application_publishers")}
    names.update(raw_names or {})
    return {
        "stg_applications": stg_applications_sql(names["applications"]),
        "stg_genres": stage_lookup_sql(names["genres"], "genre_id", "genre_description"),
        "stg_application_genres": stage_links_sql(names["application_genres"], "genre_id"),
        "stg_publishers": stage_lookup_sql(names["publishers"], "publisher_id", "publisher_name"),
        "stg_application_publishers": stage_links_sql(names["application_publishers"], "publisher_id"),
    }

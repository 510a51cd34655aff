"""The whole chain in one run: ingest the exports, rebuild the models, check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.plans.models import build_models, check_published
from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.sources.lake import ingest


def refresh_catalog(spark: SparkSession, landing: str, lake: str, store: TableStore) -> DataFrame:
    """Ingest all nine exports, rebuild staging views and marts, then run the checks.

    If the ingest raises, nothing is rebuilt and the previous marts stay
    readable. A failing check does not undo the build; it shows in the
    returned report (one row per declared check).
    """
    ingest(spark, landing, lake, store)
    build_models(spark, store)
    return check_published(spark)

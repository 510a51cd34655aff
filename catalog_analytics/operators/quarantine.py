"""Listings of every type, split into usable rows and rows set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.dates import RELEASE_DATE_FORMAT, RELEASE_DATE_SHAPE
from catalog_analytics.operators.staging import WINDOW_END, WINDOW_START

QUARANTINE_COLUMNS = ("appid", "name", "type", "release_date", "updated_at", "reason")


def split_listings(raw: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> tuple[DataFrame, DataFrame]:
    """(usable rows with ``release_date`` as DATE, the other rows with the first reason that applies).

    Every row is in exactly one of the two, repeats included, and no value
    makes the job fail. Reasons: ``no_type``, ``no_name``, ``no_date``,
    ``bad_date`` (not a real date written year-month-day) and ``outside_window``.
    """
    text = F.col("release_date")
    date = F.when(text.rlike(RELEASE_DATE_SHAPE), F.try_to_date(text, RELEASE_DATE_FORMAT))
    reason = (
        F.when(F.col("type").isNull(), "no_type")
        .when(F.col("name").isNull(), "no_name")
        .when(text.isNull(), "no_date")
        .when(date.isNull(), "bad_date")
        .when(~date.between(F.lit(start).cast("date"), F.lit(end).cast("date")), "outside_window")
    )
    judged = raw.withColumn("reason", reason)
    usable = judged.where("reason is null").withColumn("release_date", date).select(*raw.columns)
    return usable, judged.where("reason is not null").select(*QUARANTINE_COLUMNS)

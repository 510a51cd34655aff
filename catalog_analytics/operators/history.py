"""Every version of each listing, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A listing's fetches are compared within slices of this length, then across them.
SLICE = "day"


def _neighbour(rows: DataFrame, value: str, name: str, ahead: bool = False) -> DataFrame:
    """Add ``value`` of the listing's row before (or after) each row, by fetch time.

    Rows are compared within one slice of a listing's history. Only one row per
    slice takes part in the comparison across slices, so a listing with a large
    share of all fetches is spread over many tasks.
    """
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    beside = rows.groupBy("appid", "slice").agg(edge(value, "fetched").alias("edge"))
    beside = beside.select("appid", "slice", step("edge").over(Window.partitionBy("appid").orderBy("slice")).alias("edge"))
    within = step(value).over(Window.partitionBy("appid", "slice").orderBy("fetched"))
    return rows.withColumn(name, within).join(beside, ["appid", "slice"]).withColumn(name, F.coalesce(name, "edge")).drop("edge")


def listing_history(raw: DataFrame) -> DataFrame:
    """One row per version: all columns but ``updated_at``, then ``valid_from`` and ``valid_to``.

    A fetch starts a version if anything but its time differs from the fetch
    before it. Of several fetches at one time, the one with the greatest price,
    then name, then other columns counts. ``valid_to`` is NULL for the version
    that still holds. Rows may come in any order; repeats change nothing.
    """
    columns = [c for c in raw.columns if c not in ("appid", "updated_at")]
    ranked = ["mat_final_price", "name", *(c for c in columns if c not in ("mat_final_price", "name"))]
    fetches = raw.groupBy("appid", F.col("updated_at").alias("fetched")).agg(F.max(F.struct(*ranked)).alias("state"))
    fetches = fetches.withColumn("slice", F.date_trunc(SLICE, "fetched"))
    starts = _neighbour(fetches, "state", "before").where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    versions = _neighbour(starts, "fetched", "valid_to", ahead=True)
    return versions.select("appid", *(F.col("state")[c].alias(c) for c in columns), F.col("fetched").alias("valid_from"), "valid_to")

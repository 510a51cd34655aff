"""Latest fetch per listing, and merging a new batch of fetches into it.

A listing can be fetched several times; later fetches carry new prices and
sometimes a new name, and may arrive out of order. The current row of a
listing is the one with the newest ``updated_at``; among rows sharing it, the
one with the larger final price, then the larger name (NULL lowest), then the
larger remaining columns, so the choice never depends on row order.

Both operators are a row-number window per ``appid`` limited to one row;
Spark keeps only each task's best row per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "_latest_rn"


def _order(columns, leading=()) -> list:
    """Newest first, ties by price, name, then every other column, NULLs last."""
    keys = list(leading) + [F.desc_nulls_last("updated_at"), F.desc_nulls_last("mat_final_price"), F.desc_nulls_last("name")]
    rest = [c for c in columns if c not in ("appid", "updated_at", "mat_final_price", "name")]
    return keys + [F.desc_nulls_last(c) for c in rest]


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per appid: its newest fetch (exact repeats collapse)."""
    w = Window.partitionBy("appid").orderBy(*_order(rows.columns))
    return rows.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current rows after merging a batch of fetches, newer fetch winning per appid.

    The batch's own newest row per appid replaces the current row when there
    is none or it is strictly older; on equal fetch times the current row
    stays, so merging the same batch twice changes nothing.
    """
    columns = current.columns
    tagged = current.select(*columns, F.lit(0).alias("_src")).unionByName(
        latest_rows(batch.select(*columns)).select(*columns, F.lit(1).alias("_src"))
    )
    w = Window.partitionBy("appid").orderBy(F.desc_nulls_last("updated_at"), F.asc("_src"))
    return tagged.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).select(*columns)

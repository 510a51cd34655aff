"""What changed between two exports of the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.operators.latest import latest_rows


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Listings that only one export has (``added``, ``removed``) or that differ (``changed``).

    Each export counts with the newest fetch per listing; the fetch time itself is not
    compared. ``changed_columns`` names the differing columns in the order of ``new``.
    Both exports need the same columns. Choosing the newest fetch already brings a
    listing's rows together, so the comparison needs no further shuffle.
    """
    columns = [c for c in new.columns if c not in ("appid", "updated_at")]
    sides = [latest_rows(df).select("appid", F.struct(*columns).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], "appid", "full_outer")
    differing = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "appid",
        change.alias("change"),
        F.when(F.col("new").isNull(), F.col("old.name")).otherwise(F.col("new.name")).alias("name"),
        F.when(change == "changed", F.concat_ws(",", *differing)).alias("changed_columns"),
    )

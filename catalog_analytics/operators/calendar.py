"""The catalog day by day, each listing in the state of its last fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import guarded_price_cents, price_guard, rounded_pct
from catalog_analytics.operators.staging import stg_applications

MEASURES = ("n_games", "n_on_sale", "n_priced", "price_cents")


def utc_day(time: str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _last_of_day(raw: DataFrame) -> DataFrame:
    """Each listing's last fetch of each day, and the day of its next one as ``until``.

    Of several fetches at one time, the one with the greatest price, then name,
    then other columns counts.
    """
    rest = [c for c in raw.columns if c not in ("appid", "updated_at", "mat_final_price", "name")]
    ranked = F.struct("updated_at", "mat_final_price", "name", *rest)
    last = raw.groupBy("appid", utc_day("updated_at").alias("day")).agg(F.max(ranked).alias("fetch"))
    until = F.lead("day").over(Window.partitionBy("appid").orderBy("day"))
    return last.withColumn("until", until).select("appid", "fetch.*", "day", "until")


def sale_calendar(raw: DataFrame) -> DataFrame:
    """Per day from the oldest fetch to the newest: games, those on sale, and their mean price.

    A game is added on the day of a fetch and taken out on that of its next one.
    Sums of these changes over the days give every day's catalog, so no listing is
    repeated for the days between its fetches. The running sum has one row per day.
    """
    games = stg_applications(_last_of_day(raw), also=("day", "until"))
    measured = games.select(
        "day",
        "until",
        F.lit(1).alias("n_games"),
        F.when(F.col("mat_discount_percent") > 0, 1).otherwise(0).alias("n_on_sale"),
        F.when(price_guard(), 1).otherwise(0).alias("n_priced"),
        F.coalesce(guarded_price_cents(), F.lit(0.0)).alias("price_cents"),
    )
    # Each game row becomes its two changes before one sum per day.
    change = F.explode(F.array(F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))
    changes = measured.select(change.alias("at"), *MEASURES).where("at.day IS NOT NULL")
    daily = changes.groupBy("at.day").agg(*[F.sum(F.col(m) * F.col("at.sign")).alias(m) for m in MEASURES])
    span = raw.agg(utc_day(F.min("updated_at")).alias("first"), utc_day(F.max("updated_at")).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES])
    return totals.select(
        "day",
        "n_games",
        "n_on_sale",
        rounded_pct(F.col("n_on_sale"), F.col("n_games")).alias("on_sale_pct"),
        (F.round(F.try_divide("price_cents", "n_priced")) / 100).alias("avg_price_usd"),
    )

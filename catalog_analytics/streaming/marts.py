"""Marts kept current from the listings whose newest fetch changed.

Every mart measure is a sum or a count, or a rounded ratio of two of them, so
a mart can be maintained from signed changes: a listing's previous current row
is subtracted and its new one added. The stored state is one row of exact
sums per group (counts, priced rows, summed cents, scored rows, summed scores
times ten), bounded by the number of groups rather than by the catalog; each
micro-batch aggregates only its changes and folds them into the sums, from
which the finished mart is a projection. Sums of whole-valued doubles are exact, so the
result equals a full rebuild, and groups whose count returns to zero vanish
as they would from a rebuild.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import guarded_price_cents, price_guard, rounded_pct
from catalog_analytics.operators.staging import stg_applications
from catalog_analytics.sinks.tables import TableStore

SIGN = "_sign"
SUM_COLUMNS = ("n_rows", "n_free", "n_paid", "n_priced", "price_cents", "n_scored", "score_tenths")


def _signed(changes: DataFrame) -> DataFrame:
    """Staged rows of the changes: previous rows with sign -1, new rows with sign +1."""
    old = stg_applications(changes.where(F.col("old").isNotNull()).select("old.*")).withColumn(SIGN, F.lit(-1))
    new = stg_applications(changes.where(F.col("new").isNotNull()).select("new.*")).withColumn(SIGN, F.lit(1))
    return old.unionByName(new)


def _delta_sums(rows: DataFrame, keys) -> DataFrame:
    sign = F.col(SIGN)
    score = F.col("metacritic_score") if "metacritic_score" in rows.columns else F.lit(None).cast("double")
    return rows.groupBy(*keys).agg(
        F.sum(sign).alias("n_rows"),
        F.sum(F.when(F.col("is_free"), sign)).alias("n_free"),
        F.sum(F.when(~F.col("is_free"), sign)).alias("n_paid"),
        F.sum(F.when(price_guard(), sign)).alias("n_priced"),
        F.sum(guarded_price_cents() * sign).alias("price_cents"),
        F.sum(F.when(score.isNotNull(), sign)).alias("n_scored"),
        F.sum(score * 10 * sign).alias("score_tenths"),
    )


class IncrementalMart:
    """A mart stored as per-group sums and published as finished rows."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys,
        rows_of: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.rows_of = rows_of
        self.finish = finish

    def apply(self, changes: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Fold one micro-batch of changed listings into the stored sums.

        ``batch`` names the stream and the batch's number. It is stored with the
        sums, and a batch they already hold is skipped.
        """
        sums_name = f"{self.name}__sums"
        stored = self.store.current(sums_name)
        note = stored.note if stored else None
        if batch and note:
            stream, number = json.loads(note)
            if stream == batch[0] and batch[1] <= number:
                return
        # The changes are read twice (retracted and added rows); keep them
        # for the length of this update. They hold one row per changed listing.
        changes = changes.persist()
        try:
            delta = _delta_sums(self.rows_of(_signed(changes)), self.keys)
            if stored:
                delta = self.store.read(sums_name).unionByName(delta)
            sums = delta.groupBy(*self.keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUM_COLUMNS])
            self.store.write(sums.where(F.col("n_rows") != 0), sums_name, note=json.dumps(batch) if batch else note)
        finally:
            changes.unpersist()

    def read(self) -> DataFrame:
        """The finished mart, computed from the stored sums (one row per group)."""
        return self.finish(self.store.read(f"{self.name}__sums"))


def _ratio(total: str, count: str) -> F.Column:
    return F.try_divide(F.col(total), F.when(F.col(count) > 0, F.col(count)))


def finish_releases(sums: DataFrame) -> DataFrame:
    return sums.select(
        "release_year",
        F.col("n_rows").cast("bigint").alias("total_games"),
        F.col("n_free").cast("bigint").alias("free_games"),
        F.col("n_paid").cast("bigint").alias("paid_games"),
        (F.round(_ratio("price_cents", "n_priced")) / 100).alias("avg_price_usd"),
        (F.round(_ratio("score_tenths", "n_scored")) / 10).alias("avg_metacritic_score"),
        rounded_pct(F.col("n_free"), F.col("n_rows")).alias("free_games_pct"),
    )


def finish_genre_trends(sums: DataFrame) -> DataFrame:
    return sums.select(
        "genre_description",
        "release_year",
        F.col("n_rows").cast("bigint").alias("total_games"),
        F.col("n_free").cast("bigint").alias("free_games"),
        rounded_pct(F.col("n_free"), F.col("n_rows")).alias("free_games_pct"),
        (F.round(_ratio("price_cents", "n_priced")) / 100).alias("avg_price_usd"),
    )


def releases_mart(store: TableStore) -> IncrementalMart:
    """The yearly releases mart over the current listings."""
    return IncrementalMart(store, "mart_releases_over_time", ["release_year"], lambda rows: rows, finish_releases)


def genre_trends_mart(store: TableStore, links: DataFrame, genres: DataFrame) -> IncrementalMart:
    """The genre-by-year mart over the current listings, joined to fixed links and names."""

    def rows_of(signed: DataFrame) -> DataFrame:
        game = signed.select("appid", "release_year", "is_free", "mat_final_price", "mat_currency", SIGN)
        return links.select("appid", "genre_id").join(game, "appid").join(
            genres.select("genre_id", "genre_description"), "genre_id"
        )

    return IncrementalMart(store, "mart_genre_trends", ["genre_description", "release_year"], rows_of, finish_genre_trends)

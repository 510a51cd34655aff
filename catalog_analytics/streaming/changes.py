"""Streaming price-change detection and windowed fetch counts.

Price changes are defined on each listing's fetch history ordered by fetch
time, not by arrival, so a late fetch can fall between two earlier ones and
split their pair. Each micro-batch therefore adds its distinct fetches to a
stored history (hash-bucketed by ``appid``) and recomputes the change pairs of
the buckets it touched, replacing only those buckets' rows. Pairs are found
within time slices of a listing's history and stitched across slices, so no
task needs a whole history.

Fetch counts per hour use Structured Streaming's own event-time machinery: a
watermark on ``updated_at`` bounds how late a fetch may arrive, state for
older windows is dropped, and later fetches for them are discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_analytics.session import checkpoint_root
from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.streaming.listings import BUCKET, DEFAULT_BUCKETS

CHANGE_COLUMNS = ("appid", "old_price", "new_price", "old_at", "changed_at")


def _pairs(prev_price: F.Column, prev_at: F.Column) -> list:
    return [
        "appid",
        prev_price.alias("old_price"),
        F.col("mat_final_price").alias("new_price"),
        prev_at.alias("old_at"),
        F.col("updated_at").alias("changed_at"),
    ]


def price_changes(history: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Consecutive fetches of a listing whose final price differs (NULL vs a number differs).

    Fetches are ordered by fetch time, then price (NULL first). A listing's
    history is cut into slices of ``slice_seconds`` of fetch time: pairs
    inside a slice come from a window over that slice only, and the pair
    across two neighbouring slices from a window over one summary row per
    slice (its first and last fetch). A listing fetched very often is thereby
    spread over many tasks, and the per-listing window sees a number of rows
    bounded by its time span divided by the slice length.
    """
    fetches = history.select("appid", "updated_at", "mat_final_price").distinct().withColumn(
        "_slice", F.floor(F.unix_micros("updated_at") / F.lit(slice_seconds * 1_000_000))
    )
    within = Window.partitionBy("appid", "_slice").orderBy(F.asc("updated_at"), F.asc_nulls_first("mat_final_price"))
    inner = fetches.select(
        "*",
        F.lag("mat_final_price").over(within).alias("_prev_price"),
        F.lag("updated_at").over(within).alias("_prev_at"),
        F.row_number().over(within).alias("_pos"),
    ).where(F.col("_pos") > 1)
    inner = inner.select(*_pairs(F.col("_prev_price"), F.col("_prev_at")))

    fetch = F.struct("updated_at", "mat_final_price")
    slices = fetches.groupBy("appid", "_slice").agg(F.min(fetch).alias("first"), F.max(fetch).alias("last"))
    across = Window.partitionBy("appid").orderBy("_slice")
    stitched = slices.select(
        "appid",
        F.col("first.updated_at").alias("updated_at"),
        F.col("first.mat_final_price").alias("mat_final_price"),
        F.lag("last").over(across).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    boundary = stitched.select(*_pairs(F.col("_prev.mat_final_price"), F.col("_prev.updated_at")))
    pairs = inner.unionByName(boundary)
    return pairs.where(~F.col("old_price").eqNullSafe(F.col("new_price"))).select(*CHANGE_COLUMNS)


class PriceChangeTracker:
    """Fetch history and price changes kept in ``store`` as fetches stream in."""

    def __init__(self, spark: SparkSession, store: TableStore, buckets: int = DEFAULT_BUCKETS):
        checkpoint_root(spark)
        self.spark = spark
        self.store = store
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("appid"), F.lit(self.buckets))

    def merge(self, batch: DataFrame) -> None:
        fetched = batch.select("appid", "updated_at", "mat_final_price").distinct().withColumn(BUCKET, self._bucket())
        history = fetched
        if self.store.current("fetch_history") is not None:
            # ``touched`` holds at most one row per bucket.
            touched = fetched.select(BUCKET).distinct()
            old = self.store.read("fetch_history").join(F.broadcast(touched), BUCKET, "left_semi")
            history = old.unionByName(fetched).distinct()
        history = history.checkpoint()
        self.store.overwrite_partitions(history, "fetch_history", BUCKET)
        # A batch replayed after a stop between the two writes finds its fetches stored and adds their changes.
        self.store.overwrite_partitions(price_changes(history).withColumn(BUCKET, self._bucket()), "price_changes", BUCKET)

    def changes(self) -> DataFrame:
        return self.store.read("price_changes").select(*CHANGE_COLUMNS)


def track_price_changes(stream: DataFrame, tracker: PriceChangeTracker, checkpoint: str) -> StreamingQuery:
    """Run ``tracker.merge`` on every micro-batch of ``stream``."""
    return (
        stream.writeStream.foreachBatch(lambda batch, epoch_id: tracker.merge(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


#: How far an export's fetch times may lie behind the newest one: exports span about two months.
EXPORT_LATENESS = "60 days"


def hourly_fetch_counts(stream: DataFrame, lateness: str = EXPORT_LATENESS, window: str = "1 hour") -> DataFrame:
    """Fetches per event-time window; fetches later than ``lateness`` behind the newest are dropped.

    State is one row per window within the lateness, so a generous limit costs
    little. ``dropped_fetches`` tells how many rows a run dropped.
    """
    return (
        stream.withWatermark("updated_at", lateness)
        .groupBy(F.window("updated_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_fetches"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_fetches")
    )


def dropped_fetches(query: StreamingQuery) -> int:
    """Partial counts (rows grouped by window within a task) that the recent batches dropped as too late."""
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])


def store_window_counts(counts: DataFrame, store: TableStore, name: str, checkpoint: str) -> StreamingQuery:
    """Keep a table of current window counts: each batch's updated windows replace their old rows."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        if store.current_path(name) is None:
            store.write(batch, name)
            return
        kept = store.read(name).join(batch.select("window_start"), "window_start", "left_anti")
        store.write(kept.unionByName(batch), name)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Structured Streaming jobs over listing fetches arriving as files.

``ingest_stream`` appends every arriving file to a raw table through the
file sink, whose commit log makes each file land exactly once even when the
query is stopped abruptly and restarted from its checkpoint.

``CurrentListings`` keeps the newest fetch of every listing as fetches stream
in. Structured Streaming cannot aggregate over a deduplication whose winner
changes, so each micro-batch is merged into a stored table with
``foreachBatch``: the table is partitioned by a hash bucket of ``appid``, a
batch reads only the buckets it touches and stores only the rows it changes,
beside the older ones. Per appid, the row counts that the batch job
``latest_rows`` would choose over everything seen so far. Each merge reports the listings whose current row changed, which
``streaming.marts`` turns into additive updates of the marts.

A mart is updated before the listings are, and records the batch in the same
write. So after a stop at any point the replayed batch reports the same changes
again, and the marts that already hold them skip it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.session import checkpoint_root
from catalog_analytics.sinks.latest import MOST_BATCHES
from catalog_analytics.sinks.tables import TableStore

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def listing_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream, oldest file first."""
    return (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .load(landing)
    )


def ingest_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving row to the Parquet table at ``table_path``."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows committed by ``ingest_stream`` (files of unfinished batches are ignored)."""
    return spark.read.parquet(table_path)


class CurrentListings:
    """The newest fetch per listing, stored in ``store`` under ``name``."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        schema: StructType,
        name: str = "current_listings",
        buckets: int = DEFAULT_BUCKETS,
        most_batches: int = MOST_BATCHES,
    ):
        checkpoint_root(spark)
        self.spark = spark
        self.store = store
        self.name = name
        self.buckets = buckets
        self.most_batches = most_batches
        self.schema = schema
        self.columns = [f.name for f in schema.fields]

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("appid"), F.lit(self.buckets))

    def prepare(self, batch: DataFrame) -> tuple[DataFrame, Callable[[], object]]:
        """The listings that one batch of fetches changes, and a function that stores them.

        There is one row per changed listing with structs ``old`` (NULL for a
        new listing) and ``new``. What is written follows the batch; after
        ``most_batches`` of them the table is written anew without older rows.
        """
        winners = latest_rows(batch.select(*self.columns))
        if self.store.current(self.name) is None:
            new = winners.select(F.lit(None).cast(self.schema).alias("old"), F.struct(*self.columns).alias("new"))
            return new, lambda: self._write(winners)
        changes = self._changed(batch, winners).checkpoint()
        return changes, lambda: self._add(changes.select("new.*"))

    def _changed(self, batch: DataFrame, winners: DataFrame) -> DataFrame:
        """Stored and new row of each listing that the batch changes."""
        # The ids alone find the stored rows, so the batch's whole rows are shuffled only to choose the winners.
        fetched = batch.select("appid").distinct()
        # ``touched`` holds at most one row per bucket.
        touched = fetched.select(self._bucket().alias(BUCKET)).distinct()
        stored = self.store.read(self.name).join(F.broadcast(touched), BUCKET, "left_semi").select(*self.columns)
        current = latest_rows(stored.join(fetched, "appid", "left_semi"))
        old = current.select("appid", F.struct(*self.columns).alias("old"))
        new = latest_rows(current.unionByName(winners)).select("appid", F.struct(*self.columns).alias("new"))
        return new.join(old, "appid", "left").where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new")

    def _write(self, rows: DataFrame) -> None:
        self.store.write(rows.withColumn(BUCKET, self._bucket()), self.name, partition_by=BUCKET)

    def _add(self, rows: DataFrame) -> None:
        # One file per bucket.
        version, added = self.store.prepare_append(rows.withColumn(BUCKET, self._bucket()).repartition(BUCKET), self.name)
        if added:
            self.store.publish({self.name: version})
            if len(version.folders) > self.most_batches:
                self._write(self.rows())

    def merge(self, batch: DataFrame) -> DataFrame:
        """Store one batch of fetches and return what it changed; merged a second time, nothing."""
        changes, store = self.prepare(batch)
        store()
        return changes

    def rows(self) -> DataFrame:
        return latest_rows(self.store.read(self.name).select(*self.columns))


def maintain_current(
    stream: DataFrame,
    current: CurrentListings,
    checkpoint: str,
    on_change: Callable[[DataFrame, tuple[str, int]], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass the listings each micro-batch changes to ``on_change``, then merge it into ``current``.

    ``on_change`` also gets the batch's key, the checkpoint folder and batch
    number. It may see a batch again after a stop, and should skip a key it has
    stored (as ``IncrementalMart.apply`` does).
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        changes, store = current.prepare(batch)
        if on_change is not None:
            on_change(changes, (checkpoint, epoch_id))
        store()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()

"""A stored table of the newest row per listing that small batches change without rewriting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.sinks.tables import TableStore

#: Batches stored beside the table until they are folded into it.
MOST_BATCHES = 20


class LatestTable:
    """The newest fetch of every ``appid``, stored in ``store`` under ``name``.

    A batch adds only the rows that it changes, in files of their own, and the
    newest row of a listing wins when the table is read. So the bytes written
    follow the batch. After ``most_batches`` of them the table is written anew.
    """

    def __init__(self, store: TableStore, name: str, most_batches: int = MOST_BATCHES):
        self.store, self.name, self.most_batches = store, name, most_batches

    def merge(self, batch: DataFrame) -> int:
        """Let newer rows of ``batch`` replace stored ones; returns how many did. A batch merged again changes nothing."""
        if self.store.current(self.name) is None:
            return self.store.write(latest_rows(batch), self.name)
        stored = self.rows().select("appid", F.col("updated_at").alias("_stored_at"))
        newer = F.col("_stored_at").isNull() | (F.col("updated_at") > F.col("_stored_at"))
        changed = latest_rows(batch).join(stored, "appid", "left").filter(newer).select(*batch.columns)
        version, rows = self.store.prepare_append(changed, self.name)
        if rows:
            self.store.publish({self.name: version})
            if len(version.folders) > self.most_batches:
                self.store.write(self.rows(), self.name)
        return rows

    def rows(self) -> DataFrame:
        return latest_rows(self.store.read(self.name))

"""Publishing models as named views and atomically replaced Parquet tables.

Every write goes to a new folder ``<root>/tables/<name>/version=<id>/``, and only
then does a small record under ``<root>/pointers/`` name the folders that make up
the table. So a write that fails part-way leaves readers on the previous contents
in full, also when it adds rows or replaces only some partitions: the record then
lists the untouched folders of older versions beside the new ones. Tables that
belong together are published by one file of records, so readers that load them
together find all of them old or all of them new. A later run (a restarted
stream, another job) reopens a table from its newest record.
``read`` always returns the store's own table. Its name is also a session view,
with the written column order and types, for SQL over published models; when two
stores publish one name in a session, the view shows the table opened last.

Views over other tables or views are stored as SQL text, so they re-read
their sources every time they are queried and always show current contents.

Old versions are left in place for readers that still hold them, until
``expire`` deletes those that the same store object wrote and that are past
their retention. Versions of earlier runs are left to the storage owner. This
assumes one writer per table at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DoubleType, StructField, StructType

from catalog_analytics.functions.dates import sql_string


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_view(spark: SparkSession, name: str, sql_text: str) -> None:
    """Register ``name`` as a view defined by ``sql_text`` (re-read on every query)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote_name(name)} AS {sql_text}")


def clustered(df: DataFrame, keys, partition_by: str | None = None, num_files: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``keys`` (partition column first).

    Each output file then holds one contiguous, sorted key range, and ranges
    of different files do not overlap, so Parquet min/max statistics let
    readers skip files on key filters.
    """
    order = ([partition_by] if partition_by else []) + [k for k in keys if k != partition_by]
    ranged = df.repartitionByRange(num_files, *order) if num_files else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def _version_table(path: str) -> str:
    """Catalog name of a bucketed version, derived from its folder."""
    name, version = path.rstrip("/").rsplit("/", 2)[1:]
    return f"{name}__v{version.partition('=')[2]}".replace("-", "_")


def _folders(df: DataFrame) -> list[str]:
    """The folders that hold a stored table's files."""
    return sorted({unquote(file.rpartition("/")[0]) for file in df.inputFiles()})


POINTER_SCHEMA = (
    "name STRING, published STRING, path STRING, schema STRING, partition_by STRING, note STRING, "
    "pieces ARRAY<STRUCT<folders: ARRAY<STRING>, schema: STRING, bucket_column: STRING, buckets: INT>>"
)

POINTER_COLUMNS = ("name", "path", "schema", "partition_by", "note", "pieces")

#: Types of whole numbers, each of which holds those before it.
WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")
NUMBERS = (*WHOLE_NUMBERS, "float", "double")


@dataclass(frozen=True)
class Piece:
    """Files with the same columns, hash-bucketed by ``(column, n)`` or not."""

    folders: tuple[str, ...]
    schema: StructType
    bucket_by: tuple[str, int] | None = None


@dataclass(frozen=True)
class Version:
    """What a table's name stands for: its pieces, layout and an optional note of the writer."""

    path: str
    schema: StructType
    pieces: tuple[Piece, ...]
    partition_by: str | None = None
    note: str | None = None

    @property
    def folders(self) -> list[str]:
        return [folder for piece in self.pieces for folder in piece.folders]


def _nullable(schema: StructType) -> StructType:
    """Stored columns may always hold NULL."""
    return StructType([StructField(field.name, field.dataType) for field in schema.fields])


def widened(old: StructType, new: StructType) -> StructType:
    """Columns that hold the rows of both: those of ``old``, then the further ones of ``new``, matched by exact name.

    Two types of whole numbers give the larger one, and a whole and a
    floating-point number a DOUBLE. Other different types raise an error.
    """
    present = {field.name: field for field in new.fields}
    fields = []
    for field in old.fields:
        other = present.pop(field.name, field)
        kinds = {field.dataType.simpleString(), other.dataType.simpleString()}
        if len(kinds) == 1:
            fields.append(field)
        elif kinds <= set(WHOLE_NUMBERS):
            fields.append(max(field, other, key=lambda f: WHOLE_NUMBERS.index(f.dataType.simpleString())))
        elif kinds <= set(NUMBERS):
            fields.append(StructField(field.name, DoubleType()))
        else:
            raise ValueError(f"column {field.name} is {field.dataType.simpleString()}, not {other.dataType.simpleString()}")
    return StructType(fields + [field for field in new.fields if field.name in present])


def _combined(pieces: Iterable[Piece]) -> tuple[Piece, ...]:
    """Pieces of the same columns as one, so that they are read by one scan."""
    plain: dict[str, Piece] = {}
    out = []
    for piece in pieces:
        key = piece.schema.json()
        if piece.bucket_by or key not in plain:
            out.append(piece)
            if not piece.bucket_by:
                plain[key] = piece
        else:
            joined = replace(piece, folders=(*plain[key].folders, *piece.folders))
            out[out.index(plain[key])] = plain[key] = joined
    return tuple(out)


class TableStore:
    """Versioned Parquet tables under one root folder, published by name.

    ``clock`` gives the time of a write in nanoseconds since 1970.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], int] = time.time_ns):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock
        self._written: dict[str, dict[str, int]] = {}
        self._current: dict[str, tuple[Version, DataFrame]] = {}

    def new_version_path(self, name: str) -> str:
        """A folder for one write to ``name``; the store may delete it once it has expired."""
        now = self.clock()
        path = f"{self.root}/tables/{name}/version={now:020d}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault(name, {})[path] = now
        return path

    def current(self, name: str) -> Version | None:
        """What ``name`` stands for, also when published by an earlier run."""
        if name not in self._current:
            self.load([name])
        return self._current[name][0] if name in self._current else None

    def current_path(self, name: str) -> str | None:
        """The folder of the newest write to ``name``."""
        version = self.current(name)
        return version.path if version else None

    def load(self, names: Iterable[str]) -> None:
        """Look up the newest versions of several tables at one moment."""
        record = F.struct(*POINTER_COLUMNS)
        try:
            pointers = self.spark.read.schema(POINTER_SCHEMA).json(f"{self.root}/pointers")
            newest = pointers.filter(F.col("name").isin(*names)).groupBy("name").agg(F.max_by(record, "published").alias("r")).collect()
        except AnalysisException:
            return
        for row in (row["r"] for row in newest):
            pieces = tuple(
                Piece(tuple(p["folders"]), StructType.fromJson(json.loads(p["schema"])), (p["bucket_column"], p["buckets"]) if p["buckets"] else None)
                for p in row["pieces"]
            )
            schema = StructType.fromJson(json.loads(row["schema"]))
            self._show(row["name"], Version(row["path"], schema, pieces, row["partition_by"], row["note"]))

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None = None,
        cluster_by=(),
        num_files: int | None = None,
        bucket_by: tuple[str, int] | None = None,
        note: str | None = None,
    ) -> int:
        """Write ``df`` as a new version of table ``name``, publish it, return its rows.

        ``partition_by`` names one column stored as one folder per value;
        ``cluster_by`` range-partitions and sorts rows so that files hold
        disjoint sorted key ranges; ``bucket_by=(column, n)`` hash-buckets
        rows into ``n`` sorted files, so that joins on that column between
        tables with the same bucket count need no shuffle. ``note`` is stored
        in the record that publishes the version. The row count is observed
        during the write (above the layout step, so range sampling does not
        count rows twice).
        """
        version, rows = self.prepare(df, name, partition_by, cluster_by, num_files, bucket_by, note)
        self.publish({name: version})
        return rows

    def prepare(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None = None,
        cluster_by=(),
        num_files: int | None = None,
        bucket_by: tuple[str, int] | None = None,
        note: str | None = None,
    ) -> tuple[Version, int]:
        """Write ``df`` like ``write``, but leave it to ``publish`` to show it; returns the version and its rows."""
        path = self.new_version_path(name)
        out = clustered(df, cluster_by, partition_by, num_files) if cluster_by else df
        if bucket_by:
            # Rows of a bucket meet in one task first, or every task would write a file per bucket.
            out = out.repartition(bucket_by[1], bucket_by[0])
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        self._save(out.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by, bucket_by)
        schema = _nullable(df.schema)
        return Version(path, schema, (Piece((path,), schema, bucket_by),), partition_by, note), int(seen.get["rows"])

    def _save(self, df: DataFrame, path: str, partition_by: str | None, bucket_by: tuple[str, int] | None) -> None:
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if bucket_by:
            column, n = bucket_by
            writer.option("path", path).bucketBy(n, column).sortBy(column).saveAsTable(_version_table(path))
        else:
            writer.save(path)

    def append(self, df: DataFrame, name: str) -> str:
        """Add the rows of ``df`` to table ``name``; existing files are not rewritten. See ``prepare_append``."""
        version, _ = self.prepare_append(df, name)
        self.publish({name: version})
        return version.path

    def prepare_append(self, df: DataFrame, name: str, note: str | None = None) -> tuple[Version, int]:
        """The version of ``name`` with further rows, and their number; ``publish`` shows it.

        Columns match by exact name. New ones follow the present ones, and a
        column that either side lacks is NULL there. Numbers take the wider type
        (``widened``); other different types raise an error before anything is
        written. Rows are bucketed like the table, in files of their own.
        """
        version = self.current(name)
        schema = widened(version.schema, _nullable(df.schema))
        bucket_by = version.pieces[0].bucket_by
        added, rows = self.prepare(df, name, version.partition_by, bucket_by=bucket_by)
        pieces = _combined((*version.pieces, *added.pieces))
        return replace(version, path=added.path, schema=schema, pieces=pieces, note=note or version.note), rows

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str, cluster_by=()) -> str:
        """Replace only the partitions of table ``name`` that ``df`` has rows for; a missing table is created.

        The new partitions appear all at once, and the files of the others stay.
        """
        version = self.current(name)
        if version is None:
            self.write(df, name, partition_by, cluster_by)
            return self.current_path(name)
        written, _ = self.prepare(df, name, partition_by, cluster_by)
        fresh = replace(written.pieces[0], folders=tuple(_folders(self.frame(name, written))))
        values = {folder.rpartition("/")[2] for folder in fresh.folders}
        kept = []
        for piece in version.pieces:
            folders = _folders(self._piece(name, piece))
            kept.append(replace(piece, folders=tuple(folder for folder in folders if folder.rpartition("/")[2] not in values)))
        pieces = _combined(piece for piece in (*kept, fresh) if piece.folders) or written.pieces
        self.publish({name: replace(written, pieces=pieces, note=version.note)})
        return written.path

    def expire(self, name: str, retention: timedelta) -> tuple[int, int]:
        """Delete this object's writes to ``name`` older than ``retention``; returns (deleted, left).

        Folders that the current version reads always stay.
        """
        written, current = self._written.get(name, {}), self.current(name)
        # A version is read through its own folder or through partition folders in it.
        read = {part for folder in current.folders for part in folder.split("/") if part.startswith("version=")}
        in_use = {path for path in written if path.rpartition("/")[2] in read}
        limit = self.clock() - retention // timedelta(microseconds=1) * 1000
        expired = [path for path, made in written.items() if made < limit and path not in in_use]
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for path in expired:
            self.spark.sql(f"DROP TABLE IF EXISTS {quote_name(_version_table(path))}")
            folder = hadoop.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            del written[path]
        return len(expired), len(written)

    def _piece(self, name: str, piece: Piece) -> DataFrame:
        """The rows of one piece with its own column order and types, also when there are none."""
        columns = [quote_name(column) for column in piece.schema.names]
        if not piece.bucket_by:
            reader = self.spark.read.schema(piece.schema).option("basePath", f"{self.root}/tables/{name}")
            return reader.parquet(*piece.folders).select(*columns)
        # As a catalog table, its bucketing is known to the planner.
        (path,), (column, n) = piece.folders, piece.bucket_by
        ddl = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in piece.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_name(_version_table(path))} ({ddl}) USING parquet "
            f"CLUSTERED BY ({quote_name(column)}) SORTED BY ({quote_name(column)}) INTO {int(n)} BUCKETS "
            f"LOCATION {sql_string(path)}"
        )
        return self.spark.table(quote_name(_version_table(path))).select(*columns)

    def frame(self, name: str, version: Version) -> DataFrame:
        """The rows of a version, published or only prepared."""
        frames = []
        for piece in version.pieces:
            present = {field.name: field.dataType for field in piece.schema.fields}
            columns = [
                F.col(quote_name(f.name)) if present.get(f.name) == f.dataType
                else (F.col(quote_name(f.name)) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in version.schema.fields
            ]
            frames.append(self._piece(name, piece).select(*columns))
        return reduce(DataFrame.unionByName, frames)

    def _show(self, name: str, version: Version) -> None:
        frame = self.frame(name, version)
        frame.createOrReplaceTempView(quote_name(name))
        self._current[name] = (version, frame)

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Record prepared versions of one or more tables as the newest, all at once, and show them."""
        now = f"{self.clock():020d}-{uuid.uuid4().hex[:8]}"
        rows = [
            (
                name,
                now,
                version.path,
                version.schema.json(),
                version.partition_by,
                version.note,
                [(list(piece.folders), piece.schema.json(), *(piece.bucket_by or (None, None))) for piece in version.pieces],
            )
            for name, version in versions.items()
        ]
        # One file, which appears whole or not at all.
        self.spark.createDataFrame(rows, POINTER_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/pointers")
        for name, version in versions.items():
            self._show(name, version)

    def open(self, name: str) -> bool:
        """Show this store's table as the session view ``name``; false when there is none."""
        version = self.current(name)
        if version is not None:
            self._show(name, version)
        return version is not None

    def read(self, name: str) -> DataFrame:
        """The table of this store, whatever the session view of that name shows."""
        if self.current(name) is None:
            raise LookupError(f"no table {name} under {self.root}")
        return self._current[name][1]

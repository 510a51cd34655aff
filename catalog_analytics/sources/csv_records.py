"""Whole records of CSV files whose quoted fields hold line ends, read by many tasks per file.

A line end closes a record only outside quotes, which depends on all quotes
before it. So each block of a file is read twice: first its quotes are counted,
and the counts before a block tell whether it starts inside quotes; then its
lines are joined to records. A record that crosses into the next blocks comes
as one fragment from each, and the few fragments are put together at the end.
Where no line of a file opens or closes a quotation, as in most exports of
numbers, its lines are the records and need no joining.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ``place`` of a text within its block: the end of an earlier record, a whole record, the start of one that goes on.
ENDS, WHOLE, STARTS = range(3)
RECORDS = "file string, block long, place int, first boolean, record string"


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """Lines joined up to and with each of the places in ``ends``."""
    offsets = np.concatenate(([0], ends + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


class _Block:
    """Joins the lines of one block, which may come in several batches."""

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start, self.inside = file, start, inside
        self.place = ENDS if inside else WHOLE
        self.first = start == 0
        self.open: list[str] = []

    def _batch(self, records: list[str] | pa.Array, place: int) -> pa.RecordBatch:
        n = len(records)
        first = np.zeros(n, bool)
        first[:1], self.first = self.first, False
        columns = [pa.repeat(self.file, n), pa.repeat(self.start, n), pa.repeat(pa.scalar(place, pa.int32()), n), pa.array(first)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(records, pa.string())], ["file", "block", "place", "first", "record"])

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        inside = (np.cumsum(quotes) + self.inside) % 2 == 1
        self.inside = bool(inside[-1])
        ends = np.flatnonzero(~inside)
        if not len(ends):
            self.open += lines.to_pylist()
            return
        if self.open:
            # The first record began in an earlier batch.
            yield self._batch(["\n".join([*self.open, *lines[: ends[0] + 1].to_pylist()])], self.place)
            lines, ends = lines[ends[0] + 1 :], ends[1:] - ends[0] - 1
            self.open, self.place = [], WHOLE
        elif self.place == ENDS:
            yield self._batch(_joined(lines, ends[:1]), ENDS)
            lines, ends = lines[ends[0] + 1 :], ends[1:] - ends[0] - 1
            self.place = WHOLE
        if len(ends):
            yield self._batch(_joined(lines[: ends[-1] + 1], ends), WHOLE)
            lines = lines[ends[-1] + 1 :]
        self.open = lines.to_pylist()

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.open:
            yield self._batch(["\n".join(self.open)], STARTS if self.place == WHOLE else ENDS)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = None
    for batch in batches:
        start = batch.column("block").to_numpy()
        file = batch.column("file").dictionary_encode()
        runs = np.flatnonzero((np.diff(start) != 0) | (np.diff(file.indices.to_numpy()) != 0)) + 1
        for i, j in zip([0, *runs.tolist()], [*runs.tolist(), batch.num_rows], strict=True):
            if i == j:
                continue
            name, inside = batch.column("file")[i].as_py(), batch.column("inside")[i].as_py()
            if block is None or (block.file, block.start) != (name, start[i]):
                if block is not None:
                    yield from block.finish()
                block = _Block(name, int(start[i]), inside)
            yield from block.add(batch.column("value").slice(i, j - i))
    if block is not None:
        yield from block.finish()


def _quotes(text: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"')))


def _lines(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )


def _text(record: Column) -> Column:
    """A record without byte-order mark and carriage returns at line ends."""
    unix = F.when(F.endswith(record, F.lit("\r")), F.replace(F.rtrim(record, F.lit("\r")), F.lit("\r\n"), F.lit("\n")))
    return F.ltrim(F.coalesce(unix, record), F.lit("\ufeff"))


def first_record(spark: SparkSession, path: str, glob: str | None = None) -> str | None:
    """The first record of one of the files, or None if all are empty."""
    top = _lines(spark, path, glob).filter("block = 0").select(_text(F.col("value")).alias("record")).first()
    if top and (not top["record"] or top["record"].count('"') % 2):
        # It is empty or goes on in the next line.
        top = csv_records(spark, path, glob).filter("first").select("record").first()
    return top and top["record"]


def csv_records(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per record of the CSV file or folder at ``path``: ``file``, ``first`` (the file's first one) and ``record``.

    Fields are quoted by ``"``, which is doubled inside them; a record ends at a
    line end outside quotes, ``\\n`` or ``\\r\\n``. After the latter, line ends inside
    the record become ``\\n`` too. Empty lines between records are left out, and a
    byte-order mark is dropped. The tasks that read a file follow
    ``spark.sql.files.maxPartitionBytes``. A quote that is never closed fails the job.
    """
    lines = _lines(spark, path, glob)
    quotes = _quotes("value")
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), F.max(quotes % 2 == 1).alias("joins"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    states = blocks.select("file", "block", "joins", ((so_far - F.col("quotes")) % 2 == 1).alias("inside"), (so_far % 2 == 1).alias("goes_on"))
    # One short row per block of up to 128 MB.
    joined = states.filter("joins OR inside").collect()
    cut = [(row["file"], row["block"], row["inside"]) for row in joined if row["inside"] or row["goes_on"]]

    def among(places: list[tuple[str, int]]) -> Column:
        listed = F.array(*(F.struct(F.lit(file).alias("file"), F.lit(block).cast("long").alias("block")) for file, block in sorted(places)))
        return F.array_contains(listed, F.struct("file", "block")) if places else F.lit(False)

    lines = lines.withColumn("inside", among([(file, block) for file, block, inside in cut if inside]))
    # The first block is joined in any case, which tells the file's first record.
    whole = (lines if joined else lines.filter("block = 0")).mapInArrow(_join_lines, RECORDS)
    whole = whole.filter(F.col("place") == WHOLE).select("file", "first", "record")
    if not joined:
        whole = whole.unionByName(lines.filter("block > 0").select("file", F.lit(False).alias("first"), F.col("value").alias("record")))
    if cut:
        whole = whole.unionByName(_stitched(lines.filter(among([(file, block) for file, block, _ in cut]))))
    return whole.select("file", "first", _text(F.col("record")).alias("record")).filter("record != ''")


def _stitched(lines: DataFrame) -> DataFrame:
    """The records that cross the ends of blocks, from the lines of these blocks."""
    fragments = lines.mapInArrow(_join_lines, RECORDS).filter(F.col("place") != WHOLE)
    so_far = Window.partitionBy("file").orderBy("block", "place")
    numbered = fragments.withColumn("number", F.sum((F.col("place") == STARTS).cast("int")).over(so_far))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "record")))
    records = numbered.groupBy("file", "number").agg(
        F.max("first").alias("first"), F.array_join(F.transform(parts, lambda part: part["record"]), "\n").alias("record")
    )
    unclosed = F.raise_error(F.concat(F.lit("malformed record: a quote is never closed in "), "file")).cast("string")
    return records.select("file", "first", F.when(_quotes("record") % 2 == 0, F.col("record")).otherwise(unclosed).alias("record"))

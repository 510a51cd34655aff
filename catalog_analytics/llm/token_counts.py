"""Documents and their lengths in flat token files that carry no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tokens a task searches at once.
BLOCK_TOKENS = 1 << 22


def _read(path: str, start: int, size: int) -> bytes:
    """Part of a file by its URI; a local one may be written ``file:/folder``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        return file.read_at(size, start)


def count_document_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document of the given files: ``path``, ``document``, ``start``, ``tokens`` and ``closed``.

    ``files`` has columns ``path`` (a URI that every executor can open) and
    ``length`` in bytes. A file is a row of little-endian unsigned ids of
    ``token_bytes`` bytes, in which ``separator`` ends a document. Files are
    cut into blocks, whatever documents lie across the cuts, and each block is
    searched for separators as one array. A prefix scan over the blocks of a
    file then tells each block how many documents ended before it and where the
    last one did, which gives the first document of a block its start.

    ``document`` counts from 0 within a file, ``start`` is in tokens, and
    ``tokens`` leaves out the separator, so empty documents have 0. Tokens
    after the last separator form a document with ``closed`` false. Bytes that
    make no whole token at a file's end are ignored, and an empty file has no
    document. A path listed twice is counted once.
    """
    sized = files.select("path", F.floor(F.col("length") / token_bytes).alias("total")).distinct().filter("total > 0")
    last_block = F.floor((F.col("total") - 1) / block_tokens)
    blocks = sized.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, block in ((p, b) for x in batches for p, b in zip(*map(pa.Array.to_pylist, x.columns), strict=True)):
            first = block * block_tokens
            data = _read(path, first * token_bytes, block_tokens * token_bytes)
            ids = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
            ends = np.flatnonzero(ids == separator) + first
            if len(ends):
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": [path] * len(ends),
                        "block": np.full(len(ends), block),
                        "place": np.arange(len(ends)),
                        "before": pa.array(np.concatenate(([0], ends[:-1])), mask=np.arange(len(ends)) == 0),
                        "end": ends,
                    }
                )

    dealt = blocks.repartition("path", "block")
    ends = dealt.mapInArrow(search, "path string, block long, place long, before long, end long").checkpoint()
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = ends.groupBy("path", "block").agg(F.count("*").alias("found"), F.max("end").alias("last"))
    carried = found.select(
        "path",
        "block",
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"),
    )
    start = F.coalesce("before", "carried") + 1
    closed = ends.join(carried, ["path", "block"]).select(
        "path",
        (F.col("documents") + F.col("place")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("tokens"),
        F.lit(True).alias("closed"),
    )
    whole = found.groupBy("path").agg(F.sum("found").alias("document"), (F.max("last") + 1).alias("start"))
    rest = sized.join(whole, "path", "left").fillna(0, ["document", "start"]).filter("total > start")
    return closed.unionByName(
        rest.select("path", "document", "start", (F.col("total") - F.col("start")).alias("tokens"), F.lit(False).alias("closed"))
    )

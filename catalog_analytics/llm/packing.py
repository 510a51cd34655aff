"""Pack tokenized documents into training sequences that never cross documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tokens import TOKEN_BYTES, record_batch, text_encoder

_ROWS_AT_ONCE = 4096


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """A token count as powers of two, longest first, none above ``longest`` (itself one)."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    longest: int = 1024,
    separator: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    A document is its token ids followed by ``separator``. It is cut into as
    many sequences of ``longest`` tokens as fit and one for each binary digit
    of the rest, so sequences of one length batch together without padding.

    Returns one row per sequence: the id, ``start`` (tokens of the document
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens`` (with the separator), ``sequence_id`` and ``offset``, which
    is always 0. A null or empty text gives one sequence, the separator.
    Repeated rows are packed each time, and an id may be null. An empty table
    gives an empty result, and further columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = separator.to_bytes(TOKEN_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        names = ["id", "start", "length", "tokens", "doc_tokens"]
        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            out: list[tuple] = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                tokens = encoder.ids(text.as_py()).tobytes() + end
                total, start = len(tokens) // TOKEN_BYTES, 0
                for length in piece_lengths(total, longest):
                    piece = tokens[start * TOKEN_BYTES : (start + length) * TOKEN_BYTES]
                    out.append((doc, start, length, piece, total))
                    start += length
                if len(out) >= _ROWS_AT_ONCE:
                    yield record_batch(out, names, types)
                    out = []
            if out:
                yield record_batch(out, names, types)

    pieces = rows.mapInArrow(pack, f"id {kind}, start long, length long, tokens binary, doc_tokens long")
    return pieces.select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "tokens",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(packed: DataFrame, path: str) -> DataFrame:
    """Write packed sequences with one folder per length, so a reader batches equal lengths, and return them from there."""
    packed.write.partitionBy("length").parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path).select(*packed.columns)

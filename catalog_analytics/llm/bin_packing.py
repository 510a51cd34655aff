"""Pack whole documents into as few training sequences as possible.

What goes together depends on lengths alone, and there are at most as many of
those as a sequence has tokens. So the packing is planned from the number of
pieces of each length, whatever the size of the corpus, and every piece then
looks up its place.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.llm.tokens import TOKEN_BYTES, record_batch, word_encoder
from catalog_analytics.session import scratch_dir

_ROWS_AT_ONCE = 4096
#: Bits of a number that holds a length above a place among the pieces of that length.
_PLACE_BITS = 46


class Filling(NamedTuple):
    """``sequences`` sequences filled alike: runs of (length, pieces of that length)."""

    sequences: int
    runs: tuple[tuple[int, int], ...]


def _dominating_set(length: int, present: list[int], counts: Mapping[int, int], capacity: int) -> tuple[int, ...] | None:
    """The pieces to put beside one of ``length``, if some choice is at least as good as any other.

    A choice is as good as another when the other's pieces fit into the room
    of its own. ``present`` has the lengths left in rising order, the longest
    last; None means that no choice is proven to be best.
    """
    room = capacity - length
    left = Counter(counts)
    left[length] -= 1

    def longest(room: int) -> int | None:
        """The longest piece left that fits."""
        place = bisect_right(present, room)
        while place and not left[present[place - 1]]:
            place -= 1
        return present[place - 1] if place else None

    first = longest(room)
    if first is None:
        return ()
    smallest: list[int] = []
    for size in present[:4]:
        smallest += [size] * min(left[size], 3 - len(smallest))
    if first == room or len(smallest) < 2 or sum(smallest[:2]) > room:
        return (first,)
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # At most two pieces fit. Find the fullest pair and the longest piece that can be the shorter one of a pair.
    fullest = shorter = 0
    for size in present[: bisect_right(present, room // 2)]:
        if left[size]:
            left[size] -= 1
            partner = longest(room - size)
            left[size] += 1
            if partner is not None and partner >= size:
                fullest, shorter = max(fullest, size + partner), size
    if fullest <= first:
        return (first,)
    left[first] -= 1
    second = longest(room - first)
    return (first, second) if second is not None and second >= shorter else None


def fixed_fillings(counts: Counter[int], capacity: int) -> list[Filling]:
    """Fill sequences for which a best choice is proven, and take their pieces out of ``counts``.

    This is the reduction of Martello and Toth: from the longest piece down,
    the pieces beside it are fixed when they dominate every alternative. The
    rest is a smaller problem with the same number of sequences to spare.
    """
    fixed: list[Filling] = []
    shrunk = True
    while shrunk:
        shrunk = False
        for length in sorted(counts, reverse=True):
            while counts[length]:
                beside = _dominating_set(length, sorted(+counts), counts, capacity)
                if beside is None:
                    break
                runs = Counter((length, *beside))
                times = min(counts[size] // copies for size, copies in runs.items())
                fixed.append(Filling(times, tuple(sorted(runs.items(), reverse=True))))
                counts.subtract({size: copies * times for size, copies in runs.items()})
                shrunk = True
    return fixed


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Filling]:
    """Put each piece, longest first, into the fullest sequence that has room; sequences filled alike move together."""
    open_by_room: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(room for room in open_by_room if room >= length):
            while left and open_by_room[room]:
                sequences, runs = open_by_room[room].pop()
                fit = room // length
                whole, part = min(sequences, left // fit), 0
                if whole < sequences:
                    part = left - whole * fit if left - whole * fit < fit else 0
                for times, copies in ((whole, fit), (min(part, 1), part), (sequences - whole - min(part, 1), 0)):
                    if times:
                        filled = runs + ((length, copies),) if copies else runs
                        open_by_room.setdefault(room - copies * length, []).append(Filling(times, filled))
                left -= whole * fit + part
            if not left:
                break
        fit = capacity // length
        for times, copies in ((left // fit, fit), (min(left % fit, 1), left % fit)):
            if times:
                open_by_room.setdefault(capacity - copies * length, []).append(Filling(times, ((length, copies),)))
    return [filling for fillings in open_by_room.values() for filling in fillings]


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Filling]:
    """Fillings that hold every piece, from the number of pieces of each length up to ``capacity``."""
    left = Counter({length: count for length, count in counts.items() if count})
    return fixed_fillings(left, capacity) + best_fit(+left, capacity)


def _places(fillings: list[Filling]) -> pd.DataFrame:
    """One row per run of a filling: which pieces of its length it takes, and where they go."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for sequences, runs in fillings:
        offset = 0
        for length, copies in runs:
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += sequences * copies
            offset += length * copies
        sequence += sequences
    places = pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "first"], ignore_index=True)


def _placed(length: Column, place: Column, fillings: list[Filling]) -> Column:
    """``sequence_id`` and ``offset`` of the piece that is number ``place`` among those of its length."""
    places = _places(fillings)
    size, first, copies, sequence, offset = places.to_numpy().T
    starts = (size << _PLACE_BITS) + first

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (lengths.to_numpy() << _PLACE_BITS) + numbers.to_numpy(), side="right") - 1
        beyond = numbers.to_numpy() - first[run]
        return pd.DataFrame(
            {"sequence_id": sequence[run] + beyond // copies[run], "offset": offset[run] + beyond % copies[run] * lengths.to_numpy()}
        )

    return look_up(length, place)


def _cut_documents(rows: DataFrame, tokenizer_json: str, longest: int, separator: int) -> DataFrame:
    """Pieces of at most ``longest`` tokens, numbered by length within each task."""
    kind = rows.schema["id"].dataType.simpleString()
    end = separator.to_bytes(TOKEN_BYTES, "little")
    size = longest * TOKEN_BYTES
    names = ["id", "piece", "start", "length", "tokens", "task", "number"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = word_encoder(tokenizer_json), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            types = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            out: list[tuple] = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                tokens = encoder.token_bytes(text.as_py()) + end
                for piece, start in enumerate(range(0, len(tokens), size)):
                    ids = tokens[start : start + size]
                    length = len(ids) // TOKEN_BYTES
                    out.append((doc, piece, start // TOKEN_BYTES, length, ids, task, seen[length]))
                    seen[length] += 1
                if len(out) >= _ROWS_AT_ONCE:
                    yield record_batch(out, names, types)
                    out = []
            if out:
                yield record_batch(out, names, types)

    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, tokens binary, task int, number long")


def pack_whole_documents(
    docs: DataFrame,
    tokenizer_json: str,
    longest: int = 4096,
    separator: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every document in a sequence of at most ``longest`` tokens, in few sequences.

    A document is its token ids followed by ``separator``. Only a longer one is
    cut, into pieces of ``longest`` tokens and a rest. Pieces are stored with
    their number among those of their length in one task. The sums over tasks
    turn it into a number among all, for which ``plan_packing`` has a place.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``tokens`` (little-endian unsigned
    32-bit ids), ``sequence_id`` and ``offset`` (place in the sequence, without
    gaps from 0). A null or empty text is one piece, the separator. Repeated
    rows are packed each time, and an id may be null. An empty table gives an
    empty result, and further columns are ignored.
    """
    if not 1 <= longest < 1 << 16:
        raise ValueError("longest must be from 1 to 65,535")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    path = scratch_dir(spark, "pieces")
    _cut_documents(rows, tokenizer_json, longest, separator).write.parquet(path)
    pieces = spark.read.parquet(path)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    # One number per length: at most ``longest`` rows.
    counts = {row["length"]: row["pieces"] for row in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"])
    found = _placed(F.col("length"), F.col("before") + F.col("number"), plan_packing(counts, longest))
    return numbered.withColumn("_found", found).select(
        F.col("id").alias(id_column), "piece", "start", "length", "tokens", "_found.sequence_id", "_found.offset"
    )

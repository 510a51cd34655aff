"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalog_analytics.operators.components import connected_components
from catalog_analytics.session import checkpoint_root

_LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)
#: Blocks that two fingerprints must share beyond the differing bits allowed.
_SHARED_BLOCKS = 3
#: Fingerprints of one block key that are compared pair by pair.
_LARGEST_BLOCK = 512


def _shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return np.array([xxh64_intdigest(joined, 42)], np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - words_per_shingle + 1]
    spans = zip(starts.tolist(), ends[words_per_shingle - 1 :].tolist(), strict=True)
    return np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(starts))


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; zero when it has no word.

    Only A-Z are lower-cased and only ASCII white space separates words. A bit
    is set when more than half the shingles' hashes have it. Eight bits are
    counted at a time, one per byte of a 64-bit sum over at most 255 hashes.
    """
    hashes = _shingle_hashes(text, words_per_shingle)
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BIT_OF_BYTES, np.arange(0, len(hashes), 255))
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(text: Column, words_per_shingle: int) -> Column:
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(text, words_per_shingle) for text in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return signed(text)


def _block_masks(blocks: int) -> list[int]:
    """Masks that cut 64 bits into neighbouring blocks, as signed integers."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _first_common(difference: Column, masks: list[int]) -> Column:
    """The key pattern made of the first blocks in which two fingerprints agree."""
    equal = reduce(
        Column.bitwiseOR,
        [F.when(difference.bitwiseAND(F.lit(m)) == 0, 1 << i).otherwise(0) for i, m in enumerate(masks)],
    )
    rest = equal
    for _ in range(_SHARED_BLOCKS):
        rest = rest.bitwiseAND(rest - 1)
    return equal.bitwiseXOR(rest)


def _ball(bits: Column, radius: int) -> Column:
    """All fingerprints within ``radius`` bits."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    around = F.array(bits)
    for _ in range(radius):
        near = F.transform(around, lambda x: F.transform(flips, lambda flip: x.bitwiseXOR(flip)))
        around = F.array_distinct(F.concat(around, F.flatten(near)))
    return around


def fingerprint_links(prints: DataFrame, max_bits: int, largest_block: int = _LARGEST_BLOCK) -> DataFrame:
    """Links that join all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per fingerprint: ``node`` and ``bits``. The 64 bits
    are cut into ``max_bits + 3`` blocks. Two close fingerprints agree in at
    least three of them, so they meet under a key of three blocks; each pair is
    compared under the first such key only.

    Keys with more than ``largest_block`` fingerprints would need too many
    comparisons. Their fingerprints are linked through the points around them
    instead: two fingerprints are at most ``max_bits`` apart exactly when some
    point lies within half that distance of both. So each is listed under every
    such point, and all those under one point are linked to the smallest. That
    work is in proportion to the rows, and gives the same components.
    """
    if max_bits % 2 or not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be 0, 2, 4 or 6")
    masks = _block_masks(max_bits + _SHARED_BLOCKS)
    keys = []
    for chosen in combinations(range(len(masks)), _SHARED_BLOCKS):
        mask = sum(masks[i] for i in chosen)
        pattern = F.lit(sum(1 << i for i in chosen))
        keys.append(F.struct(pattern.alias("pattern"), F.col("bits").bitwiseAND(F.lit(mask)).alias("block")))
    keyed = prints.select("node", "bits", F.explode(F.array(*keys)).alias("key")).select("node", "bits", "key.*")
    sizes = keyed.groupBy("pattern", "block").agg(F.count("*").alias("size")).filter("size > 1")

    shared = keyed.join(sizes.filter(F.col("size") <= largest_block), ["pattern", "block"], "left_semi")
    a, b = shared.alias("a"), shared.alias("b")
    difference = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    compared = a.join(
        b,
        (F.col("a.pattern") == F.col("b.pattern"))
        & (F.col("a.block") == F.col("b.block"))
        & (F.col("a.bits") < F.col("b.bits"))
        & (F.bit_count(difference) <= max_bits)
        & (_first_common(difference, masks) == F.col("a.pattern")),
    ).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))

    crowded = keyed.join(sizes.filter(F.col("size") > largest_block), ["pattern", "block"], "left_semi")
    # Every fingerprint becomes thousands of rows, so few of them are already a task's work.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = crowded.select("node", "bits").distinct().repartition(tasks, "node")
    points = dealt.select("node", F.explode(_ball(F.col("bits"), max_bits // 2)).alias("point"))
    met = points.groupBy("point").agg(F.min("node").alias("src"), F.collect_list("node").alias("nodes"))
    around = met.filter(F.size("nodes") > 1).select("src", F.explode("nodes").alias("dst")).filter("src != dst").distinct()
    # A key may count as crowded although the first common key of a pair is not; both ways find such a pair.
    return compared.unionByName(around)


def near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are chained by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (a signed 64-bit
    integer) and ``component_id``, the smallest id reachable. Documents with
    the same fingerprint are compared once, as one node. Null, empty and blank
    texts have fingerprint zero and are grouped like any other. Repeated rows
    stay repeated; a row without an id takes the group of its fingerprint. An
    empty table gives an empty result, and further columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(
        F.col(id_column).alias("id"), _fingerprints(F.col(text_column), words_per_shingle).alias("bits")
    ).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("id").alias("node")).checkpoint()
    links = fingerprint_links(distinct.filter("node is not null"), max_bits)
    components = connected_components(links)
    groups = (
        distinct.join(components, "node", "left")
        .select("bits", F.coalesce("component", "node").alias("component_id"))
        .checkpoint()
    )
    return prints.join(groups, "bits").select(
        F.col("id").alias(id_column), F.col("bits").alias("fingerprint"), "component_id"
    )

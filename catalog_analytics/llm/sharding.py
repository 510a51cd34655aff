"""Shards of near-equal bytes by a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.session import checkpoint_root

#: Bits of a position: the value of a dimension, then a hash that orders equal values.
_VALUE_BITS, _HASH_BITS = 20, 40
#: Bits by which a pass over the items narrows down where to split.
_STEP_BITS = 10
#: A split is exact enough once the cell it falls into holds this share of a node's bytes.
_TOLERANCE = 1e-4


def _positions(dimensions: list[Column], tie: Column) -> Column:
    cells = [F.least(F.floor(d * (1 << _VALUE_BITS)), F.lit((1 << _VALUE_BITS) - 1)) for d in dimensions]
    low = F.pmod(tie, F.lit(1 << _HASH_BITS))
    return F.array(*[(F.coalesce(c, F.lit(0)) * F.lit(1 << _HASH_BITS) + low).cast("long") for c in cells])


def _medians(items: DataFrame, nodes: list[dict]) -> dict[int, int]:
    """For each node the position that leaves ``left`` bytes below it, along ``dimension``.

    Every pass sums the bytes of 1,024 cells per open node and goes on inside
    the cell in which the wanted sum is reached.
    """
    spark = items.sparkSession
    shift, found = _VALUE_BITS + _HASH_BITS, {}
    open_nodes = [{**node, "prefix": 0} for node in nodes]
    while open_nodes:
        shift -= _STEP_BITS
        # One row per node of this level, so at most as many as there are shards.
        wanted = spark.createDataFrame(
            [(n["node"], n["dimension"], n["prefix"], float(n["left"])) for n in open_nodes],
            "node int, dimension int, prefix long, left_bytes double",
        )
        cell = F.call_function("shiftright", F.expr("positions[dimension]"), F.lit(shift))
        sums = (
            items.join(F.broadcast(wanted), "node")
            .withColumn("cell", cell)
            .filter(F.call_function("shiftright", F.col("cell"), F.lit(_STEP_BITS)) == F.col("prefix"))
            .groupBy("node", "left_bytes", "cell")
            .agg(F.sum("size").alias("bytes"))
        )
        order = Window.partitionBy("node").orderBy("cell")
        reached = (
            sums.withColumn("below", F.sum("bytes").over(order) - F.col("bytes"))
            .filter(F.col("below") < F.col("left_bytes"))
            .groupBy("node")
            .agg(F.max_by(F.struct("cell", "below", "bytes"), "cell").alias("last"))
            .select("node", "last.*")
            .collect()
        )
        cells = {row["node"]: row for row in reached}
        narrowed = []
        for node in open_nodes:
            row = cells[node["node"]]
            rest = node["left"] - row["below"]
            if shift == 0 or row["bytes"] <= _TOLERANCE * node["bytes"]:
                # The whole cell goes to the side that leaves the smaller error.
                found[node["node"]] = (row["cell"] + (rest > row["bytes"] / 2)) << shift
            else:
                narrowed.append({**node, "prefix": row["cell"], "left": rest})
        open_nodes = narrowed
    return found


def assign_shards(items: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard``, from 0 to ``shards - 1``, to items with columns ``id`` and ``size`` (bytes).

    ``dimensions`` names numeric columns with values from 0 to 1; a null counts
    as 0. The tree starts with all items and splits every node at the weighted
    median of the dimension in which its items spread most, ties to the first,
    so that both halves get bytes in proportion to the shards they still
    become. Items equal in that dimension are told apart by a hash, so a value
    that most items share is split too. Repeated ids go to the same shard. For
    a target size, pass the total bytes over that size as ``shards``.
    """
    checkpoint_root(items.sparkSession)
    placed = items.select(
        "*",
        _positions([F.col(d) for d in dimensions], F.xxhash64("id")).alias("positions"),
        F.lit(0).alias("node"),
    ).checkpoint()
    wanted = {0: shards}  # node -> shards below it; a node is named by its first shard
    while max(wanted.values()) > 1:
        spread = [(F.max(F.col("positions")[i]) - F.min(F.col("positions")[i])).alias(f"d{i}") for i in range(len(dimensions))]
        stats = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()
        nodes = []
        for row in stats:
            below = wanted[row["node"]]
            if below > 1:
                widths = [row[f"d{i}"] >> _HASH_BITS for i in range(len(dimensions))]
                left = row["bytes"] * (below // 2) / below
                nodes.append({"node": row["node"], "dimension": widths.index(max(widths)), "left": left, "bytes": row["bytes"]})
        if not nodes:
            break
        medians = _medians(placed, nodes)
        cuts = placed.sparkSession.createDataFrame(
            [(n["node"], n["dimension"], medians[n["node"]], wanted[n["node"]] // 2) for n in nodes],
            "node int, dimension int, cut long, step int",
        )
        right = F.expr("positions[dimension] >= cut")
        placed = (
            placed.join(F.broadcast(cuts), "node", "left")
            .withColumn("node", F.when(right, F.col("node") + F.col("step")).otherwise(F.col("node")))
            .drop("dimension", "cut", "step")
        ).checkpoint()
        for node in nodes:
            below = wanted.pop(node["node"])
            wanted |= {node["node"]: below // 2, node["node"] + below // 2: below - below // 2}
    return placed.drop("positions").withColumnRenamed("node", "shard")


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``, which numbers the items of each shard from 0 without gaps.

    Items are numbered within many small parts of a shard, and each part starts
    where the parts before it end; no task sees a whole shard.
    """
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "_part")
        .count()
        .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    order = Window.partitionBy("shard", "_part").orderBy("id")
    numbered = dealt.withColumn("_place", F.row_number().over(order) - 1)
    # One row per shard and part: as many as shards times shuffle partitions.
    return (
        numbered.join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_part", "_start", "_place")
    )


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal documents into shards of near-equal bytes by length, language and source.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1; a null text has
    none), ``text_crc32``, ``shard`` and ``slot``. Null languages and sources
    count as the empty string. Repeated rows are placed each time, in one shard.
    An empty table gives an empty result, and further columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def spot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(F.col(column), F.lit(""))), F.lit(1 << 20)) / (1 << 20)

    items = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.log2(F.octet_length(text) + 1) / 32).alias("length_spot"),
        spot("lang").alias("language_spot"),
        spot("source").alias("source_spot"),
    )
    placed = assign_shards(items, ["length_spot", "language_spot", "source_spot"], shards)
    return number_slots(placed).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")

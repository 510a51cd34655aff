"""Exact top-k search by inner product, longest vectors first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.session import checkpoint_root, scratch_dir

#: Queries that one pass over the vectors answers.
QUERIES_AT_ONCE = 16_384
#: Scores held at once: queries times the vectors they are compared with.
_SCORES_AT_ONCE = 1 << 21
#: Whole numbers are exact in doubles up to here.
_EXACT = 2.0**53


def _matrix(parts: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, missing trailing components as zeros."""
    lengths = np.diff(parts.offsets.to_numpy())
    out = np.zeros((len(parts), width))
    out[np.arange(width) < lengths[:, None]] = parts.flatten().to_numpy(zero_copy_only=False)
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table as columns, by falling singular value.

    They come from the sums of component products, ``width`` squared numbers
    whatever the number of rows.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("parts"), width)
            total += rows.T @ rows
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "product": total.ravel()})

    sums = vectors.select("parts").mapInArrow(products, "i long, j long, product double").groupBy("i", "j")
    found = sums.agg(F.sum("product").alias("product")).toPandas()
    total = np.zeros((width, width))
    total[found["i"], found["j"]] = found["product"]
    return np.linalg.eigh(total)[1][:, ::-1]


class _Best:
    """The k best vectors so far for every query, and the score a further one must reach."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = np.zeros(0, np.int64)
        self.vector = np.zeros(0, np.int64)
        self.score = np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query = np.concatenate((self.query, query))
        vector = np.concatenate((self.vector, vector))
        score = np.concatenate((self.score, score))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.vector, self.score = query[kept], vector[kept], score[kept]
        last = place[kept] == self.k - 1
        self.least[self.query[last]] = self.score[last]


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int) -> DataFrame:
    """Each task's k best vectors for each query; the vectors of a task come by falling length."""
    width = queries.shape[1]
    leading = max(1, width // 4)
    turned = queries @ rotation
    lengths, rest = np.linalg.norm(queries, axis=1), np.linalg.norm(turned[:, leading:], axis=1)
    largest = np.abs(queries).max(initial=0)
    at_once = max(1, _SCORES_AT_ONCE // len(ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for batch in (whole.slice(i, at_once) for whole in batches for i in range(0, whole.num_rows, at_once)):
            length = batch.column("length").to_numpy()
            # Rounding in lengths and turned vectors stays far below this share of the product of lengths.
            slack = 1 + 1e-9
            open_queries = np.flatnonzero(lengths * length[0] * slack >= best.least)
            if not len(open_queries):
                continue  # nor can any later, shorter vector
            rows, vector = _matrix(batch.column("parts"), width), batch.column("id").to_numpy()
            other = rows @ rotation
            bound = turned[open_queries, :leading] @ other[:, :leading].T
            bound += np.outer(rest[open_queries], np.linalg.norm(other[:, leading:], axis=1))
            bound += np.outer(lengths[open_queries], length) * (slack - 1)
            useful = np.flatnonzero((bound >= best.least[open_queries, None]).any(axis=0))
            if not len(useful):
                continue
            rows, vector, left = rows[useful], vector[useful], queries[open_queries]
            if largest * np.abs(rows).max() * width < _EXACT:
                scores = (left @ rows.T).astype(np.int64)
            else:
                scores = left.astype(np.int64) @ rows.astype(np.int64).T
            wanted = (scores >= best.least[open_queries, None]) & (ids[open_queries, None] != vector)
            query, place = np.nonzero(wanted)
            best.add(open_queries[query], vector[place], scores[query, place])
        yield pa.RecordBatch.from_pydict({"query_id": ids[best.query], "vec_id": best.vector, "score": best.score})

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k other vectors with the highest inner product for every row where ``is_query`` holds.

    Components are scaled and rounded down to whole numbers, so scores are
    exact. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, and a query with fewer candidates gets them all.

    Each task goes through its vectors from the longest to the shortest and
    keeps the k best per query. It leaves a query once the product of lengths
    cannot reach its k-th score. All vectors are turned so that the first
    components carry most of the products; these are multiplied first, the
    lengths of the rest bound what is missing (Cauchy-Schwarz), and only
    vectors that can still enter a result are multiplied in full. Queries are
    sent to the tasks QUERIES_AT_ONCE at a time, and no more are on the driver.

    Null vectors, null ids and vectors with a null or non-finite component take
    no part; missing trailing components count as zero. Repeated rows are
    candidates each time, and a vector with the query's own id never is. An
    empty table gives an empty result, and further columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    parts = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * scale).cast("double"))
    usable = vectors.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), whole.alias("parts"), is_query.alias("is_query")
    )
    length = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x))
    ordered = usable.withColumn("length", length).sortWithinPartitions(F.desc("length")).checkpoint()
    queries = ordered.filter("is_query").select("id", "parts").dropDuplicates(["id"])
    size = ordered.agg(F.max(F.size("parts")).alias("width")).first()
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    width = size["width"] or 0
    rotation = _rotation(ordered, width) if blocks and width else None
    # The driver holds one block of queries at a time, so each result is stored before the next block comes.
    path = scratch_dir(vectors.sparkSession, "inner-products")
    stored = []
    for i in range(blocks if width else 0):
        block = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        if block.num_rows:
            matrix = _matrix(block.column("parts").combine_chunks(), width)
            found = _search(ordered.select("id", "parts", "length"), block.column("id").to_numpy(), matrix, rotation, k)
            found.write.parquet(f"{path}/block-{i}")
            stored.append(f"{path}/block-{i}")
    scores = "query_id long, vec_id long, score long"
    spark = vectors.sparkSession
    found = spark.read.schema(scores).parquet(*stored) if stored else spark.createDataFrame([], scores)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

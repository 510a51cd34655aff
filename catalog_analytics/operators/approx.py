"""Approximate aggregates for very large catalogs, and a column profile.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
whose aggregation buffer is one compact binary sketch; with 2^14 buckets the
relative standard error is about 0.8%, so estimates stay well within 5%, and
small counts are exact. Values are hashed with ``xxhash64`` first so that any
column type can be counted. Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``) with a rank error of at most rows / accuracy. Both are
mergeable sketches, so partial aggregation happens on the map side and no
group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.measures import price_guard

# Log2 of the number of HLL buckets: 14 gives about 0.8% relative standard error.
SKETCH_LG_K = 14
# Quantile accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(column: str | F.Column, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of a column of any type."""
    c = F.col(column) if isinstance(column, str) else column
    hashed = F.when(c.isNotNull(), F.xxhash64(c))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k))


def approx_publisher_games(publisher_rows: DataFrame, min_games: int = 10, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per publisher name: estimated distinct games and exact joined rows, kept at >= min_games."""
    agg = publisher_rows.groupBy("publisher_name").agg(
        approx_distinct("appid", lg_k).alias("approx_games"),
        F.count(F.lit(1)).alias("n_links"),
    )
    return agg.where(F.col("approx_games") >= min_games)


def approx_genre_reach(genre_rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per genre name and year: estimated distinct games and exact joined rows."""
    return genre_rows.groupBy("genre_description", "release_year").agg(
        approx_distinct("appid", lg_k).alias("approx_games"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_price_quantiles(apps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year: guarded rows and approximate median and 90th percentile price in dollars."""
    priced = apps.where(price_guard())
    q = F.percentile_approx(F.col("mat_final_price"), [0.5, 0.9], accuracy)
    agg = priced.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q"))
    return agg.select(
        "release_year",
        "n_priced",
        (F.col("q")[0] / 100).alias("p50_usd"),
        (F.col("q")[1] / 100).alias("p90_usd"),
    )


def column_profile(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per column: position, rows, exact NULLs and estimated distinct values.

    All columns are profiled in a single aggregation pass; the per-column
    results are then unpivoted with ``inline``.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(approx_distinct(c, lg_k).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("ordinal"),
                F.col("_rows").alias("n_rows"),
                F.col(f"_n{i}").cast("bigint").alias("n_nulls"),
                F.col(f"_d{i}").cast("bigint").alias("approx_distinct"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.inline(rows))

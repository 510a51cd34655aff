"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.session import checkpoint_root


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first; loops and links with a null end go."""
    return (
        links.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
        .distinct()
    )


def _moved(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its parent, where it has one."""
    step = parents.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
    return (
        rows.join(step, rows[column] == step["_from"], "left")
        .withColumn(column, F.coalesce("_to", column))
        .drop("_from", "_to")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has columns ``src`` and ``dst`` of one orderable type. Each round
    points every node at its smallest neighbour, follows the pointers twice,
    and replaces the ends of all links by where they point, so links inside a
    merged group vanish and the graph shrinks until none is left. Tables are
    checkpointed before they are joined: both sides of a join then come
    straight from a shuffle, which lets adaptive execution split the rows of a
    component that holds most of the graph.
    """
    checkpoint_root(links.sparkSession)
    edges = _ordered(links).checkpoint()
    nodes = edges.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node")).checkpoint()
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")).checkpoint()
        parents = _moved(parents, "parent", parents).checkpoint()
        edges = _moved(_moved(edges, "low", parents), "high", parents)
        edges = _ordered(edges.select(F.col("low").alias("src"), F.col("high").alias("dst"))).checkpoint()
        labels = _moved(labels, "component", parents).checkpoint()
    return labels

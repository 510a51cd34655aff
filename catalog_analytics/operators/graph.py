"""Studio networks: publishers and developers connected through shared games.

A publisher and a developer are adjacent when some game links to both. Rather
than listing every (publisher, developer) pair of a game, which grows with the
square of a game's links, each company is linked to the game node itself, and
only games with at least one publisher and one developer become nodes. Paths
through such a game exist exactly when the pairwise edges would connect the
same companies, so the components are the same.

Nodes are (kind, id) pairs, which keeps the three id spaces apart for ids of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.operators.components import connected_components

PUBLISHER, DEVELOPER, GAME = 0, 1, 2


def _node(kind: int, col: str) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(col).cast("bigint").alias("id"))


def studio_components(publisher_links: DataFrame, developer_links: DataFrame) -> DataFrame:
    """Per publisher id: its component's smallest publisher id and its company counts."""
    pubs = publisher_links.where(F.col("appid").isNotNull() & F.col("publisher_id").isNotNull()).select(
        "appid", "publisher_id"
    ).distinct()
    devs = developer_links.where(F.col("appid").isNotNull() & F.col("developer_id").isNotNull()).select(
        "appid", "developer_id"
    ).distinct()
    bridged = pubs.select("appid").distinct().join(devs.select("appid").distinct(), "appid")
    game = _node(GAME, "appid").alias("src")
    publisher_edges = pubs.join(bridged, "appid", "left_semi").select(game, _node(PUBLISHER, "publisher_id").alias("dst"))
    developer_edges = devs.join(bridged, "appid", "left_semi").select(game, _node(DEVELOPER, "developer_id").alias("dst"))
    edges = publisher_edges.unionByName(developer_edges)
    members = connected_components(edges).where(F.col("node.kind") != GAME).select(
        F.col("component").alias("label"),
        F.when(F.col("node.kind") == PUBLISHER, F.col("node.id")).alias("publisher_id"),
        F.when(F.col("node.kind") == DEVELOPER, F.col("node.id")).alias("developer_id"),
    )
    # Stored, so that both sides of the join below come straight from a shuffle
    # and adaptive execution can split the component that holds most companies.
    sizes = members.groupBy("label").agg(
        F.min("publisher_id").alias("component_id"),
        F.count("publisher_id").alias("n_publishers"),
        F.count("developer_id").alias("n_developers"),
    ).checkpoint()
    connected = members.where(F.col("publisher_id").isNotNull()).join(sizes, "label").select(
        "publisher_id", "component_id", "n_publishers", "n_developers"
    )
    alone = pubs.select("publisher_id").distinct().join(connected.select("publisher_id"), "publisher_id", "left_anti").select(
        "publisher_id",
        F.col("publisher_id").alias("component_id"),
        F.lit(1).cast("bigint").alias("n_publishers"),
        F.lit(0).cast("bigint").alias("n_developers"),
    )
    return connected.unionByName(alone)

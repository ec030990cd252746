"""Connected components of a link graph, by alternating star contractions.

Every round replaces links by links to smaller neighbours, until each node
points straight at the smallest id of its component.  A node's neighbours are
only ever reduced by aggregates and joins, so a node with very many links
never has to fit into one task, and no link reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.storage import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    parents = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    forked = parents.where("n > 1").select("a")
    chained = links.select(F.col("b").alias("a")).distinct().join(parents, "a", "left_semi")
    return forked.unionByName(chained).isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component_id`` for every node with a link to another node.

    ``component_id`` is the smallest node reachable.  Links may repeat, run
    both ways or join a node to itself; links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    while not _is_settled(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 held in one task: the smallest node each is linked with."""
    parent = np.arange(n)
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if np.array_equal(low, high):
            return parent
        np.minimum.at(parent, high, low)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]

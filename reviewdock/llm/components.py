"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reviewdock.storage import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from (`node`, `peer`) edges.

    Returns `node` and `root`, the smallest node id in its component. Root nodes have no row.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Each step is a min aggregation and a
    join, so the neighbours of a high-degree node are never collected into a list.
    """
    edges_df = materialise(
        edges_df.filter(col("node") != col("peer"))
        .select(
            greatest("node", "peer").alias("node"), least("node", "peer").alias("peer")
        )
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        edges_df = materialise(_small_star(_large_star(edges_df)))
    return edges_df.select("node", col("peer").alias("root"))


def with_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each node's `root` from the output of `connected_components`, defaulting to `node`."""
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def reduce_to_star_links(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, preserving connected components."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_root_mask = root != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[root[non_root_mask]]


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("peer").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum `peer`, if it has one."""
    # Materialise this side so Spark knows its size and can split skewed keys on the other side.
    min_peers_df = materialise(
        _min_neighbors(edges_df).withColumnRenamed("node", "peer")
    )
    return edges_df.join(min_peers_df, "peer", "left").select(
        "node",
        coalesce("lowest", "peer").alias("peer"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_non_min_peer = col("peer") != col("lowest")
    return (
        edges_df.join(_min_neighbors(edges_df), "node")
        .groupBy(
            when(is_non_min_peer, col("peer")).otherwise(col("node")).alias("node"),
            col("lowest").alias("peer"),
        )
        .agg(F.max(col("moved") | is_non_min_peer).alias("moved"))
    )

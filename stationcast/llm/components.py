"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize, register_package_by_value
from stationcast.operators.joins import lookup_join

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Each block of edges is first reduced to star graphs within a
    task. With multiple blocks, alternating large-star and small-star steps then merge the stars
    (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    distinct_edges = materialize(edges.select("a", "b").filter("a != b").distinct())
    num_blocks = max(1, -(-distinct_edges.count() // block_links))

    def reduce_to_stars(block: pa.Table) -> pa.Table:
        return pa.table(
            local_connected_components(block["a"].to_numpy(), block["b"].to_numpy()),
            ["node", "root"],
        )

    register_package_by_value()
    partitioned = distinct_edges.withColumn(
        "block", F.pmod(F.xxhash64("a", "b"), F.lit(num_blocks))
    )
    star_edges = materialize(
        partitioned.groupBy("block").applyInArrow(
            reduce_to_stars, "node long, root long"
        )
    )
    while num_blocks > 1 and not _is_star_forest(star_edges):
        star_edges = _small_star(_large_star(star_edges))
    return star_edges


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Compute connected components in memory, returning the non-root nodes and their roots."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[root[is_leaf]]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return materialize(
        joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("uses"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND uses > 1").isEmpty()

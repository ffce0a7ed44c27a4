"""Refresh a forest's node statistics without changing its splits."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stationcast.models.forest import Forest, Node
from stationcast.schema import LABEL


def refresh_forest(forest: Forest, examples: DataFrame) -> Forest:
    """Return the forest with node counts, means and variances recomputed from complete `examples`.

    A node that no example reaches gets a count of zero and keeps its mean and variance. Examples
    are aggregated by leaf in a single pass, and internal nodes are rolled up from their leaves.
    """
    leaf_assignments = examples.select(LABEL, forest.leaf_indexes().alias("leaves"))
    per_leaf = leaf_assignments.select(
        LABEL, F.explode_outer("leaves").alias("leaf")
    ).groupBy("leaf")
    leaf_stats = per_leaf.agg(
        F.count("*").alias("rows"),
        F.avg(LABEL).alias("mean"),
        F.var_pop(LABEL).alias("variance"),
        F.min(LABEL).alias("low"),
        F.max(LABEL).alias("high"),
    )
    leaves = forest.leaves()
    leaf_stats_by_node = defaultdict(list)
    for stats in leaf_stats.collect():
        for node in forest.path_to(leaves[stats.leaf]):
            leaf_stats_by_node[node].append(stats)
    return Forest.from_nodes(
        _refresh_node(node, leaf_stats_by_node[node]) for node in forest.nodes()
    )


def _refresh_node(node: Node, leaf_stats: Sequence[Row]) -> Node:
    row_count = sum(leaf.rows for leaf in leaf_stats)
    if not row_count:
        return node._replace(node_rows=0)
    if min(leaf.low for leaf in leaf_stats) == max(leaf.high for leaf in leaf_stats):
        return node._replace(
            node_rows=row_count, node_mean=leaf_stats[0].low, node_variance=0.0
        )
    mean = math.fsum(leaf.rows * leaf.mean for leaf in leaf_stats) / row_count
    sum_squares = math.fsum(
        leaf.rows * (leaf.variance + (leaf.mean - mean) ** 2) for leaf in leaf_stats
    )
    return node._replace(
        node_rows=row_count, node_mean=mean, node_variance=sum_squares / row_count
    )

"""Feature contributions and uncertainty estimates for individual forest predictions."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql_text import constant, sum_sql
from stationcast.functions.values import all_finite
from stationcast.models.forest import ROOT, Forest, Node
from stationcast.operators.requests import cast_requests
from stationcast.schema import FEATURES

_CONTRIBUTION_COLUMNS = {name: f"from_{name.removesuffix('_utc')}" for name in FEATURES}


def explain_estimates(requests: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each valid request's estimate into a `base` value and per-feature contributions.

    Each split on the decision path attributes its change in node mean to the split feature. A leaf
    determines its path, so contributions are precomputed per leaf and looked up per request.
    """
    leaf_stats = [
        {"mean": leaf.node_mean, **_feature_contributions(forest.path_to(leaf))}
        for leaf in forest.leaves()
    ]
    fields = ", ".join(f"{name} double" for name in ("mean", *FEATURES))
    base = sum(tree[ROOT].node_mean for tree in forest.trees) / len(forest.trees)
    return _with_leaves(requests, forest, leaf_stats, fields).select(
        "request_id",
        F.lit(base).alias("base"),
        *(
            _mean_over_trees(forest, "{leaf}." + name).alias(
                _CONTRIBUTION_COLUMNS[name]
            )
            for name in FEATURES
        ),
        _mean_over_trees(forest, "{leaf}.mean").alias("estimate"),
    )


def estimate_uncertainty(requests: DataFrame, forest: Forest) -> DataFrame:
    """Return each valid request's estimate, range of tree predictions and minimum leaf support.

    `spread` is the standard deviation of the leaves' combined training temperatures: the square
    root of the within-leaf variance plus the between-leaf variance.
    """
    leaf_stats = [leaf._asdict() for leaf in forest.leaves()]
    fields = "node_rows bigint, node_mean double, node_variance double"
    within_variance = _mean_over_trees(forest, "{leaf}.node_variance")
    between_variance = _mean_over_trees(
        forest, "({leaf}.node_mean - estimate) * ({leaf}.node_mean - estimate)"
    )
    return (
        _with_leaves(requests, forest, leaf_stats, fields)
        .withColumn("estimate", _mean_over_trees(forest, "{leaf}.node_mean"))
        .select(
            "request_id",
            "estimate",
            F.array_min("leaves.node_mean").alias("lowest_tree"),
            F.array_max("leaves.node_mean").alias("highest_tree"),
            F.sqrt(within_variance + between_variance).alias("spread"),
            F.array_min("leaves.node_rows").alias("least_support"),
        )
    )


def _feature_contributions(path: Sequence[Node]) -> dict[str, float]:
    contributions = dict.fromkeys(FEATURES, 0.0)
    for parent, child in itertools.pairwise(path):
        contributions[parent.feature] += child.node_mean - parent.node_mean
    return contributions


def _with_leaves(
    requests: DataFrame, forest: Forest, leaf_stats: Sequence[Mapping], fields: str
) -> DataFrame:
    """Return valid requests with `leaves`, the `leaf_stats` of the leaf reached in each tree."""
    lookup = constant(leaf_stats, f"array<struct<{fields}>>")
    leaves = F.transform(forest.leaf_indexes(), lambda index: lookup[index])
    valid_df = cast_requests(requests.filter(all_finite(FEATURES)))
    return valid_df.select("request_id", leaves.alias("leaves"))


def _mean_over_trees(forest: Forest, sql_template: str) -> Column:
    """Average a SQL expression over all trees, substituting the leaf reached for `{leaf}`."""
    terms = (sql_template.format(leaf=f"leaves[{i}]") for i in range(len(forest.trees)))
    return F.expr(f"{sum_sql(terms)} / {len(forest.trees)}")

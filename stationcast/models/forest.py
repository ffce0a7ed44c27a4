"""A fitted forest stored as a table of nodes and scored with a native Spark SQL expression."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql_text import double_sql, quoted, sum_sql
from stationcast.schema import FEATURES

ROOT = 1

# Whole-stage code generation would put all trees into one Java method, too long for the JIT
# compiler, making scoring five times slower. A projection containing a lambda is instead compiled
# separately into small methods. This expression adds such a lambda and evaluates to 0.
_CODEGEN_SPLIT_ZERO = "aggregate(array(), 0, (total, item) -> total)"


class Node(NamedTuple):
    """A tree node with the count, mean and variance of the training labels that reached it.

    Leaves have no feature. An internal node n routes values less than or equal to its threshold
    to child 2n and greater values to child 2n + 1.
    """

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float | None
    node_rows: int
    node_mean: float
    node_variance: float


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class Forest:
    """An ensemble of equally weighted regression trees, each mapping node numbers to nodes."""

    trees: Sequence[Tree]
    model_id: int | None = None

    @classmethod
    def from_nodes(
        cls, nodes: Iterable[Sequence], model_id: int | None = None
    ) -> Forest:
        """Build a forest from unordered nodes whose values follow the field order of `Node`."""
        trees: dict[int, dict[int, Node]] = {}
        for node in map(Node._make, nodes):
            trees.setdefault(node.tree_no, {})[node.node_no] = node
        return cls([trees[tree_no] for tree_no in sorted(trees)], model_id)

    def nodes(self) -> list[Node]:
        """Return all nodes, ordered by tree and then by node number."""
        return [tree[node_no] for tree in self.trees for node_no in sorted(tree)]

    def leaves(self) -> list[Node]:
        """Return all leaves, in the same order as `nodes`."""
        return [node for node in self.nodes() if node.feature is None]

    def path_to(self, node: Node) -> list[Node]:
        """Return the decision path from the root to `node`, inclusive."""
        tree = next(tree for tree in self.trees if tree[ROOT].tree_no == node.tree_no)
        return [
            tree[node.node_no >> shift]
            for shift in reversed(range(node.node_no.bit_length()))
        ]

    def down_to(self, depth: int) -> Forest:
        """Return a new forest with every tree truncated to `depth`."""
        return Forest.from_nodes(
            (
                node
                if node.node_no < 2**depth
                else node._replace(feature=None, threshold=None)
            )
            for node in self.nodes()
            if node.node_no < 2 ** (depth + 1)
        )

    def estimate(self) -> Column:
        """Return the mean prediction across trees. Feature columns must be finite."""
        tree_exprs = (
            _tree_to_sql(tree, lambda leaf: double_sql(leaf.node_mean))
            for tree in self.trees
        )
        return F.expr(
            f"({sum_sql(tree_exprs)} + {_CODEGEN_SPLIT_ZERO}) / {len(self.trees)}"
        )

    def leaf_indexes(self) -> Column:
        """Return an array column with the index in `leaves` of the leaf reached in each tree."""
        index_by_leaf = {leaf: str(index) for index, leaf in enumerate(self.leaves())}
        tree_exprs = (
            _tree_to_sql(tree, index_by_leaf.__getitem__) for tree in self.trees
        )
        return F.expr(f"array({', '.join(tree_exprs)} + {_CODEGEN_SPLIT_ZERO})")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, like a Spark ML model."""
        return df.withColumn("prediction", self.estimate())

    def thresholds(self, feature: str) -> list[float]:
        """Return the distinct split thresholds for `feature` in ascending order."""
        return sorted(
            {node.threshold for node in self.nodes() if node.feature == feature}
        )

    def importances(self, features: Sequence[str] = FEATURES) -> dict[str, float]:
        """Return each feature's fraction of variance reduction, averaged over trees with splits."""
        scores = dict.fromkeys(features, 0.0)
        for tree in self.trees:
            gains = [
                (node.feature, _split_gain(tree, node))
                for node in tree.values()
                if node.feature
            ]
            tree_gain = sum(gain for _, gain in gains)
            for feature, gain in gains:
                scores[feature] += gain / tree_gain if tree_gain else 0.0
        total = sum(scores.values())
        return {
            feature: score / total if total else 0.0
            for feature, score in scores.items()
        }


def _tree_to_sql(
    tree: Tree, leaf_sql: Callable[[Node], str], node_no: int = ROOT
) -> str:
    """Render the subtree rooted at `node_no` as nested SQL `if` expressions."""
    node = tree[node_no]
    if node.feature is None:
        return leaf_sql(node)
    left, right = (_tree_to_sql(tree, leaf_sql, 2 * node_no + side) for side in (0, 1))
    return (
        f"if({quoted(node.feature)} <= {double_sql(node.threshold)}, {left}, {right})"
    )


def _split_gain(tree: Tree, node: Node) -> float:
    """Return the reduction in the sum of squared errors from splitting `node`."""
    children = (tree[2 * node.node_no + side] for side in (0, 1))
    return sum(
        child.node_rows * (child.node_mean - node.node_mean) ** 2 for child in children
    )

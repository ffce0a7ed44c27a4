"""Level-wise, histogram-based training of a random forest regressor.

A Spark ML fit runs a dozen cluster-wide jobs, which suits one large model but not thousands. This
module trains the same kind of model: Poisson bootstrap sampling, a random third of the features
per node, and the best of up to 31 candidate thresholds per feature, computed from a sample.

Rows contribute only through the histograms from `tally`. Bootstrap weights are hashed from row
keys and label sums are exact, so per-shard histograms always add up to identical totals and the
forest does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.models.forest import ROOT, Node
from stationcast.schema import FEATURES

BINS = 32

# Approximate number of rows sampled to compute split thresholds, as in Spark ML.
THRESHOLD_SAMPLE_ROWS = 10_000

# Histogram statistics: the weight, then the coarse and fine parts of the label and its square.
SUM_COLUMNS = ("weight", "label", "label_rest", "square", "square_rest")

_FEATURES_PER_NODE = math.ceil(len(FEATURES) / 3)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])

# Multiples of this step below 1 sum exactly, in any order, for up to eight billion rows.
_QUANTIZATION_STEP = 2.0**-20

# A split must reduce the squared error of the scaled labels by more than rounding error.
_MIN_GAIN = 1e-18


class ForestBuilder:
    """Training state: the completed levels of all trees and the frontier of nodes left to split.

    Each row has a uniform random draw between 0 and 1. `min_draw` is the minimum over all rows.
    """

    def __init__(
        self,
        sample: np.ndarray,
        label_range: tuple[float, float],
        min_draw: float,
        hyperparams: tuple[int, int, int],
    ) -> None:
        self._num_trees, self._max_depth, seed = hyperparams
        self._random = np.random.default_rng(seed)
        self._scramblers = (
            self._random.integers(2**63, size=self._num_trees, dtype=np.uint64) | 1
        )
        self._thresholds = np.array([_thresholds(column) for column in sample.T])
        self._low = label_range[0]
        self._span = np.ptp(label_range) or 1.0
        self._least_draw = min_draw
        self._gains = np.zeros((self._num_trees, len(FEATURES)))
        self._nodes: list[tuple[np.ndarray, ...]] = []
        self._splits: list[tuple[np.ndarray, np.ndarray]] = []
        self._open(np.arange(self._num_trees), np.full(self._num_trees, ROOT))

    @property
    def is_grown(self) -> bool:
        return not len(self._tree_no)

    def tally(
        self, features: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        """Compute histograms of `SUM_COLUMNS` by frontier node, candidate feature and bin."""
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._thresholds, features.T)]
        )
        tree_draws = (
            np.outer(self._scramblers, (draws * 2.0**53).astype(np.uint64)) / 2.0**64
        )
        # Include the minimum-draw row in every tree so that none is empty, even for tiny stations.
        weights = np.maximum(
            np.searchsorted(_POISSON_CDF, tree_draws), draws == self._least_draw
        )
        node_idx, row_idx = np.nonzero(weights)
        weight = weights[node_idx, row_idx]
        for feature_idx, split_bin in self._splits:
            is_active = feature_idx[node_idx] >= 0
            node_idx, row_idx, weight = (
                node_idx[is_active],
                row_idx[is_active],
                weight[is_active],
            )
            goes_right = bins[row_idx, feature_idx[node_idx]] > split_bin[node_idx]
            node_idx = 2 * (np.cumsum(feature_idx >= 0) - 1)[node_idx] + goes_right

        scaled = (labels - self._low) / self._span
        stats = (
            np.ones_like(scaled),
            *_quantize_coarse_and_fine(scaled),
            *_quantize_coarse_and_fine(scaled**2),
        )
        weighted_stats = [weight * stat[row_idx] for stat in stats]
        histograms = np.zeros((len(SUM_COLUMNS), self._tried.size * BINS))
        for i, candidates in enumerate(self._tried.T):
            flat_idx = (node_idx * _FEATURES_PER_NODE + i) * BINS + bins[
                row_idx, candidates[node_idx]
            ]
            histograms += [
                np.bincount(flat_idx, stat, histograms.shape[1])
                for stat in weighted_stats
            ]
        return histograms

    def grow(self, histograms: np.ndarray) -> None:
        """Split each frontier node or make it a leaf, given the `tally` histograms of all rows."""
        cumulative = histograms.reshape(
            len(SUM_COLUMNS), -1, _FEATURES_PER_NODE, BINS
        ).cumsum(axis=3)
        left = np.stack(
            [
                cumulative[0],
                cumulative[1] + cumulative[2],
                cumulative[3] + cumulative[4],
            ]
        )
        left = left.reshape(3, len(self._tree_no), -1)
        parent = left[:, :, -1:]
        left_residual_sum = left[1] - left[0] * parent[1] / parent[0]
        balance = left[0] * (1 - left[0] / parent[0])
        gains = np.divide(
            left_residual_sum**2,
            balance,
            out=np.zeros_like(left_residual_sum),
            where=balance > 0,
        )

        node_idx = np.arange(len(gains))
        best = gains.argmax(axis=1)
        should_split = (gains[node_idx, best] > _MIN_GAIN * parent[0, :, 0]) & (
            self._max_depth > 0
        )
        feature_idx = np.where(should_split, self._tried[node_idx, best // BINS], -1)
        split_bin = best % BINS
        np.add.at(
            self._gains,
            (self._tree_no, feature_idx),
            gains[node_idx, best] * should_split,
        )
        self._splits.append((feature_idx, split_bin))
        self._close(
            feature_idx, self._thresholds[feature_idx, split_bin], parent[:, :, 0]
        )

        if len(self._splits) == self._max_depth:
            child_sums = np.stack(
                [left[:, node_idx, best], (parent - left)[:, node_idx, best]], axis=2
            )
            no_split = np.full(len(self._tree_no), -1)
            self._close(no_split, no_split, child_sums[:, should_split].reshape(3, -1))

    def nodes(self) -> pa.StructArray:
        """Return the trained forest's nodes as structs with the fields of `Node`."""
        tree_no, node_no, feature_idx, threshold, counts, label_sums, square_sums = map(
            np.hstack, zip(*self._nodes)
        )
        mean = label_sums / counts
        fields = [
            tree_no.astype(np.int32),
            node_no.astype(np.int32),
            pa.array(FEATURES).take(pa.array(feature_idx, mask=feature_idx < 0)),
            pa.array(threshold, mask=feature_idx < 0),
            counts.astype(np.int64),
            self._low + self._span * mean,
            self._span**2 * np.maximum(square_sums / counts - mean**2, 0),
        ]
        return pa.StructArray.from_arrays(fields, Node._fields)

    def top_feature(self) -> str | None:
        """Return the feature with the highest gain importance, or None if no tree has a split."""
        tree_gains = self._gains[self._gains.any(axis=1)]
        importances = (tree_gains / tree_gains.sum(axis=1, keepdims=True)).sum(axis=0)
        return FEATURES[importances.argmax()] if importances.any() else None

    def _close(
        self, feature_idx: np.ndarray, threshold: np.ndarray, sums: np.ndarray
    ) -> None:
        """Finalize the frontier nodes and make their children the new frontier."""
        self._nodes.append(
            (self._tree_no, self._node_no, feature_idx, threshold, *sums)
        )
        children = (2 * self._node_no[feature_idx >= 0, None] + [0, 1]).ravel()
        self._open(np.repeat(self._tree_no[feature_idx >= 0], 2), children)

    def _open(self, tree_no: np.ndarray, node_no: np.ndarray) -> None:
        """Set the frontier and sample candidate features per node, preferring non-constant ones."""
        self._tree_no, self._node_no = tree_no, node_no
        is_constant = np.isinf(self._thresholds[:, 0])
        shuffled = np.argsort(
            self._random.random((len(tree_no), len(FEATURES))) + is_constant
        )
        self._tried = shuffled[:, :_FEATURES_PER_NODE]


def predict(nodes: pa.StructArray, features: np.ndarray) -> np.ndarray:
    """Return the forest's prediction for each row of `features`."""
    tree_no = nodes.field("tree_no").to_numpy()
    node_no = nodes.field("node_no").to_numpy()
    # Sort in breadth-first order: all roots first, then the children of each split in pairs.
    nodes = nodes.take(np.lexsort((node_no, tree_no, np.frexp(node_no)[1])))
    feature_idx = (
        pc.index_in(nodes.field("feature"), pa.array(FEATURES)).fill_null(-1).to_numpy()
    )
    threshold = nodes.field("threshold").fill_null(np.inf).to_numpy()
    num_trees = np.count_nonzero(node_no == ROOT)
    left_child = np.where(
        feature_idx >= 0,
        num_trees + 2 * (np.cumsum(feature_idx >= 0) - 1),
        np.arange(len(feature_idx)),
    )

    node_idx = np.tile(np.arange(num_trees), (len(features), 1))
    while (feature_idx[node_idx] >= 0).any():
        node_idx = left_child[node_idx] + (
            np.take_along_axis(features, feature_idx[node_idx], axis=1)
            > threshold[node_idx]
        )
    return nodes.field("node_mean").to_numpy()[node_idx].mean(axis=1)


def _thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, downsampled to quantiles and padded with infinity.

    Each value's count is capped at one bin's worth, so that a dominant value such as zero
    precipitation does not use up the bins.
    """
    values, counts = np.unique(column + 0.0, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > BINS:
        cum_counts = np.cumsum(np.minimum(counts, len(column) / BINS))
        quantile_idx = np.searchsorted(
            cum_counts, np.arange(1, BINS) * cum_counts[-1] / BINS
        )
        midpoints = np.unique(midpoints.take(quantile_idx, mode="clip"))
    return np.concatenate([midpoints, np.full(BINS - len(midpoints), np.inf)])


def _quantize_coarse_and_fine(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    coarse = np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    return (
        coarse,
        np.round((values - coarse) / _QUANTIZATION_STEP**2) * _QUANTIZATION_STEP**2,
    )

"""Slow, obvious versions of what the library computes, in pandas."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stationcast.models.forest import Forest, Tree
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS
from tests.made_up import read_pandas_table


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """A result in pandas, with its times in UTC."""
    return df.toArrow().to_pandas()


def rms(errors) -> float:
    """The root mean square."""
    return float(np.sqrt(np.mean(np.square(errors))))


def pooled_rmse(table: pd.DataFrame, column: str) -> float:
    """The root mean square over all test rows of a table with one such error per group."""
    return float(np.sqrt(np.average(table[column] ** 2, weights=table.test_rows)))


def hash_bucket(purpose: str, keys: pd.Series, buckets: int) -> pd.Series:
    """The bucket that each key hashes to."""
    digests = keys.map(
        lambda key: hashlib.md5(f"{purpose}:42:{key}".encode()).hexdigest()
    )
    return digests.map(lambda digest: int(digest[:8], 16) % buckets)


def complete_observations(tables_dir: str) -> pd.DataFrame:
    """The observations with six finite model columns, marked `held_out` or not."""
    rows = read_pandas_table(tables_dir, "observations")
    rows = rows[np.isfinite(rows[list(MODEL_COLUMNS)]).all(axis=1)]
    return rows.assign(held_out=hash_bucket("split", rows.obs_id, 100) >= 80)


def measured_observations(tables_dir: str) -> pd.DataFrame:
    """The observations with four real measurements."""
    rows = read_pandas_table(tables_dir, "observations")
    values = rows[list(MEASUREMENTS)]
    return rows[(np.isfinite(values) & (values != -9999)).all(axis=1)]


def usable_scores(tables_dir: str) -> pd.DataFrame:
    """The finite hold-out scores with their `residual`."""
    rows = read_pandas_table(tables_dir, "holdout_scores")
    rows = rows[np.isfinite(rows.temperature) & np.isfinite(rows.prediction)]
    return rows.assign(residual=rows.temperature - rows.prediction)


def predict(forest: Forest, rows: pd.DataFrame, max_depth: int = 30) -> np.ndarray:
    """The forest's estimates, going no deeper than `max_depth`."""

    def descend(tree: Tree, node_no: int) -> np.ndarray:
        node = tree[node_no]
        if node.feature is None or node_no >= 2**max_depth:
            return np.full(len(rows), node.node_mean)
        goes_left = rows[node.feature].to_numpy() <= node.threshold
        return np.where(
            goes_left, descend(tree, 2 * node_no), descend(tree, 2 * node_no + 1)
        )

    return np.mean([descend(tree, 1) for tree in forest.trees], axis=0)

"""Separate each station's persistent bias from network-wide day effects.

Per run, the biases and day effects minimise the sum of squares of `residual - bias - effect` plus
a ridge penalty. Given the effects, each station's bias has a closed form. Substituting it leaves
one equation per day, regardless of the number of stations:

    (day_rows + penalty) * effect - coupling @ effect = daily residual after removing station bias

Stations contribute to `coupling` independently, so the system is built in one pass and solved
directly. Runs with too many days for that use conjugate gradients, with one pass per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.execution import cached, materialize, register_package_by_value
from stationcast.functions.clock import epoch_day
from stationcast.operators.diagnostics import with_residuals
from stationcast.operators.joins import lookup_join
from stationcast.sources.tables import create_typed_df

PENALTY = 10.0

# At this many days, the system matrix takes 32 MB.
MAX_DIRECT_DAYS = 2000

# Stations are grouped so that a group's station-by-day matrix has about this many entries.
MATRIX_CELLS_PER_TASK = 4_000_000

_EFFECT_TOLERANCE = 1e-4
_MAX_GRADIENT_STEPS = 1000
_TERM_SCHEMA = "run_id bigint, day int, other_day int, weight double, target double"
_EFFECT_SCHEMA = "run_id bigint, day int, effect double"


def station_biases(
    scores: DataFrame, penalty: float = PENALTY, max_direct_days: int = MAX_DIRECT_DAYS
) -> DataFrame:
    """Return the row count `n`, unadjusted `mean_residual` and `station_bias` per run and station."""
    cells = materialize(
        with_residuals(scores)
        .where(F.isnotnull("obs_ts"))
        .groupBy("run_id", "station_id", epoch_day("obs_ts").alias("day"))
        .agg(F.count("*").alias("rows"), F.sum("residual").alias("error"))
    )
    day_count = F.count_distinct("day")
    station_count = F.approx_count_distinct("station_id")
    runs = (
        cells.groupBy("run_id")
        .agg(day_count.alias("days"), station_count.alias("stations"))
        .collect()
    )

    direct_runs = [run for run in runs if run.days <= max_direct_days]
    iterative_run_ids = [run.run_id for run in runs if run.days > max_direct_days]
    max_matrix_size = max((run.days * run.stations for run in direct_runs), default=1)
    num_groups = math.ceil(max_matrix_size / MATRIX_CELLS_PER_TASK)
    effects = _solve_directly(
        cells.where(~F.col("run_id").isin(iterative_run_ids)), num_groups, penalty
    )
    for run_id in iterative_run_ids:
        effects = effects.unionByName(_solve_iteratively(cells, run_id, penalty))

    return (
        lookup_join(
            cells, effects, ["run_id", "day"], lookup_rows=sum(run.days for run in runs)
        )
        .groupBy("run_id", "station_id")
        .agg(
            F.sum("rows").alias("n"),
            (F.sum("error") / F.sum("rows")).alias("mean_residual"),
            F.expr(
                f"sum(error - rows * effect) / (sum(rows) + {penalty}D) AS station_bias"
            ),
        )
    )


def _solve_directly(cells: DataFrame, num_groups: int, penalty: float) -> DataFrame:
    register_package_by_value()
    return (
        cells.withColumn("group", F.pmod(F.xxhash64("station_id"), num_groups))
        .groupBy("run_id", "group")
        .applyInPandas(
            lambda group: _compute_system_terms(group, penalty), _TERM_SCHEMA
        )
        .groupBy("run_id", "day", "other_day")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .groupBy("run_id")
        .applyInPandas(lambda terms: _solve_system(terms, penalty), _EFFECT_SCHEMA)
    )


def _compute_system_terms(cells: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Compute a station group's contribution to the system's upper triangle and right-hand side."""
    stations, station_idx = np.unique(cells["station_id"], return_inverse=True)
    days, day_idx = np.unique(cells["day"], return_inverse=True)
    counts = np.zeros((len(stations), len(days)))
    counts[station_idx, day_idx] = cells["rows"]
    shrinkage_weights = counts / (counts.sum(axis=1, keepdims=True) + penalty)
    matrix = np.diag(counts.sum(axis=0)) - shrinkage_weights.T @ counts
    target = np.bincount(day_idx, cells["error"]) - shrinkage_weights.T @ np.bincount(
        station_idx, cells["error"]
    )
    row_idx, col_idx = np.nonzero(np.triu(matrix))
    return pd.DataFrame(
        {
            "run_id": cells["run_id"].iloc[0],
            "day": days[row_idx],
            "other_day": days[col_idx],
            "weight": matrix[row_idx, col_idx],
            "target": np.where(row_idx == col_idx, target[row_idx], 0.0),
        }
    )


def _solve_system(terms: pd.DataFrame, penalty: float) -> pd.DataFrame:
    days, row_idx = np.unique(terms["day"], return_inverse=True)
    col_idx = np.searchsorted(days, terms["other_day"])
    matrix = np.zeros((len(days), len(days)))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = terms["weight"]
    target = np.bincount(row_idx, terms["target"])
    effects = np.linalg.solve(matrix + penalty * np.eye(len(days)), target)
    return pd.DataFrame(
        {"run_id": terms["run_id"].iloc[0], "day": days, "effect": effects}
    )


def _solve_iteratively(cells: DataFrame, run_id: int, penalty: float) -> DataFrame:
    """Solve one run's system matrix-free. Only one row per day is collected to the driver."""
    with cached(
        cells.where(F.col("run_id") == run_id).repartition("station_id")
    ) as run_cells:
        daily_totals = _daily_residuals(run_cells, F.col("error"), penalty)

        def create_effects_df(effects: np.ndarray) -> DataFrame:
            records = (
                (run_id, day, effect)
                for day, effect in zip(daily_totals["day"], effects)
            )
            return create_typed_df(cells.sparkSession, records, _EFFECT_SCHEMA)

        def matvec(effects: np.ndarray) -> np.ndarray:
            joined_df = lookup_join(
                run_cells,
                create_effects_df(effects),
                ["run_id", "day"],
                lookup_rows=len(daily_totals),
            )
            per_day = _daily_residuals(
                joined_df, F.col("rows") * F.col("effect"), penalty
            )
            return per_day["unexplained"].to_numpy() + penalty * effects

        # The matrix is diagonally dominant by a margin of at least the penalty, so the error in
        # any effect is bounded by the largest absolute solver residual divided by the penalty.
        solution = _conjugate_gradients(
            matvec,
            target=daily_totals["unexplained"].to_numpy(),
            scale=daily_totals["rows"].to_numpy() + penalty,
            tolerance=_EFFECT_TOLERANCE * penalty,
        )
        return create_effects_df(solution)


def _daily_residuals(cells: DataFrame, value: Column, penalty: float) -> pd.DataFrame:
    """Sum `rows` and the `unexplained` part of `value` per `day`, after removing station bias.

    A station has one cell per day, so each window partition is bounded by the number of days.
    """
    station_window = Window.partitionBy("station_id")
    bias = F.sum(value).over(station_window) / (
        F.sum("rows").over(station_window) + penalty
    )
    per_day = (
        cells.withColumn("unexplained", value - F.col("rows") * bias)
        .groupBy("day")
        .agg(F.sum("rows").alias("rows"), F.sum("unexplained").alias("unexplained"))
    )
    return per_day.toArrow().sort_by("day").to_pandas()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve `matvec(x) = target`, preconditioned by the approximate diagonal `scale`."""
    solution = np.zeros(len(target))
    residual = target
    direction = target / scale
    rho = residual @ direction
    for _ in range(_MAX_GRADIENT_STEPS):
        if np.abs(residual).max() <= tolerance:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_rho = rho
        rho = residual @ (residual / scale)
        direction = residual / scale + rho / previous_rho * direction
    raise RuntimeError(f"The day effects did not settle in {_MAX_GRADIENT_STEPS} steps")

"""Sensitivity analysis: how predictions over the archive change when one feature is replaced.

A forest's prediction depends only on which interval between split thresholds each feature falls in.
The archive is therefore pre-aggregated into cells (one interval per feature), whose number is
bounded by the forest regardless of archive size. Each replacement is then scored once per cell
rather than once per row, and the results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize, get_target_parallelism
from stationcast.functions.metrics import squared
from stationcast.functions.sql_text import step_function
from stationcast.functions.values import all_finite
from stationcast.models.forest import Forest
from stationcast.models.training import complete_rows
from stationcast.schema import FEATURES, FILL_DEFAULTS, LABEL, REQUEST_DOMAINS
from stationcast.sources.tables import create_typed_df

# Sentinel feature name for the baseline scenario, in which no feature is replaced.
UNCHANGED = "none"

# Grid spacing for each feature's partial dependence curve.
GRID_STEPS = {
    "precipitation": 5,
    "pressure": 15,
    "humidity": 10,
    "hour_utc": 1,
    "month_utc": 1,
}

Scenarios = Mapping[str, Sequence[float]]

_CELL_SUM_COLUMNS = ("rows", "label_sum", "label_squares")


def partial_dependence(observations: DataFrame, forest: Forest) -> DataFrame:
    """Compute the mean prediction as each feature varies over its allowed range."""
    grid = {
        name: range(domain.low, domain.high + 1, GRID_STEPS[name])
        for name, domain in REQUEST_DOMAINS.items()
    }
    metrics = evaluate_scenarios(
        _aggregate_by_cell(observations.filter(all_finite(FEATURES)), forest),
        forest,
        grid,
    )
    return metrics.select(
        "feature", F.col("value").alias("grid_value"), "n", "mean_estimate"
    )


def default_fill_errors(observations: DataFrame, forest: Forest) -> DataFrame:
    """Compute bias and RMSE for the baseline and with each feature in turn set to its default."""
    defaults = {UNCHANGED: [0], **{name: [FILL_DEFAULTS[name]] for name in FEATURES}}
    metrics = evaluate_scenarios(
        _aggregate_by_cell(complete_rows(observations), forest), forest, defaults
    )
    return metrics.select(F.col("feature").alias("filled_feature"), "n", "bias", "rmse")


def shuffled_errors(observations: DataFrame, forest: Forest) -> DataFrame:
    """Compute permutation importance: the RMSE with each feature permuted across all rows.

    The squared error is the exact mean over all permutations. Every cell is scored with each
    interval of the feature, weighted by the interval's row count, so no sampling is involved.
    """
    cells = materialize(_aggregate_by_cell(complete_rows(observations), forest))
    intervals = {name: _interval_upper_bounds(forest, name) for name in FEATURES}
    metrics = evaluate_scenarios(cells, forest, {UNCHANGED: [0], **intervals})
    weights = (
        cells.withColumn(UNCHANGED, F.lit(0.0))
        .unpivot("rows", [UNCHANGED, *FEATURES], "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("rows").alias("weight"))
    )
    mse_by_feature = (
        metrics.join(weights, ["feature", "value"])
        .groupBy("n")
        .pivot("feature", [UNCHANGED, *FEATURES])
        .agg(F.sum(F.col("weight") * squared("rmse") / F.col("n")))
        .unpivot(["n", UNCHANGED], list(FEATURES), "feature", "shuffled")
    )
    base_rmse = F.sqrt(UNCHANGED)
    shuffled_rmse = F.sqrt("shuffled")
    return mse_by_feature.select(
        "feature",
        "n",
        base_rmse.alias("base_rmse"),
        shuffled_rmse.alias("shuffled_rmse"),
        (shuffled_rmse - base_rmse).alias("rmse_increase"),
    )


def evaluate_scenarios(
    cells: DataFrame, forest: Forest, scenarios: Scenarios
) -> DataFrame:
    """Return row count `n`, `mean_estimate`, `bias` and `rmse` per replaced `feature` and `value`."""
    spark = cells.sparkSession
    records = [
        (name, float(value)) for name, values in scenarios.items() for value in values
    ]
    replacements = create_typed_df(spark, records, "feature string, value double")

    # Merge cells that differ only in the replaced feature.
    masked_features = [
        F.when(F.col("feature") != name, F.col(name)).alias(name) for name in FEATURES
    ]
    merged_cells = (
        cells.withColumn("feature", F.explode(F.lit(list(scenarios))))
        .groupBy("feature", *masked_features)
        .agg(*(F.sum(name).alias(name) for name in _CELL_SUM_COLUMNS))
        .repartition(get_target_parallelism(spark), *FEATURES)
    )
    # Safe to broadcast: `replacements` and `metrics` have one row per replacement at any data size.
    scenario_cells = merged_cells.join(
        F.broadcast(replacements), "feature"
    ).withColumns({name: F.coalesce(name, "value") for name in FEATURES})
    squared_error = (
        "label_squares - 2 * prediction * label_sum + rows * prediction * prediction"
    )
    metrics = (
        forest.transform(scenario_cells)
        .groupBy("feature", "value")
        .agg(
            F.sum("rows").alias("n"),
            F.expr("sum(rows * prediction) / sum(rows) AS mean_estimate"),
            F.expr("sum(label_sum - rows * prediction) / sum(rows) AS bias"),
            F.expr(f"sqrt(greatest(sum({squared_error}), 0) / sum(rows)) AS rmse"),
        )
    )
    return replacements.join(F.broadcast(metrics), ["feature", "value"], "left").fillna(
        0, ["n"]
    )


def _aggregate_by_cell(df: DataFrame, forest: Forest) -> DataFrame:
    """Aggregate rows by cell, binning each feature to the upper bound of its interval."""
    intervals = {name: _interval_upper_bounds(forest, name) for name in FEATURES}
    bin_columns = [
        step_function(name, bounds[:-1], bounds).alias(name)
        for name, bounds in intervals.items()
    ]
    aggregates = (F.count("*"), F.sum(LABEL), F.sum(squared(LABEL)))
    return df.groupBy(*bin_columns).agg(
        *(expr.alias(name) for expr, name in zip(aggregates, _CELL_SUM_COLUMNS))
    )


def _interval_upper_bounds(forest: Forest, feature: str) -> list[float]:
    return sorted({*forest.thresholds(feature), math.inf})

"""Batch scoring of the observation archive with saved forests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.metrics import residual, rmse
from stationcast.functions.values import (
    all_finite,
    all_valid_measurements,
    finite_or_null,
    is_valid_measurement,
)
from stationcast.models.forest import Forest
from stationcast.models.training import complete_rows
from stationcast.operators.joins import lookup_join
from stationcast.schema import FEATURES, LABEL


def score_observations(observations: DataFrame, forest: Forest) -> DataFrame:
    """Score observations with finite features, adding the residual for labelled rows."""
    return forest.transform(observations.filter(all_finite(FEATURES))).select(
        "obs_id",
        "station_id",
        F.lit(forest.model_id).cast("bigint").alias("model_id"),
        "prediction",
        residual(finite_or_null(LABEL)).alias("residual"),
    )


def select_best_forest_per_station(
    observations: DataFrame, forests: Sequence[Forest]
) -> DataFrame:
    """Return the lowest-RMSE forest for each station, along with the RMSE of `forests[0]`.

    All forests are scored in a single pass, with one column per forest.
    """
    if not forests:
        raise LookupError("No forest has been saved")
    error_cols = {
        f"error_{i}": residual(LABEL, forest.estimate())
        for i, forest in enumerate(forests)
    }
    results = [
        F.struct(
            rmse(name).alias("rmse"),
            F.lit(forest.model_id).cast("bigint").alias("model_id"),
        )
        for name, forest in zip(error_cols, forests)
    ]
    best = F.array_min("results")
    return (
        complete_rows(observations)
        .withColumns(error_cols)
        .groupBy("station_id")
        .agg(F.count("*").alias("n"), F.array(*results).alias("results"))
        .select(
            "station_id",
            "n",
            best["model_id"].alias("best_model_id"),
            best["rmse"].alias("best_rmse"),
            F.col("results")[0]["rmse"].alias("newest_rmse"),
        )
    )


def estimate_missing_labels(observations: DataFrame, forest: Forest) -> DataFrame:
    """Impute missing temperatures as the forest's prediction plus the station's mean residual."""
    valid_df = observations.filter(all_valid_measurements(FEATURES))
    has_label = is_valid_measurement(LABEL).eqNullSafe(True)
    corrections = (
        forest.transform(valid_df.filter(has_label))
        .groupBy("station_id")
        .agg(F.count("*").alias("labelled_rows"), F.avg(residual()).alias("correction"))
    )
    unlabelled_df = valid_df.filter(~has_label).select(
        "obs_id", "station_id", *FEATURES
    )
    return forest.transform(
        lookup_join(unlabelled_df, corrections, ["station_id"], "left")
    ).select(
        "obs_id",
        "station_id",
        F.col("prediction").alias("forest_estimate"),
        F.zeroifnull("labelled_rows").alias("labelled_rows"),
        (F.col("prediction") + F.zeroifnull("correction")).alias("filled_temperature"),
    )

"""Fixed-horizon forecasting of station temperature from current conditions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.functions.clock import hour_start
from stationcast.models.training import complete_rows, score_table, train_forest
from stationcast.operators.hourly import (
    block_window,
    get_latest_per_hour,
    split_into_time_blocks,
)
from stationcast.schema import FEATURES, LABEL, MODEL_COLUMNS

TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
FORECAST_FEATURES = ("origin_temperature", *FEATURES)


def build_forecast_examples(observations: DataFrame, horizon_hours: int) -> DataFrame:
    """Pair each complete hourly row's `FORECAST_FEATURES` with `temperature` at `target_hour`."""
    hourly_df = complete_rows(get_latest_per_hour(observations, MODEL_COLUMNS))
    target_window = block_window().rangeBetween(horizon_hours, horizon_hours)
    examples = split_into_time_blocks(hourly_df, look_ahead=horizon_hours).select(
        "station_id",
        hour_start(F.col("hour_no") + horizon_hours).alias("target_hour"),
        F.max(LABEL).over(target_window).alias(LABEL),
        F.col(LABEL).alias("origin_temperature"),
        *FEATURES,
        "is_own",
    )
    return examples.filter(F.col("is_own") & F.isnotnull(LABEL)).drop("is_own")


def forecast_ahead(
    observations: DataFrame,
    horizon_hours: int = 24,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on targets before `training_cutoff` and forecast the rest; null if no training data."""
    examples = materialize(build_forecast_examples(observations, horizon_hours))
    is_before_cutoff = F.col("target_hour") < training_cutoff
    train_df = examples.filter(is_before_cutoff)
    test_df = examples.filter(~is_before_cutoff)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored_df = score_table(train_forest(train_df, FORECAST_FEATURES), test_df)
    return scored_df.drop(*FEATURES).withColumnRenamed("prediction", "forecast")

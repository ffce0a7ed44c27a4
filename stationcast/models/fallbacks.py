"""Two fixed-coefficient baselines used as fallbacks when the forest cannot make a prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.metrics import mae, residual, rmse
from stationcast.functions.values import all_valid_measurements
from stationcast.schema import LABEL, MEASUREMENTS, SENSOR_FEATURES

# Each baseline is a base temperature in °C plus slope * (value - neutral value) for each of
# its features.
BASE_TEMPERATURE = 25.0
SLOPES = {"precipitation": 0.1, "pressure": 0.01, "humidity": 0.05}
NEUTRAL_VALUES = {"precipitation": 0.0, "pressure": 1013.0, "humidity": 50.0}


def deviation_from_neutral(feature: str) -> Column:
    """Return the feature minus its neutral value."""
    return F.col(feature) - NEUTRAL_VALUES[feature]


def linear_estimate() -> Column:
    """Estimate temperature from precipitation, pressure and humidity, summed in that order."""
    terms = (deviation_from_neutral(name) * SLOPES[name] for name in SENSOR_FEATURES)
    return sum(terms, F.lit(BASE_TEMPERATURE))


def rain_estimate() -> Column:
    """Estimate temperature from precipitation alone."""
    return (
        BASE_TEMPERATURE
        + deviation_from_neutral("precipitation") * SLOPES["precipitation"]
    )


def linear_baseline(df: DataFrame) -> DataFrame:
    """Add `linear_estimate` as `prediction`."""
    return df.withColumn("prediction", linear_estimate())


def rain_baseline(df: DataFrame) -> DataFrame:
    """Add `rain_estimate` as `prediction`."""
    return df.withColumn("prediction", rain_estimate())


def fallback_errors(observations: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per station and baseline on rows with all measurements valid."""

    def build_metrics(method: str, estimate: Column) -> Column:
        error = residual(LABEL, estimate)
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n"),
            F.avg(error).alias("bias"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
        )

    metrics = F.array(
        build_metrics("linear", linear_estimate()),
        build_metrics("rain", rain_estimate()),
    )
    return (
        observations.filter(all_valid_measurements(MEASUREMENTS))
        .groupBy("station_id")
        .agg(metrics.alias("methods"))
        .select("station_id", F.inline("methods"))
    )

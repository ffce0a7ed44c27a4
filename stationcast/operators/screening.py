"""Data quality checks that flag observations to exclude from training and record the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.values import all_finite, all_valid_measurements
from stationcast.operators.hourly import get_latest_per_hour
from stationcast.operators.quality import with_anomaly_reason
from stationcast.schema import LABEL, MEASUREMENTS, MODEL_COLUMNS


def screen_observations(observations: DataFrame) -> DataFrame:
    """Add `fault`, the first failed check or null. Each check runs on rows that passed earlier ones.

    `incomplete`: null timestamp or non-finite model column. `replaced`: superseded by a later record
    for the same station and hour. `impossible`: contains the fault code or humidity outside 0-100.
    `suspect`: temperature spike or stuck sensor.
    """
    is_complete = F.isnotnull("obs_ts") & all_finite(MODEL_COLUMNS)
    is_valid = all_valid_measurements(MEASUREMENTS) & F.col("humidity").between(0, 100)
    # Keep invalid readings with a null temperature so they act as gaps in the time series.
    readings = observations.filter(is_complete).withColumn(
        LABEL, F.when(is_valid, F.col(LABEL))
    )
    quality_flag = F.when(F.isnull(LABEL), "impossible").when(
        F.isnotnull("reason"), "suspect"
    )
    latest_flags = with_anomaly_reason(get_latest_per_hour(readings, [LABEL])).select(
        "obs_id", quality_flag.alias("finding"), F.lit(True).alias("is_current")
    )
    fault = F.when(F.col("is_current"), F.col("finding")).when(is_complete, "replaced")
    joined = observations.join(latest_flags, "obs_id", "left")
    return joined.select(
        *observations.columns, fault.otherwise("incomplete").alias("fault")
    )

"""Daily weather aggregates per station, updated as late and corrected observations arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import (
    HOURS_PER_DAY,
    hour_of_day,
    year_month_key,
    utc_date,
)
from stationcast.functions.values import valid_measurement_or_null
from stationcast.operators.hourly import version
from stationcast.sources.upsert_table import UpsertTable
from stationcast.streaming.runner import StreamJob, adaptive_execution, start_stream

_DAY_KEY = ("station_id", "obs_date")
_DAY_SCHEMA = (
    "station_id bigint, obs_date date, hours int, min_temperature double, max_temperature double,"
    " mean_temperature double, rain_total double"
)


def daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate weather by station and day, using the latest observation for each hour.

    Streaming aggregations cannot be chained in update mode, so a single one keeps the latest
    version of all 24 hours. State per day is fixed-size, and a correction replaces its hour.
    """
    measurements = [
        valid_measurement_or_null(name).alias(name)
        for name in ("temperature", "precipitation")
    ]
    readings_df = observations.filter(F.isnotnull("obs_ts")).select(
        "station_id",
        utc_date("obs_ts").alias("obs_date"),
        hour_of_day("obs_ts").alias("hour"),
        version(measurements).alias("version"),
    )
    latest_per_hour = (
        F.expr(f"max(version) FILTER (WHERE hour = {hour})")
        for hour in range(HOURS_PER_DAY)
    )
    daily_df = readings_df.groupBy(*_DAY_KEY).agg(
        F.array_compact(F.array(*latest_per_hour)).alias("current")
    )
    temperatures = F.array_compact("current.temperature")
    return daily_df.select(
        *_DAY_KEY,
        F.size("current").alias("hours"),
        F.array_min(temperatures).alias("min_temperature"),
        F.array_max(temperatures).alias("max_temperature"),
        F.try_divide(_total(temperatures), F.size(temperatures)).alias(
            "mean_temperature"
        ),
        _total(F.array_compact("current.precipitation")).alias("rain_total"),
    )


def start_daily_weather(
    observations: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert the `daily_weather` aggregates affected by each batch into `days`."""
    spark = observations.sparkSession
    month_partition = year_month_key("obs_date")
    daily_table = UpsertTable(
        spark, f"{output_dir}/days", _DAY_SCHEMA, _DAY_KEY, month_partition
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Without AQE, each state partition writes its own small file for every month.
        with adaptive_execution(batch):
            daily_table.upsert(batch, batch_id)

    query = start_stream(daily_weather(observations), write_batch, output_dir, interval)
    return StreamJob(query, daily_table.read)


def _total(values: Column) -> Column:
    """Return the sum of an array, or null if it is empty."""
    return F.when(
        F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    )

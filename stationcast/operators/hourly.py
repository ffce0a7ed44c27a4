"""Hourly time series per station: deduplication to the latest reading, and windowing helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.clock import epoch_hour, hour_of_day, hour_start

# Hours per time block: about six weeks.
BLOCK_HOURS = 1024
BLOCK_KEY = ("station_id", "block")


def version(columns: Sequence[str | Column], id_column: str = "obs_id") -> Column:
    """Build a struct that sorts by `received_at`, then id, so its max is the latest reading."""
    return F.struct("received_at", id_column, *columns)


def get_latest_per_hour(
    readings: DataFrame, columns: Sequence[str], id_column: str = "obs_id"
) -> DataFrame:
    """Return the latest reading per station and clock hour, skipping null timestamps.

    The result has `station_id`, the hour as `obs_hour` and as the epoch hour `hour_no`, the latest
    reading's `received_at`, id and `columns`, and a `versions` count. Uses an aggregation instead
    of a window, so heavily duplicated hours are combined map-side before the shuffle.
    """
    latest = (
        readings.filter(F.isnotnull("obs_ts"))
        .groupBy(epoch_hour("obs_ts").alias("hour_no"), "station_id")
        .agg(
            F.max(version(columns, id_column)).alias("current"),
            F.count("*").alias("versions"),
        )
    )
    return latest.select(
        "station_id",
        hour_start("hour_no").alias("obs_hour"),
        "hour_no",
        "current.*",
        "versions",
    )


def split_into_time_blocks(
    hours: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Split each station's series into time blocks to bound the size of window partitions.

    Rows are replicated into neighbouring blocks to cover `look_back` and `look_ahead`. Compute
    over `block_window`, then filter on `is_own` to drop the replicas.
    """

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("hour_no") + offset) / BLOCK_HOURS)

    block_ids = F.sequence(get_block_id(-look_ahead), get_block_id(look_back))
    blocks = hours.withColumn("block", F.explode(block_ids))
    return blocks.withColumn("is_own", F.col("block") == get_block_id(0))


def block_window(*extra_keys: str) -> WindowSpec:
    """Return a window over each `split_into_time_blocks` block, ordered by hour."""
    return Window.partitionBy(*extra_keys, *BLOCK_KEY).orderBy("hour_no")


def hour_bitmask(where: Column) -> Column:
    """Aggregate a day into a bitmask where bit `h` is set if a matching `obs_ts` is in hour `h`.

    This counts distinct hours in a fixed-size buffer, without shuffling a row per hour.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("obs_ts"))
    return F.bit_or(F.when(where, hour_bit).otherwise(0))

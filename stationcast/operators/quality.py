"""Detect data quality issues and fill gaps in each station's hourly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import HOURS_PER_DAY, epoch_day, hour_start, utc_date
from stationcast.functions.values import (
    all_finite,
    all_valid_measurements,
    is_finite,
    valid_measurement_or_null,
)
from stationcast.operators.hourly import (
    BLOCK_KEY,
    block_window,
    get_latest_per_hour,
    hour_bitmask,
    split_into_time_blocks,
)
from stationcast.schema import FAULT_CODE, MEASUREMENTS, MODEL_COLUMNS

# Precipitation is excluded because it is too intermittent for linear interpolation.
SMOOTH_MEASUREMENTS = ("temperature", "pressure", "humidity")


def compute_monthly_completeness(observations: DataFrame) -> DataFrame:
    """Compute missing-value counts, complete rows and hourly coverage per station and month."""
    is_complete = all_finite(MODEL_COLUMNS)
    count_exprs = {
        "n": F.count("*"),
        **{
            f"no_{name}": F.count("*") - F.count_if(is_finite(name))
            for name in MEASUREMENTS
        },
        "fault_rows": F.count_if(F.lit(FAULT_CODE).isin(*map(F.col, MEASUREMENTS))),
        "complete_rows": F.count_if(is_complete),
    }
    daily_counts = (
        observations.filter(F.isnotnull("obs_ts"))
        .groupBy("station_id", utc_date("obs_ts").alias("day"))
        .agg(
            hour_bitmask(is_complete).alias("covered"),
            *(c.alias(name) for name, c in count_exprs.items()),
        )
    )
    hours_in_month = F.dayofmonth(F.last_day("month_start")) * HOURS_PER_DAY
    return (
        daily_counts.withColumn("month_start", F.trunc("day", "month"))
        .groupBy("station_id", "month_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            (F.sum(F.bit_count("covered")) / hours_in_month).alias("coverage"),
        )
    )


def find_outages(observations: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours with no valid reading, bounded by valid hours on both sides.

    `reported_hours` counts the hours in a gap for which the station sent only invalid readings.
    Each day is first aggregated into two 24-bit masks, so the running-total window processes one
    row per station and day regardless of input volume.
    """
    daily_masks = (
        observations.filter(F.isnotnull("obs_ts"))
        .groupBy("station_id", epoch_day("obs_ts").alias("day"))
        .agg(
            hour_bitmask(all_valid_measurements(MEASUREMENTS)).alias("covered"),
            hour_bitmask(F.lit(True)).alias("reported"),
        )
        .withColumn("unusable", F.expr("reported & ~covered"))
    )
    station_window = Window.partitionBy("station_id")
    cumulative_unusable = F.sum(F.bit_count("unusable")).over(
        station_window.orderBy("day")
    )

    # Only a covered hour adjacent to an uncovered hour or to midnight can be an outage boundary.
    boundaries = (
        daily_masks.withColumn("unusable_until_midnight", cumulative_unusable)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .filter("bit_get(covered & ~((covered << 1) & (covered >> 1)), hour) = 1")
        .selectExpr(
            "station_id",
            f"bigint(day) * {HOURS_PER_DAY} + hour AS hour_no",
            "bit_get(covered << 1, hour) = 0 AS may_resume",
            "unusable_until_midnight - bit_count(unusable >> hour) AS unusable_before",
        )
    )

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(station_window.orderBy("hour_no"))

    gaps = boundaries.withColumns(
        {
            "missing_hours": diff_from_previous("hour_no") - 1,
            "reported_hours": diff_from_previous("unusable_before"),
        }
    )
    return gaps.filter("may_resume AND missing_hours > 0").select(
        "station_id",
        hour_start(F.col("hour_no") - F.col("missing_hours")).alias("first_hour"),
        hour_start(F.col("hour_no") - 1).alias("last_hour"),
        "missing_hours",
        "reported_hours",
    )


def find_anomalous_hours(
    observations: DataFrame, spike_degrees: float = 5.0, stuck_hours: int = 6
) -> DataFrame:
    """Return the hours whose latest temperature is flagged as `spike` or `stuck`."""
    temperatures = get_latest_per_hour(observations, ["temperature"]).filter(
        is_finite("temperature")
    )
    anomalies = with_anomaly_reason(temperatures, spike_degrees, stuck_hours).filter(
        F.isnotnull("reason")
    )
    return anomalies.select("station_id", "obs_hour", "obs_id", "temperature", "reason")


def with_anomaly_reason(
    latest_readings: DataFrame, spike_degrees: float = 5.0, stuck_hours: int = 6
) -> DataFrame:
    """Add a `reason` column (`spike`, `stuck` or null) to the output of `get_latest_per_hour`.

    A spike is more than `spike_degrees` above both adjacent hours, or that far below both. A sensor
    is stuck if it reports an identical value for at least `stuck_hours` consecutive hours. An
    adjacent hour with a null temperature is treated as missing.
    """
    overlap_hours = max(stuck_hours - 1, 1)
    blocks = split_into_time_blocks(
        latest_readings, look_back=overlap_hours, look_ahead=overlap_hours
    )
    window = block_window()

    def temperature_diff(offset: int) -> Column:
        is_adjacent = (
            F.lead("hour_no", offset).over(window) == F.col("hour_no") + offset
        )
        return F.when(
            is_adjacent,
            F.col("temperature") - F.lead("temperature", offset).over(window),
        )

    is_run_start = ~F.col("over_previous").eqNullSafe(0)
    runs = (
        blocks.withColumns(
            {"over_previous": temperature_diff(-1), "over_next": temperature_diff(1)}
        )
        .withColumn("run_no", F.count_if(is_run_start).over(window))
        .withColumn(
            "run_hours", F.count("*").over(Window.partitionBy(*BLOCK_KEY, "run_no"))
        )
    )
    prev_diff = F.col("over_previous")
    next_diff = F.col("over_next")
    is_peak = (prev_diff > spike_degrees) & (next_diff > spike_degrees)
    is_dip = (prev_diff < -spike_degrees) & (next_diff < -spike_degrees)
    reason = F.when(is_peak | is_dip, "spike").when(
        F.col("run_hours") >= stuck_hours, "stuck"
    )
    return runs.filter("is_own").select(
        *latest_readings.columns, reason.alias("reason")
    )


def interpolate_gaps(
    observations: DataFrame,
    measurements: Sequence[str] = SMOOTH_MEASUREMENTS,
    max_gap_hours: int = 6,
) -> DataFrame:
    """Return linearly interpolated values for gaps of up to `max_gap_hours` between valid hours."""
    latest_readings = get_latest_per_hour(observations, measurements).select(
        "station_id",
        "hour_no",
        *(valid_measurement_or_null(name).alias(name) for name in measurements),
    )
    blocks = split_into_time_blocks(latest_readings, look_back=max_gap_hours + 1)
    preceding_window = block_window().rowsBetween(Window.unboundedPreceding, -1)

    def build_gap_struct(name: str) -> Column:
        last_valid_hour = F.max(F.when(F.isnotnull(name), F.col("hour_no"))).over(
            preceding_window
        )
        return F.struct(
            F.lit(name).alias("measurement"),
            (F.col("hour_no") - last_valid_hour - 1).cast("int").alias("gap_hours"),
            F.last(name, ignorenulls=True).over(preceding_window).alias("before"),
            F.col(name).alias("after"),
        )

    gaps = (
        blocks.withColumn("gaps", F.array(*map(build_gap_struct, measurements)))
        .filter("is_own")
        .select("station_id", "hour_no", F.inline("gaps"))
        .filter(F.isnotnull("after") & F.col("gap_hours").between(1, max_gap_hours))
    )
    return gaps.withColumn("step", F.expr("explode(sequence(1, gap_hours))")).select(
        "station_id",
        hour_start(F.expr("hour_no - gap_hours - 1 + step")).alias("obs_hour"),
        "measurement",
        F.expr("before + (after - before) * step / (gap_hours + 1)").alias(
            "filled_value"
        ),
        "gap_hours",
    )

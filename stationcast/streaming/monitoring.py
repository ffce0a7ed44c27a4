"""Streaming jobs that monitor the served forest's prediction error as observations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import truncate_to_hour, year_month_key, utc_date
from stationcast.functions.metrics import residual
from stationcast.functions.values import all_finite, valid_measurement_or_null
from stationcast.models.forest import Forest
from stationcast.models.training import complete_rows
from stationcast.operators.hourly import version
from stationcast.operators.requests import cast_requests
from stationcast.schema import FEATURES, LABEL
from stationcast.sources.upsert_table import UpsertTable
from stationcast.streaming.runner import StreamJob, deduplicate_by_id, start_stream

ALERT_WINDOW = "24 hours"
ALERT_SLIDE = "6 hours"
ALERT_MIN_ROWS = 12
ALERT_THRESHOLD_DEGREES = 3.0

_ALERT_SCHEMA = "station_id bigint, window_start timestamp, n bigint, bias double"
_HOUR_KEY = ("request_date", "station_id", "hour")
_HOUR_SCHEMA = (
    "request_date date, station_id bigint, hour timestamp, asked bigint, matched bigint,"
    " error double, squared_error double"
)
_DAY_SCHEMA = (
    "request_date date, asked bigint, matched bigint, bias double, rmse double"
)


def start_error_alerts(
    observations: DataFrame,
    forest: Forest,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain `alerts` for sliding 24-hour windows where a station's absolute bias is too high.

    An alert is deleted if later rows bring its window back within the threshold.
    """
    key = ["station_id", "window_start"]
    alerts = UpsertTable(
        observations.sparkSession, f"{output_dir}/alerts", _ALERT_SCHEMA, key
    )
    window_stats_df = (
        forest.transform(complete_rows(observations).filter(F.isnotnull("obs_ts")))
        .select("station_id", "obs_ts", residual().alias("residual"))
        .groupBy("station_id", F.window("obs_ts", ALERT_WINDOW, ALERT_SLIDE))
        .agg(F.count("*").alias("n"), F.avg("residual").alias("bias"))
        .withColumn("window_start", F.col("window.start"))
        # Counts only increase, so a window with too few rows has no earlier alert to delete.
        .filter(F.col("n") >= ALERT_MIN_ROWS)
    )
    is_healthy = F.abs("bias") <= ALERT_THRESHOLD_DEGREES

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        active_alerts_df = alerts.read(before=batch_id).select(
            *key, F.lit(True).alias("was_raised")
        )
        changes_df = batch.join(active_alerts_df, key, "left").filter(
            ~is_healthy | F.col("was_raised")
        )
        alerts.upsert(changes_df, batch_id, delete_where=is_healthy)

    return StreamJob(
        start_stream(window_stats_df, write_batch, output_dir, interval), alerts.read
    )


def start_live_accuracy(
    requests: DataFrame,
    observations: DataFrame,
    forest: Forest,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain daily error metrics in `days`, comparing predictions with same-hour temperatures.

    Changed station-hours are upserted into `hours`, and only the affected days are re-aggregated.
    """
    spark = requests.sparkSession
    month_partition = year_month_key("request_date")
    hourly_table = UpsertTable(
        spark, f"{output_dir}/hours", _HOUR_SCHEMA, _HOUR_KEY, month_partition
    )
    daily_table = UpsertTable(
        spark, f"{output_dir}/days", _DAY_SCHEMA, ["request_date"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed_dates_df = (
            hourly_table.upsert(batch, batch_id).select("request_date").distinct()
        )
        daily_metrics_df = (
            hourly_table.read(partitions=hourly_table.partitions_of(changed_dates_df))
            .join(changed_dates_df, "request_date", "left_semi")
            .groupBy("request_date")
            .agg(
                F.sum("asked").alias("asked"),
                F.sum("matched").alias("matched"),
                F.try_divide(F.sum("error"), F.sum("matched")).alias("bias"),
                F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("matched"))).alias(
                    "rmse"
                ),
            )
        )
        daily_table.upsert(daily_metrics_df, batch_id)

    hourly_errors_df = compute_hourly_errors(requests, observations, forest)
    return StreamJob(
        start_stream(hourly_errors_df, write_batch, output_dir, interval),
        daily_table.read,
    )


def compute_hourly_errors(
    requests: DataFrame, observations: DataFrame, forest: Forest
) -> DataFrame:
    """Compute the request count and summed prediction errors for each station-hour with requests.

    A stream-stream join would keep every row in state indefinitely and could not retract a match
    when a correction arrives. Instead, both streams feed one aggregation that stores requests as
    the count, mean and variance of their predictions. These are enough to compute the error
    against any observed temperature.
    """
    valid_df = requests.filter(F.isnotnull("station_id") & all_finite(FEATURES))
    deduplicated_df = deduplicate_by_id(valid_df, "request_id")
    predictions_df = forest.transform(cast_requests(deduplicated_df)).select(
        "station_id", truncate_to_hour("requested_at").alias("hour"), "prediction"
    )
    readings_df = observations.filter(F.isnotnull("obs_ts")).select(
        "station_id",
        truncate_to_hour("obs_ts").alias("hour"),
        version([valid_measurement_or_null(LABEL).alias(LABEL)]).alias("version"),
    )
    return (
        predictions_df.unionByName(readings_df, allowMissingColumns=True)
        .groupBy("station_id", "hour")
        .agg(
            F.count("prediction").alias("asked"),
            (F.max("version")[LABEL] - F.avg("prediction")).alias("mean_error"),
            F.var_pop("prediction").alias("variance"),
        )
        .filter("asked > 0")
        .select(
            utc_date("hour").alias("request_date"),
            "station_id",
            "hour",
            "asked",
            F.expr("if(mean_error IS NULL, 0, asked) AS matched"),
            F.expr("asked * mean_error AS error"),
            F.expr("asked * (mean_error * mean_error + variance) AS squared_error"),
        )
    )

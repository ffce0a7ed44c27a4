"""The hourly archive: one row per station and hour, updated with upserts from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import epoch_hour, month_of_year, utc_date
from stationcast.functions.values import all_finite, finite_or_null
from stationcast.operators.hourly import get_latest_per_hour
from stationcast.schema import MEASUREMENTS

HOUR_KEY = ("station_id", "obs_hour")

# `reading_id` identifies a row's source feed message, and is null for rows from the archive.
MERGED_ARCHIVE_SCHEMA = (
    "station_id bigint, obs_hour timestamp, temperature double, precipitation double,"
    " pressure double, humidity double, received_at timestamp, outcome string, reading_id bigint"
)


def build_hourly_archive(observations: DataFrame) -> DataFrame:
    """Return the latest observation per station and hour, with year and month columns."""
    return get_latest_per_hour(observations, MEASUREMENTS).select(
        *HOUR_KEY,
        "obs_id",
        *(finite_or_null(name).alias(name) for name in MEASUREMENTS),
        "versions",
        F.year(utc_date("obs_hour")).alias("obs_year"),
        month_of_year("obs_hour").alias("obs_month"),
    )


def build_merge_target(observations: DataFrame) -> DataFrame:
    """Build the initial merge target from the latest complete observation per station and hour."""
    hourly_df = get_latest_per_hour(
        observations.filter(all_finite(MEASUREMENTS)), MEASUREMENTS
    )
    return hourly_df.withColumns(
        {"outcome": F.lit("kept"), "reading_id": F.lit(None).cast("bigint")}
    )


def detect_feed_changes(target_df: DataFrame, hourly_feed: DataFrame) -> DataFrame:
    """Return the feed's new or updated `get_latest_per_hour` rows, with their `outcome`.

    Ties on arrival time go to the feed over the archive, then to the higher `reading_id`.
    Replaying a stored reading is therefore a no-op. An hour that the feed inserted stays
    `inserted` when the feed later corrects it.
    """
    version = F.struct("received_at", "reading_id")
    target_versions = target_df.select(
        epoch_hour("obs_hour").alias("hour_no"),
        "station_id",
        version.alias("held"),
        F.col("outcome").alias("held_outcome"),
    )
    # The feed was already grouped by this join key, so it needs no additional shuffle.
    changes_df = hourly_feed.join(
        target_versions, ["hour_no", "station_id"], "left"
    ).filter(F.isnull("held") | (version > F.col("held")))
    outcome = F.when(F.col("held_outcome") != "inserted", "updated").otherwise(
        "inserted"
    )
    return changes_df.withColumn("outcome", outcome).drop("held", "held_outcome")

"""Reconcile the archive with station exports at hourly granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import truncate_to_hour, period_start
from stationcast.functions.values import all_finite
from stationcast.schema import LABEL, MEASUREMENTS
from stationcast.sources.exports import parse_exports

_OUTCOME_COUNT_COLUMNS = {
    "export_only": "export_only",
    "archive_only": "archive_only",
    "equal": "equal_hours",
    "differing": "differing_hours",
}


def compare_hours(export_files: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare the latest complete export and archive readings per station and `obs_hour`.

    The `export` and `archive` structs hold the measurements, or null if that source lacks the hour.
    `outcome` is `export_only`, `archive_only`, `equal` or `differing`. The sources are unioned and
    aggregated in a single shuffle, with repeated hours reduced by map-side partial aggregation.
    """
    export_rows = parse_exports(
        export_files, ["export_id", "station_id", "received_at"]
    )
    archive_rows = observations.filter(F.isnotnull("obs_ts") & all_finite(MEASUREMENTS))

    def select_versions(df: DataFrame, source: str, *tiebreakers: str) -> DataFrame:
        version = F.struct(
            "received_at", *tiebreakers, F.struct(*MEASUREMENTS).alias("values")
        )
        hour = truncate_to_hour("obs_ts").alias("obs_hour")
        return df.select("station_id", hour, version.alias(source))

    combined = select_versions(
        export_rows, "export", "export_id", "line_no"
    ).unionByName(
        select_versions(archive_rows, "archive", "obs_id"), allowMissingColumns=True
    )
    latest_readings = combined.groupBy("station_id", "obs_hour").agg(
        *(F.max(source)["values"].alias(source) for source in ("export", "archive"))
    )
    outcome = (
        F.when(F.isnull("archive"), "export_only")
        .when(F.isnull("export"), "archive_only")
        .when(F.col("export") == F.col("archive"), "equal")
        .otherwise("differing")
    )
    return latest_readings.withColumn("outcome", outcome)


def compute_monthly_agreement(comparisons: DataFrame) -> DataFrame:
    """Compute outcome counts and matched hours' temperature differences per station and month."""
    abs_diff = F.abs(F.col("export")[LABEL] - F.col("archive")[LABEL])
    month = period_start("obs_hour", "month").alias("month_start")
    return comparisons.groupBy("station_id", month).agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for outcome, name in _OUTCOME_COUNT_COLUMNS.items()
        ),
        F.avg(abs_diff).alias("temperature_mae"),
        F.max(abs_diff).alias("temperature_max_gap"),
    )

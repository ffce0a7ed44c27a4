"""Look up each station's region in the station registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

UNKNOWN_REGION = "unknown"


def with_region(station_stats: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `region_code`, defaulting to `unknown` if the station is unregistered or has no region.

    Aggregate by station first to keep the join small and avoid skew from high-volume stations.
    """
    regions = stations.select("station_id", "region_code")
    return station_stats.join(regions, "station_id", "left").fillna(
        UNKNOWN_REGION, ["region_code"]
    )

"""Jobs that publish the observation archive, check its quality and compute climate statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.clock import within_months
from stationcast.models.clusters import climate_clusters
from stationcast.models.training import complete_rows
from stationcast.operators import climate, quality
from stationcast.operators.archive import build_hourly_archive
from stationcast.operators.export_history import get_latest_sites
from stationcast.operators.neighbours import neighbour_estimates
from stationcast.sources.storage import new_shared_path
from stationcast.sources.synthetic import synthetic_observations_per_key
from stationcast.sources.tables import read_table, overwrite_partitions


def publish_hourly_archive(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return `hourly`, with one row per station and hour, partitioned by year and month.

    If `months` is given, only those months are read and overwritten. Any date identifies its month.
    """
    output_dir = output_dir or new_shared_path(spark, "published")
    observations = read_table(spark, tables_dir, "observations")
    if months is not None:
        observations = observations.filter(within_months("obs_ts", months))
    partition_cols = ["obs_year", "obs_month"]
    # Rebalance to avoid small files while still letting Spark split a large month across tasks.
    hourly_archive = build_hourly_archive(observations).hint(
        "rebalance", *partition_cols
    )
    return overwrite_partitions(hourly_archive, f"{output_dir}/hourly", partition_cols)


def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count complete rows and each sensor's missing values per station and month."""
    return quality.compute_monthly_completeness(
        read_table(spark, tables_dir, "observations")
    )


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the periods in which a station sent no readings or only invalid ones."""
    return quality.find_outages(read_table(spark, tables_dir, "observations"))


def suspect_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag spikes and stuck-sensor readings, which would otherwise pass as valid training data."""
    return quality.find_anomalous_hours(read_table(spark, tables_dir, "observations"))


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare readings with the five nearest stations to tell sensor faults from unusual weather."""
    sites = get_latest_sites(read_table(spark, tables_dir, "export_files"))
    return neighbour_estimates(read_table(spark, tables_dir, "observations"), sites)


def interpolate_short_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours to avoid dropping rows or imputing constants."""
    return quality.interpolate_gaps(read_table(spark, tables_dir, "observations"))


def hour_month_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute temperature normals per station, month and hour as a baseline for models."""
    return climate.compute_temperature_normals(
        read_table(spark, tables_dir, "observations")
    )


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among the label and features to find predictors."""
    return climate.compute_correlations(read_table(spark, tables_dir, "observations"))


def approx_measurement_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each measurement's percentiles, for validating input ranges and defaults."""
    return climate.estimate_measurement_percentiles(
        read_table(spark, tables_dir, "observations")
    )


def station_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group stations into five climate clusters so those with little data can reuse a model."""
    return climate_clusters(read_table(spark, tables_dir, "observations"))


def demo_rows_for_empty_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate labelled demo rows for each station with no complete observations."""
    reporting_stations = complete_rows(
        read_table(spark, tables_dir, "observations")
    ).select("station_id")
    registered_stations = read_table(spark, tables_dir, "stations").select("station_id")
    empty_stations = registered_stations.join(
        reporting_stations.distinct(), "station_id", "left_anti"
    )
    return synthetic_observations_per_key(empty_stations)

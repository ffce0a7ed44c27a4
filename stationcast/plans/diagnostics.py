"""Diagnostic jobs over the logged holdout scores of training runs. Non-finite rows are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.station_bias import station_biases
from stationcast.operators import calibration, run_errors
from stationcast.operators.diagnostics import (
    get_scatter_points,
    compute_density_grid,
    compute_residual_histogram,
)
from stationcast.sources import predictions
from stationcast.sources.storage import new_shared_path
from stationcast.sources.tables import read_table, write_table, write_tables


def holdout_diagnostics(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-run chart data to `pairs`, `actual_range` and `histogram`; return `histogram`."""
    output_dir = output_dir or new_shared_path(spark, "diagnostics")
    scores = _read_scores(spark, tables_dir)
    outputs = write_tables(
        output_dir,
        pairs=get_scatter_points(scores, ["run_id", "example_id"]),
        histogram=compute_residual_histogram(scores, by=["run_id"]),
    )
    ranges = (
        outputs["histogram"]
        .filter("bin_no = 0")
        .select("run_id", "actual_min", "actual_max")
    )
    write_table(ranges, f"{output_dir}/actual_range")
    return outputs["histogram"]


def export_predictions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write scores and residuals to `predictions`, partitioned by run, and return the table.

    If `run_ids` is given, only those partitions are overwritten.
    """
    output_dir = output_dir or new_shared_path(spark, "export")
    scores = _read_scores(spark, tables_dir)
    if run_ids is not None:
        scores = scores.filter(F.col("run_id").isin(list(run_ids)))
    path = f"{output_dir}/predictions"
    return predictions.export_predictions(scores, path, partition_by=["run_id"])


def actual_vs_predicted_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each run's scores in half-degree bins, as a scalable alternative to a scatter plot."""
    return compute_density_grid(_read_scores(spark, tables_dir), ["run_id"])


def holdout_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's bias, MAE, RMSE and R-squared at network, region and station level."""
    stations = read_table(spark, tables_dir, "stations")
    return run_errors.compute_error_by_scope(_read_scores(spark, tables_dir), stations)


def error_by_hour_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each run's error by hour and month to show when the model performs poorly."""
    return run_errors.compute_error_by_calendar(_read_scores(spark, tables_dir))


def worst_misses_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten largest errors per run and station for manual review."""
    return run_errors.get_largest_errors(_read_scores(spark, tables_dir))


def approx_residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles bounding 90% of the residuals per run and station."""
    return run_errors.estimate_residual_quantiles(_read_scores(spark, tables_dir))


def residual_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute within-station residual autocorrelation to show what lag features could capture."""
    return run_errors.compute_autocorrelation(_read_scores(spark, tables_dir))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each pair of runs on their shared examples, so both use the same test set."""
    return run_errors.compare_runs_pairwise(_read_scores(spark, tables_dir))


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare mean predicted and actual temperatures per run and prediction decile."""
    return calibration.compute_decile_calibration(_read_scores(spark, tables_dir))


def prediction_interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrate 80%, 90% and 95% intervals on half of each run's days and test on the rest."""
    return calibration.compute_interval_coverage(_read_scores(spark, tables_dir))


def rmse_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's RMSE, clustering errors by station."""
    return calibration.bootstrap_rmse_intervals(_read_scores(spark, tables_dir))


def separate_station_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each station's bias, controlling for network-wide daily effects."""
    return station_biases(_read_scores(spark, tables_dir))


def _read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores")

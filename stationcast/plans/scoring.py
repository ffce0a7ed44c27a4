"""Jobs that apply the saved forests and the fallback formulas to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.models import archive_scoring, linear, sensitivity
from stationcast.models.fallbacks import fallback_errors
from stationcast.models.forest import Forest
from stationcast.models.registry import list_deployments, get_latest_forest
from stationcast.sources.storage import new_shared_path
from stationcast.sources.tables import read_table, write_table


def score_archive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the archive with the latest deployed forest and overwrite the `scores` table."""
    output_dir = output_dir or new_shared_path(spark, "scores")
    scores = archive_scoring.score_observations(
        *_load_archive_and_forest(spark, tables_dir)
    )
    return write_table(scores, f"{output_dir}/scores")


def best_forest_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each station's best saved forest to show where the latest model has regressed."""
    deployments = list_deployments(read_table(spark, tables_dir, "saved_forests"))
    observations = read_table(spark, tables_dir, "observations")
    return archive_scoring.select_best_forest_per_station(
        observations, [forest for forest, _ in deployments]
    )


def fill_missing_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing temperatures with forest predictions corrected for station bias."""
    return archive_scoring.estimate_missing_labels(
        *_load_archive_and_forest(spark, tables_dir)
    )


def feature_response_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute partial dependence per feature to check that the forest is physically plausible."""
    return sensitivity.partial_dependence(*_load_archive_and_forest(spark, tables_dir))


def default_fill_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the accuracy lost by imputing each feature with its default value."""
    return sensitivity.default_fill_errors(*_load_archive_and_forest(spark, tables_dir))


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank features by the increase in the deployed forest's error when each is permuted."""
    return sensitivity.shuffled_errors(*_load_archive_and_forest(spark, tables_dir))


def fallback_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate both fallback formulas per station to measure accuracy without a model."""
    return fallback_errors(read_table(spark, tables_dir, "observations"))


def refit_linear_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear fallback's coefficients per region by least squares."""
    observations = read_table(spark, tables_dir, "observations")
    return linear.least_squares_by_region(
        observations, read_table(spark, tables_dir, "stations")
    )


def robust_linear_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear fallback on all stations with Huber loss for robustness to sensor spikes."""
    return linear.fit_huber(read_table(spark, tables_dir, "observations"))


def _load_archive_and_forest(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, Forest]:
    forest = get_latest_forest(read_table(spark, tables_dir, "saved_forests"))
    return read_table(spark, tables_dir, "observations"), forest

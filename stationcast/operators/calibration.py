"""Calibration and uncertainty metrics for each run's predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import get_target_parallelism
from stationcast.functions.clock import utc_date
from stationcast.functions.draws import unit_poisson
from stationcast.functions.metrics import squared
from stationcast.operators.diagnostics import with_residuals
from stationcast.operators.joins import lookup_join
from stationcast.operators.ranking import with_row_numbers, with_running_totals
from stationcast.schema import LABEL, SEED

DECILES = 10


def compute_decile_calibration(scores: DataFrame) -> DataFrame:
    """Compute the mean predicted and actual values per run and prediction decile.

    A random forest produces few distinct predictions, so this ranks the distinct values with their
    counts. Individual rows are ranked, by `example_id`, only for values that span a decile boundary.
    """
    rows = with_residuals(scores).select("run_id", "example_id", "prediction", LABEL)
    prediction_key = ["run_id", "prediction"]
    counts = rows.groupBy(*prediction_key).agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("actual_sum")
    )
    ranked = with_running_totals(counts, ["run_id"], ["prediction"], ["n"])
    ranked = ranked.withColumn("rows_before", F.col("n_so_far") - F.col("n"))

    def get_decile(tie_position: Column) -> Column:
        rows_before = F.col("rows_before") + tie_position - 1
        return (
            F.call_function("div", DECILES * rows_before, F.col("n_total")) + 1
        ).cast("int")

    spans_deciles = get_decile(F.lit(1)) != get_decile(F.col("n"))
    single_decile = ranked.filter(~spans_deciles).withColumn(
        "decile", get_decile(F.lit(1))
    )
    boundary_values = ranked.filter(spans_deciles).select(
        *prediction_key, "rows_before", "n_total"
    )
    ties = lookup_join(rows, boundary_values, prediction_key)
    ranked_ties = with_row_numbers(
        ties, prediction_key, ["example_id"], "place"
    ).withColumns(
        {
            "decile": get_decile(F.col("place")),
            "n": F.lit(1),
            "actual_sum": F.col(LABEL),
        }
    )

    columns = ["run_id", "decile", "prediction", "n", "actual_sum"]
    return (
        single_decile.select(*columns)
        .union(ranked_ties.select(*columns))
        .groupBy("run_id", "decile")
        .agg(
            F.sum("n").alias("n"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            (F.sum(F.col("prediction") * F.col("n")) / F.sum("n")).alias(
                "mean_prediction"
            ),
            (F.sum("actual_sum") / F.sum("n")).alias("mean_actual"),
        )
    )


def compute_interval_coverage(
    scores: DataFrame, levels: Sequence[int] = (80, 90, 95)
) -> DataFrame:
    """Compute the split-conformal interval half-width and holdout coverage per run and level.

    Odd days of the month form the calibration set and even days the validation set. Cumulative
    counts over the distinct absolute residuals give both the exact order statistic and its coverage.
    """
    is_calibration = F.dayofmonth(utc_date("obs_ts")) % 2 == 1
    error_counts = (
        with_residuals(scores)
        .filter(F.isnotnull("obs_ts"))
        .groupBy("run_id", F.abs("residual").alias("miss"))
        .agg(
            F.count_if(is_calibration).alias("calibration"),
            F.count_if(~is_calibration).alias("verify"),
        )
    )
    cumulative = with_running_totals(
        error_counts, ["run_id"], ["miss"], ["calibration", "verify"]
    )
    meets_level = F.expr(
        "calibration_so_far * 100 >= (calibration_total + 1) * level_pct"
    )
    covered_count = F.min(F.when(meets_level, F.col("verify_so_far")))
    return (
        cumulative.withColumn("level_pct", F.explode(F.lit(list(levels))))
        .groupBy("run_id", "level_pct")
        .agg(
            F.max("calibration_total").alias("calibration_rows"),
            F.max("verify_total").alias("verify_rows"),
            F.min(F.when(meets_level, F.col("miss"))).alias("half_width"),
            F.try_divide(covered_count, F.max("verify_total")).alias("coverage"),
        )
    )


def bootstrap_rmse_intervals(
    scores: DataFrame, resamples: int = 1000, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute each run's RMSE with a bootstrap confidence interval, resampling by station.

    Uses the Poisson bootstrap. Weights come from a hash of the run, station and resample, so tasks
    process stations independently. Only each station's row count and squared error sum are resampled.
    """
    station_totals = (
        with_residuals(scores)
        .groupBy("run_id", "station_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(squared("residual")).alias("squared_error"),
        )
    )
    run_metrics = station_totals.groupBy("run_id").agg(
        F.sum("rows").alias("n"),
        F.count("*").alias("stations"),
        F.expr("sqrt(sum(squared_error) / sum(rows)) AS rmse"),
    )
    # The totals are small but explode once per resample, so repartition to avoid a single task.
    resampled = (
        station_totals.repartition(
            get_target_parallelism(scores.sparkSession), "station_id"
        )
        .sortWithinPartitions("run_id", "station_id")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn(
            "weight",
            unit_poisson("bootstrap", seed, ["run_id", "station_id", "resample"]),
        )
        .groupBy("run_id", "resample")
        .agg(
            F.expr(
                "sqrt(try_divide(sum(weight * squared_error), sum(weight * rows))) AS rmse"
            )
        )
    )
    tail = (1 - confidence) / 2
    bounds = resampled.groupBy("run_id").agg(
        F.percentile("rmse", [tail, 1 - tail]).alias("ends")
    )
    return run_metrics.join(bounds, "run_id").select(
        *run_metrics.columns,
        F.least(F.col("ends")[0], "rmse").alias("rmse_low"),
        F.greatest(F.col("ends")[1], "rmse").alias("rmse_high"),
    )

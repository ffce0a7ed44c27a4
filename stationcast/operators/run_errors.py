"""Error analysis for training runs, based on their logged hold-out scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import calendar_features, epoch_hour
from stationcast.functions.metrics import correlation, rmse, squared
from stationcast.operators.diagnostics import with_residuals
from stationcast.operators.hourly import BLOCK_KEY, split_into_time_blocks
from stationcast.operators.regions import with_region
from stationcast.schema import CALENDAR_FEATURES, LABEL

ALL_VALUES = -1


def compute_error_by_scope(scores: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and R-squared per run at network, region and station level.

    Scores are aggregated once per station, then rolled up to the region and network levels.
    """
    station_stats = (
        with_residuals(scores)
        .groupBy("run_id", "station_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum("residual").alias("error"),
            F.sum(F.abs("residual")).alias("absolute_error"),
            F.sum(squared("residual")).alias("squared_error"),
            F.avg(LABEL).alias("mean"),
            F.var_pop(LABEL).alias("variance"),
            F.min(LABEL).alias("coldest"),
            F.max(LABEL).alias("warmest"),
        )
    )
    grouping_sets = [["run_id"], ["run_id", "region_code"], ["run_id", "station_id"]]
    scope = (
        F.when(F.grouping("station_id") == 0, "station")
        .when(F.grouping("region_code") == 0, "region")
        .otherwise("network")
    )
    ss_within = F.expr("sum(rows * variance)")
    ss_between = F.expr(
        "sum(rows * mean * mean) - sum(rows * mean) * sum(rows * mean) / sum(rows)"
    )
    ss_total = ss_within + F.when(F.min("mean") < F.max("mean"), ss_between).otherwise(
        0.0
    )
    r2 = 1 - F.try_divide(F.sum("squared_error"), ss_total)
    return (
        with_region(station_stats, stations)
        .groupingSets(grouping_sets, "run_id", "region_code", "station_id")
        .agg(
            scope.alias("scope"),
            F.expr("coalesce(string(station_id), region_code, 'all')").alias(
                "scope_key"
            ),
            F.sum("rows").alias("n"),
            _mean_per_row("error").alias("bias"),
            _mean_per_row("absolute_error").alias("mae"),
            F.sqrt(_mean_per_row("squared_error")).alias("rmse"),
            F.when(F.min("coldest") < F.max("warmest"), r2).alias("r2"),
        )
        .drop("region_code", "station_id")
    )


def compute_error_by_calendar(scores: DataFrame) -> DataFrame:
    """Compute error metrics per run by hour and month, with subtotals marked `ALL_VALUES`."""
    hour_month_stats = (
        with_residuals(scores)
        .filter(F.isnotnull("obs_ts"))
        .withColumns(calendar_features("obs_ts"))
        .groupBy("run_id", *CALENDAR_FEATURES)
        .agg(
            F.count("*").alias("rows"),
            F.sum("residual").alias("error"),
            F.sum(squared("residual")).alias("squared_error"),
            F.count_if(F.col("residual") > 0).alias("too_low"),
        )
    )
    grouping_sets = [CALENDAR_FEATURES, ["hour_utc"], ["month_utc"], []]
    return (
        hour_month_stats.groupingSets(
            [["run_id", *cols] for cols in grouping_sets], "run_id", *CALENDAR_FEATURES
        )
        .agg(
            F.sum("rows").alias("n"),
            _mean_per_row("error").alias("bias"),
            F.sqrt(_mean_per_row("squared_error")).alias("rmse"),
            F.sum("too_low").alias("too_low"),
        )
        .fillna(ALL_VALUES, list(CALENDAR_FEATURES))
    )


def get_largest_errors(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` rows by absolute error for each run and station.

    Spark also applies the `row_number` limit before the shuffle, so each task emits only its local
    top rows, even for a high-volume station.
    """
    error_window = Window.partitionBy("run_id", "station_id").orderBy(
        F.abs("residual").desc(), "example_id"
    )
    ranked = with_residuals(scores).withColumn(
        "miss_rank", F.row_number().over(error_window)
    )
    return ranked.filter(F.col("miss_rank") <= top_n).select(
        "run_id",
        "station_id",
        "miss_rank",
        "example_id",
        "obs_ts",
        LABEL,
        "prediction",
        "residual",
    )


def estimate_residual_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate residual p05, p50 and p95 per run and station, with rank error up to `1 / accuracy`."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx("residual", list(probabilities.values()), accuracy)
    return (
        with_residuals(scores)
        .groupBy("run_id", "station_id")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def compute_autocorrelation(scores: DataFrame, max_lag: int = 24) -> DataFrame:
    """Compute the autocorrelation of hourly residuals per run and lag, pairing within stations."""
    hourly_residuals = (
        with_residuals(scores)
        .filter(F.isnotnull("obs_ts"))
        .groupBy("run_id", "station_id", epoch_hour("obs_ts").alias("hour_no"))
        .agg(F.avg("residual").alias("residual"))
    )
    # Each block spans a fixed number of hours, which bounds the size of the collected array.
    blocks = (
        split_into_time_blocks(hourly_residuals, look_ahead=max_lag)
        .groupBy("run_id", *BLOCK_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hour_no, residual, is_own))) AS series"
            )
        )
    )
    lagged_pairs = (
        blocks.select(
            "run_id", "series", F.posexplode("series").alias("place", "earlier")
        )
        .filter("earlier.is_own")
        .selectExpr(
            "run_id",
            "earlier",
            f"explode(slice(series, place + 2, {max_lag})) AS later",
        )
        .withColumn("lag_hours", F.expr("int(later.hour_no - earlier.hour_no)"))
        .filter(F.col("lag_hours") <= max_lag)
    )
    pearson = correlation("earlier.residual", "later.residual")
    return lagged_pairs.groupBy("run_id", "lag_hours").agg(
        F.count("*").alias("pairs"),
        F.when(F.count("*") >= 3, pearson).alias("correlation"),
    )


def compare_runs_pairwise(scores: DataFrame) -> DataFrame:
    """Compare each pair of runs on the examples both scored, in a single pass.

    Assumes at most one score per example and run. An example's pairs are generated and partially
    aggregated in the same task, so only the scores and partial aggregates are shuffled.
    """
    sorted_scores = F.sort_array(
        F.collect_list(F.struct("run_id", "prediction", "residual"))
    )
    examples = (
        with_residuals(scores).groupBy("example_id").agg(sorted_scores.alias("scores"))
    )
    pairs = examples.select(
        "scores", F.posexplode("scores").alias("place", "a")
    ).selectExpr("a", "explode(slice(scores, place + 2, size(scores))) AS b")
    abs_error_a = F.abs("a.residual")
    abs_error_b = F.abs("b.residual")
    return pairs.groupBy(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
    ).agg(
        F.count("*").alias("n"),
        rmse(abs_error_a).alias("rmse_a"),
        rmse(abs_error_b).alias("rmse_b"),
        F.count_if(abs_error_a < abs_error_b).alias("a_wins"),
        F.count_if(abs_error_a > abs_error_b).alias("b_wins"),
        F.count_if(abs_error_a == abs_error_b).alias("ties"),
        F.avg(F.abs(F.col("a.prediction") - F.col("b.prediction"))).alias(
            "mean_disagreement"
        ),
    )


def _mean_per_row(sum_col: str) -> Column:
    return F.sum(sum_col) / F.sum("rows")

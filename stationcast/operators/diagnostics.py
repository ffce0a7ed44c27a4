"""Tables for the diagnostic charts that compare actual `temperature` with `prediction`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.metrics import residual
from stationcast.functions.values import all_finite
from stationcast.operators.joins import lookup_join
from stationcast.operators.sampling import cap_sample
from stationcast.schema import LABEL

HISTOGRAM_BINS = 30


def with_residuals(scored: DataFrame) -> DataFrame:
    """Filter to rows with finite actual and predicted values, and add a `residual` column."""
    return scored.filter(all_finite([LABEL, "prediction"])).withColumn(
        "residual", residual()
    )


def get_scatter_points(
    scored: DataFrame, keys: Sequence[str], max_points: int | None = None
) -> DataFrame:
    """Return unrounded scatter plot points, optionally capped to a random sample of `max_points`."""
    points = with_residuals(scored).select(
        *keys, F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted")
    )
    return points if max_points is None else cap_sample(points, keys, max_points)


def actual_range(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the min and max actual values, which are the endpoints of the chart's identity line."""
    return with_residuals(scored).groupBy(*by).agg(*_actual_min_max())


def compute_residual_histogram(
    scored: DataFrame, bins: int = HISTOGRAM_BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's residuals in equal-width bins from min to max, including empty bins.

    Only the last bin includes its upper edge. If all residuals are equal, the range is padded by
    half a degree on each side. Every bin also includes the group's `actual_range`.
    """
    scaled_residual = F.expr("try_divide(residual - low, high - low)")
    bin_no = F.least(F.floor(scaled_residual * bins), F.lit(bins - 1)).cast("int")
    group_columns = [*by, "low", "high", "actual_min", "actual_max"]
    counts = (
        _with_histogram_bounds(with_residuals(scored), by)
        .groupBy(*group_columns, bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n"))
        .groupBy(*group_columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("counts")
        )
    )
    return counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        "bin_no",
        F.expr(f"low + (high - low) * bin_no / {bins}").alias("lower_edge"),
        F.expr(f"low + (high - low) * (bin_no + 1) / {bins}").alias("upper_edge"),
        F.zeroifnull(F.try_element_at("counts", "bin_no")).alias("n"),
        "actual_min",
        "actual_max",
    )


def _with_histogram_bounds(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's `low` and `high` histogram bounds and its `actual_range` to each row."""
    padding = F.when(F.min("residual") == F.max("residual"), 0.5).otherwise(0.0)
    low = F.min("residual") - padding
    high = F.max("residual") + padding
    bound_exprs = [low.alias("low"), high.alias("high"), *_actual_min_max()]
    if not by:
        bounds = df.agg(*bound_exprs).first().asDict()
        return df.withColumns(
            {name: F.lit(bound).cast("double") for name, bound in bounds.items()}
        )
    # Wrap the grouping columns in a struct to make the join key null-safe.
    keyed_df = df.select(*by, LABEL, "residual", F.struct(*by).alias("group"))
    return lookup_join(keyed_df, keyed_df.groupBy("group").agg(*bound_exprs), ["group"])


def compute_density_grid(
    scored: DataFrame, by: Sequence[str], cells_per_degree: int = 2
) -> DataFrame:
    """Count scatter points per square grid cell, so the output doesn't grow with the row count."""

    def floor_to_grid(name: str) -> Column:
        scaled = F.col(name) * cells_per_degree
        # Avoid `floor`: it returns a bigint, which an extreme value would overflow.
        return (
            F.rint(scaled) - (F.rint(scaled) > scaled).cast("int")
        ) / cells_per_degree

    cell_counts = (
        with_residuals(scored)
        .groupBy(
            *by,
            floor_to_grid(LABEL).alias("actual_from"),
            floor_to_grid("prediction").alias("predicted_from"),
        )
        .agg(F.count("*").alias("n"))
    )
    return cell_counts.withColumns(
        {
            "share": F.col("n") / F.sum("n").over(Window.partitionBy(*by)),
            "on_diagonal": F.col("actual_from") == F.col("predicted_from"),
        }
    )


def _actual_min_max() -> list[Column]:
    return [F.min(LABEL).alias("actual_min"), F.max(LABEL).alias("actual_max")]

"""Climate statistics for weather observations: normals, percentiles and correlations."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.functions.clock import calendar_features
from stationcast.functions.sql_text import double_sql
from stationcast.functions.values import (
    all_valid_measurements,
    is_valid_measurement,
    valid_measurement_or_null,
)
from stationcast.operators.hourly import get_latest_per_hour
from stationcast.operators.joins import lookup_join
from stationcast.operators.ranking import with_running_totals
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS

# Keeps the rank error within 0.02% at 99% confidence. Ranks are exact for fewer values than this.
_SKETCH_SIZE = 16_000

# Merge sketches in two stages so that no single task receives one from every input split.
_MERGE_GROUPS = 1024


def compute_temperature_normals(observations: DataFrame) -> DataFrame:
    """Compute the mean, median, min and max temperature per station, month and hour of day.

    After hourly deduplication a group has at most 31 values per year, so an exact median is used.
    """
    hourly = get_latest_per_hour(observations, ["temperature"]).filter(
        is_valid_measurement("temperature")
    )
    return (
        hourly.withColumns(calendar_features("obs_hour"))
        .groupBy("station_id", "month_utc", "hour_utc")
        .agg(
            F.count("*").alias("n"),
            F.avg("temperature").alias("mean_temperature"),
            _sorted_array_median(F.sort_array(F.collect_list("temperature"))).alias(
                "median_temperature"
            ),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def _sorted_array_median(sorted_values: Column) -> Column:
    """Return a short sorted array's median, avoiding the per-group hash map of Spark's `median`."""
    size = F.size(sorted_values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] / 2
        + sorted_values[F.shiftright(size, 1)] / 2
    )


def estimate_measurement_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate percentiles 1-99 of each measurement's valid values in one pass with KLL sketches."""
    sketches = [
        F.struct(
            F.lit(name).alias("measurement"),
            F.kll_sketch_agg_double(
                valid_measurement_or_null(name), _SKETCH_SIZE
            ).alias("sketch"),
            F.count(valid_measurement_or_null(name)).alias("n"),
        )
        for name in MEASUREMENTS
    ]
    partial_sketches = (
        observations.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
    )
    merged = (
        partial_sketches.filter("n > 0")
        .groupBy("measurement")
        .agg(
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
            F.sum("n").alias("n"),
        )
    )
    probabilities = F.expr(
        f"array({', '.join(double_sql(pct / 100) for pct in range(1, 100))})"
    )
    quantiles = F.kll_sketch_get_quantile_double("sketch", probabilities)
    percentiles = F.posexplode(quantiles).alias("pct", "cut_value")
    return merged.select("measurement", percentiles, "n").withColumn(
        "pct", F.col("pct") + 1
    )


def compute_correlations(
    observations: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Compute exact pairwise Pearson and Spearman correlations over rows with all `columns` valid.

    To avoid sorting the rows, only each column's distinct values are ranked (a few thousand for
    sensor data) and the ranks are joined back.
    """
    valid_df = observations.filter(all_valid_measurements(columns)).select(
        *((F.col(name) + 0.0).alias(name) for name in columns)
    )
    value_ranks = materialize(_compute_centred_ranks(valid_df))
    summaries = value_ranks.groupBy("name").agg(
        F.count("*"), F.expr("sum(value * n) / sum(n)")
    )
    distinct_counts = dict.fromkeys(columns, 0)
    means = dict.fromkeys(columns, 0.0)
    for name, distinct_count, mean in summaries.collect():
        distinct_counts[name], means[name] = distinct_count, mean

    centred = valid_df.withColumns(
        {f"{name}_value": F.col(name) - means[name] for name in columns}
    )
    for name in columns:
        col_values = value_ranks.filter(F.col("name") == name)
        ranks = col_values.select(
            F.col("value").alias(name), F.col("rank").alias(f"{name}_rank")
        )
        centred = lookup_join(
            centred,
            ranks,
            [name],
            lookup_rows=distinct_counts[name],
            keys_from=valid_df,
        )

    def correlate_pair(a: str, b: str) -> Column:
        both_vary = F.lit(distinct_counts[a] > 1 and distinct_counts[b] > 1)
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count("*").alias("n"),
            F.when(both_vary, _cosine_similarity(f"{a}_value", f"{b}_value")).alias(
                "pearson"
            ),
            F.when(both_vary, _cosine_similarity(f"{a}_rank", f"{b}_rank")).alias(
                "spearman"
            ),
        )

    pairs = F.array(
        *itertools.starmap(correlate_pair, itertools.combinations(columns, 2))
    )
    return centred.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def _cosine_similarity(x: str, y: str) -> Column:
    """Return a cosine similarity aggregate, which equals the correlation for zero-mean columns."""
    return F.expr(
        f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x})) * sqrt(sum({y} * {y})))"
    )


def _compute_centred_ranks(df: DataFrame) -> DataFrame:
    """Compute the count `n` and zero-centred mean `rank` per column `name` and distinct `value`."""
    unpivoted = df.unpivot([], df.columns, "name", "value")
    counts = unpivoted.groupBy("name", "value").agg(F.count("*").alias("n"))
    ranked = with_running_totals(counts, ["name"], ["value"], ["n"])
    return ranked.selectExpr(
        "name", "value", "n", "n_so_far - (n + n_total) / 2 AS rank"
    )

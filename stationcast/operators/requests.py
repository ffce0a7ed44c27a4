"""Validate temperature prediction requests and compare them with the training data."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.functions.clock import period_start
from stationcast.functions.values import (
    all_finite,
    all_valid_measurements,
    finite_or_null,
    is_finite,
    is_valid_measurement,
    concat_matching_names,
    truncate,
)
from stationcast.operators.columns import cast_columns
from stationcast.operators.joins import lookup_join
from stationcast.schema import (
    CALENDAR_FEATURES,
    FEATURES,
    MODEL_COLUMNS,
    REQUEST_DOMAINS,
    REQUEST_SCHEMA,
    SENSOR_FEATURES,
    FeatureDomain,
)

DRIFT_BINS = 10

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_MAX_INT = 2**31 - 1


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Retries are exact duplicates, so any copy can be kept."""
    return requests.dropDuplicates(["request_id"])


def cast_requests(requests: DataFrame) -> DataFrame:
    """Cast the five features to `REQUEST_SCHEMA`, replacing non-finite values with null.

    Hour and month are truncated toward zero and clamped to the int range. Clamping does not change
    the outcome of any tree split.
    """
    doubles = {name: F.col(name).try_cast("double") for name in FEATURES}
    cleaned = {name: finite_or_null(doubles[name]) for name in SENSOR_FEATURES}
    for name in CALENDAR_FEATURES:
        clamped = _clamp(doubles[name], -_MAX_INT, _MAX_INT)
        cleaned[name] = F.when(is_finite(doubles[name]), clamped)
    return cast_columns(requests.withColumns(cleaned), REQUEST_SCHEMA)


def check_domains(
    df: DataFrame, domains: Mapping[str, FeatureDomain] = REQUEST_DOMAINS
) -> DataFrame:
    """Add `violations`, listing null or out-of-domain columns, and an `is_valid` flag."""

    def violates_domain(name: str, domain: FeatureDomain) -> Column:
        in_domain = F.col(name).between(domain.low, domain.high)
        if domain.whole:
            in_domain &= F.col(name) == F.rint(name)
        return ~in_domain.eqNullSafe(True)

    violations = concat_matching_names(
        {name: violates_domain(name, domain) for name, domain in domains.items()}
    )
    return df.withColumn("violations", violations).withColumn(
        "is_valid", F.col("violations") == ""
    )


def find_out_of_range_values(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return request values outside the min/max range of their station's training data.

    Fall back to the network-wide range if the request has no station or the station has no
    training rows.
    """
    training = observations.filter(all_valid_measurements(MODEL_COLUMNS))
    agg_specs = list(itertools.product(("min", "max"), FEATURES))
    station_aggs = (F.expr(f"{agg}({name}) AS {agg}_{name}") for agg, name in agg_specs)
    network_aggs = (
        F.expr(f"{agg}({agg}_{name}) AS {agg}_{name}") for agg, name in agg_specs
    )
    station_stats = materialize(training.groupBy("station_id").agg(*station_aggs))
    network_stats = station_stats.agg(
        F.count("*").alias("stations"), *network_aggs
    ).first()

    def build_range_struct(name: str) -> Column:
        low, high = (
            F.coalesce(bound, F.lit(network_stats[bound]))
            for bound in (f"min_{name}", f"max_{name}")
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("sent_value"),
            low.cast("double").alias("seen_min"),
            high.cast("double").alias("seen_max"),
        )

    ranges = station_stats.withColumn("scope", F.lit("station"))
    feature_values = lookup_join(
        requests, ranges, ["station_id"], "left", network_stats.stations
    ).select(
        "request_id",
        F.inline(F.array(*map(build_range_struct, FEATURES))),
        F.coalesce("scope", F.lit("network")).alias("scope"),
    )
    is_out_of_range = is_finite("sent_value") & F.expr(
        "sent_value NOT BETWEEN seen_min AND seen_max"
    )
    return feature_values.filter(is_out_of_range).distinct()


def compute_monthly_drift(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI), requests vs. observations."""
    month = period_start("requested_at", "month")
    unique_requests = deduplicate_requests(requests).withColumn("month_start", month)
    monthly_proportions = _compute_bin_proportions(unique_requests, ["month_start"])
    # One row per feature. Unobserved features default to a uniform distribution, matching smoothing.
    baseline = _compute_bin_proportions(observations, []).select(
        "feature", F.col("shares").alias("baseline")
    )
    uniform = F.array_repeat(F.lit(1 / DRIFT_BINS), DRIFT_BINS)
    psi_terms = F.zip_with(
        "shares", F.coalesce("baseline", uniform), lambda q, p: (q - p) * F.log(q / p)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    joined = monthly_proportions.join(F.broadcast(baseline), "feature", "left")
    return joined.select("month_start", "feature", "n", psi.alias("psi"))


def _compute_bin_proportions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the valid value count `n` and smoothed bin proportions per group and feature."""

    def bucketize(name: str, domain: FeatureDomain) -> Column:
        value = F.col(name).cast("double")
        position = DRIFT_BINS * (value - domain.low) / (domain.high - domain.low)
        return F.when(
            is_valid_measurement(name), F.floor(_clamp(position, 0, DRIFT_BINS - 1))
        ).alias(name)

    bins = [bucketize(name, domain) for name, domain in REQUEST_DOMAINS.items()]
    # Pre-aggregating by bin combination leaves at most 11^5 rows per group to unpivot.
    joint_counts = df.groupBy(*group_cols, *bins).agg(F.count("*").alias("rows"))
    unpivoted = joint_counts.unpivot(
        [*group_cols, "rows"], list(REQUEST_DOMAINS), "feature", "bin"
    )
    proportions = (
        F.expr(
            f"(sum(if(bin = {bin_index}, rows, 0)) + 0.5D) / (sum(rows) + {DRIFT_BINS} / 2)"
        )
        for bin_index in range(DRIFT_BINS)
    )
    return (
        unpivoted.dropna(subset="bin")
        .groupBy(*group_cols, "feature")
        .agg(F.sum("rows").alias("n"), F.array(*proportions).alias("shares"))
    )


def estimate_monthly_distinct_inputs(requests: DataFrame) -> DataFrame:
    """Count calls with finite features per month and estimate monthly and cumulative distinct inputs.

    Each month is aggregated into one HyperLogLog sketch; the cumulative estimate uses their union.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal values have the same hash.
    feature_cols = [*map(F.col, SENSOR_FEATURES), *map(truncate, CALENDAR_FEATURES)]
    input_hash = F.xxhash64(*(feature + 0.0 for feature in feature_cols))
    monthly_sketches = (
        requests.filter(all_finite(FEATURES))
        .groupBy(period_start("requested_at", "month").alias("month_start"))
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg(input_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar month.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "calls",
        F.hll_sketch_estimate("sketch").alias("distinct_inputs"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_inputs_to_date"),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))

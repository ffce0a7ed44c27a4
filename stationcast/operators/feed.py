"""Parsing and validation for the live feed, whose readings arrive as text and may be duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import prevent_filter_pushdown
from stationcast.functions.clock import calendar_features
from stationcast.functions.parsing import parse_decimal_comma, parse_timestamp
from stationcast.functions.values import concat_matching_names
from stationcast.operators.columns import cast_columns, fill_defaults
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS, OBSERVATION_SCHEMA
from stationcast.sources.exports import READING_COLUMNS, failed_fields

MESSAGE_COLUMNS = ("reading_id", "station_id", "received_at")
TEXT_COLUMNS = ("date_text", "time_text", *(f"{name}_text" for name in MEASUREMENTS))

# Tokens that data loggers send for a missing value. These are not treated as malformed.
MISSING_VALUE_TOKENS = ("", "NaN")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add `obs_ts`, the six model columns and a `failed` column listing the unparseable fields.

    Supports both batch and streaming DataFrames. All rows are kept, including duplicates.
    """
    parsed_columns = {
        "obs_ts": parse_timestamp("date_text", "time_text"),
        **_parse_measurements(),
    }
    return prevent_filter_pushdown(
        feed.withColumns(parsed_columns), READING_COLUMNS
    ).withColumns({**calendar_features("obs_ts"), "failed": failed_fields()})


def is_clean() -> Column:
    """Check whether the timestamp and all four measurements of a `parse_feed` row were parsed."""
    return F.col("failed") == ""


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop redelivered messages. Call after filtering rows or columns to keep the shuffle small."""
    return readings.dropDuplicates(["reading_id"])


def get_unparsed_readings(parsed: DataFrame) -> DataFrame:
    """Return the `parse_feed` rows that failed to parse, with their raw text and `failed` fields."""
    return parsed.filter(~is_clean()).select(*MESSAGE_COLUMNS, "failed", *TEXT_COLUMNS)


def keep_text_where(parsed: DataFrame, condition: Column) -> DataFrame:
    """Null out the raw text of `parse_feed` rows not matching `condition` to reduce cache size."""
    return parsed.withColumns(
        {name: F.when(condition, F.col(name)) for name in TEXT_COLUMNS}
    )


def mark_unconvertible(feed: DataFrame) -> DataFrame:
    """Apply `parse_feed` and list each row's malformed measurements in `unconvertible`.

    Raw text is kept only for readings with at least one malformed measurement.
    """
    flagged_df = parse_feed(feed).withColumn("unconvertible", _unconvertible_fields())
    return keep_text_where(flagged_df, F.col("unconvertible") != "")


def convert_with_defaults(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `mark_unconvertible` output into deduplicated converted and rejected readings.

    Nulls from missing measurements or unparseable timestamps are filled with fixed defaults and
    counted in `defaults_used`. Readings with a malformed measurement are rejected, keeping their
    raw text and listing the failing fields in `unconvertible`.
    """
    null_count = sum(F.isnull(name).cast("int") for name in MODEL_COLUMNS)
    valid_df = flagged_df.filter("unconvertible = ''").select(
        "reading_id", "station_id", *MODEL_COLUMNS, null_count.alias("defaults_used")
    )
    converted_df = fill_defaults(
        cast_columns(deduplicate_readings(valid_df), OBSERVATION_SCHEMA)
    )
    rejected_df = flagged_df.filter("unconvertible != ''").select(
        *MESSAGE_COLUMNS, "unconvertible", *TEXT_COLUMNS
    )
    return converted_df, deduplicate_readings(rejected_df)


def summarize_malformed_cells(feed: DataFrame) -> DataFrame:
    """Count readings and stations per measurement and malformed value, with first and last seen."""
    malformed_values = [
        F.when(_is_malformed(name), F.trim(f"{name}_text")).alias(name)
        for name in MEASUREMENTS
    ]
    malformed_df = (
        prevent_filter_pushdown(feed.withColumns(_parse_measurements()), MEASUREMENTS)
        .filter(_unconvertible_fields() != "")
        .unpivot(list(MESSAGE_COLUMNS), malformed_values, "measurement", "cell_text")
        .dropna(subset="cell_text")
        .distinct()
    )
    return malformed_df.groupBy("measurement", "cell_text").agg(
        F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def _parse_measurements() -> dict[str, Column]:
    return {name: parse_decimal_comma(f"{name}_text") for name in MEASUREMENTS}


def _is_malformed(name: str) -> Column:
    return F.isnull(name) & ~F.trim(f"{name}_text").isin(*MISSING_VALUE_TOKENS)


def _unconvertible_fields() -> Column:
    return concat_matching_names({name: _is_malformed(name) for name in MEASUREMENTS})

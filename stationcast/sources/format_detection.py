"""Detect an export file's format from its content.

Each file is processed as a single value in the task that reads it, which avoids a shuffle.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import prevent_filter_pushdown
from stationcast.functions.clock import calendar_features
from stationcast.functions.parsing import (
    TIME_FORMATS,
    parse_decimal_comma,
    parse_timestamp,
)
from stationcast.schema import EXPORT_HEADERS, LABEL, MEASUREMENTS, MODEL_COLUMNS
from stationcast.sources.exports import DEFAULT_EXPORT_FORMAT, header_place

# Listed in priority order for tie-breaking.
KNOWN_TIME_FORMATS = (*TIME_FORMATS, "dd/MM/yyyy HHmm 'UTC'", "dd/MM/yyyy HH:mm")

# Alternative names that some loggers use for required headers.
HEADER_ALIASES = {"DATA": EXPORT_HEADERS["date"], "HORA (UTC)": EXPORT_HEADERS["time"]}


def detect_and_parse_exports(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's `encoding`, `header_line`, `time_format` and valid `readings`.

    The header is the first line with all required names, and the time format is the one that parses
    the most data lines. Each is null if it cannot be detected.
    """
    files = _with_header(
        _decode_files(deliveries.select("export_id", "station_id", "file_bytes"))
    )
    files = prevent_filter_pushdown(
        files.withColumn("lines", F.transform("lines", _parse_cells)), ["lines"]
    )

    def count_format_matches(format_index: int) -> Column:
        return F.size(
            F.filter("lines", lambda line: line["times"][format_index].isNotNull())
        )

    def resolve_timestamp(line: Column) -> Column:
        return line.withField(
            "obs_ts", F.get(line["times"], F.col("chosen"))
        ).dropFields("times")

    def is_valid(reading: Column) -> Column:
        non_null_values = F.array_compact(
            F.array(*(reading[name] for name in MEASUREMENTS))
        )
        return reading["obs_ts"].isNotNull() & (
            F.size(non_null_values) == len(MEASUREMENTS)
        )

    match_counts = files.withColumn(
        "votes", F.array(*map(count_format_matches, range(len(KNOWN_TIME_FORMATS))))
    )
    max_matches = F.nullif(F.array_max("votes"), F.lit(0))
    detected_df = match_counts.withColumn(
        "chosen", (F.array_position("votes", max_matches) - 1).cast("int")
    )
    format_names = F.lit(
        [time_format.replace("'", "") for time_format in KNOWN_TIME_FORMATS]
    )
    return prevent_filter_pushdown(detected_df, ["chosen"]).select(
        "export_id",
        "station_id",
        "encoding",
        "header_line",
        F.get(format_names, F.col("chosen")).alias("time_format"),
        F.filter(F.transform("lines", resolve_timestamp), is_valid).alias("readings"),
    )


def build_format_report(detected_df: DataFrame) -> DataFrame:
    """Report each delivery's detected format, valid row count, time range and mean temperature."""
    temperature_sum = F.aggregate(
        f"readings.{LABEL}", F.lit(0.0), lambda acc, value: acc + value
    )
    return detected_df.select(
        "export_id",
        "encoding",
        "header_line",
        "time_format",
        F.size("readings").cast("bigint").alias("kept_rows"),
        F.array_min("readings.obs_ts").alias("first_ts"),
        F.array_max("readings.obs_ts").alias("last_ts"),
        F.try_divide(temperature_sum, F.size("readings")).alias("mean_temperature"),
    )


def extract_detected_observations(detected_df: DataFrame) -> DataFrame:
    """Explode the readings of all deliveries into typed observations."""
    readings = detected_df.select("export_id", "station_id", F.inline("readings"))
    observations = readings.withColumns(calendar_features("obs_ts"))
    return observations.select("export_id", "station_id", "obs_ts", *MODEL_COLUMNS)


def barren_files(detected_df: DataFrame) -> DataFrame:
    """Return the deliveries that have no valid readings, with the `reason`."""
    reason = (
        F.when(F.isnull("header_line"), "no line has all required headers")
        .when(F.isnull("time_format"), "no data line has a time in a known spelling")
        .otherwise("no timed line has all four measurements")
    )
    return detected_df.filter(F.size("readings") == 0).select(
        "export_id", reason.alias("reason")
    )


def _decode_files(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with the detected `encoding` and the decoded `lines`."""
    as_utf8 = F.col("file_bytes").cast("string")
    bom = codecs.BOM_UTF8
    is_utf8 = F.is_valid_utf8(as_utf8) & (F.length(as_utf8) < F.octet_length(as_utf8))
    start = F.when(F.startswith("file_bytes", F.lit(bom)), len(bom) + 1).otherwise(1)
    content = F.substr("file_bytes", start)
    text = F.when(F.col("encoding") == "UTF-8", content.cast("string"))
    lines = F.split(text.otherwise(F.decode(content, "ISO-8859-1")), r"\r?\n")
    encoding_df = files.withColumn(
        "encoding", F.when(is_utf8, "UTF-8").otherwise("ISO-8859-1")
    )
    return prevent_filter_pushdown(
        encoding_df.withColumn("lines", lines).drop("file_bytes"), ["lines"]
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add `header_line` and required column indices; keep only data lines, split into cells."""

    def is_header(line: Column) -> Column:
        missing_headers = F.array_except(
            F.lit(list(EXPORT_HEADERS.values())), _normalize_header_names(line)
        )
        return line.contains(EXPORT_HEADERS[LABEL]) & (F.size(missing_headers) == 0)

    position = F.array_position(F.transform("lines", is_header), True).cast("int")
    header_line_df = prevent_filter_pushdown(
        files.withColumn("header_line", position), ["header_line"]
    )
    header_line_df = header_line_df.withColumn(
        "header_line", F.nullif("header_line", F.lit(0))
    )
    header_df = header_line_df.withColumn(
        "header", _normalize_header_names(F.try_element_at("lines", "header_line"))
    )
    body_lines = F.coalesce(
        F.slice("lines", F.col("header_line") + 1, F.size("lines")), F.array()
    )
    columns = {
        f"{column}_place": header_place(name) for column, name in EXPORT_HEADERS.items()
    }
    columns["lines"] = F.transform(
        body_lines, lambda line: DEFAULT_EXPORT_FORMAT.cells(line)
    )
    return prevent_filter_pushdown(header_df.withColumns(columns), list(columns))


def _normalize_header_names(line: Column) -> Column:
    aliases = F.create_map(
        *(F.lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    return F.transform(
        DEFAULT_EXPORT_FORMAT.names(line), lambda name: F.coalesce(aliases[name], name)
    )


def _parse_cells(cells: Column) -> Column:
    """Parse a line into its measurements and `times`, one candidate timestamp per known format."""
    raw_values = {
        column: F.get(cells, F.col(f"{column}_place")) for column in EXPORT_HEADERS
    }
    timestamps = (
        parse_timestamp(raw_values["date"], raw_values["time"], [time_format])
        for time_format in KNOWN_TIME_FORMATS
    )
    measurements = (
        parse_decimal_comma(raw_values[name]).alias(name) for name in MEASUREMENTS
    )
    return F.struct(F.array(*timestamps).alias("times"), *measurements)

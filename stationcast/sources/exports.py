"""Parse station export files stored as rows with a `file_bytes` column.

Spark's CSV reader cannot skip a preamble or resolve columns when headers vary between files. An
export covers at most one station-year, so each file is processed as a single value instead: its
header is matched once and its lines are exploded in the same task, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import prevent_filter_pushdown
from stationcast.functions.clock import calendar_features
from stationcast.functions.parsing import (
    TIME_FORMATS,
    parse_decimal_comma,
    parse_timestamp,
)
from stationcast.functions.values import ColumnOrName, concat_matching_names
from stationcast.schema import EXPORT_HEADERS, MEASUREMENTS

READING_COLUMNS = ("obs_ts", *MEASUREMENTS)

# Leading or trailing spaces, tabs and non-breaking spaces.
_PADDING_PATTERN = r"\A[ \t\xA0]+|[ \t\xA0]+\z"


@dataclass(frozen=True)
class ExportFormat:
    """Format options for export files. The defaults match the station network's loggers."""

    sep: str = ";"
    encoding: str = "ISO-8859-1"
    skip_lines: int = 8
    time_formats: Sequence[str] = TIME_FORMATS
    headers: Mapping[str, str] = field(default_factory=EXPORT_HEADERS.copy)

    @property
    def first_data_line(self) -> int:
        """The 1-based number of the first line after the header."""
        return self.skip_lines + 2

    def cells(self, line: ColumnOrName) -> Column:
        """Split a line on the delimiter. Quotes are treated as literal characters."""
        return F.split(line, re.escape(self.sep))

    def names(self, line: ColumnOrName) -> Column:
        """Split a header line into trimmed column names."""
        return F.transform(
            self.cells(line), lambda name: F.regexp_replace(name, _PADDING_PATTERN, "")
        )


DEFAULT_EXPORT_FORMAT = ExportFormat()


def split_sections(
    files: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Replace `file_bytes` with one column per file section.

    Adds the `preamble` lines, the trimmed `header` names, the unsplit `body` and
    `missing_columns`, which lists the required columns absent from the header.
    """
    text = F.replace(F.decode("file_bytes", fmt.encoding), F.lit("\r\n"), F.lit("\n"))
    parts = F.split(text, "\n", fmt.skip_lines + 2)
    header_line = F.coalesce(F.get("parts", fmt.skip_lines), F.lit(""))
    sections = {
        "preamble": F.slice("parts", 1, fmt.skip_lines),
        "header": fmt.names(header_line),
        "body": F.coalesce(F.get("parts", fmt.skip_lines + 1), F.lit("")),
    }
    missing_flags = {
        column: ~F.array_contains("header", name)
        for column, name in fmt.headers.items()
    }
    split_df = prevent_filter_pushdown(
        files.withColumn("parts", parts).drop("file_bytes"), ["parts"]
    )
    sections_df = prevent_filter_pushdown(
        split_df.withColumns(sections).drop("parts"), ["header"]
    )
    return sections_df.withColumn(
        "missing_columns", concat_matching_names(missing_flags)
    )


def is_loadable() -> Column:
    """Return whether a file from `split_sections` has all required headers."""
    return F.col("missing_columns") == ""


def header_place(name: str | Column) -> Column:
    """Return the 0-based index of the first occurrence of `name` in `header`, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def data_lines(
    sections: DataFrame,
    keep_columns: Sequence[ColumnOrName],
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode non-empty data lines into rows of `keep_columns`, 1-based `line_no` and `line_text`.

    With `keep_empty`, empty lines are retained and a file with no body yields one empty line. Every
    file then has a row, so per-file reports need no second pass to find files without data.
    """
    files = sections.select(*keep_columns, "body")
    exploded = F.posexplode(F.split("body", "\n")).alias("line_no", "line_text")
    lines = files.select(*files.drop("body").columns, exploded)
    lines = lines.withColumn("line_no", F.col("line_no") + fmt.first_data_line)
    return lines if keep_empty else lines.filter("line_text != ''")


def parse_lines(
    sections: DataFrame,
    keep_columns: Sequence[str],
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse `obs_ts` and the four measurements from `data_lines`; malformed values become null.

    Columns are resolved by name, so a reordered file cannot swap two measurements. Duplicate
    headers resolve to the first occurrence, and missing headers yield null.
    """
    header_indices = [
        header_place(name).alias(f"{column}_place")
        for column, name in fmt.headers.items()
    ]
    raw_values = {column: F.get("cells", f"{column}_place") for column in fmt.headers}
    lines = data_lines(sections, [*keep_columns, *header_indices], fmt, keep_empty)
    parsed_df = lines.withColumn("cells", fmt.cells("line_text")).select(
        *keep_columns,
        "line_no",
        "line_text",
        parse_timestamp(raw_values["date"], raw_values["time"], fmt.time_formats).alias(
            "obs_ts"
        ),
        *(parse_decimal_comma(raw_values[name]).alias(name) for name in MEASUREMENTS),
    )
    return prevent_filter_pushdown(parsed_df, READING_COLUMNS)


def failed_fields() -> Column:
    """Return the names of a parsed reading's null time and measurement fields; empty if valid."""
    fields = ("time", *MEASUREMENTS)
    return concat_matching_names(
        {name: F.isnull(column) for name, column in zip(fields, READING_COLUMNS)}
    )


def parse_exports(
    files: DataFrame,
    keep_columns: Sequence[str],
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Return the observations in `files` whose timestamp and four measurements all parse.

    Each row has the file's `keep_columns`, `line_no`, `obs_ts` and the six model columns.
    """
    lines = parse_lines(
        split_sections(files, fmt).filter(is_loadable()), keep_columns, fmt
    )
    valid_df = lines.drop("line_text").dropna(subset=list(READING_COLUMNS))
    return valid_df.withColumns(calendar_features("obs_ts"))


def unloadable_reason() -> Column:
    """Return the rejection reason for a file from `split_sections`, or null if it is loadable."""
    missing_message = F.concat(F.lit("header lacks "), "missing_columns")
    return F.when(F.array_join("header", "") == "", "no header line").when(
        ~is_loadable(), missing_message
    )


def unloadable_files(sections: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return the files that cannot be loaded, with their `missing_columns` and `reason`."""
    reason = unloadable_reason().alias("reason")
    return sections.filter(~is_loadable()).select(
        *keep_columns, "missing_columns", reason
    )

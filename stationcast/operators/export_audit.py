"""Data quality reports for export files: load status, rejected lines and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.parsing import is_blank, parse_decimal_comma
from stationcast.schema import FAULT_CODE
from stationcast.sources.exports import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    data_lines,
    failed_fields,
    header_place,
    is_loadable,
    parse_lines,
    split_sections,
)


def build_load_report(
    deliveries: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Report each delivery's load status, missing columns, and valid row count and time range."""
    file_columns = ["export_id", "station_id", "missing_columns"]
    lines = parse_lines(
        split_sections(deliveries, fmt), file_columns, fmt, keep_empty=True
    )
    valid_row_ts = F.when(failed_fields() == "", F.col("obs_ts"))
    return (
        lines.withColumn("kept_ts", valid_row_ts)
        .groupBy(
            "export_id",
            "station_id",
            is_loadable().alias("loadable"),
            "missing_columns",
        )
        .agg(
            F.count_if(F.col("line_text") != "").alias("data_lines"),
            F.count("kept_ts").alias("kept_rows"),
            F.min("kept_ts").alias("first_ts"),
            F.max("kept_ts").alias("last_ts"),
        )
    )


def rejected_lines(
    deliveries: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Return the lines rejected from loadable exports, listing their invalid fields in `failed`."""
    loadable = split_sections(deliveries, fmt).filter(is_loadable())
    lines = parse_lines(loadable, ["export_id"], fmt).withColumn(
        "failed", failed_fields()
    )
    return lines.filter("failed != ''").select(
        "export_id", "line_no", "failed", "line_text"
    )


def profile_columns(
    deliveries: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Compute file, position and cell counts and the value range per header in loadable exports."""
    loadable = split_sections(deliveries, fmt).filter(is_loadable())
    names = F.array_remove(F.array_distinct("header"), "")
    columns = F.transform(
        names,
        lambda name: F.struct(
            name.alias("header_name"), header_place(name).alias("place")
        ),
    )
    lines = data_lines(
        loadable, [columns.alias("columns")], fmt, keep_empty=True
    ).select(
        "columns",
        fmt.cells("line_text").alias("cells"),
        (F.col("line_text") != "").alias("is_data"),
        (F.col("line_no") == fmt.first_data_line).alias("opens_file"),
    )
    cell = F.get("cells", "place")
    cells = lines.select(
        "cells", "is_data", "opens_file", F.inline("columns")
    ).withColumns({"is_blank": is_blank(cell), "number": parse_decimal_comma(cell)})

    valid_value = F.when(F.col("number") != FAULT_CODE, F.col("number"))
    count_exprs = {
        "cells": F.count_if("is_data"),
        "blank_cells": F.count_if(F.col("is_data") & F.col("is_blank")),
        "fault_cells": F.count_if(F.col("number") == FAULT_CODE),
        "number_cells": F.count(valid_value),
    }
    position_stats = cells.groupBy("header_name", "place").agg(
        F.count_if("opens_file").alias("files"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(valid_value).alias("min_value"),
        F.max(valid_value).alias("max_value"),
    )
    return position_stats.groupBy("header_name").agg(
        F.sum("files").alias("files"),
        F.count("*").alias("positions"),
        *(F.sum(name).alias(name) for name in count_exprs),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )

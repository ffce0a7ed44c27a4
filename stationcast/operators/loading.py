"""Load clean observations from a directory of raw export files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import calendar_features
from stationcast.operators.sampling import cap_sample
from stationcast.schema import MODEL_COLUMNS
from stationcast.sources.export_folder import FILE_COLUMNS, read_export_files
from stationcast.sources.exports import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    failed_fields,
    is_loadable,
    parse_exports,
    parse_lines,
    split_sections,
    unloadable_reason,
)
from stationcast.sources.storage import scratch_folder
from stationcast.sources.synthetic import synthetic_observations
from stationcast.sources.tables import create_typed_df, write_table, write_tables

logger = logging.getLogger(__name__)

# Unique key of a loaded row. The path is relative, so moving the directory doesn't affect sampling.
LINE_KEY = ("file_path", "line_no")
LOADED_COLUMNS = (*FILE_COLUMNS, "line_no", "obs_ts", *MODEL_COLUMNS, "origin")
UNLOADABLE_COLUMNS = (*FILE_COLUMNS, "missing_columns", "reason")

OnError = Literal["raise", "synthetic"]


class NoObservationsError(Exception):
    """Raised when no observations can be loaded from the exports."""


class LoadResult(NamedTuple):
    """Result of loading exports: clean `observations`, their row count and the unloadable files."""

    observations: DataFrame
    rows: int
    unloadable_files: DataFrame

    def publish(self, output_dir: str) -> DataFrame:
        """Write `observations`, `unloadable_files` and `loaded_rows`; return stored observations."""
        tables = write_tables(
            output_dir,
            observations=self.observations,
            unloadable_files=self.unloadable_files,
            loaded_rows=create_typed_df(
                self.observations.sparkSession, [(self.rows,)], "n bigint"
            ),
        )
        logger.info("Stored %d observations in %s", self.rows, output_dir)
        return tables["observations"]


def load_observations(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_rows: int | None = None,
    on_error: OnError = "raise",
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Read exports into clean, typed observations, optionally sampling at most `max_rows` rows.

    Raises if a path is missing or no export is loadable. With `on_error="synthetic"`, falls back
    to demo rows instead, which can be identified by the `origin` column.
    """
    if on_error not in ("raise", "synthetic"):
        raise ValueError(f"on_error must be 'raise' or 'synthetic', not {on_error!r}")
    try:
        files = read_export_files(spark, paths)
        if split_sections(files, fmt).filter(is_loadable()).isEmpty():
            raise NoObservationsError(f"No export in {paths} has the required headers")
    except (FileNotFoundError, NoObservationsError) as error:
        if on_error == "raise":
            raise
        logger.warning("Using demonstration rows: %s", error)
        return generate_demo_observations(spark)
    return _to_loaded_observations(parse_exports(files, FILE_COLUMNS, fmt), max_rows)


@contextmanager
def staged_load(
    spark: SparkSession,
    export_dir: str,
    max_rows: int | None = None,
    on_error: OnError = "raise",
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> Iterator[LoadResult]:
    """Read each file once into a staging table that exists until the context exits.

    This lets a job validate the load and fail before overwriting any outputs. A missing directory
    raises an error unless `on_error="synthetic"`, which falls back to labelled demo rows.
    """
    with scratch_folder(spark, "load") as staging_dir:
        try:
            files = read_export_files(spark, export_dir)
            staged = write_table(_parse_files_with_errors(files, fmt), staging_dir)
            observations = _to_loaded_observations(
                staged.filter("reason IS NULL"), max_rows
            )
        except FileNotFoundError as error:
            if on_error != "synthetic":
                raise
            logger.warning("Using demonstration rows: %s", error)
            observations, null_str = generate_demo_observations(spark), F.lit(
                None
            ).cast("string")
            staged = observations.withColumns(
                {"missing_columns": null_str, "reason": null_str}
            )
        unloadable_files = staged.filter("reason IS NOT NULL").select(
            *UNLOADABLE_COLUMNS
        )
        yield LoadResult(observations, observations.count(), unloadable_files)


def _parse_files_with_errors(files: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Return the valid lines of loadable files, plus one row with a `reason` per unloadable file."""
    sections = split_sections(
        files.withColumn("is_unread", F.isnull("file_bytes")), fmt
    )
    reason = F.when(F.col("is_unread"), "name begins with a dot").otherwise(
        unloadable_reason()
    )
    body = F.when(is_loadable(), F.col("body")).otherwise("")
    flagged_df = sections.withColumns({"reason": reason, "body": body})
    lines = parse_lines(flagged_df, UNLOADABLE_COLUMNS, fmt, keep_empty=True).drop(
        "line_text"
    )
    filtered_df = lines.filter(F.isnotnull("reason") | (failed_fields() == ""))
    return filtered_df.withColumns(calendar_features("obs_ts"))


def _to_loaded_observations(valid_df: DataFrame, max_rows: int | None) -> DataFrame:
    observations = valid_df.withColumn("origin", F.lit("export")).select(
        *LOADED_COLUMNS
    )
    return (
        observations
        if max_rows is None
        else cap_sample(observations, LINE_KEY, max_rows)
    )


def generate_demo_observations(spark: SparkSession) -> DataFrame:
    """Generate synthetic demo rows with the same columns as loaded observations."""
    placeholders = {
        "export_id": F.lit(None).cast("bigint"),
        "station_id": F.lit(None).cast("bigint"),
        "file_name": F.lit(None).cast("string"),
        "file_path": F.lit(None).cast("string"),
        "line_no": F.col("row_no").cast("int"),
        "obs_ts": F.lit(None).cast("timestamp"),
    }
    return (
        synthetic_observations(spark).withColumns(placeholders).select(*LOADED_COLUMNS)
    )

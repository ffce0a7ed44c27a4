"""Jobs that load and audit delivered station exports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationcast.execution import spread
from stationcast.operators import export_audit, export_history, reconciliation
from stationcast.operators.loading import OnError, staged_load
from stationcast.schema import MODEL_COLUMNS
from stationcast.sources import format_detection
from stationcast.sources.export_folder import write_delivery_files
from stationcast.sources.exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stationcast.sources.storage import new_shared_path, scratch_folder
from stationcast.sources.tables import read_table, write_table, write_tables


@contextmanager
def delivered_files(spark: SparkSession, tables_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing one file per delivered export."""
    with scratch_folder(spark, "exports") as export_dir:
        write_delivery_files(read_table(spark, tables_dir, "export_files"), export_dir)
        yield export_dir


def load_export_folder(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    max_rows: int | None = None,
    on_error: OnError = "raise",
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Load a directory of raw exports into the observations table and return it.

    Writes `observations`, `unloadable_files` (with failure reasons) and `loaded_rows` (row count).
    A missing directory raises unless `on_error="synthetic"`, which generates labelled demo rows.
    """
    with staged_load(spark, export_dir, max_rows, on_error, fmt) as load:
        return load.publish(output_dir)


def load_station_exports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all delivered exports as files and load them as cleaned observations.

    A line is kept if its timestamp and all four measurements parse. Duplicate and redelivered
    rows are retained.
    """
    output_dir = output_dir or new_shared_path(spark, "load")
    with delivered_files(spark, tables_dir) as export_dir:
        observations = load_export_folder(spark, export_dir, output_dir)
    return observations.select("export_id", "station_id", "obs_ts", *MODEL_COLUMNS)


def export_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each delivery's load status and valid row count to identify sources of bad data."""
    return export_audit.build_load_report(_read_deliveries(spark, tables_dir))


def export_rejected_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that fail cleaning in `rejected_lines`, so none are dropped silently."""
    output_dir = output_dir or new_shared_path(spark, "quarantine")
    rejected = export_audit.rejected_lines(_read_deliveries(spark, tables_dir))
    return write_table(rejected, f"{output_dir}/rejected_lines")


def export_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every export column to detect schema drift and failed or unused sensors."""
    return export_audit.profile_columns(_read_deliveries(spark, tables_dir))


def export_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the changes in each redelivery to help decide whether to retrain."""
    return export_history.diff_revisions(read_table(spark, tables_dir, "export_files"))


def station_site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each station's location history, since relocation affects pressure and temperature."""
    return export_history.build_site_history(
        read_table(spark, tables_dir, "export_files")
    )


def detect_export_formats(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect each export's encoding, header line and timestamp format, and load it accordingly.

    Writes `observations`, `barren_files` (with failure reasons) and `formats`. Returns `formats`.
    """
    output_dir = output_dir or new_shared_path(spark, "formats")
    parsed_exports = format_detection.detect_and_parse_exports(
        _read_deliveries(spark, tables_dir)
    )
    with scratch_folder(spark, "detected") as staging_dir:
        staged_exports = write_table(parsed_exports, staging_dir)
        return write_tables(
            output_dir,
            observations=format_detection.extract_detected_observations(staged_exports),
            barren_files=format_detection.barren_files(staged_exports),
            formats=format_detection.build_format_report(staged_exports),
        )["formats"]


def reconcile_exports_with_archive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count matching and mismatched hours between exports and the archive per station and month.

    Writes `backfill` (hours missing from the archive), `differing` (mismatched hours with values
    from both sources) and `months` (the monthly summary). Returns `months`.
    """
    output_dir = output_dir or new_shared_path(spark, "reconciled")
    inputs = _read_deliveries(spark, tables_dir), read_table(
        spark, tables_dir, "observations"
    )
    with scratch_folder(spark, "compared") as staging_dir:
        comparison = write_table(
            reconciliation.compare_hours(*inputs), staging_dir, ["outcome"]
        )
        export_only = comparison.filter("outcome = 'export_only'")
        return write_tables(
            output_dir,
            backfill=export_only.select("station_id", "obs_hour", "export.*"),
            differing=comparison.filter("outcome = 'differing'").drop("outcome"),
            months=reconciliation.compute_monthly_agreement(comparison),
        )["months"]


def _read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "export_files"), "export_id")

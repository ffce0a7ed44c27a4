"""Batch jobs over the live feed."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.execution import cached, run_concurrently, spread
from stationcast.functions.clock import truncate_to_hour, year_month_key, utc_date
from stationcast.operators.archive import (
    HOUR_KEY,
    MERGED_ARCHIVE_SCHEMA,
    detect_feed_changes,
    build_merge_target,
)
from stationcast.operators.feed import (
    convert_with_defaults,
    summarize_malformed_cells,
    is_clean,
    keep_text_where,
    mark_unconvertible,
    deduplicate_readings,
    parse_feed,
    get_unparsed_readings,
)
from stationcast.operators.hourly import get_latest_per_hour
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS
from stationcast.sources.storage import new_shared_path
from stationcast.sources.tables import (
    read_table,
    create_typed_df,
    write_table,
    write_tables,
)
from stationcast.sources.upsert_table import UpsertTable

logger = logging.getLogger(__name__)


def parse_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and deduplicate readings. A malformed field doesn't affect the rest of its row."""
    parsed = parse_feed(_read_feed(spark, tables_dir)).select(
        "reading_id",
        "station_id",
        "obs_ts",
        *MODEL_COLUMNS,
        is_clean().alias("is_complete"),
    )
    return deduplicate_readings(parsed)


def convert_readings_with_defaults(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the feed to the model schema, filling missing values and rejecting malformed rows.

    Writes `converted`, `rejected` (with raw values) and their row `counts`. Returns `converted`.
    """
    output_dir = output_dir or new_shared_path(spark, "converted")
    with cached(mark_unconvertible(_read_feed(spark, tables_dir))) as flagged_feed:
        converted, rejected = convert_with_defaults(flagged_feed)
        outputs = write_tables(output_dir, converted=converted, rejected=rejected)
    counts = {name: table.count() for name, table in outputs.items()}
    logger.info("Converted %(converted)d readings and rejected %(rejected)d", counts)
    report = create_typed_df(spark, [counts], "converted bigint, rejected bigint")
    write_table(report, f"{output_dir}/counts")
    return outputs["converted"]


def unconvertible_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize malformed numeric values from data loggers to trace faults across stations."""
    return summarize_malformed_cells(read_table(spark, tables_dir, "feed_readings"))


def upsert_feed_into_archive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid feed readings into the hourly `archive` table and return it.

    The first run initializes the archive from the observations. The upsert writes only changed
    hours in a single commit, so it is safe to retry after an interruption. Unparseable readings go
    to `quarantine`. The `outcome` column marks each hour as `inserted`, `updated` or `kept`.
    """
    output_dir = output_dir or new_shared_path(spark, "merged")
    month = year_month_key(utc_date("obs_hour"))
    archive = UpsertTable(
        spark,
        f"{output_dir}/archive",
        MERGED_ARCHIVE_SCHEMA,
        HOUR_KEY,
        month,
        one_row_per_key=True,
    )
    if not archive.commits():
        archive.upsert(
            build_merge_target(read_table(spark, tables_dir, "observations"))
        )

    with cached(
        keep_text_where(parse_feed(_read_feed(spark, tables_dir)), ~is_clean())
    ) as feed:
        readings = feed.filter(is_clean())
        # This materializes the cache first, so the concurrent writes don't both parse the feed.
        months = archive.partitions_of(
            readings.select(truncate_to_hour("obs_ts").alias("obs_hour"))
        )
        unparsed = deduplicate_readings(get_unparsed_readings(feed))
        write_quarantine = partial(write_table, unparsed, f"{output_dir}/quarantine")
        run_concurrently(
            spark,
            [partial(_upsert_readings, readings, archive, months), write_quarantine],
        )
    return archive.read().drop("reading_id")


def _upsert_readings(
    readings: DataFrame, archive: UpsertTable, months: list[int]
) -> None:
    hourly_readings = get_latest_per_hour(readings, MEASUREMENTS, "reading_id")
    archive.upsert(
        detect_feed_changes(archive.read(partitions=months), hourly_readings)
    )


def _read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "feed_readings"), "reading_id")

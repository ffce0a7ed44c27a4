"""Streaming ingestion of new and redelivered export files into the observations table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.execution import cached, run_concurrently, spread
from stationcast.operators.export_history import DELIVERY_ORDER, FILE_KEY
from stationcast.sources.exports import (
    is_loadable,
    parse_exports,
    split_sections,
    unloadable_files,
)
from stationcast.sources.upsert_table import UpsertTable
from stationcast.streaming.runner import StreamJob, append_batch, start_stream

# Observations are hashed by file key into this many partitions, each compacted independently.
_PARTITIONS = 16

_FILE_SCHEMA = (
    "station_id bigint, file_name string, received_at timestamp, export_id bigint"
)
_ROW_SCHEMA = (
    "export_id bigint, station_id bigint, file_name string, obs_ts timestamp, temperature double,"
    " precipitation double, pressure double, humidity double"
)


def start_ingest(
    deliveries: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert the clean rows of each file's latest loadable delivery into `observations`.

    `current_files` tracks that delivery, and `unloadable_files` lists the deliveries rejected
    because of their header. Data lines are parsed only for deliveries that become current.
    """
    spark = deliveries.sparkSession
    current_files = UpsertTable(
        spark, f"{output_dir}/current_files", _FILE_SCHEMA, FILE_KEY
    )
    bucket = F.pmod(F.xxhash64(*FILE_KEY), F.lit(_PARTITIONS))
    observations = UpsertTable(
        spark, f"{output_dir}/observations", _ROW_SCHEMA, FILE_KEY, bucket
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(split_sections(batch).drop("preamble", "body")) as headers_df:
            newer_df = _get_newer_deliveries(
                headers_df.filter(is_loadable()), current_files.read(before=batch_id)
            )
            unloadable_df = unloadable_files(headers_df, [*FILE_KEY, *DELIVERY_ORDER])
            writes = [
                partial(current_files.upsert, newer_df, batch_id),
                partial(
                    append_batch,
                    unloadable_df,
                    f"{output_dir}/unloadable_files",
                    batch_id,
                ),
            ]
            upserted_df, _ = run_concurrently(spark, writes)

        files_df = spread(batch, "export_id").join(
            upserted_df.select("export_id"), "export_id"
        )
        parsed_df = parse_exports(files_df, ["export_id", *FILE_KEY])
        # A key-only tombstone deletes the previous version's rows even if the new version has none.
        changes_df = parsed_df.unionByName(
            upserted_df.select(*FILE_KEY), allowMissingColumns=True
        )
        observations.upsert(changes_df, batch_id, delete_where=F.isnull("export_id"))

    query = start_stream(deliveries, write_batch, output_dir, interval)
    return StreamJob(query, lambda: observations.read().drop("file_name"))


def _get_newer_deliveries(loadable_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each file's latest loadable delivery, if it is newer than the current one."""
    delivery_order = F.struct(*DELIVERY_ORDER)
    latest_df = loadable_df.groupBy(*FILE_KEY).agg(
        F.max(delivery_order).alias("latest")
    )
    existing_df = current_df.select(*FILE_KEY, delivery_order.alias("held"))
    newer_df = latest_df.join(existing_df, list(FILE_KEY), "left").filter(
        "held IS NULL OR latest > held"
    )
    return newer_df.select(*FILE_KEY, "latest.*")

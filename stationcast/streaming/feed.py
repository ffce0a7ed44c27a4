"""Streaming jobs on the live feed: cleaning, the latest-conditions board and fault episodes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.execution import cached
from stationcast.functions.clock import (
    calendar_features,
    epoch_hour,
    hour_start,
    more_than_hours_after,
)
from stationcast.functions.values import all_valid_measurements
from stationcast.models.forest import Forest
from stationcast.operators.feed import (
    MESSAGE_COLUMNS,
    is_clean,
    parse_feed,
    get_unparsed_readings,
)
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS
from stationcast.sources.upsert_table import UpsertTable
from stationcast.streaming.runner import (
    StreamJob,
    append_batch,
    deduplicate_by_id,
    read_batches,
    start_stream,
)

LATE_AFTER_HOURS = 24
EPISODE_GAP_HOURS = 3

_BOARD_SCHEMA = (
    "station_id bigint, reading_id bigint, obs_ts timestamp, temperature double,"
    " precipitation double, pressure double, humidity double, estimate double"
)
_EPISODE_SCHEMA = (
    "station_id bigint, started_at timestamp, ended_at timestamp, readings bigint"
)


def start_cleaning(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Deduplicate readings and append each to `observations` if it parses, else to `quarantine`."""
    spark = feed.sparkSession
    readings_df = parse_feed(deduplicate_by_id(feed, "reading_id"))
    observations_path = f"{output_dir}/observations"
    quarantine_path = f"{output_dir}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(_to_observations(batch), observations_path, batch_id)
            append_batch(get_unparsed_readings(batch), quarantine_path, batch_id)

    read_output = partial(
        read_batches, spark, observations_path, _to_observations(readings_df).schema
    )
    return StreamJob(
        start_stream(readings_df, write_batch, output_dir, interval), read_output
    )


def _to_observations(readings_df: DataFrame) -> DataFrame:
    is_late = more_than_hours_after("received_at", "obs_ts", LATE_AFTER_HOURS)
    return readings_df.filter(is_clean()).select(
        "reading_id", "station_id", "obs_ts", *MODEL_COLUMNS, is_late.alias("is_late")
    )


def start_conditions_board(
    feed: DataFrame, forest: Forest, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert each station's latest valid reading and the forest's estimate into `board`."""
    board = UpsertTable(
        feed.sparkSession, f"{output_dir}/board", _BOARD_SCHEMA, ["station_id"]
    )
    latest_df = (
        parse_feed(feed)
        .filter(F.isnotnull("obs_ts") & all_valid_measurements(MEASUREMENTS))
        .groupBy("station_id")
        .agg(
            F.max(F.struct("obs_ts", "received_at", "reading_id", *MEASUREMENTS)).alias(
                "newest"
            )
        )
        .select("station_id", "newest.*")
        .withColumns(calendar_features("obs_ts"))
        .withColumn("estimate", forest.estimate())
    )
    query = start_stream(latest_df, board.upsert, output_dir, interval)
    return StreamJob(query, board.read)


def start_fault_episodes(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Sessionize each station's faulty readings into `episodes`, with a maximum gap of three hours.

    Spark's session windows emit nothing without a watermark, and a watermark would drop a late
    reading that connects two episodes. Each batch is merged into the stored episodes instead.
    """
    key = ["station_id", "started_at"]
    episodes = UpsertTable(
        feed.sparkSession, f"{output_dir}/episodes", _EPISODE_SCHEMA, key
    )
    faults_df = deduplicate_by_id(
        parse_feed(feed).filter(~is_clean()).select(*MESSAGE_COLUMNS), "reading_id"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Episodes that ended long before this batch cannot change, so their files are skipped.
            earliest_hour = batch.agg(F.min(epoch_hour("received_at"))).first()[0]
            may_change = F.col("ended_at") >= hour_start(
                F.lit(earliest_hour) - EPISODE_GAP_HOURS
            )
            changes_df = compute_episode_changes(
                episodes.read(before=batch_id).filter(may_change), batch
            )
            episodes.upsert(changes_df, batch_id, delete_where=F.col("absorbed"))

    return StreamJob(
        start_stream(faults_df, write_batch, output_dir, interval), episodes.read
    )


def compute_episode_changes(episodes_df: DataFrame, faults_df: DataFrame) -> DataFrame:
    """Return the episodes that new faults create or extend, and the `absorbed` ones they replace.

    Faults in the same three-hour bucket always share an episode, so they are pre-aggregated. The
    window functions then see at most sixteen spans per station and day, regardless of fault count.
    """
    time_bucket = F.floor(epoch_hour("received_at") / EPISODE_GAP_HOURS).alias("slot")
    new_spans_df = faults_df.groupBy("station_id", time_bucket).agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("readings"),
    )
    existing_spans_df = episodes_df.join(
        faults_df.select("station_id").distinct(), "station_id", "left_semi"
    )
    spans_df = existing_spans_df.unionByName(new_spans_df, allowMissingColumns=True)
    spans_df = spans_df.withColumn("is_fresh", F.isnotnull("slot"))

    # A merged episode keeps the key of its first span; the other spans are marked `absorbed`.
    station_window = Window.partitionBy("station_id").orderBy("started_at", "is_fresh")
    max_previous_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = ~more_than_hours_after(
        "started_at", max_previous_end, EPISODE_GAP_HOURS
    )
    episode_window = Window.partitionBy("station_id", "episode_no")
    return (
        spans_df.withColumn("absorbed", F.coalesce(is_within_gap, F.lit(False)))
        .withColumn("episode_no", F.count_if(~F.col("absorbed")).over(station_window))
        .withColumns(
            {
                "ended_at": F.max("ended_at").over(episode_window),
                "readings": F.sum("readings").over(episode_window),
                "changed": F.bool_or("is_fresh").over(episode_window),
            }
        )
        .filter("changed AND NOT (absorbed AND is_fresh)")
        .select("station_id", "started_at", "ended_at", "readings", "absorbed")
    )

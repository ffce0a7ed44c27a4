"""Backfill jobs that replay stored tables through a streaming job and return its stored output.

Rerunning a job with the same `output_dir` resumes from its checkpoint. To consume a live source,
pass a stream and a trigger interval to the `start_...` functions in `stationcast.streaming`
instead.
"""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import run_concurrently
from stationcast.models.forest import Forest
from stationcast.models.registry import ModelRegistry, get_latest_forest
from stationcast.sources.storage import new_shared_path
from stationcast.sources.tables import read_table
from stationcast.streaming.exports import start_ingest
from stationcast.streaming.feed import (
    start_cleaning,
    start_conditions_board,
    start_fault_episodes,
)
from stationcast.streaming.monitoring import start_error_alerts, start_live_accuracy
from stationcast.streaming.replay import REPLAY_BATCHES, ReplaySource, replay_table
from stationcast.streaming.serving import (
    start_fixed_model_serving,
    start_retraining,
    start_serving,
)
from stationcast.streaming.weather import start_daily_weather


def incremental_export_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest exports incrementally, replacing a file's previous rows when it is redelivered."""
    output_dir = output_dir or new_shared_path(spark, "ingest")
    exports = replay_table(spark, tables_dir, "export_files", output_dir)
    return start_ingest(exports, output_dir).finish()


def stream_clean_feed(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the feed into an append-only table with one row per reading."""
    output_dir = output_dir or new_shared_path(spark, "clean-feed")
    feed = replay_table(spark, tables_dir, "feed_readings", output_dir)
    return start_cleaning(feed, output_dir).finish()


def stream_latest_conditions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each station's latest valid reading and the forest's prediction."""
    output_dir = output_dir or new_shared_path(spark, "board")
    feed = replay_table(spark, tables_dir, "feed_readings", output_dir)
    return start_conditions_board(
        feed, _load_latest_forest(spark, tables_dir), output_dir
    ).finish()


def stream_fault_episodes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's unparseable readings into episodes to report each fault once."""
    output_dir = output_dir or new_shared_path(spark, "episodes")
    feed = replay_table(spark, tables_dir, "feed_readings", output_dir)
    return start_fault_episodes(feed, output_dir).finish()


def stream_daily_weather(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily temperature and rainfall per station, handling late and corrected data."""
    output_dir = output_dir or new_shared_path(spark, "daily-weather")
    observations = replay_table(spark, tables_dir, "observations", output_dir)
    return start_daily_weather(observations, output_dir).finish()


def stream_error_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a station's absolute bias exceeds three degrees over a 24-hour window."""
    output_dir = output_dir or new_shared_path(spark, "alerts")
    observations = replay_table(spark, tables_dir, "observations", output_dir)
    return start_error_alerts(
        observations, _load_latest_forest(spark, tables_dir), output_dir
    ).finish()


def stream_answer_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming requests and score each once with the latest saved forest."""
    output_dir = output_dir or new_shared_path(spark, "served")
    requests = replay_table(spark, tables_dir, "requests", output_dir)
    return start_fixed_model_serving(
        requests, _load_latest_forest(spark, tables_dir), output_dir
    ).finish()


def stream_live_accuracy(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the deployed forest's daily prediction error against observed temperatures."""
    output_dir = output_dir or new_shared_path(spark, "accuracy")
    requests = replay_table(spark, tables_dir, "requests", output_dir)
    observations = replay_table(spark, tables_dir, "observations", output_dir)
    forest = _load_latest_forest(spark, tables_dir)
    return start_live_accuracy(requests, observations, forest, output_dir).finish()


def stream_retrain_and_serve(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests from one long-running streaming query while another retrains the model.

    History is replayed in periods. Before a period's requests arrive, the trainer processes only
    the observations received up to that point, so no future data leaks into predictions. Each
    prediction records the `model_id` of the `registry` model that produced it.
    """
    output_dir = output_dir or new_shared_path(spark, "live-model")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    requests = ReplaySource(
        read_table(spark, tables_dir, "requests"), f"{output_dir}/inbox/requests"
    )
    observations = ReplaySource(
        read_table(spark, tables_dir, "observations"),
        f"{output_dir}/inbox/observations",
    )

    server = start_serving(
        requests.stream(), registry, f"{output_dir}/server", "250 milliseconds"
    )

    def serve_batch(batch_id: int, condition: Column) -> None:
        requests.deliver(batch_id, condition)
        server.catch_up()

    try:
        for batch_id, (start, end) in enumerate(_get_replay_periods(requests.table)):
            # A period may span only a few files, so sequential writes would leave most cores idle.
            replay_tasks = [
                partial(
                    serve_batch, batch_id, _is_in_period("requested_at", start, end)
                ),
                partial(
                    observations.deliver,
                    batch_id,
                    _is_in_period("received_at", start, end),
                ),
            ]
            run_concurrently(spark, replay_tasks)
            start_retraining(
                observations.stream(), registry, f"{output_dir}/trainer"
            ).finish()
    finally:
        server.query.stop()
    return server.stored()


def _get_replay_periods(requests: DataFrame) -> list[tuple[int | None, int | None]]:
    """Return the [start, end) bounds of each replay period in epoch microseconds.

    The first period covers everything before the earliest request. The rest split the request
    time range evenly, with the last left open-ended. `None` means unbounded.
    """
    request_micros = F.unix_micros("requested_at")
    min_micros, max_micros = requests.agg(
        F.min(request_micros), F.max(request_micros)
    ).first()
    batch_indices = range(0 if min_micros is None else REPLAY_BATCHES)
    boundaries = (
        min_micros + (max_micros - min_micros) * i // REPLAY_BATCHES
        for i in batch_indices
    )
    return list(itertools.pairwise([None, *boundaries, None]))


def _is_in_period(column: str, start: int | None, end: int | None) -> Column:
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= F.timestamp_micros(F.lit(start))
    if end is not None:
        condition &= F.col(column) < F.timestamp_micros(F.lit(end))
    return condition


def _load_latest_forest(spark: SparkSession, tables_dir: str) -> Forest:
    return get_latest_forest(read_table(spark, tables_dir, "saved_forests"))

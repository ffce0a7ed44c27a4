"""Streaming jobs that score requests and retrain the serving model."""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.models.forest import Forest
from stationcast.models.registry import ModelRegistry
from stationcast.models.serving import score_valid_requests, predict_with_fallback
from stationcast.models.training import (
    DEFAULT_FOREST_SETTINGS,
    complete_rows,
    train_servable_forest,
)
from stationcast.schema import MODEL_COLUMNS, OBSERVATION_SCHEMA
from stationcast.streaming.runner import (
    StreamJob,
    append_batch,
    deduplicate_by_id,
    read_batches,
    start_stream,
)

_ANSWER_SCHEMA = "request_id bigint, model_id bigint, method string, estimate double"


def start_fixed_model_serving(
    requests: DataFrame, forest: Forest, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append one row per request to `answers`, with the given forest's estimate or a rejection."""
    path = f"{output_dir}/answers"
    predictions_df = score_valid_requests(
        deduplicate_by_id(requests, "request_id"), forest
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, batch_id)

    read_output = partial(
        read_batches, requests.sparkSession, path, predictions_df.schema
    )
    return StreamJob(
        start_stream(predictions_df, write_batch, output_dir, interval), read_output
    )


def start_serving(
    requests: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Score each batch with the current serving model and append one row per request to `answers`.

    A promotion takes effect from the next batch. Until a model is promoted, predictions fall back
    to the fixed formulas.
    """
    path = f"{output_dir}/answers"
    load_model = lru_cache(maxsize=1)(registry.load)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        model_id = registry.serving_id()
        predictions_df = predict_with_fallback(
            batch, None if model_id is None else load_model(model_id)
        )
        model_id_col = F.lit(model_id).cast("bigint").alias("model_id")
        append_batch(
            predictions_df.select("request_id", model_id_col, "method", "estimate"),
            path,
            batch_id,
        )

    read_output = partial(read_batches, requests.sparkSession, path, _ANSWER_SCHEMA)
    query = start_stream(
        deduplicate_by_id(requests, "request_id"), score_batch, output_dir, interval
    )
    return StreamJob(query, read_output)


def start_retraining(
    observations: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Append complete observations to `examples` and retrain whenever a batch adds rows.

    Each new model is promoted immediately. Training reads the full history, so use `interval` to
    limit how often it runs.
    """
    path = f"{output_dir}/examples"
    read_examples = partial(
        read_batches, observations.sparkSession, path, OBSERVATION_SCHEMA
    )

    def retrain(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, batch_id)
        examples_df = read_examples()
        row_count = examples_df.count()
        serving_id = registry.serving_id()
        trained_row_count = (
            0
            if serving_id is None
            else registry.settings(serving_id).get("train_rows", 0)
        )
        if row_count and row_count != trained_row_count:
            forest = train_servable_forest(examples_df)
            saved_model = registry.save(
                forest, {**DEFAULT_FOREST_SETTINGS._asdict(), "train_rows": row_count}
            )
            registry.promote(saved_model.model_id)

    new_examples_df = complete_rows(observations).select(*MODEL_COLUMNS)
    return StreamJob(
        start_stream(new_examples_df, retrain, output_dir, interval), read_examples
    )

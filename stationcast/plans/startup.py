"""End-to-end jobs that turn raw exports into a deployed model, diagnostics and predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import run_concurrently
from stationcast.functions.metrics import rmse
from stationcast.functions.parsing import TIME_FORMATS
from stationcast.models.registry import ModelRegistry
from stationcast.models.serving import predict_with_fallback
from stationcast.models.training import (
    DEFAULT_FOREST_SETTINGS,
    get_feature_importances,
    to_forest,
    train_and_score,
)
from stationcast.operators.diagnostics import compute_residual_histogram, with_residuals
from stationcast.operators.loading import (
    LINE_KEY,
    LoadResult,
    NoObservationsError,
    OnError,
    staged_load,
)
from stationcast.operators.requests import deduplicate_requests
from stationcast.plans.exports import delivered_files
from stationcast.schema import LABEL
from stationcast.sources.exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stationcast.sources.storage import new_shared_path
from stationcast.sources.tables import read_table, create_typed_df, write_table

# The standard timestamp formats, plus the day-first format that some loggers use.
SERVICE_TIME_FORMATS = (*TIME_FORMATS, "dd/MM/yyyy HHmm 'UTC'")


def train_from_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    max_rows: int | None = None,
    on_error: OnError = "raise",
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Load an export directory, train the forest on 80% of the rows and evaluate it on the rest.

    Deploys the forest to `registry`. In addition to the `load_export_folder` tables, writes
    `held_out`, `importances` and `histogram`, overwriting any previous run. Returns 41 rows, with
    one `amount` per `section` and `item`. If no rows load or training fails, raises without
    generating fallback data and leaves existing outputs unchanged.
    """
    with staged_load(spark, export_dir, max_rows, on_error, fmt) as load:
        model, scored = _fit(load, export_dir)
        predictions = scored.select(
            *LINE_KEY, "station_id", "obs_ts", LABEL, "prediction"
        )
        write_tasks = [
            partial(write_table, with_residuals(predictions), f"{output_dir}/held_out"),
            partial(
                write_table, get_feature_importances(model), f"{output_dir}/importances"
            ),
            partial(_deploy_model, model, load, output_dir),
            partial(load.publish, output_dir),
        ]
        held_out, importances, *_ = run_concurrently(spark, write_tasks)
    histogram = write_table(
        compute_residual_histogram(held_out), f"{output_dir}/histogram"
    )

    sections = [
        _compute_holdout_metrics(held_out, load.rows),
        importances.select(*_metric_columns("importance", "feature", "importance")),
        histogram.select(*_metric_columns("histogram", "bin_no", "n")),
    ]
    sort_keys = ["section", F.col("item").try_cast("int"), "item"]
    report = (
        reduce(DataFrame.unionByName, sections)
        .coalesce(1)
        .sortWithinPartitions(*sort_keys)
    )
    return report.withColumn("loaded_rows", F.lit(load.rows).cast("bigint"))


def answer_from_registry(requests: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Return a `method` and `estimate` per distinct request, using the already deployed model."""
    forest = registry.serving()
    if forest is None:
        raise LookupError(f"No model is in service in {registry.path}")
    predictions = predict_with_fallback(deduplicate_requests(requests), forest)
    return predictions.select("request_id", "method", "estimate")


def exports_to_diagnostics(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered exports: load, split, train, score and evaluate."""
    output_dir = output_dir or new_shared_path(spark, "startup")
    with delivered_files(spark, tables_dir) as export_dir:
        return train_from_exports(spark, export_dir, output_dir)


def serve_from_exports(
    requests: DataFrame, export_dir: str, output_dir: str, time_formats: Sequence[str]
) -> DataFrame:
    """Train the forest on an export directory, deploy it and write its predictions to `answers`.

    Also writes `registry` and the `load_export_folder` tables. If no rows load or training fails,
    raises and leaves the existing model and outputs unchanged.
    """
    spark = requests.sparkSession
    with staged_load(
        spark, export_dir, fmt=ExportFormat(time_formats=time_formats)
    ) as load:
        model, _ = _fit(load, export_dir)
        write_tasks = [
            partial(_deploy_model, model, load, output_dir),
            partial(load.publish, output_dir),
        ]
        registry, _ = run_concurrently(spark, write_tasks)
    predictions = answer_from_registry(requests, registry)
    with_row_count = predictions.withColumn(
        "loaded_rows", F.lit(load.rows).cast("bigint")
    )
    return write_table(with_row_count, f"{output_dir}/answers")


def exports_to_answers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the delivered exports, then score the requests with the saved model."""
    output_dir = output_dir or new_shared_path(spark, "service")
    requests = read_table(spark, tables_dir, "requests")
    with delivered_files(spark, tables_dir) as export_dir:
        return serve_from_exports(
            requests, export_dir, output_dir, SERVICE_TIME_FORMATS
        )


def _fit(load: LoadResult, export_dir: str) -> tuple[PipelineModel, DataFrame]:
    if not load.rows:
        raise NoObservationsError(f"No line in {export_dir} gives a clean observation")
    return train_and_score(load.observations, LINE_KEY)


def _deploy_model(
    model: PipelineModel, load: LoadResult, output_dir: str
) -> ModelRegistry:
    registry = ModelRegistry(load.observations.sparkSession, f"{output_dir}/registry")
    saved_model = registry.save(
        to_forest(model),
        {**DEFAULT_FOREST_SETTINGS._asdict(), "loaded_rows": load.rows},
    )
    registry.promote(saved_model.model_id)
    return registry


def _compute_holdout_metrics(held_out: DataFrame, loaded_rows: int) -> DataFrame:
    test_rows, label_min, label_max, label_stddev, test_rmse = held_out.agg(
        F.count("*"), F.min(LABEL), F.max(LABEL), F.stddev_pop(LABEL), rmse("residual")
    ).first()
    metrics = [
        ("rows", "train", loaded_rows - test_rows),
        ("rows", "test", test_rows),
        ("actual", "min", label_min),
        ("actual", "max", label_max),
        ("actual", "stddev", label_stddev),
        ("error", "rmse", test_rmse),
    ]
    return create_typed_df(
        held_out.sparkSession, metrics, "section string, item string, amount double"
    )


def _metric_columns(section: str, item_col: str, amount_col: str) -> list[Column]:
    return [
        F.lit(section).alias("section"),
        F.col(item_col).cast("string").alias("item"),
        F.col(amount_col).cast("double").alias("amount"),
    ]

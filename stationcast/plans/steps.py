"""Individual pipeline steps, each run in isolation over a full table.

Use these to inspect the output of a single stage when debugging a larger job.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import cached, materialize
from stationcast.functions import clock, parsing, values
from stationcast.models import fallbacks, serving, training
from stationcast.models.forest import Forest
from stationcast.models.registry import get_latest_forest
from stationcast.operators import columns, diagnostics, loading, requests, sampling
from stationcast.operators.feed import deduplicate_readings, parse_feed
from stationcast.plans.exports import delivered_files
from stationcast.schema import (
    EXPORT_HEADERS,
    FEATURES,
    FOREST_NODES_TYPE,
    LABEL,
    MEASUREMENTS,
    MODEL_COLUMNS,
    OBSERVATION_SCHEMA,
    REQUEST_SCHEMA,
)
from stationcast.sources.export_folder import read_station_csv
from stationcast.sources.tables import read_table, create_typed_df


def raw_export_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six required fields of every data line as raw text, including unloadable lines."""
    column_mapping = {
        header: f"{column}_text" for column, header in EXPORT_HEADERS.items()
    }
    with delivered_files(spark, tables_dir) as export_dir:
        raw = columns.rename_columns(
            read_station_csv(spark, export_dir, headers=list(column_mapping)),
            column_mapping,
        )
        return materialize(
            columns.select_columns(
                raw, ["export_id", "line_no", *column_mapping.values()]
            )
        )


def loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the clean observations with their source export ID and line number."""
    with delivered_files(spark, tables_dir) as export_dir:
        observations = loading.load_observations(spark, export_dir)
        return materialize(
            observations.select(
                "export_id", "line_no", "obs_ts", *MODEL_COLUMNS, "origin"
            )
        )


def feed_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct measurement string in the feed with its count and parsed value."""
    feed = read_table(spark, tables_dir, "feed_readings")
    raw_values = feed.unpivot(
        [], [f"{name}_text" for name in MEASUREMENTS], "column", "cell_text"
    )
    value_counts = columns.count_rows(raw_values, ["cell_text"])
    return value_counts.withColumn("number", parsing.parse_decimal_comma("cell_text"))


def feed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct raw date/time pair in the feed with its count and parsed timestamp."""
    feed = read_table(spark, tables_dir, "feed_readings")
    value_counts = columns.count_rows(feed, ["date_text", "time_text"])
    return value_counts.withColumn(
        "obs_ts", parsing.parse_timestamp("date_text", "time_text")
    )


def stored_against_derived_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count observations by stored hour and hour derived from `obs_ts`, which should match."""
    derived = _read_observations(spark, tables_dir).withColumn(
        "derived", clock.hour_of_day("obs_ts")
    )
    return columns.count_rows(derived, ["hour_utc", "derived"])


def stored_against_derived_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count observations by stored month and month derived from `obs_ts`, which should match."""
    derived = _read_observations(spark, tables_dir).withColumn(
        "derived", clock.month_of_year("obs_ts")
    )
    return columns.count_rows(derived, ["month_utc", "derived"])


def observations_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count observations per station to show data skew in the archive."""
    return columns.count_rows(_read_observations(spark, tables_dir), ["station_id"])


def observations_without_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the observations with no missing values in the six model columns."""
    return columns.drop_incomplete(_read_observations(spark, tables_dir))


def observations_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all observations, filling missing values in the model columns with fixed defaults."""
    return columns.fill_defaults(_read_observations(spark, tables_dir))


def observations_against_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count observations by range violation to show weather that would fail request validation."""
    validated = requests.check_domains(_read_observations(spark, tables_dir))
    return columns.count_rows(validated, ["is_valid", "violations"])


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each station's complete observations in the training and test sets."""
    complete = training.complete_rows(_read_observations(spark, tables_dir))
    subset = F.when(sampling.is_held_out(["obs_id"]), "test").otherwise("train")
    sizes = columns.count_rows(
        complete.withColumn("subset", subset), ["station_id", "subset"]
    )
    return sizes.select("station_id", "n", "subset")


def typed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return deduplicated requests with their features cast to the model's input types."""
    return columns.cast_columns(_read_requests(spark, tables_dir), REQUEST_SCHEMA)


def uncastable_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return readings with non-missing, non-numeric values and list the affected columns."""
    feed = read_table(spark, tables_dir, "feed_readings")
    text_cols = (
        F.translate(f"{name}_text", ",", ".").alias(name) for name in MEASUREMENTS
    )
    schema = OBSERVATION_SCHEMA[: len(MEASUREMENTS)]
    _, rejected = columns.split_unconvertible(
        feed.select("reading_id", *text_cols), schema
    )
    return deduplicate_readings(rejected)


def request_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble the feature vector for each request whose features are all finite."""
    valid_requests = requests.cast_requests(_read_requests(spark, tables_dir)).filter(
        values.all_finite(FEATURES)
    )
    vectors = training.assemble_features(valid_requests)
    return vectors.select(
        "request_id", vector_to_array(F.col("features")).alias("features")
    )


def fitted_forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest on all complete observations and return its nodes for `saved_forests`."""
    with cached(
        training.select_training_examples(_read_observations(spark, tables_dir))
    ) as examples:
        forest = training.train_servable_forest(examples)
    nodes = create_typed_df(spark, [(forest.nodes(),)], f"nodes {FOREST_NODES_TYPE}")
    return nodes.select(F.inline("nodes"))


def scored_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest forest's unrounded prediction for each complete, valid feed reading."""
    scored = training.score_table(
        _load_latest_forest(spark, tables_dir), _read_measured_feed(spark, tables_dir)
    )
    return scored.select("reading_id", LABEL, "prediction")


def feed_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 80% of the feed and score the rest, to evaluate training on recent data alone."""
    _, scored = training.train_and_score(
        _read_measured_feed(spark, tables_dir), ["reading_id"]
    )
    return scored.select("reading_id", LABEL, "prediction")


def feed_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return feature importances of a forest trained on the feed, to compare with the archive's."""
    model, _ = training.train_and_score(
        _read_measured_feed(spark, tables_dir), ["reading_id"]
    )
    return training.get_feature_importances(model)


def forest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest forest's rounded estimate per request, or null if it cannot be scored."""
    scored = serving.score_requests(
        _load_latest_forest(spark, tables_dir), _read_requests(spark, tables_dir)
    )
    return scored.select("request_id", "estimate")


def answers_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each request with the latest forest, falling back to a baseline formula."""
    forest = _load_latest_forest(spark, tables_dir)
    predictions = serving.predict_with_fallback(
        _read_requests(spark, tables_dir), forest
    )
    return predictions.select("request_id", "method", "estimate")


def linear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the linear baseline to observations whose measurements are all valid."""
    scored = fallbacks.linear_baseline(_read_measured_observations(spark, tables_dir))
    return scored.select("obs_id", LABEL, "prediction")


def rain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the rain baseline to observations whose measurements are all valid."""
    scored = fallbacks.rain_baseline(_read_measured_observations(spark, tables_dir))
    return scored.select("obs_id", LABEL, "prediction")


def linear_residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the linear baseline's residual histogram over the full archive."""
    return diagnostics.compute_residual_histogram(linear_scores(spark, tables_dir))


def holdout_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the residual of each valid holdout score."""
    residuals = diagnostics.with_residuals(
        read_table(spark, tables_dir, "holdout_scores")
    )
    return residuals.select("run_id", "example_id", "residual")


def rounded_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round each finite holdout prediction the same way as a served prediction."""
    finite_scores = read_table(spark, tables_dir, "holdout_scores").filter(
        values.is_finite("prediction")
    )
    estimate = values.round_prediction("prediction").alias("estimate")
    return finite_scores.select("run_id", "example_id", "prediction", estimate)


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all points for each run's actual vs. predicted scatter plot."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    return diagnostics.get_scatter_points(scores, ["run_id", "example_id"])


def tested_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the range of actual holdout temperatures for each run and station."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    return diagnostics.actual_range(scores, ["run_id", "station_id"])


def _read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def _read_measured_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_observations(spark, tables_dir).filter(
        values.all_valid_measurements(MEASUREMENTS)
    )


def _read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.deduplicate_requests(read_table(spark, tables_dir, "requests"))


def _read_measured_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = parse_feed(read_table(spark, tables_dir, "feed_readings"))
    valid_readings = feed.filter(values.all_valid_measurements(MODEL_COLUMNS))
    return deduplicate_readings(valid_readings.select("reading_id", *MODEL_COLUMNS))


def _load_latest_forest(spark: SparkSession, tables_dir: str) -> Forest:
    return get_latest_forest(read_table(spark, tables_dir, "saved_forests"))

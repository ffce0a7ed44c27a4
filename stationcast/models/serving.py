"""Score temperature requests. Nothing here shuffles, so it all works on streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.values import all_finite, round_prediction
from stationcast.models.fallbacks import linear_estimate, rain_estimate
from stationcast.models.forest import Forest
from stationcast.models.registry import Deployment
from stationcast.models.training import Model
from stationcast.operators.columns import fill_defaults
from stationcast.operators.requests import check_domains, cast_requests
from stationcast.schema import FEATURES, SENSOR_FEATURES


def score_requests(model: Model, requests: DataFrame) -> DataFrame:
    """Cast the requests and add the model's rounded `estimate`, null unless all features are finite."""
    scored_df = _predict_where_complete(model, cast_requests(requests))
    return scored_df.withColumn("estimate", round_prediction("prediction")).drop(
        "prediction"
    )


def predict_with_fallback(requests: DataFrame, model: Model | None = None) -> DataFrame:
    """Cast the requests and add a rounded `estimate` and the `method` that produced it.

    With a model, `forest` is used when all five features are finite. Without one, the `linear`
    formula is used when the three sensor features are finite. All other requests fall back to the
    `rain` formula if precipitation is finite, and to `none` otherwise.
    """
    typed_df = cast_requests(requests)
    if model is None:
        return _with_estimate_and_method(
            typed_df.withColumn("prediction", F.lit(None)), has_model=F.lit(False)
        )
    return _with_estimate_and_method(
        _predict_where_complete(model, typed_df), has_model=F.lit(True)
    )


def predict_as_deployed(
    requests: DataFrame, deployments: Sequence[Deployment]
) -> DataFrame:
    """Like `predict_with_fallback`, but use the model serving at `requested_at` and add `model_id`.

    `deployments` must be ordered newest first. A single conditional replaces an as-of join.
    """
    model_id, prediction = F.lit(None), F.lit(None)
    for forest, since_micros in reversed(deployments):
        is_deployed = F.unix_micros("requested_at") >= since_micros
        model_id = F.when(is_deployed, forest.model_id).otherwise(model_id)
        prediction = F.when(is_deployed, forest.estimate()).otherwise(prediction)
    scored_df = cast_requests(requests).withColumns(
        {"model_id": model_id.cast("bigint"), "prediction": prediction}
    )
    return _with_estimate_and_method(scored_df, has_model=F.isnotnull("model_id"))


def score_valid_requests(requests: DataFrame, forest: Forest) -> DataFrame:
    """Score the requests that are within the allowed ranges, and mark the others `rejected`."""
    scored_df = forest.transform(check_domains(requests))
    is_valid = F.col("is_valid")
    return scored_df.select(
        "request_id",
        F.when(is_valid, "answered").otherwise("rejected").alias("status"),
        F.when(is_valid, forest.model_id).cast("bigint").alias("model_id"),
        F.when(is_valid, round_prediction("prediction")).alias("estimate"),
    )


def _predict_where_complete(model: Model, typed_df: DataFrame) -> DataFrame:
    """Add `prediction`, null where a feature is missing.

    Models reject missing values, so defaults are imputed and those rows' predictions discarded.
    This takes one pass, whereas a filter and union would take two.
    """
    input_df = typed_df.select(F.struct(*typed_df.columns).alias("sent"), *FEATURES)
    scored_df = model.transform(fill_defaults(input_df)).select("sent.*", "prediction")
    return scored_df.withColumn(
        "prediction", F.when(all_finite(FEATURES), F.col("prediction"))
    )


def _with_estimate_and_method(scored_df: DataFrame, has_model: Column) -> DataFrame:
    method = (
        F.when(has_model & all_finite(FEATURES), "forest")
        .when(~has_model & all_finite(SENSOR_FEATURES), "linear")
        .when(all_finite(["precipitation"]), "rain")
        .otherwise("none")
    )
    estimate = (
        F.when(F.col("method") == "forest", F.col("prediction"))
        .when(F.col("method") == "linear", linear_estimate())
        .when(F.col("method") == "rain", rain_estimate())
    )
    return (
        scored_df.withColumn("method", method)
        .withColumn("estimate", estimate)
        .withColumn("estimate", round_prediction("estimate"))
        .drop("prediction")
    )

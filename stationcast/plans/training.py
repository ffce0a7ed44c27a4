"""Jobs that prepare training data, and train and evaluate random forests."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import cached, run_concurrently
from stationcast.functions.metrics import residual
from stationcast.models import station_forests, validation
from stationcast.models.forecast import forecast_ahead
from stationcast.models.promotion import train_and_promote_if_better
from stationcast.models.refreshing import refresh_forest
from stationcast.models.registry import ModelRegistry, get_latest_forest
from stationcast.models.training import (
    complete_rows,
    get_feature_importances,
    add_holdout_flag,
    save_model,
    score_table,
    train_forest,
    select_training_examples,
)
from stationcast.models.tuning import tune_forest_size
from stationcast.operators import sampling
from stationcast.operators.columns import count_rows
from stationcast.operators.screening import screen_observations
from stationcast.schema import FEATURES, LABEL, MODEL_COLUMNS
from stationcast.sources.storage import new_shared_path, scratch_folder
from stationcast.sources.tables import (
    read_table,
    create_typed_df,
    write_table,
    write_tables,
)

_PROMOTION_SCHEMA = (
    "incumbent_model_id bigint, train_rows bigint, test_rows bigint, test_stddev double,"
    " incumbent_rmse double, candidate_rmse double, promoted boolean, serving_rmse double"
)
_REFRESH_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, saved_mean double,"
    " node_rows bigint, node_mean double, node_variance double"
)


def cap_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 complete observations for single-machine use."""
    complete_df = complete_rows(read_table(spark, tables_dir, "observations"))
    return sampling.cap_sample(
        complete_df.select("obs_id", "station_id", *MODEL_COLUMNS), ["obs_id"]
    )


def split_training_examples(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled feature vectors to `examples`, partitioned into `train` and `test` sets."""
    output_dir = output_dir or new_shared_path(spark, "split")
    complete_df = select_training_examples(
        read_table(spark, tables_dir, "observations")
    )
    examples = add_holdout_flag(complete_df).select(
        "obs_id",
        F.when(F.col("held_out"), "test").otherwise("train").alias("subset"),
        F.array(*FEATURES).cast("array<double>").alias("features"),
        LABEL,
    )
    return write_table(examples, f"{output_dir}/examples", ["subset"])


def train_and_score_holdout(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a forest on 80% of the archive and score the rest. Writes `model` and `held_out`."""
    output_dir = output_dir or new_shared_path(spark, "training")
    examples = select_training_examples(
        read_table(spark, tables_dir, "observations"), ["station_id"]
    )
    with cached(add_holdout_flag(examples)) as split_df:
        model = train_forest(split_df.filter("NOT held_out"))
        holdout_df = score_table(model, split_df.filter("held_out")).select(
            "obs_id", "station_id", LABEL, "prediction", residual().alias("residual")
        )
        write_tasks = [
            partial(write_table, holdout_df, f"{output_dir}/held_out"),
            partial(save_model, model, f"{output_dir}/model"),
        ]
        return run_concurrently(spark, write_tasks)[0]


def screen_and_train(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine superseded, invalid and suspect readings, then train and test on the rest.

    Writes `quarantine` (with reasons), the `screened` observations, `counts` by outcome, `model`
    and `outcomes`. Returns `outcomes`, which labels each observation `train`, `test` or with its
    fault, and includes predictions for test rows. If training fails, raises and writes no output.
    """
    output_dir = output_dir or new_shared_path(spark, "screening")
    flagged_df = add_holdout_flag(
        screen_observations(read_table(spark, tables_dir, "observations"))
    )
    outcome = F.coalesce("fault", F.when(F.col("held_out"), "test").otherwise("train"))
    with scratch_folder(spark, "screened") as staging_dir:
        classified_df = flagged_df.withColumn("outcome", outcome).drop(
            "fault", "held_out"
        )
        staged_df = write_table(classified_df, staging_dir, ["outcome"])
        model = train_forest(staged_df.filter("outcome = 'train'"))
        save_model(model, f"{output_dir}/model")
        scored_df = score_table(model, staged_df.filter("outcome = 'test'"))
        outcomes = scored_df.unionByName(
            staged_df.filter("outcome != 'test'"), allowMissingColumns=True
        )
        passed_screening = F.col("outcome").isin("train", "test")
        return write_tables(
            output_dir,
            outcomes=outcomes.select("obs_id", "station_id", "outcome", "prediction"),
            screened=staged_df.filter(passed_screening),
            quarantine=staged_df.filter(~passed_screening).withColumnRenamed(
                "outcome", "reason"
            ),
            counts=count_rows(staged_df, ["outcome"]),
        )["outcomes"]


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a forest and return each feature's importance as its share of variance reduction."""
    examples = add_holdout_flag(
        select_training_examples(read_table(spark, tables_dir, "observations"))
    )
    with cached(examples.drop("obs_id")) as split_df:
        train_df = split_df.filter("NOT held_out")
        train_rows = F.lit(train_df.count()).cast("bigint")
        return get_feature_importances(train_forest(train_df)).withColumn(
            "train_rows", train_rows
        )


def per_station_forests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one forest per station and compare its holdout error with a constant baseline.

    Writes `models`, the input to `score_by_station`, and the `held_out` predictions.
    """
    output_dir = output_dir or new_shared_path(spark, "stations")
    examples = select_training_examples(
        read_table(spark, tables_dir, "observations"), ["station_id"]
    )
    with cached(add_holdout_flag(examples)) as split_df:
        fitted_models = station_forests.fit_station_forests(
            split_df.filter("NOT held_out")
        )
        models = write_table(fitted_models, f"{output_dir}/models")
        scored_df = station_forests.score_by_station(
            models, split_df.filter("held_out")
        )
        holdout_df = write_table(
            scored_df.drop("held_out", *FEATURES), f"{output_dir}/held_out"
        )
    return station_forests.station_errors(models, holdout_df)


def tune_forest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate six forest sizes, refit the best on all rows and save it as `model`."""
    output_dir = output_dir or new_shared_path(spark, "tuning")
    model, cv_errors = tune_forest_size(read_table(spark, tables_dir, "observations"))
    save_model(model, f"{output_dir}/model")
    return cv_errors


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the forest on each quarter, training only on earlier data to simulate serving."""
    return validation.backtest_by_quarter(read_table(spark, tables_dir, "observations"))


def unseen_station_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the forest on held-out stations to estimate its error on a new station."""
    return validation.leave_stations_out(read_table(spark, tables_dir, "observations"))


def cap_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the learning curve for training sets capped at 1,000, 10,000 and 100,000 rows."""
    return validation.learning_curve(read_table(spark, tables_dir, "observations"))


def boosted_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the random forest with gradient-boosted trees on the holdout set."""
    return validation.forest_against_boosting(
        read_table(spark, tables_dir, "observations")
    )


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each hour from July 2024 onward using the station's conditions a day earlier."""
    return forecast_ahead(read_table(spark, tables_dir, "observations"))


def retrain_and_promote(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a candidate forest and promote it in `registry` only if it beats the serving model.

    An empty registry is seeded with the latest saved forest. `serving_rmse` is computed with the
    model reloaded from storage, verifying that it can be served after a restart without retraining.
    """
    registry = ModelRegistry(
        spark, f"{output_dir or new_shared_path(spark, 'promotion')}/registry"
    )
    saved_forests = read_table(spark, tables_dir, "saved_forests")
    if registry.serving_id() is None:
        registry.promote(registry.save(get_latest_forest(saved_forests)).model_id)
    candidate_id = _get_next_model_id(saved_forests, registry)

    examples = add_holdout_flag(
        select_training_examples(read_table(spark, tables_dir, "observations"))
    )
    with cached(examples.drop("obs_id")) as split_df:
        train_df = split_df.filter("NOT held_out")
        test_df = split_df.filter("held_out")
        test_stats = test_df.agg(*validation.label_summary()).first()
        report = {
            **train_and_promote_if_better(
                registry, train_df, test_df, candidate_id
            )._asdict(),
            "train_rows": train_df.count(),
            "test_rows": test_stats.rows,
            "test_stddev": test_stats.stddev,
            "serving_rmse": validation.model_rmse(registry.serving(), test_df),
        }
    return create_typed_df(spark, [report], _PROMOTION_SCHEMA)


def refresh_saved_forest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the latest forest's node statistics from the full archive.

    Returns each node's new statistics alongside its saved mean. The splits are unchanged, so this
    takes one pass and no retraining. The refreshed forest is saved to `registry` under a new ID,
    ready for promotion.
    """
    registry = ModelRegistry(
        spark, f"{output_dir or new_shared_path(spark, 'refresh')}/registry"
    )
    saved_forests = read_table(spark, tables_dir, "saved_forests")
    latest_forest = get_latest_forest(saved_forests)
    refreshed_forest = refresh_forest(
        latest_forest,
        select_training_examples(read_table(spark, tables_dir, "observations")),
    )
    refreshed_forest = replace(
        refreshed_forest, model_id=_get_next_model_id(saved_forests, registry)
    )
    registry.save(refreshed_forest, {"refreshed_from": latest_forest.model_id})
    node_pairs = zip(latest_forest.nodes(), refreshed_forest.nodes(), strict=True)
    records = [
        {**new._asdict(), "saved_mean": old.node_mean} for old, new in node_pairs
    ]
    return create_typed_df(spark, records, _REFRESH_SCHEMA)


def _get_next_model_id(saved_forests: DataFrame, registry: ModelRegistry) -> int:
    max_saved_id = saved_forests.agg(F.max("model_id")).first()[0] or 0
    return max([max_saved_id, *registry.model_ids()]) + 1

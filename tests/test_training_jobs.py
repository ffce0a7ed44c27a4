"""Tests for model training jobs: row counts, baselines, holdout accuracy and persisted outputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from stationcast.models.registry import ModelRegistry
from stationcast.models.training import to_forest
from stationcast.operators.loading import NoObservationsError
from stationcast.plans import steps, training
from stationcast.plans.exports_sql import LOAD_STATION_EXPORTS
from stationcast.plans.startup import exports_to_answers, exports_to_diagnostics
from stationcast.plans.steps_sql import ANSWERS_WITH_FALLBACK
from stationcast.schema import FEATURES, MODEL_COLUMNS
from tests.brute_force import (
    hash_bucket,
    complete_observations,
    predict,
    pooled_rmse,
    rms,
    to_pandas,
)
from tests.comparison import run_sql
from tests.made_up import (
    NAN,
    START,
    make_constant_forest,
    make_export_bytes,
    make_observation,
    read_pandas_table,
    make_saved_forest_row,
    write_tables,
)


@pytest.fixture(scope="module")
def complete(medium_tables):
    return complete_observations(medium_tables).sort_values("obs_id")


@pytest.fixture(scope="module")
def train(complete):
    return complete[~complete.held_out]


@pytest.fixture(scope="module")
def held_out(complete):
    return complete[complete.held_out]


def test_holdout_predictions_are_accurate_and_match_saved_model(
    spark, medium_tables, held_out, tmp_path
):
    result = training.train_and_score_holdout(spark, medium_tables, str(tmp_path))
    scored = to_pandas(result).sort_values("obs_id")
    saved_model = to_forest(PipelineModel.load(str(tmp_path / "model")))
    assert scored.obs_id.tolist() == held_out.obs_id.tolist()
    assert scored.prediction.to_numpy() == pytest.approx(predict(saved_model, held_out))
    assert (scored.residual == scored.temperature - scored.prediction).all()
    assert rms(scored.residual) <= 0.7 * held_out.temperature.std()


def test_holdout_rows_do_not_affect_training(spark, tmp_path):
    is_held_out = hash_bucket("split", pd.Series(range(300)), 100) >= 80
    predictions = []
    for held_out_label in (0.0, 500.0):
        labels = [held_out_label if is_held_out[n] else n % 24 for n in range(300)]
        rows = [make_observation(n, 1, n, label) for n, label in enumerate(labels)]
        tables = write_tables(tmp_path / str(held_out_label), observations=rows)
        scored = training.train_and_score_holdout(spark, tables)
        predictions.append(dict(scored.select("obs_id", "prediction").collect()))
    assert predictions[0] == pytest.approx(predictions[1])


def test_importances_sum_to_one_and_favour_hour_and_humidity(
    spark, medium_tables, train
):
    result = to_pandas(training.forest_feature_importances(spark, medium_tables))
    scores = result.set_index("feature").importance
    assert result.sort_values("slot").feature.tolist() == list(FEATURES)
    assert set(result.train_rows) == {len(train)}
    assert scores.min() >= 0 and scores.sum() == pytest.approx(1)
    assert (
        scores.hour_utc >= 0.1
        and min(scores.hour_utc, scores.humidity) > scores.precipitation
    )


def test_station_forests_outperform_mean_baseline(
    spark, medium_tables, train, held_out, tmp_path
):
    result = to_pandas(
        training.per_station_forests(spark, medium_tables, str(tmp_path))
    )
    scored = pd.read_parquet(tmp_path / "held_out")
    assert set(result.station_id) == set(train.station_id) & set(held_out.station_id)
    for row in result.itertuples():
        train_df, test_df = (
            df[df.station_id == row.station_id] for df in (train, scored)
        )
        assert row.train_rows == len(train_df)
        assert row.test_rows == sum(held_out.station_id == row.station_id)
        assert row.rmse == pytest.approx(rms(test_df.temperature - test_df.prediction))
        train_mean = train_df.temperature.mean()
        assert row.mean_rmse == pytest.approx(rms(test_df.temperature - train_mean))
    assert pooled_rmse(result, "rmse") <= 0.55 * pooled_rmse(result, "mean_rmse")


def test_tuning_prefers_deeper_trees_and_saves_best_model(
    spark, medium_tables, complete, tmp_path
):
    result = to_pandas(training.tune_forest(spark, medium_tables, str(tmp_path)))
    rmse_grid = result.pivot(index="max_depth", columns="num_trees", values="cv_rmse")
    assert set(result.n) == {len(complete)}
    assert result.label_stddev.tolist() == pytest.approx(
        [complete.temperature.std(ddof=0)] * 6
    )
    assert (rmse_grid.diff().dropna() < 0).all(axis=None)
    assert (rmse_grid.loc[[5, 8]] <= 0.7 * complete.temperature.std()).all(axis=None)
    [best] = result[result.is_best].itertuples()
    saved_model = PipelineModel.load(str(tmp_path / "model")).stages[-1]
    assert best.cv_rmse == result.cv_rmse.min()
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )


def assert_trial_used_split(row, train_df, test_df):
    assert (row.train_rows, row.test_rows) == (len(train_df), len(test_df))
    assert row.mean_rmse == pytest.approx(
        rms(test_df.temperature - train_df.temperature.mean())
    )


def test_backtest_trains_only_on_rows_received_before_cutoff(
    spark, medium_tables, complete
):
    result = to_pandas(training.rolling_backtest(spark, medium_tables))
    quarters = complete.obs_ts.dropna().dt.tz_localize(None).dt.to_period("Q")
    assert len(result) == quarters.nunique() - 1
    for row in result.itertuples():
        start = pd.Timestamp(row.quarter_start, tz="UTC")
        is_test = complete.obs_ts.between(
            start, start + pd.DateOffset(months=3), inclusive="left"
        )
        is_train = (complete.obs_ts < start) & (complete.received_at < start)
        assert_trial_used_split(row, complete[is_train], complete[is_test])
    assert pooled_rmse(result, "rmse") <= 0.8 * pooled_rmse(result, "mean_rmse")


def test_cross_validation_groups_folds_by_station(spark, medium_tables, complete):
    result = to_pandas(training.unseen_station_validation(spark, medium_tables))
    fold = hash_bucket("fold", complete.station_id, 5)
    assert set(result.fold) == set(fold)
    for row in result.itertuples():
        assert_trial_used_split(
            row, complete[fold != row.fold], complete[fold == row.fold]
        )
        assert row.test_stations == complete[fold == row.fold].station_id.nunique()
    assert pooled_rmse(result, "rmse") <= 0.75 * pooled_rmse(result, "mean_rmse")


def test_learning_curve_has_exact_sample_sizes(spark, medium_tables, train, held_out):
    result = to_pandas(training.cap_learning_curve(spark, medium_tables)).set_index(
        "cap"
    )
    expected_sizes = {
        "1000": 1000,
        "10000": 10000,
        "100000": len(train),
        "all": len(train),
    }
    assert result.train_rows.to_dict() == expected_sizes
    assert set(result.test_rows) == {len(held_out)}
    assert result.test_stddev.tolist() == pytest.approx(
        [held_out.temperature.std(ddof=0)] * 4
    )
    assert (result.test_rmse <= 0.75 * result.test_stddev).all()


def test_boosted_rmse_does_not_exceed_forest_rmse(spark, medium_tables, held_out):
    result = to_pandas(training.boosted_challenger(spark, medium_tables))
    assert sorted(result.obs_id) == held_out.obs_id.tolist()
    forest_rmse = rms(result.temperature - result.forest_prediction)
    boosted_rmse = rms(result.temperature - result.boosted_prediction)
    assert boosted_rmse <= forest_rmse <= 0.7 * result.temperature.std()


def test_forecast_pairs_latest_hourly_records_one_day_apart(spark, medium_tables):
    obs_df = read_pandas_table(medium_tables, "observations").dropna(subset="obs_ts")
    obs_df = obs_df.assign(hour=obs_df.obs_ts.dt.floor("h")).sort_values(
        ["received_at", "obs_id"]
    )
    hourly_df = obs_df.drop_duplicates(["station_id", "hour"], keep="last")
    hourly_df = hourly_df[np.isfinite(hourly_df[list(MODEL_COLUMNS)]).all(axis=1)]
    hourly_df = hourly_df[["station_id", "hour", "temperature"]]
    lagged_df = hourly_df.assign(hour=hourly_df.hour + pd.Timedelta(days=1))
    pairs_df = hourly_df.merge(lagged_df, on=["station_id", "hour"])
    expected = pairs_df[pairs_df.hour >= "2024-07-01"].itertuples(index=False)

    result = to_pandas(training.next_day_forecast(spark, medium_tables))
    assert sorted(result.drop(columns="forecast").itertuples(index=False)) == sorted(
        expected
    )
    assert rms(result.temperature - result.forecast) <= 0.7 * result.temperature.std()


def test_forecast_is_null_without_training_data(spark, tmp_path):
    rows = [make_observation(1, 1, 5000, 20.0), make_observation(2, 1, 5024, 22.0)]
    result = training.next_day_forecast(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert result.drop("target_hour").collect() == [(1, 22.0, 20.0, None)]


def test_retraining_serves_model_with_lower_rmse(
    spark, medium_tables, train, held_out, tmp_path
):
    [report] = training.retrain_and_promote(
        spark, medium_tables, str(tmp_path)
    ).collect()
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    incumbent, candidate = (
        registry.load(model_id) for model_id in registry.model_ids()
    )
    assert report[:3] == (incumbent.model_id, len(train), len(held_out))
    for forest, rmse in (
        (incumbent, report.incumbent_rmse),
        (candidate, report.candidate_rmse),
    ):
        assert rmse == pytest.approx(
            rms(held_out.temperature - predict(forest, held_out))
        )
    assert report.candidate_rmse <= 0.7 * report.test_stddev
    assert report.serving_rmse == pytest.approx(
        min(report.incumbent_rmse, report.candidate_rmse)
    )


@pytest.mark.parametrize(("incumbent", "promoted"), [(20.0, False), (25.0, True)])
def test_promotion_requires_strictly_lower_rmse(spark, tmp_path, incumbent, promoted):
    tables = write_tables(
        tmp_path,
        observations=[make_observation(n, 1, n, 20.0) for n in range(50)],
        saved_forests=[make_saved_forest_row(make_constant_forest(incumbent))],
    )
    [report] = training.retrain_and_promote(spark, tables).collect()
    assert (report.promoted, report.serving_rmse) == (promoted, 0.0)


def test_end_to_end_pipeline_reports_consistent_metrics(spark, medium_tables, tmp_path):
    report = to_pandas(exports_to_diagnostics(spark, medium_tables, str(tmp_path)))
    metrics = report.set_index(["section", "item"]).amount
    loaded_count = len(run_sql(LOAD_STATION_EXPORTS, medium_tables))
    scored = pd.read_parquet(tmp_path / "held_out")
    assert len(report) == 41 and set(report.loaded_rows) == {loaded_count}
    assert metrics["rows"].to_dict() == {
        "train": loaded_count - len(scored),
        "test": len(scored),
    }
    assert len(scored) / loaded_count == pytest.approx(
        0.2, abs=5 * np.sqrt(0.16 / loaded_count)
    )
    assert metrics["error", "rmse"] == pytest.approx(rms(scored.residual))
    assert metrics["error", "rmse"] <= 0.7 * metrics["actual", "stddev"]
    assert metrics["importance"].sum() == pytest.approx(1)
    counts = [metrics["histogram", str(bin_no)] for bin_no in range(30)]
    assert counts == np.histogram(scored.residual, 30)[0].tolist()


def test_empty_input_raises_and_preserves_existing_outputs(spark, tmp_path):
    def write_inputs(*lines):
        export = (1, 1, "a.csv", START, make_export_bytes(*lines))
        request = (1, None, START, 0.0, 1000.0, 60.0, 3.0, 3.0)
        return write_tables(
            tmp_path / str(len(lines)), export_files=[export], requests=[request]
        )

    output = tmp_path / "out"
    day_first_lines = ["01/03/2024;0300 UTC;21,5;0;1000;60"] * 20
    predictions = exports_to_answers(spark, write_inputs(*day_first_lines), str(output))
    assert predictions.collect() == [(1, "forest", 21.5, 20)]
    existing_paths = sorted(output.rglob("*"))
    for job in (exports_to_answers, exports_to_diagnostics):
        with pytest.raises(NoObservationsError):
            job(spark, write_inputs(), str(output))
    assert sorted(output.rglob("*")) == existing_paths


def test_screening_stages_exclude_rows_rejected_upstream(spark, tmp_path):
    invalid_humidity_row = (*make_observation(6, 1, 3, 20.0)[:7], 101.0, 3, 2)
    series = [
        (1, 0, 20.0),
        (2, 1, 20.0),
        (3, 1, 30.0),
        (4, 1, NAN),
        (5, 2, 20.0),
        (7, 4, 30.0),
    ]
    series += [(8, 5, 20.0), (9, 6, -9999.0), *((n, n, 18.0) for n in range(10, 16))]
    series += [(n, n, 20 + n % 4 / 2) for n in range(100, 200)]
    rows = [
        invalid_humidity_row,
        *(make_observation(n, 1, hour, temp) for n, hour, temp in series),
    ]
    tables = write_tables(tmp_path, observations=rows)
    output = tmp_path / "out"
    result = to_pandas(training.screen_and_train(spark, tables, str(output))).set_index(
        "obs_id"
    )

    rejects = {
        2: "replaced",
        3: "suspect",
        4: "incomplete",
        6: "impossible",
        9: "impossible",
    }
    rejects |= dict.fromkeys(range(10, 16), "suspect")
    split = np.where(
        hash_bucket("split", result.index.to_series(), 100) >= 80, "test", "train"
    )
    assert len(result) == len(rows)
    assert result.outcome.to_dict() == dict(zip(result.index, split)) | rejects
    assert result.prediction.notna().equals(result.outcome == "test")
    assert (
        pd.read_parquet(output / "quarantine").set_index("obs_id").reason.to_dict()
        == rejects
    )
    assert len(pd.read_parquet(output / "screened")) == len(rows) - len(rejects)
    counts = pd.read_parquet(output / "counts").set_index("outcome").n
    assert counts.to_dict() == result.outcome.value_counts().to_dict()


def test_screen_and_train_saves_accurate_model(
    spark, medium_tables, complete, tmp_path
):
    result = to_pandas(training.screen_and_train(spark, medium_tables, str(tmp_path)))
    test_df = result[result.outcome == "test"].merge(complete)
    saved_model = to_forest(PipelineModel.load(str(tmp_path / "model")))
    assert test_df.prediction.to_numpy() == pytest.approx(predict(saved_model, test_df))
    assert (
        rms(test_df.temperature - test_df.prediction) <= 0.7 * test_df.temperature.std()
    )


def test_feed_only_model_learns_daily_seasonality(spark, medium_tables):
    scored = to_pandas(steps.feed_holdout(spark, medium_tables))
    importances = dict(
        steps.feed_importances(spark, medium_tables).drop("slot").collect()
    )
    assert scored.reading_id.is_unique
    assert rms(scored.temperature - scored.prediction) <= 0.7 * scored.temperature.std()
    assert max(importances, key=importances.get) == "hour_utc"


def test_fitted_forest_nodes_form_valid_trees(spark, small_tables):
    rows = steps.fitted_forest_nodes(spark, small_tables).collect()
    nodes = {(row.tree_no, row.node_no): row for row in rows}
    for (tree_no, node_no), node in nodes.items():
        children = [nodes.get((tree_no, 2 * node_no + offset)) for offset in (0, 1)]
        if node.feature is None:
            assert children == [None, None]
        else:
            assert node.node_rows == sum(child.node_rows for child in children)

"""Test random forest training, conversion to node tables, and scoring."""

import threading
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationcast.models.forest import Forest
from stationcast.models.growing_forest import ForestBuilder
from stationcast.models.serving import predict_with_fallback, score_requests
from stationcast.models.station_forests import fit_station_forests, score_by_station
from stationcast.models.training import (
    ForestSettings,
    complete_rows,
    get_feature_importances,
    run_fits_concurrently,
    score_table,
    to_forest,
    train_forest,
    train_servable_forest,
)
from stationcast.schema import DEFAULT_REQUEST, FEATURES, REQUEST_SCHEMA
from stationcast.sources.tables import read_table, create_typed_df
from tests.brute_force import predict, to_pandas
from tests.made_up import make_random_forest


def grown(features, labels, settings=ForestSettings(), shards=1):
    draws = np.random.default_rng(0).random(len(labels))
    builder = ForestBuilder(
        features, (labels.min(), labels.max()), draws.min(), settings
    )
    while not builder.is_grown:
        shard_slices = (slice(shard, None, shards) for shard in range(shards))
        builder.grow(
            sum(builder.tally(features[s], labels[s], draws[s]) for s in shard_slices)
        )
    nodes = (node.values() for node in builder.nodes().to_pylist())
    return Forest.from_nodes(nodes), builder.top_feature()


@pytest.fixture(scope="module")
def examples(spark, small_tables):
    return complete_rows(read_table(spark, small_tables, "observations"))


@pytest.fixture(scope="module")
def model(examples):
    return train_forest(examples)


def test_default_forest_has_ten_trees_of_depth_five_and_is_partition_invariant(
    examples, model
):
    forest = to_forest(model)
    assert len(forest.trees) == 10
    assert max(node.node_no for node in forest.nodes()).bit_length() - 1 == 5
    pdf = to_pandas(examples)
    refitted = train_servable_forest(examples.repartition(6, "humidity"))
    assert predict(refitted, pdf) == pytest.approx(predict(forest, pdf))


def test_node_table_matches_model_predictions_and_feature_importances(examples, model):
    forest = to_forest(model)
    model_scores = to_pandas(score_table(model, examples))
    forest_scores = to_pandas(forest.transform(examples))
    assert forest_scores.prediction.tolist() == pytest.approx(model_scores.prediction)
    model_importances = to_pandas(get_feature_importances(model))
    assert model_importances.feature.tolist() == list(FEATURES)
    forest_importances = to_pandas(get_feature_importances(forest))
    assert forest_importances.importance.tolist() == pytest.approx(
        model_importances.importance
    )


def test_truncated_forest_matches_forest_trained_to_same_depth(examples, model):
    shallow = train_servable_forest(examples, ForestSettings(max_depth=3))
    for actual, expected in zip(
        to_forest(model).down_to(3).nodes(), shallow.nodes(), strict=True
    ):
        assert tuple(actual) == pytest.approx(tuple(expected))


@pytest.mark.parametrize(
    ("rows", "at_once"), [(0, 4), (1000, 4), (1_500_000, 2), (30_000_000, 1)]
)
def test_fits_run_concurrently_only_when_cores_are_idle(spark, rows, at_once):
    def fit():
        time.sleep(0.2)
        return threading.get_ident()

    assert len(set(run_fits_concurrently(spark, [fit] * 5, rows))) == at_once


def test_scoring_handles_deep_trees_and_large_forests(examples):
    deep_tree_nodes = [(0, 2**30, None, None, 1, -1.0, 0.0)]
    for depth in range(30):
        deep_tree_nodes.append(
            (0, 2**depth, "humidity", 100.0 - 2 * depth, 1, 0.0, 0.0)
        )
        deep_tree_nodes.append(
            (0, 2 ** (depth + 1) + 1, None, None, 1, float(depth), 0.0)
        )
    for forest in (
        Forest.from_nodes(deep_tree_nodes),
        make_random_forest(1, trees=600, max_depth=2),
    ):
        scored = to_pandas(forest.transform(examples))
        assert scored.prediction.to_numpy() == pytest.approx(predict(forest, scored))


def test_training_on_empty_dataframe_raises(examples):
    with pytest.raises(ValueError, match="no rows"):
        train_forest(examples.limit(0))


def test_forest_learns_sparse_precipitation_effect_on_large_table(spark):
    df = spark.range(520_000).selectExpr(
        "if(id % 100 = 0, 15D, 25D) AS temperature",
        "if(id % 100 = 0, 0.2D + id % 3300 / 100, 0D) AS precipitation",
        "900D + id * 7919 % 1501 / 10 AS pressure",
        "double(id * 104729 % 101) AS humidity",
        "int(id % 23) AS hour_utc",
        "int(id % 11) + 1 AS month_utc",
    )
    model = train_forest(df)
    assert get_feature_importances(model).first().importance > 0.99
    rain_scores = score_table(model, df.where("precipitation > 0"))
    assert rain_scores.agg(F.avg("prediction")).first()[0] < 18


def test_forest_builder_fits_step_function_with_consistent_node_stats():
    features = np.ones((400, len(FEATURES)))
    features[:, FEATURES.index("humidity")] = np.arange(400) % 20
    forest, top_feature = grown(features, np.where(np.arange(400) % 20 < 7, 10.0, 30.0))
    assert top_feature == "humidity"
    for tree in forest.trees:
        assert sorted(tree) == [1, 2, 3]
        assert (tree[1].threshold, tree[2].node_mean, tree[3].node_mean) == (
            6.5,
            10.0,
            30.0,
        )
        assert (
            tree[1].node_rows
            == tree[2].node_rows + tree[3].node_rows
            == pytest.approx(400, abs=80)
        )
        assert tree[1].node_variance == pytest.approx(
            (30 - tree[1].node_mean) * (tree[1].node_mean - 10)
        )


def test_forest_builder_finds_thresholds_for_sparse_precipitation():
    features = np.zeros((10_000, len(FEATURES)))
    features[:100, FEATURES.index("precipitation")] = np.arange(1, 101)
    forest, _ = grown(features, 25 - features.sum(axis=1) / 10)
    assert len(forest.thresholds("precipitation")) > 5


@pytest.mark.parametrize("rows", [1, 50])
def test_constant_label_produces_no_splits(rows):
    features = np.random.default_rng(1).random((rows, len(FEATURES)))
    forest, top_feature = grown(features, np.full(rows, 21.7))
    assert ([node.node_mean for node in forest.nodes()], top_feature) == (
        [21.7] * 10,
        None,
    )


@pytest.mark.parametrize("depth", [0, 1, 5])
def test_sharded_aggregation_builds_identical_forest(depth):
    features = np.random.default_rng(1).normal(size=(3000, len(FEATURES)))
    labels = np.sin(features).sum(axis=1)
    settings = ForestSettings(max_depth=depth)
    forest, top_feature = grown(features, labels, settings)
    assert max(node.node_no for node in forest.nodes()).bit_length() - 1 == depth
    assert grown(features, labels, settings, shards=7) == (forest, top_feature)


def test_station_forests_are_shard_invariant_and_applied_per_station(examples):
    pdf = to_pandas(examples)
    sizes = pdf.groupby("station_id").size()
    unsharded = fit_station_forests(examples)
    models = fit_station_forests(
        examples.repartition(3), max_rows_per_task=int(sizes.min())
    )
    assert sizes.max() > sizes.min()
    assert sorted(models.drop("train_mean").collect()) == sorted(
        unsharded.drop("train_mean").collect()
    )
    assert dict(models.select("station_id", "train_rows").collect()) == sizes.to_dict()

    forests = {row.station_id: Forest.from_nodes(row.nodes) for row in models.collect()}
    scored = to_pandas(score_by_station(models, examples, max_rows_per_task=300))
    assert sorted(scored.obs_id) == sorted(pdf.obs_id)
    for station_id, group in scored.groupby("station_id"):
        assert group.prediction.to_numpy() == pytest.approx(
            predict(forests[station_id], group)
        )


def test_score_requests_returns_rounded_predictions(examples, model):
    predictions = to_pandas(score_table(model, examples)).prediction.tolist()
    estimates = to_pandas(score_requests(model, examples)).estimate.tolist()
    assert estimates == [round(prediction, 2) for prediction in predictions]


@pytest.mark.parametrize(
    ("missing", "without_model", "with_model"),
    [
        ("hour_utc", ("linear", 26.0), ("rain", 25.5)),
        ("pressure", ("rain", 25.5), ("rain", 25.5)),
        ("precipitation", ("none", None), ("none", None)),
    ],
)
def test_fallback_order(spark, model, missing, without_model, with_model):
    records = [DEFAULT_REQUEST, {**DEFAULT_REQUEST, missing: None}]
    requests = create_typed_df(spark, records, REQUEST_SCHEMA)
    fallback_results = (
        predict_with_fallback(requests).select("method", "estimate").collect()
    )
    complete, incomplete = (
        predict_with_fallback(requests, model).select("method", "estimate").collect()
    )
    assert fallback_results == [("linear", 26.0), without_model]
    assert (complete.method, incomplete) == ("forest", with_model)

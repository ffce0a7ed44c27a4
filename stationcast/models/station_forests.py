"""Train one forest per station and score each row with its station's forest.

Station sizes are skewed by orders of magnitude, so rows are split into shards that fit in a task.
All stations are trained with `ForestBuilder`. A single-shard station is trained within one task.
Larger stations are trained together, with one aggregation of their shard histograms per tree level.
The result is a model table whose `nodes` can be loaded into a `Forest`.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from stationcast.execution import (
    cached,
    materialize,
    register_package_by_value,
    get_target_parallelism,
)
from stationcast.functions.draws import uniform
from stationcast.functions.metrics import residual, rmse
from stationcast.models.growing_forest import (
    SUM_COLUMNS,
    THRESHOLD_SAMPLE_ROWS,
    ForestBuilder,
    predict,
)
from stationcast.models.training import DEFAULT_FOREST_SETTINGS, ForestSettings
from stationcast.operators.joins import lookup_join
from stationcast.schema import FEATURES, FOREST_NODES_TYPE, LABEL, MODEL_COLUMNS

# Over ten years of hourly readings; computing their histograms takes about 100 MB per task.
MAX_ROWS_PER_TASK = 100_000

MODEL_SCHEMA = (
    "station_id bigint, train_rows bigint, train_mean double, top_feature string,"
    f" nodes {FOREST_NODES_TYPE}"
)

_STATE_SCHEMA = "station_id bigint, train_rows bigint, train_mean double, forest binary"
_HISTOGRAM_SCHEMA = "station_id bigint, cell bigint, " + ", ".join(
    f"{name} double" for name in SUM_COLUMNS
)


def fit_station_forests(
    train: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fit a forest on each station's complete rows in `train`, returning one `MODEL_SCHEMA` row each.

    Bootstrap sampling hashes `obs_id`. `max_rows_per_task` affects the query plan, not the forests.
    """
    register_package_by_value()
    draw = uniform("bootstrap", settings.seed, ["obs_id"]).alias("draw")
    rows = train.select("station_id", *MODEL_COLUMNS, draw)
    shard_plan = _ShardPlan(rows, max_rows_per_task)
    with_shard_counts = shard_plan.counted(rows)

    single_shard_groups = _repartition_and_group(
        with_shard_counts.where("shards = 1"), "station_id"
    )
    models = single_shard_groups.applyInArrow(
        lambda group: _fit_in_single_task(group, settings), MODEL_SCHEMA
    )
    if not shard_plan.large_stations:
        return models
    with cached(with_shard_counts.where("shards > 1").drop("shards")) as multi_shard_df:
        return models.unionByName(_fit_sharded(multi_shard_df, shard_plan, settings))


def score_by_station(
    models: DataFrame, rows: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add `prediction` using a model table, dropping rows whose station has no model."""
    register_package_by_value()
    schema = StructType([*rows.schema, StructField("prediction", DoubleType())])
    arrow_schema = to_arrow_schema(schema)
    cogrouped = _ShardPlan(rows, max_rows_per_task).beside(
        rows, models.select("station_id", "nodes")
    )
    return cogrouped.applyInArrow(
        lambda shard, model: _score_shard(shard, model, arrow_schema), schema
    )


def station_errors(models: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute each station's RMSE on `scored_df`, for its forest and a training-mean baseline."""
    test_metrics = scored_df.groupBy("station_id").agg(
        F.count("*").alias("test_rows"),
        rmse(residual()).alias("rmse"),
        F.avg(LABEL).alias("test_mean"),
        F.stddev_pop(LABEL).alias("test_stddev"),
    )
    baseline_rmse = F.hypot("test_stddev", F.col("test_mean") - F.col("train_mean"))
    return test_metrics.join(models, "station_id").select(
        "station_id",
        "train_rows",
        "test_rows",
        "rmse",
        baseline_rmse.alias("mean_rmse"),
        "top_feature",
    )


class _ShardPlan:
    """Tracks how many shards each station's rows are split into."""

    def __init__(self, rows: DataFrame, max_rows: int) -> None:
        shard_counts = rows.groupBy("station_id").agg(
            F.ceil(F.count("*") / max_rows).alias("shards")
        )
        self._large = materialize(shard_counts.where("shards > 1"))
        self.large_stations = self._large.count()

    def counted(self, df: DataFrame) -> DataFrame:
        """Add `shards`, the shard count of each row's station."""
        joined_df = lookup_join(
            df, self._large, ["station_id"], "left", self.large_stations
        )
        return joined_df.select(
            *df.columns, F.coalesce("shards", F.lit(1)).alias("shards")
        )

    def beside(self, rows: DataFrame, models: DataFrame) -> PandasCogroupedOps:
        """Cogroup each shard with its station's model. A join would copy the model onto every row."""
        sharded = self.counted(rows).withColumn(
            "shard", F.pmod(F.xxhash64(*rows.columns), "shards")
        )
        shard_ids = F.expr("explode(sequence(0, shards - 1))")
        replicated = self.counted(models).withColumn("shard", shard_ids)
        left, right = (
            _repartition_and_group(df.drop("shards"), "station_id", "shard")
            for df in (sharded, replicated)
        )
        return left.cogroup(right)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(get_target_parallelism(df.sparkSession), *keys).groupBy(*keys)


def _fit_in_single_task(station_rows: pa.Table, settings: ForestSettings) -> pa.Table:
    features, labels, draws = _to_training_arrays(station_rows)
    sample = features[draws * len(draws) < THRESHOLD_SAMPLE_ROWS]
    builder = ForestBuilder(sample, (labels.min(), labels.max()), draws.min(), settings)
    while not builder.is_grown:
        builder.grow(builder.tally(features, labels, draws))
    summary = {"train_rows": [len(labels)], "train_mean": [labels.mean()]}
    return _build_model_table(
        pa.table({"station_id": station_rows["station_id"][:1], **summary}), builder
    )


def _fit_sharded(
    rows: DataFrame, shard_plan: _ShardPlan, settings: ForestSettings
) -> DataFrame:
    station_stats = rows.groupBy("station_id").agg(
        F.count("*").alias("train_rows"),
        F.avg(LABEL).alias("train_mean"),
        F.min(LABEL).alias("low"),
        F.max(LABEL).alias("high"),
        F.min("draw").alias("least_draw"),
    )
    in_sample = F.col("draw") * F.col("train_rows") < THRESHOLD_SAMPLE_ROWS
    samples = (
        lookup_join(rows, station_stats, ["station_id"])
        .where(in_sample)
        .groupBy("station_id")
    )
    states = materialize(
        samples.applyInArrow(
            lambda sample: _init_forest_state(sample, settings), _STATE_SCHEMA
        )
    )
    for _ in range(max(settings.max_depth, 1)):
        histograms = shard_plan.beside(rows, states).applyInArrow(
            _compute_histograms, _HISTOGRAM_SCHEMA
        )
        sums = histograms.groupBy("station_id", "cell").agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS)
        )
        cogrouped = sums.groupBy("station_id").cogroup(states.groupBy("station_id"))
        states = materialize(cogrouped.applyInArrow(_grow_level, _STATE_SCHEMA))
    return states.groupBy("station_id").applyInArrow(
        lambda state: _build_model_table(
            state.drop_columns("forest"), _deserialize_forest(state)
        ),
        MODEL_SCHEMA,
    )


def _init_forest_state(sample: pa.Table, settings: ForestSettings) -> pa.Table:
    min_label, max_label, min_draw = (
        sample[name][0].as_py() for name in ("low", "high", "least_draw")
    )
    return _serialize_state(
        sample,
        ForestBuilder(
            _to_feature_matrix(sample), (min_label, max_label), min_draw, settings
        ),
    )


def _compute_histograms(shard: pa.Table, state: pa.Table) -> pa.Table:
    if not len(shard):
        return pa.table({})
    sums = _deserialize_forest(state).tally(*_to_training_arrays(shard))
    cell_ids = np.arange(sums.shape[1])
    station_ids = pa.repeat(state["station_id"][0], len(cell_ids))
    return pa.table(
        {"station_id": station_ids, "cell": cell_ids, **dict(zip(SUM_COLUMNS, sums))}
    )


def _grow_level(sums: pa.Table, state: pa.Table) -> pa.Table:
    builder = _deserialize_forest(state)
    sorted_sums = sums.sort_by("cell")
    builder.grow(np.stack([sorted_sums[name].to_numpy() for name in SUM_COLUMNS]))
    return _serialize_state(state, builder)


def _serialize_state(station_rows: pa.Table, builder: ForestBuilder) -> pa.Table:
    summary = station_rows.select(["station_id", "train_rows", "train_mean"])[:1]
    return summary.append_column("forest", [[cloudpickle.dumps(builder)]])


def _deserialize_forest(state: pa.Table) -> ForestBuilder:
    return pickle.loads(state["forest"][0].as_py())


def _build_model_table(summary: pa.Table, builder: ForestBuilder) -> pa.Table:
    nodes = builder.nodes()
    metadata = summary.append_column(
        "top_feature", pa.array([builder.top_feature()], pa.string())
    )
    return metadata.append_column(
        "nodes", pa.ListArray.from_arrays([0, len(nodes)], nodes)
    )


def _score_shard(shard: pa.Table, model: pa.Table, schema: pa.Schema) -> pa.Table:
    if not (len(shard) and len(model)):
        return schema.empty_table()
    predictions = pa.array(predict(model["nodes"][0].values, _to_feature_matrix(shard)))
    return (
        shard.drop_columns("shard")
        .append_column("prediction", predictions)
        .cast(schema)
    )


def _to_training_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _to_feature_matrix(rows), rows[LABEL].to_numpy(), rows["draw"].to_numpy()


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in FEATURES])

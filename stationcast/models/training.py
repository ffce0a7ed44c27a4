"""Train the temperature forest with Spark ML."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import (
    MAX_CONCURRENT_ACTIONS,
    T,
    cached,
    run_concurrently,
    spread,
)
from stationcast.functions.values import all_finite
from stationcast.models.forest import ROOT, Forest, Node
from stationcast.operators.sampling import is_held_out
from stationcast.schema import FEATURES, LABEL, MODEL_COLUMNS, SEED
from stationcast.sources.storage import enable_checkpoints, scratch_folder
from stationcast.sources.tables import create_typed_df

NUM_TREES = 10
MAX_DEPTH = 5

# A fit uses `_FIT_TASKS` tasks per full or partial block of `_FIT_ROWS` rows, at any cluster size.
_FIT_TASKS, _FIT_ROWS = 8, 4_000_000


class Model(Protocol):
    """A fitted Spark ML pipeline or a `Forest`."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Add `prediction` to rows whose features are finite."""


class ForestSettings(NamedTuple):
    """Random forest hyperparameters and seed."""

    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    seed: int = SEED


DEFAULT_FOREST_SETTINGS = ForestSettings()


def complete_rows(observations: DataFrame) -> DataFrame:
    """Return the observations whose label and five features are all finite."""
    return observations.filter(all_finite(MODEL_COLUMNS))


def select_training_examples(
    observations: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select `obs_id`, `extra_columns` and the model columns from the archive's `complete_rows`."""
    return spread(
        complete_rows(observations).select("obs_id", *extra_columns, *MODEL_COLUMNS),
        "obs_id",
    )


def add_holdout_flag(
    examples: DataFrame, keys: Sequence[str] = ("obs_id",)
) -> DataFrame:
    """Add `held_out`, which is true for test rows in the standard train/test split."""
    return examples.withColumn("held_out", is_held_out(keys))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the `features` vector, unscaled and in order. Missing values raise an error."""
    return _build_assembler(features).transform(df)


def train_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> PipelineModel:
    """Fit a random forest. Empty input or non-finite values raise an error.

    The model depends only on the rows, not on their order or partitioning. Fitting reads `train`
    twice, so cache it if it is expensive to compute.
    """
    regressor = RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return _fit(regressor, train, features, label)


def train_servable_forest(
    train: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> Forest:
    """Run `train_forest` for temperature and return a `Forest` with per-node statistics."""
    return to_forest(train_forest(train, **settings._asdict()))


def train_boosted_trees(
    train: DataFrame, iterations: int = 20, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> PipelineModel:
    """Fit gradient-boosted trees to predict temperature, using squared loss."""
    enable_checkpoints(train.sparkSession)
    regressor = GBTRegressor(
        maxIter=iterations, maxDepth=max_depth, lossType="squared", seed=seed
    )
    return _fit(regressor, train, FEATURES, LABEL)


def run_fits_concurrently(
    spark: SparkSession, fits: Iterable[Callable[[], T]], max_rows: int
) -> list[T]:
    """Run fits of up to `max_rows` rows each, with just enough concurrency to use all cores.

    Spark ML caches training rows as objects. Once the caches of all running fits exceed memory,
    they spill to disk and must be deserialized for every level of every tree.
    """
    rows_for_all_cores = spark.sparkContext.defaultParallelism * _FIT_ROWS // _FIT_TASKS
    concurrency = -(-rows_for_all_cores // max(max_rows, 1))
    return run_concurrently(spark, fits, min(concurrency, MAX_CONCURRENT_ACTIONS))


def score_table(model: Model, df: DataFrame) -> DataFrame:
    """Add the unrounded `prediction` to rows whose features are finite."""
    return model.transform(df).select(*df.columns, "prediction")


def train_and_score(
    observations: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest on 80% of the complete rows and return it with the scored 20% holdout.

    The split is a hash of `keys`, so the scored rows remain correct after the cache is unpersisted.
    """
    examples = add_holdout_flag(complete_rows(observations), keys)
    with cached(examples.select(*MODEL_COLUMNS, "held_out")) as split_df:
        model = train_forest(split_df.filter("NOT held_out"), **settings._asdict())
    return model, score_table(model, examples.filter("held_out").drop("held_out"))


def get_feature_importances(model: PipelineModel | Forest) -> DataFrame:
    """Return each feature's vector index (`slot`) and share of variance reduction (`importance`)."""
    if isinstance(model, Forest):
        importances = model.importances()
    else:
        assembler, ensemble = model.stages
        importances = dict(
            zip(
                assembler.getInputCols(), ensemble.featureImportances.toArray().tolist()
            )
        )
    records = [
        (name, slot, importance)
        for slot, (name, importance) in enumerate(importances.items())
    ]
    schema = "feature string, slot int, importance double"
    return create_typed_df(SparkSession.active(), records, schema)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting any existing one. Load it with `PipelineModel.load`."""
    model.write().overwrite().save(path)


def to_forest(model: PipelineModel) -> Forest:
    """Convert a fitted random forest to a `Forest`.

    Spark ML exposes tree nodes to Python only in saved form, so the model is saved and read back.
    """
    spark = SparkSession.active()
    assembler, ensemble = model.stages
    features = assembler.getInputCols()
    with scratch_folder(spark, "forest") as temp_dir:
        ensemble.save(temp_dir)
        nodes_df = spark.read.parquet(f"{temp_dir}/data").select("treeID", "nodeData.*")
        saved_nodes = {(row.treeID, row.id): row for row in nodes_df.collect()}

    nodes = []
    stack = [(tree_no, ROOT, 0) for tree_no in range(ensemble.getNumTrees)]
    while stack:
        tree_no, node_no, saved_id = stack.pop()
        row = saved_nodes[tree_no, saved_id]
        split = (None, None)
        if row.leftChild >= 0:
            split = (
                features[row.split.featureIndex],
                row.split.leftCategoriesOrThreshold[0],
            )
            stack.append((tree_no, 2 * node_no, row.leftChild))
            stack.append((tree_no, 2 * node_no + 1, row.rightChild))
        weight = round(row.impurityStats[0])
        nodes.append(
            Node(
                tree_no, node_no, *split, weight, row.prediction, max(row.impurity, 0.0)
            )
        )
    return Forest.from_nodes(nodes)


def _fit(
    regressor: RandomForestRegressor | GBTRegressor,
    train: DataFrame,
    features: Sequence[str],
    label: str,
) -> PipelineModel:
    """Fit deterministically: Spark ML samples by row position, so partition and sort by row hash."""
    row_count = train.count()
    if not row_count:
        raise ValueError("There are no rows to train on")
    row_hash = F.xxhash64(label, *features)
    num_partitions = _FIT_TASKS * -(-row_count // _FIT_ROWS)
    sorted_df = (
        train.select(label, *features)
        .repartition(num_partitions, row_hash)
        .sortWithinPartitions(row_hash)
    )
    # Fitting scans the input three times, and this builds the same vectors faster than the assembler.
    vectors = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    ensemble = regressor.setLabelCol(label).fit(
        sorted_df.select(label, vectors.alias("features"))
    )
    return PipelineModel([_build_assembler(features), ensemble])


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="error"
    )

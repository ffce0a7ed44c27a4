"""Model registry that stores forests and tracks which one is serving."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.forest import Forest
from stationcast.schema import FOREST_NODES_TYPE
from stationcast.sources.storage import list_committed_numbers
from stationcast.sources.tables import create_typed_df, write_table

_MODEL_SCHEMA = f"nodes {FOREST_NODES_TYPE}, settings string, holdout_rmse double"
_PROMOTION_SCHEMA = "model_id bigint, deployed_at timestamp"


class Deployment(NamedTuple):
    """A forest and its deployment time, in microseconds since the Unix epoch."""

    forest: Forest
    since_micros: int


def get_latest_forest(saved_forests: DataFrame) -> Forest:
    """Return the most recently deployed forest, breaking ties by highest model ID."""
    latest_row = saved_forests.orderBy(
        F.desc("deployed_at"), F.desc("model_id")
    ).first()
    if latest_row is None:
        raise LookupError("No forest has been saved")
    return Forest.from_nodes(latest_row.nodes, latest_row.model_id)


def list_deployments(saved_forests: DataFrame) -> list[Deployment]:
    """Collect all deployments, newest first. The result does not grow with data volume."""
    rows = saved_forests.withColumn("since", F.unix_micros("deployed_at")).collect()
    rows.sort(key=lambda row: (row.since, row.model_id), reverse=True)
    return [
        Deployment(Forest.from_nodes(row.nodes, row.model_id), row.since)
        for row in rows
    ]


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of forests with a promotion log, for a single writer and multiple readers.

    A model is fully written before the promotion that references it, and a promotion takes effect
    only once committed. A job that fails at any point therefore leaves one complete model serving.
    """

    spark: SparkSession
    path: str

    def model_ids(self) -> list[int]:
        """Return the saved model IDs in ascending order."""
        return list_committed_numbers(self.spark, f"{self.path}/models", "model_id")

    def save(
        self,
        forest: Forest,
        settings: Mapping | None = None,
        holdout_rmse: float | None = None,
    ) -> Forest:
        """Save a forest with its settings and holdout RMSE, assigning the next ID if it has none."""
        if forest.model_id is None:
            forest = replace(forest, model_id=max(self.model_ids(), default=0) + 1)
        record = (forest.nodes(), json.dumps(settings or {}), holdout_rmse)
        write_table(
            create_typed_df(self.spark, [record], _MODEL_SCHEMA),
            self._folder(forest.model_id),
        )
        return forest

    def load(self, model_id: int) -> Forest:
        """Load a saved forest."""
        return Forest.from_nodes(self._saved(model_id, "nodes"), model_id)

    def settings(self, model_id: int) -> dict:
        """Return the settings that a forest was saved with."""
        return json.loads(self._saved(model_id, "settings"))

    def promote(self, model_id: int) -> None:
        """Make a saved forest the serving model."""
        if model_id not in self.model_ids():
            raise LookupError(f"Model {model_id} is not saved in {self.path}")
        promotion_id = max(self._promotions(), default=0) + 1
        promotion_df = create_typed_df(
            self.spark, [(model_id, datetime.now(UTC))], _PROMOTION_SCHEMA
        )
        write_table(promotion_df, f"{self.path}/service/promotion={promotion_id}")

    def serving_id(self) -> int | None:
        """Return the ID of the serving model, if any."""
        promotion_ids = self._promotions()
        if not promotion_ids:
            return None
        latest_path = f"{self.path}/service/promotion={promotion_ids[-1]}"
        return (
            self.spark.read.schema(_PROMOTION_SCHEMA)
            .parquet(latest_path)
            .first()
            .model_id
        )

    def serving(self) -> Forest | None:
        """Load the serving model from storage, if there is one."""
        model_id = self.serving_id()
        return None if model_id is None else self.load(model_id)

    def _saved(self, model_id: int, column: str) -> Any:
        model_df = self.spark.read.schema(_MODEL_SCHEMA).parquet(self._folder(model_id))
        return model_df.select(column).first()[0]

    def _promotions(self) -> list[int]:
        return list_committed_numbers(self.spark, f"{self.path}/service", "promotion")

    def _folder(self, model_id: int) -> str:
        return f"{self.path}/models/model_id={model_id}"

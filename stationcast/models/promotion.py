"""Champion/challenger promotion: replace the serving model only if a candidate outperforms it."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from stationcast.models.registry import ModelRegistry
from stationcast.models.training import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    train_servable_forest,
)
from stationcast.models.validation import model_rmse


class ChallengerResult(NamedTuple):
    """Result of comparing a newly trained candidate with the incumbent on the same holdout set."""

    incumbent_model_id: int
    incumbent_rmse: float
    candidate_rmse: float
    promoted: bool


def train_and_promote_if_better(
    registry: ModelRegistry,
    train: DataFrame,
    test: DataFrame,
    candidate_id: int | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> ChallengerResult:
    """Train and save a candidate, and promote it if its RMSE on `test` is below the incumbent's."""
    incumbent = registry.serving()
    if incumbent is None:
        raise LookupError(f"No model is in service in {registry.path}")
    incumbent_rmse = model_rmse(incumbent, test)
    if incumbent_rmse is None:
        raise ValueError("There are no held-out rows to compare the models on")
    forest = replace(train_servable_forest(train, settings), model_id=candidate_id)
    candidate_rmse = model_rmse(forest, test)
    candidate = registry.save(forest, settings._asdict(), candidate_rmse)
    promoted = candidate_rmse < incumbent_rmse
    if promoted:
        registry.promote(candidate.model_id)
    return ChallengerResult(
        incumbent.model_id, incumbent_rmse, candidate_rmse, promoted
    )

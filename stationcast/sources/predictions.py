"""Export predictions for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationcast.functions.metrics import residual
from stationcast.functions.values import finite_or_null
from stationcast.schema import LABEL
from stationcast.sources.storage import exists
from stationcast.sources.tables import overwrite_partitions


def export_predictions(
    scored_df: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write actual and predicted values with their `residual`, and return the stored table.

    Values are not rounded; NaN and infinities become null. With `partition_by`, only the partitions
    present in `scored_df` are overwritten. Without it, `path` must not exist. Each task writes its
    own rows without a shuffle, so a large partition does not cause skew.
    """
    if not partition_by and exists(scored_df.sparkSession, path):
        raise FileExistsError(
            f"{path} exists; export by partition to replace a part of it"
        )
    cleaned_df = scored_df.withColumns(
        {name: finite_or_null(name) for name in (LABEL, "prediction")}
    )
    return overwrite_partitions(
        cleaned_df.withColumn("residual", residual()), path, partition_by, format
    )

"""Generate synthetic observations for demos.

The six columns are independent, so a model learns nothing from them. Every row is marked as
synthetic in its `origin` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import get_target_parallelism
from stationcast.functions.draws import standard_normal, uniform, unit_exponential
from stationcast.schema import SEED

DEMO_ROWS = 1000


def synthetic_observations(
    spark: SparkSession, n: int = DEMO_ROWS, seed: int = SEED
) -> DataFrame:
    """Generate `n` rows on the executors, with a 0-based `row_no`."""
    return _with_draws(spark.range(n).toDF("row_no"), ["row_no"], seed)


def synthetic_observations_per_key(
    keys_df: DataFrame, n: int = DEMO_ROWS, seed: int = SEED
) -> DataFrame:
    """Generate `n` rows for each row of `keys_df`, with different random values per key."""
    # Repartition first: the few keys expand about 1,000x, which would overload a single task.
    repartitioned_df = keys_df.repartition(
        get_target_parallelism(keys_df.sparkSession), *keys_df.columns
    )
    exploded_df = repartitioned_df.withColumn(
        "row_no", F.explode(F.sequence(F.lit(0), F.lit(n - 1), F.lit(1)))
    )
    return _with_draws(exploded_df, exploded_df.columns, seed)


def _with_draws(df: DataFrame, key_columns: Sequence[str], seed: int) -> DataFrame:
    # The distributions approximate a warm station at sea level.
    return df.withColumns(
        {
            "origin": F.lit("synthetic"),
            "temperature": 25 + 5 * standard_normal("temperature", seed, key_columns),
            "precipitation": 2 * unit_exponential("precipitation", seed, key_columns),
            "pressure": 1013 + 10 * standard_normal("pressure", seed, key_columns),
            "humidity": 30 + 60 * uniform("humidity", seed, key_columns),
            "hour_utc": (24 * uniform("hour_utc", seed, key_columns)).cast("int"),
            "month_utc": 1 + (12 * uniform("month_utc", seed, key_columns)).cast("int"),
        }
    )

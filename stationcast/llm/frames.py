"""Spark helpers shared by the operators, for passthrough columns and running code on workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stationcast.execution import register_package_by_value
from stationcast.llm.arrays import SLICE_BYTES, iter_text_slices

T = TypeVar("T")

PASSTHROUGH_COLUMN = "carried"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def pack_passthrough_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with `working_cols`."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(F.struct("*").alias(PASSTHROUGH_COLUMN), *aliased_cols)


def unpack_passthrough_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the columns packed by `pack_passthrough_columns` and keep `output_cols`.

    Output columns replace input columns with the same name.
    """
    overrides = {name.lower(): name for name in output_cols}
    restored_cols = [
        overrides.pop(name.lower(), None) or F.col(PASSTHROUGH_COLUMN)[name].alias(name)
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
    ]
    return df.select(*restored_cols, *overrides.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate `struct_col` once and add its fields, replacing columns with the same name."""
    packed_df = pack_passthrough_columns(df, result=struct_col)
    return unpack_passthrough_columns(
        packed_df.select(PASSTHROUGH_COLUMN, "result.*"),
        *packed_df.schema["result"].dataType.names,
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, all of them off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for an object built once per Python worker and reused within a stage.

    `factory` is broadcast, so any data it captures must be bounded in size.
    """
    register_package_by_value()
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to each slice from `iter_text_slices`, producing one value per text."""
    register_package_by_value()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(part).cast(arrow_type)
            for _, part in iter_text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Mark the UDF nondeterministic so Catalyst doesn't inline it into every filter and
    # expression that uses it.
    return F.arrow_udf(map_batch, return_type).asNondeterministic()(text_col)

"""Spark execution helpers for caching, checkpointing and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import stationcast
from stationcast.sources.storage import enable_checkpoints

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 4


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if it has not fully scaled up yet."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition `df` by `partition_cols` if it has fewer partitions than the cluster has cores.

    Intended for transformations whose per-row cost far exceeds that of a shuffle. An input with
    enough partitions is returned unchanged. Results are the same either way.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *partition_cols)


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from re-evaluating the expensive `columns`.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into it.
    It cannot push one below a generator, so the columns are passed through a one-row generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order.

    Model fits and small writes consist of short sequential stages that each leave most cores idle.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_package_by_value() -> None:
    """Pickle this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(stationcast)

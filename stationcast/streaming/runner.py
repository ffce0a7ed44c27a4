"""Helpers for starting streaming queries and writing their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationcast.sources.storage import list_committed_numbers, is_single_machine
from stationcast.sources.tables import create_typed_df

# Without a watermark the state outgrows the heap, so store it in RocksDB and checkpoint only each
# batch's changes. Settings already configured on the session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamJob(NamedTuple):
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    stored: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for an `availableNow` query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.stored()

    def catch_up(self) -> None:
        """Block until the running query has processed all data currently in its source."""
        # The first call may return after a poll that started before the latest files arrived.
        self.query.processAllAvailable()
        self.query.processAllAvailable()


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch of new or changed rows, and its ID, to `write_batch`.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and terminates. Either way it resumes from the checkpoint in
    `output_dir` and may then reprocess its last batch, so `write_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _use_state_store_conf(stream.sparkSession):
        return writer.start(checkpointLocation=f"{output_dir}/checkpoint")


@contextmanager
def adaptive_execution(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) for actions on `batch`.

    A stateful query disables AQE in its own session, which causes `rebalance` hints to be ignored.
    A batch is already planned when it reaches `foreachBatch`, so state partitioning is unaffected.
    """
    conf = batch.sparkSession.conf
    previous_value = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, "true")
    try:
        yield
    finally:
        conf.set(_AQE_ENABLED_KEY, previous_value)


def deduplicate_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by `id_column`, regardless of how late a duplicate arrives.

    Streaming `dropDuplicates` does no map-side deduplication, so a producer stuck resending one
    message would skew all the copies onto one task. Each task deduplicates before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to an append-only table, overwriting any earlier attempt at the same batch."""
    rows.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches that `append_batch` has committed to a table."""
    folders = [
        f"{path}/batch={batch_id}"
        for batch_id in list_committed_numbers(spark, path, "batch")
    ]
    if not folders:
        return create_typed_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config on start."""
    defaults = dict(_STATE_STORE_CONF)
    if is_single_machine(spark):
        # Each partition opens a state store, and the default of 200 is too many for a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

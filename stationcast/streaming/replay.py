"""Reading stored tables as streams, to backfill a streaming job from history."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from stationcast.sources.storage import is_complete, make_folder
from stationcast.sources.tables import read_table, table_path

REPLAY_BATCHES = 3

# Keep files small so that even large batches have enough of them to use all cores.
_MAX_ROWS_PER_FILE = 50_000


def replay_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    output_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read a stored table as a stream of approximately `num_batches` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into files under
    `output_dir`. The split is written only once, so that a restart sees the same files.
    """
    df = read_table(spark, tables_dir, name)
    source_path = table_path(tables_dir, name)
    if len(df.inputFiles()) < num_batches:
        source_path = f"{output_dir}/inbox/{name}"
        if not is_complete(spark, source_path):
            rows_per_file = min(math.ceil(df.count() / num_batches), _MAX_ROWS_PER_FILE)
            df.write.save(
                source_path, "parquet", "overwrite", maxRecordsPerFile=rows_per_file
            )
        df = spark.read.schema(df.schema).parquet(source_path)
    files_per_batch = max(round(len(df.inputFiles()) / num_batches), 1)
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_path)


@dataclass(frozen=True)
class ReplaySource:
    """A streaming source folder that is populated incrementally from a stored table."""

    table: DataFrame
    path: str

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows written by `deliver`."""
        spark = self.table.sparkSession
        make_folder(spark, self.path)
        reader = spark.readStream.schema(self.table.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def deliver(self, part_number: int, condition: Column) -> None:
        """Write the rows matching `condition` as a numbered part, unless it is already complete."""
        part_path = f"{self.path}/part-{part_number}"
        if not is_complete(self.table.sparkSession, part_path):
            self.table.filter(condition).write.parquet(part_path, mode="overwrite")

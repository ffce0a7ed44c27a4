"""LSM-style store of line hashes in sorted runs, for a corpus ingested in batches.

Each batch adds one level-0 run. Once a level has `fanout` runs, they are compacted into one run at
the next level, so both rewrites per hash and runs read per batch grow logarithmically. Runs are
bucketed and sorted by hash, so joins shuffle only the incoming batch.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import get_target_parallelism
from stationcast.sources.storage import ManagedFolders, list_committed_folders

_SCHEMA = "line_hash binary, documents long"
_RUN_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Run:
    """A sorted run storing the line hashes of batches `first` to `last`, inclusive."""

    first: int
    last: int
    buckets: int
    folder: str

    @property
    def batches(self) -> int:
        """Number of batches in the run, equal to `fanout` raised to the run's level."""
        return self.last - self.first + 1


class LineRuns:
    """Track each line's document frequency until it reaches `min_documents` and becomes *common*.

    All state is stored under `path`, which must have one writer at a time and always be opened with
    the same `min_documents`. A run becomes visible only once committed, so an interrupted batch or
    compaction can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int, fanout: int = 4
    ) -> None:
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1 and fanout at least 2")
        self.min_documents = min_documents
        self._spark = spark
        self._path = path
        self._fanout = fanout
        self._own = ManagedFolders(spark)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first, excluding those superseded by compaction."""
        committed_runs = [
            Run(*map(int, match.groups()), f"{self._path}/{match[0]}")
            for match in map(
                _RUN_FOLDER_PATTERN.fullmatch,
                list_committed_folders(self._spark, self._path),
            )
            if match
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, counts: DataFrame) -> DataFrame:
        """Store a batch's `line_hash` and `documents`, skipping lines that are already common.

        Returns the stored rows. Batch IDs start at 0; replaying the latest batch is idempotent.
        """
        runs = self.runs()
        if runs and runs[-1].first == batch_id:
            return self._read(runs[-1])
        expected_id = runs[-1].last + 1 if runs else 0
        if batch_id != expected_id:
            raise ValueError(f"The next batch is {expected_id}, not {batch_id}")

        runs = self._compact(runs)
        num_buckets = runs[0].buckets if runs else get_target_parallelism(self._spark)
        pending_counts = counts.select("line_hash", "documents").repartition(
            num_buckets, "line_hash"
        )
        for run in runs:
            common_lines = self._read(run).filter(
                F.col("documents") >= self.min_documents
            )
            pending_counts = pending_counts.join(
                common_lines.hint("merge"), "line_hash", "left_anti"
            )
        return self._read(self._write(pending_counts, batch_id, batch_id, num_buckets))

    def common(self) -> DataFrame:
        """Return the `line_hash` of every line seen in at least `min_documents` documents."""
        totals = self._merged(self.runs())
        return totals.filter(F.col("documents") >= self.min_documents).select(
            "line_hash"
        )

    def _compact(self, runs: list[Run]) -> list[Run]:
        while len(candidate_runs := runs[-self._fanout :]) == self._fanout:
            oldest = candidate_runs[0]
            newest = candidate_runs[-1]
            if oldest.batches != newest.batches:
                break
            merged_run = self._write(
                self._merged(candidate_runs), oldest.first, newest.last, oldest.buckets
            )
            for run in candidate_runs:
                self._own.discard(run.folder)
            runs = [*runs[: -self._fanout], merged_run]
        return runs

    def _merged(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self._spark.range(0).selectExpr(
                "binary('') AS line_hash", "id AS documents"
            )
        # This no-op filter is required: Spark 4.1 plans a union of bare bucketed scans as if it
        # preserved bucket partitioning, but doesn't preserve it at runtime. With the filter, it does.
        union_df = reduce(DataFrame.union, map(self._read, runs)).filter(
            "documents > 0"
        )
        return union_df.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _write(
        self, counts: DataFrame, first_batch: int, last_batch: int, num_buckets: int
    ) -> Run:
        folder = self._own.new(
            self._path, f"batches-{first_batch}-{last_batch}-buckets-{num_buckets}"
        )
        table_name = _generate_table_name()
        writer = counts.write.bucketBy(num_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table_name, "parquet", path=folder)
        self._spark.sql(f"DROP TABLE {table_name}")
        return Run(first_batch, last_batch, num_buckets, folder)

    def _read(self, run: Run) -> DataFrame:
        """Read a run via a catalog table, which bucketing requires. Dropping it keeps the files."""
        table_name = _generate_table_name()
        location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name).select("line_hash", "documents")
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _generate_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"

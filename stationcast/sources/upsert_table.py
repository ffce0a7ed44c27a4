"""Upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.sources.storage import (
    ManagedFolders,
    list_committed_numbers,
    list_relative_paths,
    size_in_bytes,
)
from stationcast.sources.tables import create_typed_df

# A partition is compacted once it has this many layers.
MAX_LAYERS = 16

# Compaction stops before a layer that exceeds the total size of all newer layers by this factor.
# Reads try to avoid shuffling such a layer.
_SIZE_RATIO = 2

_LAYER_PATTERNS = {"changes": "commit=*/part=*", "merged": "commit=*/part=*/since=*"}


class _Layer(NamedTuple):
    """A folder holding one partition's changes from commits `since` through `commit`."""

    kind: str
    folder: str
    commit: int
    part: int
    since: int


class UpsertTable:
    """A merge-on-read Parquet table that supports upserts by key.

    Each upsert writes only its input rows, as a numbered commit with one layer per affected
    partition. Reads return each key's rows from the latest commit that contains the key. When a
    partition has too many layers, the newest are compacted; a large older layer is included only
    once the newer ones reach a comparable size. Write cost therefore scales with the size of the
    change rather than the table. Incomplete commits are invisible to readers, and retrying the
    last commit is idempotent.

    `partition` is an integer expression derived from the key. A key may have multiple rows, which
    are replaced together. Key columns must not be null, and concurrent writers are not supported.
    Setting `one_row_per_key` does not affect results, but lets large changes be read in one pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
        one_row_per_key: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._partition = F.lit(0) if partition is None else partition
        self._one_row_per_key = one_row_per_key
        self._own = ManagedFolders(spark)

    def commits(self) -> list[int]:
        """Return the numbers of the completed commits still in storage, in ascending order."""
        return list_committed_numbers(self.spark, f"{self.path}/changes", "commit")

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partitions that the keys in `rows` map to."""
        return [part for [part] in rows.select(self._partition).distinct().collect()]

    def upsert(
        self,
        rows: DataFrame,
        commit: int | None = None,
        delete_where: Column | None = None,
    ) -> DataFrame:
        """Upsert `rows` by key and return the rows as written.

        Streams pass their batch ID as `commit`, which defaults to the next commit number.
        Rows matching `delete_where` are written as tombstones that delete their key's earlier rows.
        """
        last_commit = max(self.commits(), default=-1)
        commit = last_commit + 1 if commit is None else commit
        # Compacted layers are deleted one upsert later, so that in-flight reads can finish.
        active_layers, superseded = self._layers()
        if commit > last_commit:
            self._compact(
                [
                    layers
                    for layers in active_layers.values()
                    if len(layers) >= MAX_LAYERS
                ],
                last_commit,
            )

        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        typed_df = rows.withColumn("deleted", is_deleted).to(
            StructType.fromDDL(self._stored_schema)
        )
        self._write(
            typed_df.withColumn("part", self._partition), "changes", commit, ["part"]
        )
        for folder in superseded:
            self._own.discard(folder)
        written_df = self.spark.read.schema(self._stored_schema).parquet(
            self._folder("changes", commit)
        )
        return _drop_tombstones(written_df)

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table or selected `partitions`, optionally as of just `before` the last commit."""
        active_layers, _ = self._layers(before)
        selected_layers = [
            layers
            for part, layers in active_layers.items()
            if partitions is None or part in partitions
        ]
        return _drop_tombstones(self._latest(selected_layers))

    def superseded(self) -> list[str]:
        """Return the folders that are no longer needed for reads.

        An upsert deletes those written by this instance. Folders left by an earlier process are
        never deleted automatically; the table's owner may remove them.
        """
        return self._layers()[1]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, deleted boolean"

    def _folder(self, kind: str, commit: int) -> str:
        return f"{self.path}/{kind}/commit={commit}"

    def _layers(
        self, before: int | None = None
    ) -> tuple[dict[int, list[_Layer]], list[str]]:
        """Return each partition's active layers, oldest first, and the superseded folders."""
        all_layers, older_commits = [], []
        for kind, pattern in _LAYER_PATTERNS.items():
            commits = list_committed_numbers(
                self.spark, f"{self.path}/{kind}", "commit"
            )
            older_commits += [(kind, commit) for commit in commits[:-1]]
            for path in list_relative_paths(self.spark, f"{self.path}/{kind}", pattern):
                commit, part, *since = (
                    int(name.partition("=")[2]) for name in path.split("/")
                )
                if commit in commits and (before is None or commit < before):
                    folder = f"{self.path}/{kind}/{path}"
                    all_layers.append(
                        _Layer(kind, folder, commit, part, min([commit, *since]))
                    )

        active_layers = defaultdict(list)
        compacted_folders = []
        for layer in sorted(all_layers, key=lambda layer: (layer.since, -layer.commit)):
            if (
                active_layers[layer.part]
                and layer.commit <= active_layers[layer.part][-1].commit
            ):
                compacted_folders.append(layer.folder)
            else:
                active_layers[layer.part].append(layer)
        in_use = {
            (layer.kind, layer.commit)
            for layers in active_layers.values()
            for layer in layers
        }
        return active_layers, compacted_folders + [
            self._folder(*entry) for entry in older_commits if entry not in in_use
        ]

    def _compact(self, partition_layers: list[list[_Layer]], commit: int) -> None:
        if not partition_layers or commit in list_committed_numbers(
            self.spark, f"{self.path}/merged", "commit"
        ):
            return
        merge_groups = [
            self._newest_of_like_size(layers) for layers in partition_layers
        ]
        plan = [
            (group[0].part, group[0].since, group == layers)
            for group, layers in zip(merge_groups, partition_layers)
        ]
        plan = create_typed_df(
            self.spark, plan, "part bigint, since bigint, is_whole boolean"
        )
        # Tombstones must be retained while an older layer may still contain their keys.
        merged_df = (
            self._latest(merge_groups)
            .join(plan, "part")
            .filter("NOT (deleted AND is_whole)")
        )
        # A null-key tombstone ensures that a folder is written even for an empty layer.
        markers_df = plan.withColumn("deleted", F.lit(True))
        rows = merged_df.unionByName(markers_df, allowMissingColumns=True).drop(
            "commit", "is_whole"
        )
        self._write(rows, "merged", commit, ["part", "since"])

    def _newest_of_like_size(self, layers: list[_Layer]) -> list[_Layer]:
        sizes = [size_in_bytes(self.spark, layer.folder) for layer in layers]
        start = len(layers) - 2
        while start > 0 and sizes[start - 1] <= _SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        return layers[start:]

    def _latest(self, partitions: list[list[_Layer]]) -> DataFrame:
        """Return each key's rows or tombstone from the latest layer that contains the key."""
        single_layer_df = self._scan(
            [layers[0] for layers in partitions if len(layers) == 1]
        )
        base_layers = [layers[0] for layers in partitions if len(layers) > 1]
        delta_layers = [layer for layers in partitions for layer in layers[1:]]
        if not delta_layers:
            return single_layer_df
        rows = self._scan(base_layers + delta_layers)
        if self._one_row_per_key and self._size(
            base_layers
        ) <= _SIZE_RATIO * self._size(delta_layers):
            return single_layer_df.union(self._last_of_each_key(rows))
        return single_layer_df.union(self._not_replaced(rows, self._scan(delta_layers)))

    def _size(self, layers: list[_Layer]) -> int:
        return sum(size_in_bytes(self.spark, layer.folder) for layer in layers)

    def _last_of_each_key(self, rows: DataFrame) -> DataFrame:
        """Keep each key's latest rows in a single scan. As in a join, null keys never match."""
        should_keep = F.col("commit") == F.max("commit").over(
            Window.partitionBy(*self.key)
        )
        for name in self.key:
            should_keep |= F.isnull(name)
        return rows.withColumn("is_kept", should_keep).filter("is_kept").drop("is_kept")

    def _not_replaced(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Drop superseded rows by anti-joining changed keys. If few, base layers avoid a shuffle."""
        latest_commits_df = changes.groupBy(*self.key).agg(
            F.max("commit").alias("commit")
        )
        join_conditions = [
            F.col(f"row.{name}") == F.col(f"last.{name}") for name in self.key
        ]
        join_conditions.append(F.col("row.commit") < F.col("last.commit"))
        return rows.alias("row").join(
            latest_commits_df.alias("last"), join_conditions, "left_anti"
        )

    def _write(
        self, rows: DataFrame, kind: str, commit: int, partition_by: list[str]
    ) -> None:
        folder = self._folder(kind, commit)
        rows.hint("rebalance", "part").write.parquet(folder, "overwrite", partition_by)
        self._own.add(folder)

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self._stored_schema}, commit bigint, part bigint"
        )
        scans = [create_typed_df(self.spark, [], schema)]
        for kind in _LAYER_PATTERNS:
            if folders := [layer.folder for layer in layers if layer.kind == kind]:
                reader = self.spark.read.schema(schema).option(
                    "basePath", f"{self.path}/{kind}"
                )
                scans.append(reader.parquet(*folders).select(*schema.names))
        return reduce(DataFrame.union, scans)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT deleted").drop("deleted", "commit", "part")

"""Assign indivisible groups of rows to balanced shards using Karmarkar-Karp differencing.

Each group starts as a *partial partition* with that group in one subset. The two partial partitions
with the largest spread are merged, pairing the largest subset of one with the smallest of the
other, until one remains (Karmarkar and Karp, "The differencing method of set partitioning", 1982).

Tasks process blocks of groups in parallel. Groups too heavy to balance within one block are
assigned first by the same method. Each block then balances its own groups against a proportional
share of those loads, so all blocks help to offset the skew from a very large group.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize, register_package_by_value
from stationcast.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from stationcast.operators.joins import salted_join
from stationcast.operators.ranking import with_row_numbers

GROUPS_PER_BLOCK = 50_000

# A group is heavy if its size exceeds this fraction of a block's average load per shard.
_HEAVY_GROUP_FRACTION = 0.25


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_col: Column,
    group_col: Column,
    order_col: Column,
    block_groups: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Add 0-based `shard` and `slot` columns, balancing the sum of `size_col` across shards.

    Rows with the same `group_col` share a shard; null is treated as a regular group. Slots are
    contiguous, ordered by `order_col`, and unique within a shard even for tied or duplicate rows. A
    null size counts as 0. Other columns pass through, unless an output column of the same name
    overwrites them.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = materialize(
        pack_passthrough_columns(
            df,
            group=F.xxhash64(group_col),
            size=F.coalesce(size_col.cast("long"), F.lit(0)),
            order=order_col,
            row=F.monotonically_increasing_id(),
        )
    )
    groups = materialize(keyed_df.groupBy("group").agg(F.sum("size").alias("size")))
    # This minimum block size ensures that at most half of any set of groups is heavy.
    block_groups = max(block_groups, round(4 * num_shards / _HEAVY_GROUP_FRACTION))
    assigned_df = salted_join(
        keyed_df, _place(groups, num_shards, block_groups).drop("size"), ["group"]
    )
    ranked_df = with_row_numbers(
        assigned_df, ["shard"], ["order", "group", "row"], "slot"
    )
    return unpack_passthrough_columns(
        ranked_df.withColumn("slot", F.col("slot") - 1), "shard", "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write one `shard=<n>` partition per shard. Reading its files by name yields slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard assigned to each item in `sizes`, given the shards' existing `loads`."""
    num_items, num_shards = len(sizes), len(loads)
    shards_by_load = np.argsort(loads, kind="stable")
    # Each heap entry is a partial partition: (negated spread, ID, subset sums in ascending order).
    heap = [
        (-size, item_id, [0] * (num_shards - 1) + [size])
        for item_id, size in enumerate(sizes)
    ]
    heap.append((min(loads) - max(loads), num_items, sorted(loads)))
    heapq.heapify(heap)

    merges = []
    while len(heap) > 1:
        _, first_id, first_sums = heapq.heappop(heap)
        _, second_id, second_sums = heap[0]
        sums = list(map(add, first_sums, reversed(second_sums)))
        merges.append(
            (first_id, second_id, sorted(range(num_shards), key=sums.__getitem__))
        )
        sums.sort()
        heapq.heapreplace(heap, (sums[0] - sums[-1], num_items + len(merges), sums))

    # Backtrack through the merges to map each partial partition's subsets to the final subsets.
    final_subsets = np.empty((2 * num_items + 1, num_shards), np.int32)
    final_subsets[-1] = np.arange(num_shards)
    for merged_id, (first_id, second_id, order) in zip(
        range(2 * num_items, num_items, -1), reversed(merges)
    ):
        final_subsets[first_id, order] = final_subsets[merged_id]
        final_subsets[second_id] = final_subsets[first_id, ::-1]
    subset_to_shard = np.empty(num_shards, np.int32)
    subset_to_shard[final_subsets[num_items]] = shards_by_load
    return subset_to_shard[final_subsets[:num_items, -1]]


def _place(groups: DataFrame, num_shards: int, block_groups: int) -> DataFrame:
    """Assign a `shard` to each row of a DataFrame with `group` and `size` columns."""
    num_groups, total_size = groups.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    num_blocks = -(-num_groups // block_groups)
    if num_blocks <= 1:
        return _partition_blocks_by_differencing(
            groups, 1, total_size, [0] * num_shards
        )

    is_heavy = F.col("size") > _HEAVY_GROUP_FRACTION * total_size / (
        num_blocks * num_shards
    )
    heavy_groups = materialize(
        _place(groups.filter(is_heavy), num_shards, block_groups)
    )
    load_by_shard = dict(heavy_groups.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(num_shards)]
    light_groups = _partition_blocks_by_differencing(
        groups.filter(~is_heavy), num_blocks, total_size - sum(loads), loads
    )
    return heavy_groups.unionByName(light_groups)


def _partition_blocks_by_differencing(
    groups: DataFrame, num_blocks: int, total_size: int, loads: list[int]
) -> DataFrame:
    def assign_block_shards(block: pa.Table) -> pa.Table:
        block = block.select(["group", "size"]).sort_by("group")
        sizes = block["size"].to_pylist()
        block_total = sum(sizes)
        shard_ids = partition_by_differencing(
            sizes, [load * block_total // max(total_size, 1) for load in loads]
        )
        return block.append_column("shard", pa.array(shard_ids))

    register_package_by_value()
    blocked_df = groups.withColumn("block", F.pmod("group", F.lit(num_blocks)))
    return blocked_df.groupBy("block").applyInArrow(
        assign_block_shards, "group long, size long, shard int"
    )

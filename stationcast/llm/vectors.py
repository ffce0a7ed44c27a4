"""Sharded vector indexes and blockwise top-k search across all shards.

Vector tables have `vec_id` and `embedding` columns; other columns are ignored. A row is dropped
if either is null or any component is null or non-finite. Shorter vectors are zero-padded. All
remaining rows are candidates, and each query row gets its own results, including duplicate rows.
A query never matches a row with the same id. Empty tables produce no results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.execution import (
    materialize,
    register_package_by_value,
    get_target_parallelism,
)
from stationcast.llm.arrays import (
    dump_arrays,
    list_view,
    load_arrays,
    segment_ids,
    concat_ranges,
    runs,
)

Arrays = dict[str, np.ndarray]

ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized table of serialized `arrays` per `shard`, for up to `width` dimensions."""

    table: DataFrame
    shards: int
    width: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite embedding."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite)


def as_matrix(embeddings: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded to at least `width` columns."""
    values, offsets = list_view(embeddings.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def get_count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and maximum dimension (at least 1) of already validated vectors."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 1


def build_shards(
    vectors: DataFrame,
    num_rows: int,
    width: int,
    build_fn: Callable[[np.ndarray], Arrays],
    rows_per_shard: int,
) -> ShardedIndex:
    """Partition validated vectors evenly and materialize `build_fn` of each shard's matrix.

    Rows within a shard are sorted by id, and the ids are stored in its `ids` array.
    """

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            shard = pa.Table.from_batches(non_empty_batches).sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            matrix = as_matrix(shard["embedding"], width)
            yield pa.record_batch(
                {"arrays": [dump_arrays(ids=ids, **build_fn(matrix))]}
            )

    register_package_by_value()
    num_shards = max(1, -(-num_rows // rows_per_shard))
    shards_df = vectors.repartition(num_shards).mapInArrow(build_shard, "arrays binary")
    table = materialize(shards_df.withColumn("shard", F.spark_partition_id()))
    return ShardedIndex(table, num_shards, width)


def search_shards(
    index: ShardedIndex,
    queries: DataFrame,
    search_fn: Callable[[Arrays, np.ndarray, np.ndarray], Arrays],
    fields: str,
    k: int,
    queries_per_block: int,
) -> DataFrame:
    """Return each query's global top `k`: `query_id`, 1-based `rank`, `vec_id` and `fields`.

    Queries must already be validated. Each (shard, query block) pair is searched in one task.
    `search_fn` receives the shard's arrays, the query ids and the query matrix, and returns the
    `query` and `row` indices of its matches along with their `fields`. Matches are ranked by
    descending `score`, with ties broken by the smaller `vec_id`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    width = index.width

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return pa.table({})
        arrays = load_arrays(shard["arrays"][0].as_py())
        ids = block["vec_id"].to_numpy()
        matches = search_fn(arrays, ids, as_matrix(block["embedding"], width))
        query_idx = matches.pop("query")
        row_idx = matches.pop("row")
        query_cols = {
            "query_row": block["query_row"].take(query_idx),
            "query_id": ids[query_idx],
        }
        return pa.table({**query_cols, "vec_id": arrays["ids"][row_idx], **matches})

    register_package_by_value()
    queries_df = materialize(
        queries.withColumn("query_row", F.monotonically_increasing_id())
    )
    num_blocks = max(1, -(-queries_df.count() // queries_per_block))
    shards_df = index.table.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    blocks_df = queries_df.withColumn(
        "block", F.pmod(F.hash("query_row"), F.lit(num_blocks))
    )
    blocks_df = blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1)))
    )
    # These groups are small but compute-heavy, so Spark must not coalesce partitions by size.
    num_partitions = min(
        4 * index.shards * num_blocks,
        max(get_target_parallelism(queries.sparkSession), index.shards),
    )
    keys = ("shard", "block")
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (shards_df, blocks_df)
    )
    matches_df = left.cogroup(right).applyInArrow(
        search_block, f"query_row long, query_id long, vec_id long, {fields}"
    )
    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    top_k_df = matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return top_k_df.select("query_id", "rank", *matches_df.columns[2:])


def keep_top_k(matches: Arrays, k: int) -> Arrays:
    """Keep each query's `k` highest-scoring matches in a shard, breaking ties by lowest row."""
    order = np.lexsort((matches["row"], -matches["score"], matches["query"]))
    top_k_idx = order[concat_ranges(0, runs(matches["query"][order])[1]) < k]
    return {name: values[top_k_idx] for name, values in matches.items()}


def concat_results(parts: list[Arrays]) -> Arrays:
    """Concatenate partial search results field by field."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}

"""Shuffle per-word integer records as compressed binary blocks.

As Spark rows, these records would be several times larger than the corpus text. Instead, each task
encodes its rows as one block per shard, Spark shuffles the blocks, and the reduce task decodes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stationcast.execution import register_package_by_value
from stationcast.llm.arrays import segment_ids, concat_ranges, runs

BLOCK_SCHEMA = "shard int, block binary"

Reducer = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


def partition_into_blocks(
    hashes: np.ndarray, num_shards: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition rows of integer `columns` by `hashes` into one compressed block per shard.

    Row order is preserved within a shard. Compression is best when the values are small and the
    first column, which is delta-encoded, is ascending.
    """
    shard_ids = (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = runs(shard_ids[order])

    byte_widths, byte_planes = [], []
    for col_index, column in enumerate(columns):
        values = column[order].astype("<u8", copy=False)
        if col_index == 0:
            base_values, values = values[starts], np.diff(values, prepend=values[:1])
            values[starts] = base_values
        byte_widths.append(max(1, -(-int(values.max(initial=0)).bit_length() // 8)))
        byte_planes += [
            values.view(np.uint8)[byte_index::8].copy()
            for byte_index in range(byte_widths[-1])
        ]

    header = bytes([len(byte_widths), *byte_widths])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        header
        + _compress(
            compressor, (plane[start : start + length] for plane in byte_planes)
        )
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into a uint64 array of shape (number of columns, number of rows)."""
    byte_widths = np.frombuffer(block, np.uint8, block[0], 1).astype(int)
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(block[1 + len(byte_widths) :])
    )
    byte_planes = np.frombuffer(data, np.uint8).reshape(byte_widths.sum(), -1)
    column_bytes = np.zeros((len(byte_widths), byte_planes.shape[1], 8), np.uint8)
    for col_index, byte_index, plane in zip(
        segment_ids(byte_widths), concat_ranges(0, byte_widths), byte_planes
    ):
        column_bytes[col_index, :, byte_index] = plane
    columns = column_bytes.view("<u8")[:, :, 0]
    np.cumsum(columns[0], out=columns[0])
    return columns


def reduce_blocks(blocks_df: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
    """Shuffle `blocks_df` and call `reducer` once per shard with an iterator of decoded blocks."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["block"])
        )
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            yield from reducer(
                shard_id, (decode_block(block.as_py()) for _, block in shard_rows)
            )

    register_package_by_value()
    return (
        blocks_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(reduce_partition, schema)
    )


def _compress(
    compressor: zstandard.ZstdCompressor, byte_planes: Iterable[np.ndarray]
) -> bytes:
    """Compress the byte planes, flushing after each so that it is entropy-coded separately."""
    stream = compressor.compressobj()
    chunks = (
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    )
    return b"".join(chunks) + stream.flush()

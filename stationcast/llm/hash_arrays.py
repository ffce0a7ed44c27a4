"""Tables of sorted hashes in shared storage, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import posixpath
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from stationcast.llm.arrays import (
    argsort_hashes,
    factorize,
    lengths_to_offsets,
    hash_rows,
    runs,
)
from stationcast.sources.storage import get_file_system

_DIRECTORY_BITS = 14

# The OS limits the number of memory mappings per process.
_MAX_MAPPED_SHARDS = 8192


class _Shard(NamedTuple):
    """The entries of one shard, sorted by hash.

    Entries are bucketed by the leading bits of their hash. `directory` holds the bucket offsets
    and `keys` holds the bits that follow. Counts are highly repetitive, so they are
    dictionary-encoded: `values` stores the distinct rows and `codes` indexes into them.
    """

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray


class ShardedHashMap:
    """A map from 64-bit hashes to rows of `width` counts, stored as one Arrow file per shard.

    With `key_bytes=4`, an entry takes about 6 bytes and the false positive rate is 1 in 100
    million, regardless of the number of shards. With `key_bytes=8`, the full hash is stored.
    """

    def __init__(self, folder: str, shards: int, width: int, key_bytes: int) -> None:
        self.folder = folder
        self.shards = shards
        self.width = width
        self._key_bytes = key_bytes
        self._mapped: dict[int, _Shard] = {}

    def share(self, spark: SparkSession) -> None:
        """Distribute all shards to workers for memory mapping, unless the storage is mounted."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def write(self, shard_id: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write one shard. `hashes` must be distinct, and `values` has one column per hash.

        The write is idempotent: all attempts of a task produce identical bytes, so it doesn't
        matter which one renames its file last.
        """
        order = argsort_hashes(hashes)
        buckets, keys = self._split(hashes[order])
        unique_idx, codes = factorize(hash_rows(*values)[order])
        directory = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << _DIRECTORY_BITS)
        )
        unique_rows = values[:, order[unique_idx]].T.ravel()
        shard = _Shard(
            _downcast_counts(directory),
            keys,
            _downcast_counts(codes),
            _downcast_counts(unique_rows),
        )
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard
        ]
        batch = pa.record_batch(columns, list(_Shard._fields))

        file_system, folder = get_file_system(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write(batch)
        file_system.move(temp_path, _shard_path(folder, shard_id))

    def look_up(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in its shard. Return one column per hash, with zeros if not found."""
        order = np.argsort(_downcast_counts(shards), kind="stable")
        buckets, keys = self._split(hashes[order])
        results = np.zeros((len(hashes), self.width), np.int64)
        for start, length in zip(*runs(shards[order])):
            batch = slice(start, start + length)
            shard = self._map(int(shards[order[start]]))
            if len(shard.keys):
                results[batch] = self._search(shard, buckets[batch], keys[batch])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return results.take(inverse_order, axis=0).T

    def first_values(self, shard_id: int) -> np.ndarray:
        """Return the first count of each entry in a shard."""
        shard = self._map(shard_id)
        return shard.values[:: self.width][shard.codes]

    @property
    def _is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = (hashes >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        keys = (
            hashes << np.uint64(_DIRECTORY_BITS) >> np.uint64(64 - 8 * self._key_bytes)
        )
        return buckets, keys.astype(f"u{self._key_bytes}")

    def _search(
        self, shard: _Shard, buckets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized binary search, advancing all keys together to hide memory latency."""
        pos = shard.directory.take(buckets).astype(np.int64)
        lengths = shard.directory.take(buckets + 1) - pos
        for _ in range(int(lengths.max() - 1).bit_length()):
            half_lengths = lengths >> 1
            pos += half_lengths * (
                shard.keys.take(pos + half_lengths, mode="clip") <= keys
            )
            lengths -= half_lengths
        is_hit = (lengths > 0) & (shard.keys.take(pos, mode="clip") == keys)
        rows = shard.values.reshape(-1, self.width).take(
            shard.codes.take(pos, mode="clip"), axis=0
        )
        return rows * is_hit[:, None]

    def _map(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            if self._is_mounted:
                _, folder = get_file_system(self.folder)
            else:
                folder = SparkFiles.get(posixpath.basename(self.folder))
            with pa.memory_map(_shard_path(folder, shard_id)) as file:
                columns = pa.ipc.open_file(file).get_batch(0).columns
            self._mapped[shard_id] = _Shard(
                *(column.values.to_numpy() for column in columns)
            )
        return self._mapped[shard_id]


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/{shard_id:06d}.arrow"


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))

"""NumPy and Arrow helpers for the batches that tasks work on."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 6 << 20

# So many hashes stay in the processor's cache through all the steps of mixing them.
_HASH_BATCH_SIZE = 1 << 14


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches of at most `limit` weight. A heavier item stands alone."""
    ends = np.cumsum(weights)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(start, stop)
        start = stop


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """The UTF-8 bytes of each text; a null text has none."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Whole texts, `as_bytes`, about `limit` bytes at a time, with the rows that they came from."""
    # A worker serves many stages, and Arrow would hold on to the most that any of them needed.
    pa.default_memory_pool().release_unused()
    texts = as_bytes(texts)
    for rows in iter_weighted_slices(np.diff(byte_view(texts)[1]), limit):
        yield rows, texts[rows]


def byte_view(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of `texts` end to end, not copied, and the offsets at which the texts meet."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of `data` between each two `offsets`, which count its items."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items of `lists` end to end and the offsets at which the lists meet; null is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of `list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For stretches of these lengths laid end to end, the stretch that each position is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct value, and each value's number among those. Nothing is sorted."""
    encoded = pa.array(values).dictionary_encode()
    numbers = encoded.indices.to_numpy().astype(np.intp)
    examples = np.empty(len(encoded.dictionary), np.intp)
    examples[numbers] = np.arange(len(values))
    return examples, numbers


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two `offsets`. Unsigned sums wrap around."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    return hash_rows(values)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integer columns, in order, with the constants of SplitMix64."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for first in range(0, len(hashes), _HASH_BATCH_SIZE):
        part = hashes[first : first + _HASH_BATCH_SIZE]
        for column in columns:
            part ^= column[first : first + _HASH_BATCH_SIZE].astype(
                np.uint64, copy=False
            )
            part += 0x9E3779B97F4A7C15
            part ^= part >> 30
            part *= 0xBF58476D1CE4E5B9
            part ^= part >> 27
            part *= 0x94D049BB133111EB
            part ^= part >> 31
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """`np.argsort`, several times faster for values that differ in their leading bits."""
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & position_mask).view(np.int64)
    close = np.flatnonzero(tagged[1:] ^ tagged[:-1] <= position_mask)
    if (hashes[order[close]] > hashes[order[close + 1]]).any():
        return order[np.argsort(hashes[order], kind="stable")]
    return order


def dump_arrays(**arrays: np.ndarray) -> bytes:
    """Named arrays as one binary value."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def load_arrays(value: bytes) -> dict[str, np.ndarray]:
    """The inverse of `dump_arrays`."""
    return dict(np.load(io.BytesIO(value)))

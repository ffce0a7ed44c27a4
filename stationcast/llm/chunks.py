"""Word-level tokenization with caching, so a worker encodes each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.arrays import binary_array, byte_view, list_view

MAX_CACHE_BYTES = 64 << 20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _WHITESPACE_LEAD_BYTES
)

_ID_LIST_TYPE = pa.list_(pa.int32())
_CHUNKS_PER_CALL = 10_000
_MAX_PARTS = 1000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a visible character.

    Word-level BPE tokens never span these boundaries.
    """
    is_start = data == ord(" ")
    is_start[:-1] &= _IS_VISIBLE_LEAD_BYTE[data[1:]]
    is_start[-1:] = False
    return is_start


class ChunkEncoder:
    """Splits texts at `chunk_starts` and calls `encode_chunks` only for cache misses.

    `encode_chunks` receives the chunks in sorted order and returns the token IDs for each.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], list[list[int]]],
        memo_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._memo_bytes = memo_bytes
        # Cached (chunks, token IDs), stored in parts because concatenating would double memory use.
        self._memo: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = byte_view(texts)
        is_boundary = np.append(chunk_starts(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        ids, chunk_offsets = list_view(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        cached_chunks = pa.chunked_array(
            [chunks for chunks, _ in self._memo], pa.large_binary()
        )
        match_indices = pc.index_in(cached_chunks, unique_chunks)
        cached_ids = pa.chunked_array([ids for _, ids in self._memo], _ID_LIST_TYPE)
        hit_ids = cached_ids.filter(match_indices.is_valid()).combine_chunks()
        positions = np.full(len(unique_chunks), -1)
        positions[match_indices.drop_null().to_numpy()] = np.arange(len(hit_ids))

        misses = np.flatnonzero(positions < 0)
        misses = misses[pc.sort_indices(unique_chunks.take(misses)).to_numpy()]
        positions[misses] = len(hit_ids) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [hit_ids, self._remember(unique_chunks.take(misses))]
        ).take(positions)
        if (
            cached_chunks.nbytes + cached_ids.nbytes > self._memo_bytes
            or len(self._memo) > _MAX_PARTS
        ):
            self._memo = [(unique_chunks, ids)]
        return ids

    def _remember(self, chunks: pa.Array) -> pa.Array:
        batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            encoded = self._encode_chunks(
                chunks.slice(start, _CHUNKS_PER_CALL).to_pylist()
            )
            batches.append(pa.array(encoded, _ID_LIST_TYPE))
        self._memo.append((chunks, pa.concat_arrays(batches)))
        return self._memo[-1][1]

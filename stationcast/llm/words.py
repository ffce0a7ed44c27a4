"""64-bit hashing of words and word shingles.

Words are delimited by ASCII whitespace, and A-Z is lowercased before hashing.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import (
    byte_view,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    hash_rows,
    sums,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_hashes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    data, offsets = byte_view(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    lowercased = np.append(
        data + is_upper * np.uint8(ord("a") - ord("A")), np.zeros(8, np.uint8)
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))
    hashes = hash_rows(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)], lengths
    )

    long_words = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = long_words[segment_ids(num_tail_chunks)]
    chunk_offsets = concat_ranges(1, num_tail_chunks) * 8
    tail_chunks = (
        uint64_view[starts[word_idx] + chunk_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_words] += sums(
        hash_rows(chunk_offsets, tail_chunks), lengths_to_offsets(num_tail_chunks)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(
    texts: pa.LargeBinaryArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the shingle count per text.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    hashes, counts = word_hashes(texts)
    text_starts = lengths_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(text_starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(text_starts[:-1], counts)] = hashes
    combined = np.zeros(text_starts[-1], np.uint64)
    for position, factor in enumerate(mix64(np.arange(shingle_size)) | np.uint64(1)):
        combined += padded[position : position + len(combined)] * factor

    window_counts = np.maximum(counts - shingle_size + 1, np.minimum(counts, 1))
    shingles = mix64(combined[concat_ranges(text_starts[:-1], window_counts)])
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence)
    return shingles[unique_idx[:-1]], np.diff(np.searchsorted(unique_idx, offsets))

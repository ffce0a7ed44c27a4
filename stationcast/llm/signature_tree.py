"""Exact Jaccard similarity self-join within a single task, using a signature tree.

The sets are the leaves of a binary tree. Each node stores the bitwise OR of the token bitmaps in
its subtree and the range of their set sizes. The overlap of two nodes' bitmaps is an upper bound on
the overlap of any two sets beneath them. The tree is joined with itself level by level, and a node
pair is pruned, along with its descendants, as soon as that bound is too small for their sizes.

Each token found in two or more sets gets its own bit; other tokens can't contribute to an overlap
and need none. The bound is therefore exact at the leaves, and the remaining pairs are the result.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from stationcast.llm.arrays import segment_ids

_WORD_BATCH_SIZE = 1 << 19


class Level(NamedTuple):
    """The nodes at one tree depth, each with its bitmap, size range and side range."""

    bitmap: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    min_side: np.ndarray
    max_side: np.ndarray

    def parents(self) -> Level:
        left_children = np.arange(0, len(self.bitmap), 2)
        right_children = np.minimum(left_children + 1, len(self.bitmap) - 1)
        merge_fns = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum)
        return Level(
            *(
                merge_fn(values[left_children], values[right_children])
                for merge_fn, values in zip(merge_fns, self)
            )
        )


class Matches(NamedTuple):
    """The indices of similar set pairs, their overlaps, and the number of node pairs tested."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray
    tested: int


def find_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> Matches:
    """Find all pairs of sets on different `sides` whose Jaccard similarity is at least `threshold`.

    `tokens` holds the concatenated sets, which must be non-empty. Placing similar sets close
    together lets the search prune nearer the root.
    """
    levels = [Level(_build_bitmaps(tokens, sizes), sizes, sizes, sides, sides)]
    while len(levels[-1].bitmap) > 2:
        levels.append(levels[-1].parents())

    left = right = np.zeros(1, np.int32)
    num_tested = 0
    for level in reversed(levels):
        left = (2 * left[:, None] + np.int32([0, 0, 1, 1])).ravel()
        right = (2 * right[:, None] + np.int32([0, 1, 0, 1])).ravel()
        is_valid_pair = (left <= right) & (right < len(level.bitmap))
        left, right = left[is_valid_pair], right[is_valid_pair]
        sides_differ = level.min_side[left] != level.max_side[right]
        sides_differ |= level.max_side[left] != level.min_side[right]
        left, right = left[sides_differ], right[sides_differ]

        num_tested += len(left)
        overlap = _max_overlap(level, left, right)
        min_left_size, min_right_size = (
            np.maximum(level.min_size[node_idx], overlap) for node_idx in (left, right)
        )
        min_union_size = min_left_size + min_right_size - overlap
        may_match = (
            overlap * threshold.denominator >= min_union_size * threshold.numerator
        )
        left, right, overlap = left[may_match], right[may_match], overlap[may_match]
    return Matches(left, right, overlap, num_tested)


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    has_bit = is_shared[token_idx]
    bit_idx = (np.cumsum(is_shared) - 1)[token_idx[has_bit]]
    words_per_bitmap = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(sizes) * words_per_bitmap, np.uint64)
    word_idx = segment_ids(sizes)[has_bit] * words_per_bitmap + bit_idx // 64
    np.add.at(bitmaps, word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64))
    return bitmaps.reshape(len(sizes), words_per_bitmap)


def _max_overlap(level: Level, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    overlap = np.minimum(level.max_size[left], level.max_size[right])
    batch_size = 1 + _WORD_BATCH_SIZE // level.bitmap.shape[1]
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection = level.bitmap[left[batch]] & level.bitmap[right[batch]]
        shared_counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        overlap[batch] = np.minimum(overlap[batch], shared_counts)
    return overlap

"""Bin packing on a histogram of item lengths: dominance reduction, then best-fit decreasing.

Items of equal length are interchangeable, so a plan is a list of *patterns*: the contents of a bin
and the number of bins packed that way. Plan size and planning cost depend only on the bin
capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990). Item set A *dominates* set B if B can be partitioned into subsets that
each fit in place of a distinct item of A. If a set containing an item dominates every other
feasible set containing it, some optimal packing has that set as a bin, so the bin can be fixed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `bins` identical bins, with `contents` given as (length, item count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly `counts[length]` items of each length."""
    fixed_patterns, remaining = fix_dominant_sets(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return patterns for dominant sets of up to three items, and the remaining item counts."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns: list[BinPattern] = []
    prev_num_patterns = -1
    while len(fixed_patterns) > prev_num_patterns:
        prev_num_patterns = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, remaining, capacity)
            ):
                # Removing items only eliminates competing sets, so this set stays dominant.
                contents = Counter(dominant_set)
                num_bins = int(
                    min(
                        remaining[item] // items_per_bin
                        for item, items_per_bin in contents.items()
                    )
                )
                remaining[list(contents)] -= num_bins * np.array(
                    list(contents.values())
                )
                fixed_patterns.append(BinPattern(tuple(contents.items()), num_bins))
    return fixed_patterns, {
        int(length): int(remaining[length]) for length in np.flatnonzero(remaining)
    }


def _find_dominant_set(length: int, remaining: np.ndarray, capacity: int) -> list[int]:
    """Return the item lengths of a dominant set containing `length`, or `[]` if none is found."""
    free_space = capacity - length
    available = remaining[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    max_extra_items = int((np.cumsum(candidates[:3]) <= free_space).sum())
    if largest == free_space or max_extra_items == 1:
        return [length, largest]
    if max_extra_items > 2:
        return []

    # For each candidate, find the index of the largest earlier candidate that fits with it.
    indices = np.arange(len(candidates))
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"), indices
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if (larger + smaller).max() <= largest:
        return [length, largest]
    if pair_indices[-1] >= 0 and smaller[-1] == smaller.max():
        return [length, largest, int(smaller[-1])]
    return []


class _OpenBins(NamedTuple):
    room: int
    contents: tuple[tuple[int, int], ...]
    bins: int


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the bin with the least free space that can hold it."""
    open_bins: list[_OpenBins] = []
    for length, num_items in sorted(counts.items(), reverse=True):
        while num_items:
            index = bisect_left(open_bins, (length,))
            best_fit = (
                open_bins.pop(index)
                if index < len(open_bins)
                else _OpenBins(capacity, (), num_items)
            )
            # Once a bin receives an item, it remains the best fit for this length until it is full.
            items_per_bin = min(best_fit.room // length, num_items)
            num_bins = min(best_fit.bins, num_items // items_per_bin)
            contents = (*best_fit.contents, (length, items_per_bin))
            insort(
                open_bins,
                _OpenBins(best_fit.room - items_per_bin * length, contents, num_bins),
            )
            if best_fit.contents and num_bins < best_fit.bins:
                insort(open_bins, best_fit._replace(bins=best_fit.bins - num_bins))
            num_items -= items_per_bin * num_bins
    return [BinPattern(group.contents, group.bins) for group in open_bins]

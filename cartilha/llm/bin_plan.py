"""Bin packing on a histogram of sizes: Martello and Toth's reduction, then best-fit decreasing.

Items of equal size are interchangeable, so the plan is a list of patterns, each with a bin count.
Plan size and planning time depend only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A packing pattern repeated ``bins`` times. ``content`` lists each bin's items as ``(size, copies)`` pairs."""

    bins: int
    content: tuple[tuple[int, int], ...]
    dominant: bool = False


def _smallest_sizes(counts: np.ndarray, n_items: int, above: int = 0) -> list[int]:
    """Return the sizes of up to ``n_items`` of the smallest items larger than ``above``."""
    sizes = np.flatnonzero(counts[above + 1 :])[:n_items] + above + 1
    return np.repeat(sizes, np.minimum(counts[sizes], n_items))[:n_items].tolist()


def _can_fit_together(
    counts: np.ndarray, n_items: int, free_space: int, above: int = 0
) -> bool:
    smallest = _smallest_sizes(counts, n_items, above)
    return len(smallest) == n_items and sum(smallest) <= free_space


def _max_pair_sum(counts: np.ndarray, free_space: int) -> int:
    """Return the largest combined size of two items that fit in ``free_space``, or 0 if no pair fits."""
    sizes = np.flatnonzero(counts)
    upper_bounds = np.minimum(free_space - sizes, sizes - (counts[sizes] == 1))
    pair_indices = np.searchsorted(sizes, upper_bounds, side="right") - 1
    return int((sizes + sizes[pair_indices])[pair_indices >= 0].max(initial=0))


def find_dominant_bin(counts: np.ndarray, size: int) -> list[int] | None:
    """Return a bin of up to three items, one of ``size``, that dominates every other bin with that item, or None.

    Bin A dominates bin B if B's items can be partitioned into groups that each fit in place of an item of A.
    Some optimal packing then contains A. ``counts`` is indexed by item size, up to the bin capacity.
    """
    free_space = len(counts) - 1 - size
    candidate_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    if not candidate_counts.any():
        return [size]
    largest = int(np.flatnonzero(candidate_counts)[-1])
    if largest == free_space:
        return [size, largest]
    if _can_fit_together(candidate_counts, 3, free_space):
        return None
    if largest >= _max_pair_sum(candidate_counts, free_space):
        return [size, largest]
    candidate_counts[largest] -= 1
    feasible_sizes = np.flatnonzero(candidate_counts[: free_space - largest + 1])
    if len(feasible_sizes) and not _can_fit_together(
        candidate_counts, 2, free_space, above=feasible_sizes[-1]
    ):
        return [size, largest, int(feasible_sizes[-1])]
    return None


def reduce_by_dominance(counts: np.ndarray) -> list[BinPattern]:
    """Extract dominant bins until none remain, removing their items from ``counts`` in place.

    Removing items only eliminates alternative bins, so a dominant bin is repeated until its items run out.
    """
    patterns: list[BinPattern] = []
    previous_count = -1
    while previous_count < len(patterns):
        previous_count = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (items := find_dominant_bin(counts, size)):
                content = tuple(Counter(items).items())
                n_bins = int(min(counts[item] // copies for item, copies in content))
                np.subtract.at(counts, items, n_bins)
                patterns.append(BinPattern(n_bins, content, dominant=True))
    return patterns


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Assign items, largest first, to the fullest feasible bin, which stays the best fit while that size still fits."""
    capacity = len(counts) - 1
    by_free_space = [(capacity, BinPattern(int(counts.sum()), ()))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, pattern = by_free_space.pop(bisect_left(by_free_space, (size,)))
            copies = min(free_space // size, remaining)
            n_bins = min(pattern.bins, remaining // copies)
            insort(
                by_free_space,
                (
                    free_space - copies * size,
                    BinPattern(n_bins, (*pattern.content, (size, copies))),
                ),
            )
            if n_bins < pattern.bins:
                insort(
                    by_free_space,
                    (free_space, pattern._replace(bins=pattern.bins - n_bins)),
                )
            remaining -= n_bins * copies
    return [pattern for _, pattern in by_free_space if pattern.content]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in ``histogram``, a mapping of item size to count."""
    if any(size is None or not 0 < size <= capacity for size in histogram):
        raise ValueError(f"Every size must be between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return [*reduce_by_dominance(counts), *best_fit_decreasing(counts)]

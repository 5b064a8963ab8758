"""Bin packing on a histogram of item sizes: Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, as are bins with identical contents. Both are processed
in bulk, so planning cost and plan length depend on the capacity rather than the number of items.

See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """``per_bin`` items of one size in each of ``n_bins`` consecutive bins, starting at ``offset``."""

    size: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign ``histogram[size]`` items of each size to bins numbered from 0."""
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in histogram.items():
        if size is None or not 0 < size <= capacity:
            raise ValueError(f"A size must be from 1 to {capacity}, not {size}")
        counts[size] = count
    fixed_bins, remaining_counts = reduce_instance(counts)
    runs, next_bin = [], 0
    for sizes, n_bins in fixed_bins:
        runs += [
            PlacementRun(size, next_bin, n_bins, 1, sum(sizes[:i]))
            for i, size in enumerate(sizes)
        ]
        next_bin += n_bins
    return [*runs, *best_fit_decreasing(remaining_counts, next_bin)]


def reduce_instance(
    counts: np.ndarray,
) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Fix bins that belong to some optimal packing; return them and the remaining item counts.

    Each entry is a pair of (item sizes, number of bins). Removing items creates no new feasible
    sets, so a dominant set stays dominant until its items are exhausted.
    """
    counts, fixed_bins, prev_n_fixed = counts.copy(), [], -1
    while len(fixed_bins) > prev_n_fixed:
        prev_n_fixed = len(fixed_bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (sizes := _find_dominant_set(size, counts)):
                required = Counter(sizes)
                n_bins = int(
                    min(
                        counts[item_size] // per_bin
                        for item_size, per_bin in required.items()
                    )
                )
                for item_size, per_bin in required.items():
                    counts[item_size] -= per_bin * n_bins
                fixed_bins.append((sizes, n_bins))
    return fixed_bins, counts


def _find_dominant_set(size: int, counts: np.ndarray) -> tuple[int, ...] | None:
    """Find up to three sizes, ``size`` first, that dominate every other bin containing ``size``.

    Set A dominates set B if B's items can be partitioned into subsets that each fit in the space
    of a distinct item of A. Returns None if no dominant set is found.
    """
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1].copy()
    if size <= free_space:
        other_counts[size] -= 1
    available_sizes = np.flatnonzero(other_counts)
    # The checks below need at most three items of each size.
    candidates = np.repeat(
        available_sizes, np.minimum(other_counts[available_sizes], 3)
    )
    if len(candidates) == 0:
        return (size,)
    largest = int(candidates[-1])
    if largest == free_space:
        return size, largest
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest earlier one that still fits.
    last_fit_indices = (
        np.searchsorted(candidates, free_space - candidates, side="right") - 1
    )
    pair_indices = np.minimum(last_fit_indices, np.arange(len(candidates)) - 1)
    has_pair = pair_indices >= 0
    paired_sizes = candidates[pair_indices[has_pair]]
    if (candidates[has_pair] + paired_sizes).max(initial=0) <= largest:
        return size, largest
    if has_pair[-1] and paired_sizes[-1] == paired_sizes.max():
        return size, largest, int(paired_sizes[-1])
    return None


def best_fit_decreasing(
    counts: np.ndarray, first_bin: int = 0
) -> Iterator[PlacementRun]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    capacity = len(counts) - 1
    # Consecutive identical bins as (free space, first bin, bin count). All bins start empty.
    bin_groups = [(capacity, first_bin, int(counts.sum()))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, start_bin, available_bins = bin_groups.pop(
                bisect_left(bin_groups, (size,))
            )
            # The chosen bin remains the best fit for this size until no more such items fit.
            per_bin = min(free_space // size, remaining)
            n_bins = min(available_bins, remaining // per_bin)
            yield PlacementRun(size, start_bin, n_bins, per_bin, capacity - free_space)
            remaining -= n_bins * per_bin
            insort(bin_groups, (free_space - per_bin * size, start_bin, n_bins))
            if n_bins < available_bins:
                insort(
                    bin_groups,
                    (free_space, start_bin + n_bins, available_bins - n_bins),
                )

"""Bin packing within a single partition, and lower bounds on the number of bins required.

See Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001.
"""

from collections import defaultdict

import numpy as np

_MAX_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item a bin using best-fit decreasing, breaking length ties by input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales items so that any set that fitted in a bin still fits, which
    makes the rescaled volume a lower bound. This tries the identity and staircase functions of up
    to ``_MAX_STEPS`` steps, for every threshold up to half the capacity. Items below the threshold
    are dropped first, and items above ``capacity - threshold`` are rounded up to a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(scaled_sizes: np.ndarray) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(scaled_sizes * counts)])
        midrange_volume = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int(np.max(n_rounded_up - (-midrange_volume // scaled_sizes[capacity])))

    def apply_staircase(k: int) -> np.ndarray:
        step, remainder = np.divmod((k + 1) * sizes, capacity)
        return np.where(remainder == 0, k * sizes, capacity * step)

    return max(
        map(compute_bound, [sizes, *map(apply_staircase, range(1, _MAX_STEPS + 1))])
    )


def repack_underfilled_bins(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Repack underfilled bins unless that increases the bin count, and renumber bins from 0."""
    _, bin_ids = np.unique(bin_ids, return_inverse=True)
    is_underfilled = np.bincount(bin_ids, lengths) < capacity
    repack_mask = is_underfilled[bin_ids]
    new_bin_ids = best_fit_decreasing(lengths[repack_mask], capacity)
    if len(np.unique(new_bin_ids)) <= is_underfilled.sum():
        bin_ids[repack_mask] = len(is_underfilled) + new_bin_ids
    return np.unique(bin_ids, return_inverse=True)[1]


def compute_bin_offsets(lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items concatenated in input order."""
    order = np.argsort(bin_ids, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(starts)
    offsets[order] = starts - starts[np.searchsorted(bin_ids[order], bin_ids[order])]
    return offsets

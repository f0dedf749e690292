"""Histogram-based bin packing: Martello and Toth's dominance reduction, followed by best-fit decreasing.

Items of equal size are interchangeable, so each decision applies to many bins at once. Time and memory depend only
on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A group of identically packed bins: `items` holds the `(size, count)` pairs and `bins` is the number of bins."""

    items: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack `counts[size]` items of each size into bins of the given capacity."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Fix bins of up to three items that provably belong to an optimal packing; return them and the remaining items.

    Feasible set A dominates B if B can be partitioned into subsets that each fit in place of a distinct item of A.
    If one feasible set containing an item dominates all others, swapping it into any packing never adds a bin.
    Removing items only eliminates alternatives, so the dominant set is fixed as many times as the counts allow.
    """
    fixed_patterns, remaining = [], +Counter(counts)
    while True:
        previous_pattern_count = len(fixed_patterns)
        # Dominance checks involve at most one item plus three others, so four copies of each size are enough.
        candidates = [
            size for size in sorted(remaining) for _ in range(min(remaining[size], 4))
        ]
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                index = bisect_left(candidates, size)
                completion = _find_dominant_completion(
                    candidates[:index] + candidates[index + 1 :], capacity - size
                )
                if completion is None:
                    break
                bin_contents = Counter([size, *completion])
                num_bins = min(
                    remaining[item_size] // count
                    for item_size, count in bin_contents.items()
                )
                fixed_patterns.append(
                    PackingPattern(tuple(bin_contents.items()), num_bins)
                )
                for item_size, count in bin_contents.items():
                    remaining[item_size] -= count * num_bins
                    candidates[
                        bisect_left(candidates, item_size) : bisect_right(
                            candidates, item_size
                        )
                    ] = [item_size] * min(remaining[item_size], 4)
        if len(fixed_patterns) == previous_pattern_count:
            return fixed_patterns, +remaining


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    patterns_by_free_space = [(capacity, PackingPattern((), sum(counts.values())))]
    for size in sorted(counts, reverse=True):
        num_unpacked = counts[size]
        while num_unpacked:
            free_space, (items, num_bins) = patterns_by_free_space.pop(
                bisect_left(patterns_by_free_space, (size,))
            )
            # The bin that just received an item remains the best fit for this size until it runs out of space.
            items_per_bin = min(free_space // size, num_unpacked)
            num_filled = min(num_bins, num_unpacked // items_per_bin)
            num_unpacked -= items_per_bin * num_filled
            insort(
                patterns_by_free_space,
                (
                    free_space - items_per_bin * size,
                    PackingPattern((*items, (size, items_per_bin)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    patterns_by_free_space,
                    (free_space, PackingPattern(items, num_bins - num_filled)),
                )
    return [pattern for _, pattern in patterns_by_free_space if pattern.items]


def _find_dominant_completion(
    sorted_sizes: list[int], free_space: int
) -> list[int] | None:
    """Return the dominant way to fill `free_space` from ascending `sorted_sizes`, or None if none can be proven."""
    feasible_sizes = sorted_sizes[: bisect_right(sorted_sizes, free_space)]
    if not feasible_sizes:
        return []
    largest = feasible_sizes[-1]
    if largest == free_space:
        return [largest]
    if len(feasible_sizes) >= 3 and sum(feasible_sizes[:3]) <= free_space:
        return None
    if _max_pair_sum(feasible_sizes, free_space) <= largest:
        return [largest]

    num_pairable = bisect_right(
        feasible_sizes, free_space - largest, hi=len(feasible_sizes) - 1
    )
    if not num_pairable:
        return None
    paired_size = feasible_sizes[num_pairable - 1]
    alternative_pair = feasible_sizes[bisect_right(feasible_sizes, paired_size) :][:2]
    return (
        [largest, paired_size]
        if len(alternative_pair) < 2 or sum(alternative_pair) > free_space
        else None
    )


def _max_pair_sum(sorted_sizes: list[int], free_space: int) -> int:
    """Return the largest sum of two ascending `sorted_sizes` that fits in `free_space`, or 0 if no pair fits."""
    max_sum, low, high = 0, 0, len(sorted_sizes) - 1
    while low < high:
        if sorted_sizes[low] + sorted_sizes[high] > free_space:
            high -= 1
        else:
            max_sum = max(max_sum, sorted_sizes[low] + sorted_sizes[high])
            low += 1
    return max_sum

"""Find maximal repeats in short strings using an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form an LCP interval, and these intervals nest like the nodes of a suffix tree. Each
interval is a repeat that can't be extended to the right. It is maximal if it can't be extended to the left either, that
is, if its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from recurra.llm.arrays import (
    SubstringHasher,
    lengths_to_parent_indices,
    padded_substrings,
    concat_ranges,
    run_start_mask,
)

# Sentinel left context for a suffix at the start of its string, or an interval with differing preceding bytes.
LEFT_DIVERSE = -1


class EnhancedSuffixArray(NamedTuple):
    """Suffixes in sorted order: each one's `string` index, `offset`, `length` and preceding byte (`left`).

    `lcp` is the length of the longest common prefix with the previous suffix, or 0 if it is below the minimum length.
    """

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    left: np.ndarray
    lcp: np.ndarray


def build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    copy_counts: np.ndarray,
    min_length: int,
    hasher: SubstringHasher,
) -> EnhancedSuffixArray:
    """Sort the suffixes of the strings delimited by `offsets`, where `copy_counts` is how often each string occurs.

    Suffixes that can't start a maximal repeat of `min_length` bytes are pruned. A hash collision can only retain extra
    suffixes, because the sort order and common prefixes are computed from the bytes.
    """
    suffix_counts = np.diff(offsets) - min_length + 1
    string_ids = lengths_to_parent_indices(suffix_counts)
    positions = concat_ranges(offsets[:-1], suffix_counts)
    left = np.where(
        positions > offsets[string_ids],
        data[positions - 1].astype(np.int16),
        LEFT_DIVERSE,
    )
    candidates = _repeat_candidate_mask(
        hasher.windows(data, min_length)[positions], left, copy_counts[string_ids]
    )
    string_ids = string_ids[candidates]
    positions = positions[candidates]
    left = left[candidates]

    lengths = offsets[string_ids + 1] - positions
    padded, _ = padded_substrings(data, positions, lengths)
    order = np.lexsort((lengths, padded.view(f"S{padded.shape[1]}").ravel()))
    padded, lengths = padded[order], lengths[order]

    is_mismatch = padded[1:] != padded[:-1]
    is_mismatch[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    lcp[lcp < min_length] = 0
    return EnhancedSuffixArray(
        string_ids[order],
        (positions - offsets[string_ids])[order],
        lengths,
        left[order],
        lcp,
    )


def find_maximal_repeats(
    suffixes: EnhancedSuffixArray, copy_counts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield (length, start rank, end rank) for each maximal repeat."""
    lcp = [*suffixes.lcp.tolist(), 0]
    leaves = zip(
        suffixes.length.tolist(),
        suffixes.left.tolist(),
        (copy_counts[suffixes.string] > 1).tolist(),
    )
    open_intervals: list[tuple[int, int, int]] = []
    for rank, (length, left, has_duplicates) in enumerate(leaves):
        start_rank, next_lcp = rank, lcp[rank + 1]
        if (
            has_duplicates
            and left == LEFT_DIVERSE
            and length > max(lcp[rank], next_lcp)
        ):
            yield length, rank, rank + 1

        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, start_rank, interval_left = open_intervals.pop()
            if left != interval_left:
                left = LEFT_DIVERSE
            if depth > next_lcp and left == LEFT_DIVERSE:
                yield depth, start_rank, rank + 1
        if next_lcp:
            open_intervals.append((next_lcp, start_rank, left))


def _repeat_candidate_mask(
    prefix_hashes: np.ndarray, left: np.ndarray, copy_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes whose prefix occurs more than once and is not always preceded by the same byte."""
    order = np.argsort(prefix_hashes)
    group_starts = np.flatnonzero(run_start_mask(prefix_hashes[order]))
    min_left = np.minimum.reduceat(left[order], group_starts)
    max_left = np.maximum.reduceat(left[order], group_starts)
    is_candidate = (np.add.reduceat(copy_counts[order], group_starts) > 1) & (
        (min_left == LEFT_DIVERSE) | (min_left < max_left)
    )
    return order[np.repeat(is_candidate, np.diff(group_starts, append=len(order)))]

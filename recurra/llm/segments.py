"""Split texts into overlapping segments so identical passages can be co-located without shuffling the other text.

A window is the `min_length` bytes at a given position. Its anchor is the minimum hash over its substrings of
`anchor_length` bytes (its minimizer), so identical windows have the same anchor regardless of position. A segment is a
run of consecutive windows with the same anchor. Each window belongs to exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from recurra.llm.arrays import SubstringHasher, lengths_to_parent_indices, concat_ranges

_WINDOW_BATCH_SIZE = 1 << 15


class Segments(NamedTuple):
    """Segments in text order: each one's source `row`, `start` offset in that row, `length` in bytes and `anchor`.

    A `periodic` segment contains its anchor more than once, which is always true if two of its windows are identical.
    """

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        """Filter the segments by a boolean mask."""
        return Segments(*(column[mask] for column in self))


def split_into_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
    anchor_length: int,
    hasher: SubstringHasher,
) -> Segments:
    """Split the texts delimited by `offsets` in `data` into segments. Each text is segmented independently."""
    hashes_per_window = min_length - anchor_length + 1
    num_windows = max(len(data) - min_length + 1, 0)
    window_ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    is_boundary = np.zeros(num_windows + 1, bool)
    is_tie = np.zeros(num_windows + 1, bool)
    is_boundary[np.minimum(np.append(offsets, window_ends), num_windows)] = True

    anchor_chunks = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        overlap_start = max(batch_start - 1, 0)
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
        hashes = hasher.windows(
            data[overlap_start : batch_end + min_length - 1], anchor_length
        )
        minimizers = _sliding_minimum(hashes, hashes_per_window)
        is_boundary[overlap_start + 1 : batch_end] |= minimizers[1:] != minimizers[:-1]
        is_tie[overlap_start + 1 : batch_end] = (
            hashes[hashes_per_window:] == minimizers[:-1]
        )
        anchor_chunks.append(
            minimizers[batch_start - overlap_start :][
                is_boundary[batch_start:batch_end]
            ]
        )

    boundaries = np.flatnonzero(is_boundary)
    is_periodic = np.logical_or.reduceat(is_tie & ~is_boundary, boundaries)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    # Skip runs that cross into the next text. Periodic text can keep one anchor indefinitely, so split long runs.
    segments_per_run = np.where(
        boundaries[:-1] < window_ends[rows],
        -(-np.diff(boundaries) // hashes_per_window),
        0,
    )
    run_idx = lengths_to_parent_indices(segments_per_run)
    starts = (
        boundaries[run_idx] + concat_ranges(0, segments_per_run) * hashes_per_window
    )
    lengths = (
        np.minimum(boundaries[run_idx + 1] - starts, hashes_per_window) + min_length - 1
    )
    anchors = np.concatenate(anchor_chunks)[run_idx].view(np.int64)
    return Segments(
        rows[run_idx],
        starts - offsets[rows[run_idx]],
        lengths,
        anchors,
        is_periodic[run_idx],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

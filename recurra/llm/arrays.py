"""NumPy helpers for the Arrow record batches that Spark passes to a task."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

Batches = Iterator[pa.RecordBatch]

SPACE = ord(" ")

# `bytes.translate` table that maps tab, line feed, vertical tab, form feed and carriage return to a space.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTI_SPACE_PATTERN = re.compile(b"  +")

# The base must be odd to be invertible modulo 2**64. This value is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches into slices with at most `max_bytes` in a binary column. An oversized value gets its own slice."""
    for batch in batches:
        _, offsets = flatten_binary_array(batch[column])
        for start, end in iter_bounded_slices(offsets, max_bytes):
            yield batch.slice(start, end - start)


def iter_bounded_slices(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield `(start, end)` ranges of items that span at most `max_size`. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and its offsets: each value's start, then the total length."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into consecutive values of the given lengths."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def build_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each flattened position, given the item lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def padded_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return short substrings as matrix rows, each padded with at least one zero, and a mask of non-padding bytes."""
    width = int(lengths.max(initial=0)) + 1
    valid_mask = np.arange(width) < lengths[:, None]
    return (
        sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[starts]
        * valid_mask,
        valid_mask,
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def single_spaced(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace into a single space."""
    return _MULTI_SPACE_PATTERN.sub(b" ", text.translate(WHITESPACE_TO_SPACE))


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Apply `translation_table` and split on spaces. Return all words in order and the word count per text."""
    raw_bytes, offsets = flatten_binary_array(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return build_binary_array(data[in_word], word_ends - word_starts + 1), np.diff(
        np.searchsorted(word_starts, offsets)
    )


class SubstringHasher:
    """Compute position-independent 64-bit polynomial hashes of a buffer's substrings from a single prefix sum."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def windows(self, data: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of `width` bytes."""
        prefix_sums = self._running_sums(data)
        num_windows = max(len(data) - width + 1, 0)
        return (prefix_sums[width:] - prefix_sums[:num_windows]) * self._inverses[
            :num_windows
        ]

    def between(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of `data[start:end]` for each start and end."""
        prefix_sums = self._running_sums(data)
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]

    def _running_sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._powers):
            size = len(data) + len(data) // 8 + 1
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = (
                np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64))
                * self._powers[0]
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return prefix_sums

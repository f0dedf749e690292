"""Find and remove repeated passages using a suffix array sharded across the cluster.

1. Texts are split into `segments`. Only their anchors are shuffled, to filter out segments whose anchor is unique.
2. The remaining segments are deduplicated and partitioned by anchor. Suffixes that share `min_length` bytes share an
   anchor, so each suffix array interval falls entirely within one shard. A skewed anchor (one with too many distinct
   segments) is split again using longer anchors, and finally whole windows, so that its segments are all identical.
3. Each shard scans its `suffix_array` for maximal repeats and all their occurrences. A repeat is only maximal within
   its segments, so a long passage is emitted as a chain of overlapping pieces, which `passages` merges.

Texts are UTF-8 bytes, and matches never cross documents. Edge cases: null text is treated as empty, and text shorter
than `min_length` is left unchanged. Null and duplicate ids are handled by `tables.deduplicate_by_key`. Other columns
are ignored. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import (
    Batches,
    SubstringHasher,
    build_binary_array,
    split_batches_by_bytes,
    iter_bounded_slices,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    padded_substrings,
    concat_ranges,
    run_start_mask,
)
from recurra.llm.passages import extend_to_maximal_passages
from recurra.llm.segments import Segments, split_into_segments
from recurra.llm.suffix_array import (
    EnhancedSuffixArray,
    build_suffix_array,
    find_maximal_repeats,
)
from recurra.llm.tables import encode_documents, stored
from recurra.primitives.joins import join_parent

MIN_REPEAT_LENGTH = 100
SEGMENTS_PER_SHARD = 8192

_BATCH_BYTES = 2 << 20
_LOCATION_TYPE = "struct<doc_id: long, start: long>"
_SEGMENTS_SCHEMA = f"anchor long, text binary, places array<{_LOCATION_TYPE}>"
_SEGMENT_KEY_FIELD = "segment struct<anchor: long, digest: long>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class _Occurrences(NamedTuple):
    """One entry per (maximal repeat, suffix): repeat `length`, suffix `rank` and rank of the `earliest` occurrence."""

    length: np.ndarray
    rank: np.ndarray
    earliest: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove all but the earliest occurrence of each maximal repeat, ordered by `doc_id` and then by position.

    This removes exactly the bytes covered by a substring of `min_length` bytes that also starts earlier in the input.
    Returns `doc_id`, `n_bytes`, the removed `spans` (`start`, `end`; never overlapping or adjacent) and the `kept`
    bytes, which may be split mid-character. `segments_per_shard` bounds task memory and doesn't affect the result.
    """
    texts = encode_documents(docs)
    shards, locations = _shard_segments(texts, min_length, segments_per_shard)
    schema = f"{_SEGMENT_KEY_FIELD}, first {_LOCATION_TYPE}, spans {_SPANS_TYPE}, repeated_bytes long"
    segment_spans = stored(
        shards.mapInArrow(
            partial(_find_duplicate_spans, min_length=min_length), schema
        ),
        "segment-cuts",
    )

    first_copy_spans = segment_spans.select("first.doc_id", F.inline("spans"))
    duplicated_segments = segment_spans.where("repeated_bytes > 0").drop("spans")
    later_copies = join_parent(locations, duplicated_segments, "segment").where(
        "place <> first"
    )
    duplicate_spans = first_copy_spans.union(
        later_copies.selectExpr("place.*", "place.start + repeated_bytes")
    )
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("cuts")
    )
    texts_with_spans = texts.join(
        stored(spans_by_doc, "document-cuts"), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return one row per occurrence (`doc_id`, `start`) of each repeated passage.

    A passage is identified by its `length` and earliest location (`first_doc_id`, `first_start`); `occurrences` is its
    count. Passages are maximal: the occurrences share neither the same preceding byte nor the same following byte. If
    additional texts share part of a passage, that part forms its own group. A passage whose every part is shared more
    widely is reported only through those larger groups.
    """
    texts = encode_documents(docs)
    shards, locations = _shard_segments(texts, min_length, segments_per_shard)
    schema = f"{_SEGMENT_KEY_FIELD}, offset long, piece struct<doc_id: long, start: long, length: long>"
    grouped = shards.mapInArrow(
        partial(_find_all_occurrences, min_length=min_length), schema
    ).groupBy("segment")
    members_by_segment = stored(
        grouped.agg(F.collect_list(F.struct("piece", "offset")).alias("members")),
        "repeat-members",
    )
    pieces = join_parent(locations, members_by_segment, "segment").select(
        "place.*", F.inline("members")
    )
    return extend_to_maximal_passages(
        pieces.selectExpr("piece", "doc_id", "start + offset - piece.start AS shift"),
        texts,
    )


def _shard_segments(
    texts: DataFrame, min_length: int, segments_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct segments partitioned by anchor (with `copies` and first `place`), and all their locations."""
    if min_length < 3 or segments_per_shard < 1:
        raise ValueError(
            "min_length must be at least 3 and segments_per_shard at least 1."
        )
    segments = _find_candidate_segments(texts, min_length)
    for anchor_length in (2 * min_length // 3, min_length):
        anchor_sizes = segments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("size")
        )
        skewed_anchors = stored(
            anchor_sizes.where(F.col("size") > segments_per_shard).select("anchor"),
            "crowded-anchors",
        )
        if skewed_anchors.isEmpty():
            break
        refined = _refine_segments(
            join_parent(segments, skewed_anchors, "anchor", "left_semi"),
            min_length,
            anchor_length,
        )
        segments = join_parent(segments, skewed_anchors, "anchor", "left_anti").union(
            refined
        )

    segment_key = F.struct("anchor", "digest").alias("segment")
    distinct_segments = segments.groupBy("anchor", "text").agg(
        F.sum(F.size("places")).alias("copies"),
        F.min(F.array_min("places")).alias("place"),
    )
    shards = (
        distinct_segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("digest", F.xxhash64("text"))
    )
    locations = segments.select(F.explode("places").alias("place"), segment_key)
    return shards.select(segment_key, "text", "copies", "place"), locations


def _find_candidate_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return segments that may contain a repeat. The rest are joined back to their documents as a compact bitmask."""

    def segment_batches(batches: Batches):
        hasher = SubstringHasher()
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            segments = split_into_segments(
                *flatten_binary_array(batch["text"]),
                min_length,
                min_length // 3,
                hasher,
            )
            yield batch, segments, np.bincount(segments.row, minlength=len(batch))

    def extract_anchors(batches: Batches) -> Batches:
        for batch, segments, counts in segment_batches(batches):
            doc_ids = batch["doc_id"].take(segments.row)
            segment_indices = concat_ranges(0, counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "anchor": segments.anchor,
                    "doc_id": doc_ids,
                    "number": segment_indices,
                }
            )

    def extract_candidates(batches: Batches) -> Batches:
        for batch, segments, counts in segment_batches(batches):
            word_indices, masks = (
                field.to_numpy() for field in batch["lone"].flatten().flatten()
            )
            mask_idx, bit_idx = np.nonzero(
                np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(-1, 64)
            )
            is_unique = np.zeros(len(segments.row), bool)
            is_unique[
                lengths_to_offsets(counts)[
                    lengths_to_parent_indices(_list_lengths(batch["lone"]))[mask_idx]
                ]
                + 64 * word_indices[mask_idx]
                + bit_idx
            ] = True
            yield _build_segment_batch(
                batch, segments.where(~is_unique | segments.periodic)
            )

    unique_anchor_masks = (
        texts.mapInArrow(extract_anchors, "anchor long, doc_id long, number int")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("number").alias("number"),
        )
        .where("uses = 1")
        .groupBy("doc_id", F.shiftright("number", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, number % 64))").alias("mask"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("word", "mask")).alias("lone"))
    )
    texts_with_masks = texts.join(
        stored(unique_anchor_masks, "lone-segments"), "doc_id", "left"
    )
    texts_with_locations = texts_with_masks.withColumn(
        "places", F.expr("array(struct(doc_id, 0L AS start))")
    )
    return _materialize_segments(
        texts_with_locations.mapInArrow(extract_candidates, _SEGMENTS_SCHEMA)
    )


def _refine_segments(
    segments: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    def split_segments(batches: Batches) -> Batches:
        hasher = SubstringHasher()
        for batch in split_batches_by_bytes(
            batches, "text", _BATCH_BYTES // min_length
        ):
            yield _build_segment_batch(
                batch,
                split_into_segments(
                    *flatten_binary_array(batch["text"]),
                    min_length,
                    anchor_length,
                    hasher,
                ),
            )

    return _materialize_segments(segments.mapInArrow(split_segments, _SEGMENTS_SCHEMA))


def _materialize_segments(segments: DataFrame) -> DataFrame:
    return stored(
        segments.select("places", "anchor", F.xxhash64("text").alias("digest"), "text"),
        "segments",
    )


def _build_segment_batch(batch: pa.RecordBatch, segments: Segments) -> pa.RecordBatch:
    """Build one row per distinct segment in a batch of texts, where each text occurs at all of its `places`."""
    data, offsets = flatten_binary_array(batch["text"])
    padded, is_valid = padded_substrings(
        data, offsets[segments.row] + segments.start, segments.length
    )
    texts = build_binary_array(padded[is_valid], segments.length).dictionary_encode()
    order = np.argsort(texts.indices.to_numpy(), kind="stable")
    codes = texts.indices.to_numpy()[order]
    rows = segments.row[order]

    location_counts = _list_lengths(batch["places"])
    doc_ids, starts = batch["places"].take(rows).flatten().flatten()
    segment_starts = starts.to_numpy() + np.repeat(
        segments.start[order], location_counts[rows]
    )
    locations = pa.StructArray.from_arrays(
        [doc_ids, segment_starts], ["doc_id", "start"]
    )
    return pa.record_batch(
        {
            "anchor": segments.anchor[order][run_start_mask(codes)],
            "text": texts.dictionary,
            "places": build_list_array(
                locations, np.bincount(np.repeat(codes, location_counts[rows]))
            ),
        }
    )


def _align_batches_to_anchors(batches: Batches) -> Batches:
    """Rebatch input sorted by anchor so that no anchor spans a batch boundary."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["segment"].field("anchor").to_numpy()
        if split_idx := int(np.searchsorted(anchors, anchors[-1])):
            yield pending[:split_idx]
            pending = pending[split_idx:]
    if pending is not None:
        yield pending


def _scan_shards(
    batches: Batches, min_length: int
) -> Iterator[tuple[pa.RecordBatch, EnhancedSuffixArray, Iterator[_Occurrences]]]:
    """Yield each shard with its suffix array and the occurrences of its maximal repeats, in bounded chunks."""

    def iter_occurrences(
        shard: pa.RecordBatch, suffixes: EnhancedSuffixArray
    ) -> Iterator[_Occurrences]:
        repeats = np.fromiter(
            find_maximal_repeats(suffixes, shard["copies"].to_numpy()),
            np.dtype((np.int64, 3)),
        )
        corpus_order = np.lexsort(_get_first_locations(shard, suffixes)[::-1])
        corpus_rank = np.argsort(corpus_order)
        for low, high in iter_bounded_slices(
            lengths_to_offsets(repeats[:, 2] - repeats[:, 1]), 1 << 16
        ):
            lengths, start_ranks, end_ranks = repeats[low:high].T
            sizes = end_ranks - start_ranks
            ranks = concat_ranges(start_ranks, end_ranks - start_ranks)
            earliest = corpus_order[
                np.minimum.reduceat(corpus_rank[ranks], lengths_to_offsets(sizes)[:-1])
            ]
            yield _Occurrences(lengths.repeat(sizes), ranks, earliest.repeat(sizes))

    hasher = SubstringHasher()
    for shard in _align_batches_to_anchors(batches):
        suffixes = build_suffix_array(
            *flatten_binary_array(shard["text"]),
            shard["copies"].to_numpy(),
            min_length,
            hasher,
        )
        yield shard, suffixes, iter_occurrences(shard, suffixes)


def _get_first_locations(
    shard: pa.RecordBatch, suffixes: EnhancedSuffixArray
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, starts = (
        field.to_numpy()[suffixes.string] for field in shard["place"].flatten()
    )
    return doc_ids, starts + suffixes.offset


def _find_all_occurrences(batches: Batches, min_length: int) -> Batches:
    """Yield the `segment` and `offset` of each occurrence. A repeat (`piece`) is keyed by first location and length."""
    for shard, suffixes, occurrences in _scan_shards(batches, min_length):
        doc_ids, starts = _get_first_locations(shard, suffixes)
        for length, rank, earliest in occurrences:
            fields = [doc_ids[earliest], starts[earliest], length]
            piece = pa.StructArray.from_arrays(fields, ["doc_id", "start", "length"])
            segment = shard["segment"].take(suffixes.string[rank])
            yield pa.record_batch(
                {"segment": segment, "offset": suffixes.offset[rank], "piece": piece}
            )


def _find_duplicate_spans(batches: Batches, min_length: int) -> Batches:
    """Yield each segment's byte ranges covered by any occurrence but a repeat's earliest. Nested repeats are merged.

    For the segment's `first` copy, these are the `spans`. For each later copy, the range is `repeated_bytes` long: the
    longest repeat at the start of the segment, which is the segment itself.
    """
    for shard, suffixes, occurrences in _scan_shards(batches, min_length):
        max_repeat_length, max_duplicate_length = np.zeros(
            (2, len(suffixes.lcp)), np.int64
        )
        for length, rank, earliest in occurrences:
            np.maximum.at(max_repeat_length, rank, length)
            np.maximum.at(max_duplicate_length, rank, length * (rank != earliest))

        repeated_bytes = np.zeros(len(shard), np.int64)
        is_segment_start = suffixes.offset == 0
        repeated_bytes[suffixes.string[is_segment_start]] = max_repeat_length[
            is_segment_start
        ]
        repeated_bytes *= shard["copies"].to_numpy() > 1
        starts = _get_first_locations(shard, suffixes)[1]
        is_duplicate = max_duplicate_length > 0
        rows, *bounds = _merge_spans(
            suffixes.string[is_duplicate],
            starts[is_duplicate],
            (starts + max_duplicate_length)[is_duplicate],
        )
        spans = _build_span_lists(rows, *bounds, len(shard))
        columns = [shard["segment"], shard["place"], spans, repeated_bytes]
        segment_spans = pa.record_batch(
            columns, ["segment", "first", "spans", "repeated_bytes"]
        )
        yield segment_spans.filter(repeated_bytes + _list_lengths(spans) > 0)


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = flatten_binary_array(batch["text"])
        span_bounds = (field.to_numpy() for field in batch["cuts"].flatten().flatten())
        rows, starts, ends = _merge_spans(
            lengths_to_parent_indices(_list_lengths(batch["cuts"])), *span_bounds
        )

        boundaries = np.stack([starts, ends], axis=1) + offsets[rows, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_data = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_lengths = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": _build_span_lists(rows, starts, ends, len(batch)),
                "kept": build_binary_array(
                    retained_data, np.diff(offsets) - removed_lengths
                ),
            }
        )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and sort them by row and start."""
    row_offsets = rows * (ends.max(initial=0) + 1)
    order = np.argsort(starts + row_offsets)
    rows = rows[order]
    starts = starts[order]
    row_offsets = row_offsets[order]
    running_max_end = np.maximum.accumulate(ends[order] + row_offsets) - row_offsets
    is_span_start = run_start_mask(rows) | (starts > np.roll(running_max_end, 1))
    return (
        rows[is_span_start],
        starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    )


def _build_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    return build_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        np.bincount(rows, minlength=num_rows),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()

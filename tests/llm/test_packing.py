"""Tests for sequence packing: lossless token round trips, and dominance reduction against exhaustive search."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recurra.llm import queries
from recurra.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from recurra.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from recurra.llm.tokens import TextEncoder, get_token_byte_lengths
from tests.llm.helpers import documents, like_a_cluster, prose


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            yield doc_id, chunk_index, start, end - start, checksum, tuple(
                ids[start:end]
            )


def assert_valid_packing(packed_rows, input_rows, capacity):
    assert Counter(tuple(row[:5]) for row in packed_rows) == Counter(
        chunk[:5] for chunk in compute_expected_chunks(input_rows, capacity)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= len(
        reference_best_fit([row.length for row in packed_rows], capacity)
    )


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


@cache
def fewest_bins(sizes, capacity, room=0):
    bin_counts = (
        (size > room)
        + fewest_bins(
            sizes[:i] + sizes[i + 1 :],
            capacity,
            (capacity if size > room else room) - size,
        )
        for i, size in enumerate(sizes)
    )
    return min(bin_counts, default=0)


def compute_bin_loads(patterns):
    return sorted(
        sum(size * count for size, count in items)
        for items, num_bins in patterns
        for _ in range(num_bins)
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin_counts = Random(0), Counter()
    for _ in range(400):
        sizes = tuple(
            sorted(
                rng.randint(rng.choice([2, 7]), rng.choice([13, 30])) for _ in range(9)
            )
        )
        fixed_patterns, remaining = reduce_by_dominance(Counter(sizes), 30)
        items_per_bin_counts.update(
            sum(count for _, count in items) for items, _ in fixed_patterns
        )

        assert len(compute_bin_loads(fixed_patterns)) + fewest_bins(
            tuple(sorted(remaining.elements())), 30
        ) == fewest_bins(sizes, 30)
    assert set(items_per_bin_counts) == {1, 2, 3}


@pytest.mark.parametrize("seed", range(10))
def test_histogram_best_fit_matches_per_item_best_fit(seed):
    sizes = Random(seed).choices(range(1, 41), k=300)

    assert compute_bin_loads(
        best_fit_decreasing(Counter(sizes), 50)
    ) == reference_best_fit(sizes, 50)


def test_pack_histogram_scales_to_a_trillion_items():
    rng = Random(0)
    histogram = {size: rng.randrange(1, 2 * 10**9) for size in range(1, 1025)}
    packed_counts = Counter()
    for items, num_bins in pack_histogram(histogram, 1024):
        assert sum(size * count for size, count in items) <= 1024
        for size, count in items:
            packed_counts[size] += count * num_bins

    assert packed_counts == histogram


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_reference_tokenizer(name):
    rng = Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        " ",
        "　",
        "\x1c",
        "\0",
        "a",
        "the",
        "'s",
        "'",
        "7",
        "é",
    ]
    fragments += ["世", "😀", "“", ".", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    ids, counts = TextEncoder(
        read_tokenizer_definition(name),
        get_token_byte_lengths(read_tokenizer_definition(name)),
    ).encode(pa.array(texts, pa.binary()))

    expected = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])
    ] == [encoding.ids for encoding in expected]


def test_edge_case_duplicate_and_long_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 31),
        (4, " a" * 32),
        (5, prose(1, 5000)),
        (6, "é世"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        *((doc_id, prose(doc_id, doc_id % 17)) for doc_id in range(10, 200)),
    ]
    with like_a_cluster(spark):
        packed_df = pack_documents(documents(spark, rows), capacity=32, with_ids=True)
        assert_valid_packing(packed_df.collect(), rows, 32)
        sequences = assemble_sequences(packed_df).collect()

    unpacked = [
        (doc_id, tuple(ids))
        for row in sequences
        for doc_id, ids in zip(row.doc_ids, np.split(row.ids, row.offsets[1:]))
    ]
    assert Counter(unpacked) == Counter(
        (chunk[0], chunk[5]) for chunk in compute_expected_chunks(rows, 32)
    )


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_sample_corpus(spark, medium_sample):
    rows = (
        queries.read_table(spark, medium_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )

    assert_valid_packing(
        queries.packed_sequences(spark, medium_sample).collect(), rows, 1024
    )

"""Tests for repeated substring detection and removal against a byte-level brute-force reference."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from recurra.llm import queries
from recurra.llm.arrays import SubstringHasher, lengths_to_offsets
from recurra.llm.repeats import remove_repeats, find_repeat_groups
from recurra.llm.suffix_array import build_suffix_array, find_maximal_repeats
from tests.llm.helpers import collect_by_id, documents, like_a_cluster, prose


def brute_force_repeats(texts, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        results[doc_id] = (
            len(data),
            spans.tolist(),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return results


def outcome(df):
    return {
        key: (row.n_bytes, [list(span) for span in row.spans], row.kept)
        for key, row in collect_by_id(df).items()
    }


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    passage = prose(1, 60)
    texts = [
        None,
        "",
        "short",
        "short",
        prose(2, 50) + passage + prose(3, 50),
        passage,
        passage[:99],
        passage[:100],
        passage[5:105] + passage[120:220],
        "a" * 1000,
        "ab" * 300 + "\0" * 250,
        "ñé世界" * 40,
        prose(4, 30) * 5,
        prose(5, 40_000) + passage + prose(5, 100),
    ]
    assert outcome(remove_repeats(documents(spark, texts))) == brute_force_repeats(
        dict(enumerate(texts)), 100
    )


@pytest.mark.parametrize("segments_per_shard", [8192, 2])
def test_removes_dense_repeats_over_binary_alphabet(spark, segments_per_shard):
    rng = Random(0)
    texts = {
        7 * n - 90: "".join(rng.choices("ab", [3, 1], k=rng.randrange(150)))
        for n in range(40)
    }
    with like_a_cluster(spark):
        actual = outcome(
            remove_repeats(documents(spark, texts.items()), 14, segments_per_shard)
        )

    assert actual == brute_force_repeats(texts, 14)


@pytest.mark.parametrize("seed", range(30))
def test_finds_every_maximal_repeat_with_all_occurrences(seed):
    rng = Random(seed)
    strings = [
        bytes(rng.choices(b"ab\0", k=rng.randint(3, 14)))
        for _ in range(rng.randint(1, 6))
    ]
    copy_counts = np.array([rng.choice([1, 1, 2]) for _ in strings])
    occurrences_by_substring = defaultdict(set)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences_by_substring[string[start:end]].add((index, start))

    def is_maximal(adjacent_bytes):
        return len(set(adjacent_bytes)) > 1 or b"" in adjacent_bytes

    expected = [
        (len(substring), sorted(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if sum(copy_counts[index] for index, _ in occurrences) > 1
        and is_maximal([strings[index][:start][-1:] for index, start in occurrences])
        and is_maximal(
            [
                strings[index][start + len(substring) :][:1]
                for index, start in occurrences
            ]
        )
    ]
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    suffixes = build_suffix_array(data, offsets, copy_counts, 3, SubstringHasher())
    positions = list(zip(suffixes.string.tolist(), suffixes.offset.tolist()))
    actual = [
        (length, sorted(positions[start:end]))
        for length, start, end in find_maximal_repeats(suffixes, copy_counts)
    ]

    assert sorted(actual) == sorted(expected)


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = prose(1, 300)
    texts = [f"a{passage}b", prose(2, 100), f"cc{passage}d{passage}e", passage]
    groups = find_repeat_groups(documents(spark, texts)).collect()

    positions = [(0, 1), (2, 2), (2, len(passage) + 3), (3, 0)]
    assert sorted(map(tuple, groups)) == [
        (0, 1, len(passage), 4, *pos) for pos in positions
    ]


def test_nested_repeats_do_not_split_enclosing_passage(spark):
    prefix, middle, filler, suffix = (f"<{prose(seed, 300)}>" for seed in range(4))
    passage = prefix + middle + filler + suffix
    groups = find_repeat_groups(
        documents(spark, [f"é{passage}", f"{passage}b", f"c{middle}d", suffix])
    ).collect()

    middle_start = len(prefix)
    suffix_start = len(passage) - len(suffix)
    assert sorted(map(tuple, groups)) == [
        *((0, 2, len(passage), 2, *pos) for pos in [(0, 2), (1, 0)]),
        *(
            (0, middle_start + 2, len(middle), 3, *pos)
            for pos in [(0, middle_start + 2), (1, middle_start), (2, 1)]
        ),
        *(
            (0, suffix_start + 2, len(suffix), 3, *pos)
            for pos in [(0, suffix_start + 2), (1, suffix_start), (3, 0)]
        ),
    ]


def test_groups_are_maximal_list_all_occurrences_and_cover_every_repeat(spark):
    rng = Random(0)
    lines = [prose(seed, 10 + 7 * seed) for seed in range(12)]
    texts = ["\n".join(rng.sample(lines, 5)) for _ in range(25)]
    with like_a_cluster(spark):
        group_rows = find_repeat_groups(documents(spark, [*texts, None])).collect()

    groups = defaultdict(list)
    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for row in group_rows:
        groups[texts[row.first_doc_id][row.first_start :][: row.length]].append(
            (row.doc_id, row.start)
        )
        removal_masks[row.doc_id][row.start : row.start + row.length] |= row[:2] != (
            row.doc_id,
            row.start,
        )
    for passage, positions in groups.items():
        expected = [
            (n, pos)
            for n, text in enumerate(texts)
            for pos in range(len(text))
            if text.startswith(passage, pos)
        ]
        assert sorted(positions) == expected
        left_chars = {texts[n][:pos][-1:] for n, pos in positions}
        right_chars = {texts[n][pos + len(passage) :][:1] for n, pos in positions}
        assert all(len(chars) > 1 or "" in chars for chars in (left_chars, right_chars))
    deduplicated = [
        np.frombuffer(text.encode(), np.uint8)[~mask].tobytes()
        for text, mask in zip(texts, removal_masks)
    ]
    assert deduplicated == [
        remaining
        for *_, remaining in brute_force_repeats(dict(enumerate(texts)), 100).values()
    ]


def test_ignores_duplicate_rows_and_null_ids(spark):
    text = prose(1, 50)
    result_df = remove_repeats(documents(spark, [(None, text), (4, text), (4, text)]))

    assert outcome(result_df) == brute_force_repeats({4: text}, 100)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, small_sample):
    texts = dict(
        queries.read_table(spark, small_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in brute_force_repeats(texts, 100).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, small_sample).collect()))
        == expected
    )

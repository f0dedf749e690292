"""Tests for source mixing: targets against an iterative reallocation reference, and systematic sampling guarantees."""

from collections import Counter
from random import Random

import pytest

from recurra.llm import queries
from recurra.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.helpers import collect_by_id, documents, like_a_cluster, prose, words


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_valid_mixing_plan(plan, rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len(words(text)) for doc_id, text, _ in rows
    }
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in plan.values() if row.source == source]
        sampling_rate = target / max(source_sizes[source], 1)
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == source_sizes[source]
            for row in source_rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.fixture
def corpus():
    rng = Random(0)
    sources = ["hot"] * 8 + ["B", "a", "", "é", "😀", "ｚ", None]
    rows = [
        (doc_id, prose(doc_id, rng.choice([3, 3, 40, 90])), rng.choice(sources))
        for doc_id in range(500)
    ]
    return [
        *rows,
        (500, None, "a"),
        (501, " \n", "silent"),
        (502, "x\xa0y\vz", None),
        (503, prose(0, 5000), "hot"),
    ]


def test_plan_meets_targets_regardless_of_partitioning(spark, corpus):
    plan = collect_by_id(plan_mix(documents(spark, corpus)))
    with like_a_cluster(spark):
        assert (
            collect_by_id(plan_mix(documents(spark, corpus[::-1], partitions=5)))
            == plan
        )

    assert_valid_mixing_plan(plan, corpus)


def test_mix_replicates_rows_as_planned_and_handles_null_and_duplicate_ids(
    spark, corpus
):
    docs_df = documents(spark, [*corpus, corpus[0], (None, "unnamed", "a")])
    mixed_df = mix_sources(docs_df)

    assert mixed_df.columns == docs_df.columns
    planned_copies = Counter(
        dict(plan_mix(documents(spark, corpus)).select("doc_id", "copies").collect())
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies


def test_copies_are_capped_when_volume_exceeds_all_source_limits(spark):
    plan_df = plan_mix(
        documents(spark, [(1, "a b", "x"), (2, "c", "y")]),
        MixConfig(volume=9, max_copies=3),
    )

    assert [row.copies for row in plan_df.collect()] == [3, 3]


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).collect() == []


def test_sample_corpus(spark, medium_sample):
    rows = (
        queries.read_table(spark, medium_sample, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )

    assert_valid_mixing_plan(
        collect_by_id(queries.source_mix(spark, medium_sample)), rows
    )

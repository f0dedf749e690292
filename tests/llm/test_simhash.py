"""Tests for SimHash clustering, BK-trees and connected components against an all-pairs reference."""

from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from recurra.llm import queries, simhash
from recurra.llm.bk_trees import build_forest, hamming_distance, search_forest
from recurra.llm.components import EDGE_SCHEMA, connected_components
from recurra.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.helpers import (
    ascii_lower,
    documents,
    like_a_cluster,
    prose,
    find_connected_components,
    words,
)


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return sorted(
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in find_connected_components(fingerprints, edges).items()
    )


def rows(df):
    return sorted(map(tuple, df.collect()))


def make_near_duplicates():
    rng = Random(0)
    originals = [prose(seed, 600).split() for seed in range(3)]
    edit_positions = [rng.randrange(600) for _ in range(40)]
    return [
        " ".join([*tokens[:pos], "edit", *tokens[pos + 1 :]])
        for pos in edit_positions
        for tokens in originals
    ]


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "One  TWO\tthree",
        "one two three",
        "É a b c d",
        "é a b c d",
        prose(1, 70_000),
    ]

    assert rows(find_near_duplicates(documents(spark, texts))) == brute_force_clusters(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize("max_broadcast_nodes", [500_000, 0])
def test_sharding_skewed_buckets_preserves_clusters(spark, max_broadcast_nodes):
    texts = make_near_duplicates()
    with like_a_cluster(spark):
        actual = rows(
            find_near_duplicates(
                documents(spark, texts),
                shard_size=6,
                max_broadcast_nodes=max_broadcast_nodes,
            )
        )

    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert (
        len({root for *_, root in actual}) < len({value for _, value, _ in actual}) / 2
    )


def make_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(fingerprints)), "fingerprint": fingerprints})
    )


def test_sparse_chains_in_skewed_bucket_stay_connected(spark):
    # Pairs that differ in every bit block except the first share only that block's bucket, which holds all rows.
    rng = Random(0)
    free_bits = [bit for bit in range(64) if bit % 5]
    fingerprints = [
        sum(1 << bit for bit in rng.sample(free_bits, 25)) for _ in range(40)
    ]
    for _ in range(160):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << (block + 5 * rng.randrange(12)) for block in range(1, 5))
        )
    with like_a_cluster(spark):
        fingerprint_df = make_fingerprint_df(
            spark, np.array(fingerprints, np.uint64).view(np.int64)
        )
        actual = rows(
            group_fingerprints(fingerprint_df, shard_size=16).drop("fingerprint")
        )

    edges = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert actual == sorted(find_connected_components(range(200), edges).items())


def test_only_nodes_outside_large_component_probe_other_shards(spark):
    # The component varies only in the first bit block. The last fingerprint is an outlier in some of the same buckets.
    fingerprints = [
        sum(1 << 5 * bit for bit in range(11) if n >> bit & 1) for n in range(2**11)
    ]
    fingerprints.append(fingerprints[-1] << 1)
    with mock.patch.object(
        simhash, "_with_trees_of_cell", wraps=simhash._with_trees_of_cell
    ) as probe_spy:
        clusters_df = group_fingerprints(
            make_fingerprint_df(spark, fingerprints), shard_size=128
        )

    assert rows(clusters_df.groupBy("component_id").count()) == [(0, 2**11), (2**11, 1)]
    assert set(
        rows(probe_spy.call_args.args[0].selectExpr("explode(probes.node)"))
    ) == {(2**11,)}


def test_forest_search_returns_exact_neighbours_within_bucket():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(-(2**11), 2**11, 700)
    buckets = rng.integers(-2, 2, 700)
    forest = build_forest(buckets[:500], fingerprints[:500], np.arange(500))
    actual = {
        pair
        for batch in search_forest(forest, buckets, fingerprints, 3)
        for pair in zip(*batch)
    }

    is_neighbour = (
        hamming_distance(fingerprints[:, None], fingerprints[:500]) <= 3
    ) & (buckets[:, None] == buckets[:500])
    assert actual == set(zip(*is_neighbour.nonzero()))


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(count):
    masks = build_bucket_masks(count, 4)
    rng = Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_connected_components_on_long_chains_and_hubs(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    with like_a_cluster(spark):
        edges_df = spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
        )
        actual = rows(connected_components(edges_df, links_per_block=10))

    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    docs_df = documents(
        spark, [(None, "x"), (3, "a b"), (3, "a b"), (5, "A B"), (8, prose(1, 9))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id")) == [(3,), (8,)]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, small_sample):
    texts = dict(
        queries.read_table(spark, small_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )

    assert rows(queries.simhash_groups(spark, small_sample)) == brute_force_clusters(
        texts
    )

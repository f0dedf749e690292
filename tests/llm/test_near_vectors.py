"""Tests for near-duplicate embedding detection, using all-pairs cosine similarity as the reference."""

import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from recurra.errors import DataQualityError
from recurra.llm import near_vectors, queries
from recurra.llm.near_vectors import GraphIndexConfig, find_similar_vectors
from recurra.llm.vector_clusters import (
    assign_core_ids,
    fit_codebook,
    find_nearest_clusters,
)
from recurra.llm.vector_graph import (
    UNVISITED,
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)
from tests.llm.helpers import (
    collect_by_id,
    like_a_cluster,
    find_connected_components,
    table,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def unit_vector_at_angle(angle):
    return [math.cos(angle), math.sin(angle)]


@pytest.fixture(scope="module")
def planted():
    """Return embedding rows and their ground-truth adjacency matrix.

    The rows contain random vectors, neighbours on both sides of the similarity threshold, one large dense group
    and many exact duplicates.
    """
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(900, 48)))
    neighbours = base_vectors[:300] + l2_normalize(
        rng.normal(size=(300, 48))
    ) * rng.uniform(0.1, 0.45, (300, 1))
    dense_group = base_vectors[400] + l2_normalize(
        rng.normal(size=(300, 48))
    ) * rng.uniform(0.05, 0.25, (300, 1))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, neighbours, dense_group, np.tile(base_vectors[0], (100, 1))]
        )
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & ~np.eye(
        len(vectors), dtype=bool
    )
    return [
        (vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)
    ], adjacency


def test_high_recall_and_no_false_positives_against_brute_force(spark, planted):
    rows, adjacency = planted
    with like_a_cluster(spark):
        result = sorted(
            find_similar_vectors(
                table(spark, rows, EMBEDDINGS_SCHEMA),
                index=GraphIndexConfig(shard_size=200),
            ).collect()
        )

    actual_links = np.array([row.n_links for row in result])
    expected_links = adjacency.sum(axis=1)
    assert (actual_links <= expected_links).all()
    assert (
        actual_links.sum() / expected_links.sum() >= 0.99
        and np.mean(
            actual_links[expected_links > 0] / expected_links[expected_links > 0]
        )
        >= 0.95
    )
    components = find_connected_components(
        range(len(rows)), list(zip(*np.triu(adjacency).nonzero()))
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in result)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in result]) >= 0.99
    )


def test_low_audited_recall_retries_with_wider_search_or_raises(spark, planted):
    embeddings_df = table(spark, planted[0], EMBEDDINGS_SCHEMA)
    no_overlap_config = GraphIndexConfig(overlap=1, shard_size=150, sample_size=400)
    with pytest.raises(DataQualityError):
        find_similar_vectors(
            embeddings_df, index=replace(no_overlap_config, attempts=1)
        )

    assert (
        find_similar_vectors(embeddings_df, index=no_overlap_config)
        .first()
        .audited_recall
        >= 0.95
    )


def make_pairs_with_hot_group(pairs, hot):
    """Build rows with IDs from 0: `pairs` vector pairs just above the threshold, then `hot` distinct near-duplicates."""
    rng = np.random.default_rng(2)
    base_vectors, directions = l2_normalize(rng.normal(size=(2, pairs, 48)))
    directions = l2_normalize(
        directions
        - (directions * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    hot_group = l2_normalize(rng.normal(size=48)) + 0.1 * l2_normalize(
        rng.normal(size=(hot, 48))
    )
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors + math.tan(math.acos(0.935)) * directions,
            hot_group,
        ]
    )
    return [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]


def test_hot_group_does_not_mask_missed_pairs_in_recall_audit(spark):
    embeddings_df = table(
        spark, make_pairs_with_hot_group(pairs=100, hot=5000), EMBEDDINGS_SCHEMA
    )
    no_overlap_config = GraphIndexConfig(overlap=1, shard_size=200, sample_size=1500)
    result = sorted(
        find_similar_vectors(embeddings_df, index=no_overlap_config).collect()
    )

    assert np.mean([row.n_links for row in result[:200]]) >= 0.95
    assert {row.n_links for row in result[200:]} == {4999}


def test_recall_audit_has_exact_counts_for_every_twentieth_id_across_blocks(
    spark, planted
):
    rows = planted[0]
    with (
        mock.patch.object(near_vectors, "_AUDIT_BLOCK_ROWS", 60, create=True),
        mock.patch.object(
            near_vectors, "_recall", wraps=near_vectors._recall
        ) as recall_spy,
    ):
        find_similar_vectors(
            table(spark, rows, EMBEDDINGS_SCHEMA),
            index=GraphIndexConfig(sample_size=20),
        )

    vectors, node_ids, inverse_indices = np.unique(
        [row[1] for row in rows], axis=0, return_index=True, return_inverse=True
    )
    expected_links = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93).sum(
        axis=1
    ) - 1
    audited_links = dict(recall_spy.call_args.args[1].collect())
    assert [
        audited_links.get(node_id, 0) for node_id in node_ids[inverse_indices[::20]]
    ] == expected_links[inverse_indices[::20]].tolist()


def test_audited_recall_is_null_when_search_has_no_pairs_to_find(spark):
    rows = make_pairs_with_hot_group(pairs=30, hot=300)[30:]
    result_df = find_similar_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), index=GraphIndexConfig(shard_size=100)
    )

    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert {row.audited_recall for row in result_df.collect()} == {None}


@pytest.mark.parametrize("nodes", [100_000, 10_000_000])
def test_similar_pairs_share_a_cluster_when_large_label_is_finely_clustered(nodes):
    config = GraphIndexConfig()
    depth = config.depth_for(nodes / config.shard_size)
    codebook = fit_codebook(
        l2_normalize(np.random.default_rng(0).normal(size=(config.sample_size, 48))),
        depth,
        0.93,
    )
    vectors = l2_normalize(
        np.array([row[1] for row in make_pairs_with_hot_group(pairs=1000, hot=0)])
    )
    left, right = np.split(
        find_nearest_clusters(vectors, codebook, config.overlap_at(depth)), 2
    )

    assert (left[:, :, None] == right[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= config.min_recall


def test_edge_case_rows_transitive_links_and_threshold_boundary(spark):
    max_angle = math.acos(0.93)
    chain_rows = [
        (1, unit_vector_at_angle(0), 1),
        (2, unit_vector_at_angle(max_angle - 1e-9), 1),
        (3, unit_vector_at_angle(2 * max_angle - 2e-9), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singleton_rows = [
        (4, unit_vector_at_angle(-max_angle - 1e-9), 1),
        (5, [1.0, 0.0], 2),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
    ]
    singleton_rows += [
        (8, [1.0, 0.0, 0.0], 1),
        *((20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]
    collinear_rows = [
        (10, [1e-200, 0.0], 3),
        (11, [1e200, 0.0], 3),
        (12, [1e200, -0.0], 3),
    ]
    rows = [
        *chain_rows,
        *singleton_rows,
        *collinear_rows,
        collinear_rows[0],
        (None, [1.0, 0.0], 1),
    ]
    result = {
        vec_id: tuple(row[1:4])
        for vec_id, row in collect_by_id(
            find_similar_vectors(table(spark, rows, EMBEDDINGS_SCHEMA))
        ).items()
    }

    expected_linked = {
        1: (1, 1, True),
        2: (2, 1, False),
        3: (1, 1, False),
        10: (2, 10, True),
        11: (2, 10, False),
    }
    assert result == expected_linked | {12: (2, 10, False)} | {
        vec_id: (0, vec_id, True) for vec_id, *_ in singleton_rows
    }


def test_dense_group_links_are_each_counted_once_at_minimum_shard_size(spark):
    rows = [(vec_id, unit_vector_at_angle(vec_id / 1000), 1) for vec_id in range(12)]
    result = find_similar_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), index=GraphIndexConfig(shard_size=1)
    ).collect()

    assert [row.n_links for row in result] == [11] * 12


def test_large_dense_groups_are_counted_exactly_without_pairwise_shard_comparison(
    spark,
):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(2, 48)))
    dense_vectors = np.repeat(centroids, 600, axis=0) + 0.1 * l2_normalize(
        rng.normal(size=(1200, 48))
    )
    boundary_vectors = centroids[0] + 0.3 * l2_normalize(rng.normal(size=(5, 48)))
    vectors = np.vstack([dense_vectors, dense_vectors[:40], boundary_vectors])
    labels = (vectors @ centroids[0] > 0.8).astype(int)
    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    with mock.patch.object(
        near_vectors, "_per_group", wraps=near_vectors._per_group
    ) as per_group_spy:
        result = sorted(
            find_similar_vectors(
                table(spark, rows, EMBEDDINGS_SCHEMA),
                index=GraphIndexConfig(shard_size=30),
            ).collect()
        )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    assert [row.n_links for row in result] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in result] == np.where(labels, 0, 600).tolist()
    assert per_group_spy.call_args.args[0].count() < GraphIndexConfig.overlap * len(
        rows
    )


def test_core_radius_is_half_the_threshold_angle():
    half_angle = math.acos(0.93) / 2
    vectors = np.array(
        [
            unit_vector_at_angle(angle)
            for angle in (half_angle - 1e-6, 1e-6 - half_angle, half_angle + 1e-6, 2)
        ]
    )

    assert assign_core_ids(
        vectors, np.array([unit_vector_at_angle(0), unit_vector_at_angle(2)]), 0.93
    ).tolist() == [1, 1, 0, 2]
    assert assign_core_ids(vectors, np.empty(0), 0.93).tolist() == [0] * 4


def test_sample_embeddings(spark, medium_sample):
    ids, vectors, labels = map(
        np.array,
        zip(*sorted(queries.read_table(spark, medium_sample, "embeddings").collect())),
    )
    expected_links = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    result = collect_by_id(queries.embedding_groups(spark, medium_sample))

    actual_links = np.array([result[vec_id].n_links for vec_id in ids])
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.95 * expected_links.sum()


def test_robust_prune_drops_occluded_neighbour():
    vectors = np.array(
        [unit_vector_at_angle(angle) for angle in (0, 0.1, 0.2, -0.3)], np.float32
    )
    similarities = np.where(np.eye(4), UNVISITED, vectors @ vectors.T)

    assert robust_prune(vectors, similarities, degree=3, slack=1.2)[0].tolist() == [
        1,
        3,
        4,
    ]


def test_greedy_search_visits_small_fraction_of_shard():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(1000, 16))).astype(
        np.float32
    )
    graph = build_graph(vectors, GraphIndexConfig.degree, GraphIndexConfig.beam)
    visited = (
        greedy_search(vectors, graph, [find_medoid(vectors)], GraphIndexConfig.beam)
        > UNVISITED
    )

    assert visited.mean() < 0.2
    assert (
        visited[np.arange(1000), np.argsort(vectors @ vectors.T)[:, -2]].mean() > 0.99
    )


def test_empty_table(spark):
    assert find_similar_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []

"""BK-trees over 64-bit fingerprints, stored in flat arrays so that building and searching are vectorised per level.

A node has at most one child per Hamming distance, and that child's entire subtree is at the same distance from the
node. By the triangle inequality, a search that reaches a node at distance `d` only needs to follow the edges from
`d - radius` to `d + radius`. A forest has one tree per bucket.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from recurra.llm.arrays import concat_ranges

# Each edge is stored on its child node, encoded as `parent * _NUM_DISTANCES + distance`. Roots use -1.
_NUM_DISTANCES = 65
_ROOT_EDGE = -1

_PROBE_BATCH_SIZE = 256


class BKForest(NamedTuple):
    """Node arrays in level order, so roots are sorted by bucket and all nodes are sorted by edge."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    ids: np.ndarray
    edges: np.ndarray


def build_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray
) -> BKForest:
    """Bulk-insert fingerprints by level: the first on each edge becomes its node, and the rest go in its subtree."""
    levels, edges = [], []
    pending = np.arange(len(ids))
    edge_keys = buckets
    num_inserted = 0
    while len(pending):
        unique_keys, first_indices, parent_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        level = pending[first_indices]
        levels.append(level)
        edges.append(unique_keys if num_inserted else np.full(len(level), _ROOT_EDGE))

        pending = np.delete(pending, first_indices)
        parent_indices = np.delete(parent_indices, first_indices)
        edge_keys = (num_inserted + parent_indices) * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[level[parent_indices]]
        )
        num_inserted += len(level)
    nodes = np.concatenate(levels)
    return BKForest(
        buckets[nodes], fingerprints[nodes], ids[nodes], np.concatenate(edges)
    )


def search_forest(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch of probes, yield the probe indices and IDs of all matches within `radius` in the same bucket."""
    root_buckets = forest.buckets[forest.edges == _ROOT_EDGE]
    roots = np.searchsorted(root_buckets, buckets).clip(max=len(root_buckets) - 1)
    probes_with_tree = np.flatnonzero(root_buckets[roots] == buckets)
    for start in range(0, len(probes_with_tree), _PROBE_BATCH_SIZE):
        probes = probes_with_tree[start : start + _PROBE_BATCH_SIZE]
        nodes, matches = roots[probes], []
        while len(probes):
            distance = hamming_distance(
                fingerprints[probes], forest.fingerprints[nodes]
            )
            is_match = distance <= radius
            matches.append(np.stack([probes[is_match], forest.ids[nodes[is_match]]]))

            low = np.searchsorted(
                forest.edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                forest.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            probes = np.repeat(probes, high - low)
            nodes = concat_ranges(low, high - low)
        yield tuple(np.hstack(matches))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)

"""A flat proximity graph over the unit vectors of one shard, based on Vamana (Subramanya et al., 2019).

A graph is a matrix with one row of neighbour indices per node, padded with the node count as a sentinel. Searches for
all nodes run in lockstep as one batch, and similarities are computed only for the nodes that a search visits.
"""

import numpy as np

UNVISITED = np.float32(-np.inf)

# An edge is pruned only if a retained neighbour is this many times closer to its target, which keeps searches short.
_PRUNE_ALPHA = 1.2
_BUILD_PASSES = 2
_MAX_BLOCK_ELEMENTS = 1 << 18


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the node with the highest total similarity to the others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def build_graph(vectors: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Refine a random graph: search for each node, prune the visited set, add reverse edges, and prune again."""
    num_nodes = len(vectors)
    nodes = np.arange(num_nodes)
    graph = (
        nodes[:, None] + 1 + np.random.default_rng(0).permutation(num_nodes)[:degree]
    ) % num_nodes
    for _ in range(_BUILD_PASSES):
        similarities = greedy_search(vectors, graph, [find_medoid(vectors)], beam_width)
        np.fill_diagonal(similarities, UNVISITED)
        is_edge = np.zeros((num_nodes, num_nodes + 1), bool)
        is_edge[nodes[:, None], robust_prune(vectors, similarities, degree)] = True
        edges = np.where(is_edge[:, :num_nodes], similarities, UNVISITED)
        graph = robust_prune(vectors, np.maximum(edges, edges.T), degree)
    return np.hstack([graph, _build_back_edges(vectors, graph[:, 0])])


def robust_prune(
    vectors: np.ndarray,
    similarities: np.ndarray,
    degree: int,
    slack: float = _PRUNE_ALPHA,
) -> np.ndarray:
    """Repeatedly keep each node's nearest candidate and prune those `slack` times closer to it than to the node."""
    num_nodes = len(vectors)
    num_candidates = min(len(vectors), 3 * degree)
    candidates = np.argsort(-similarities, axis=1)[:, :num_candidates]
    candidate_similarities = np.take_along_axis(similarities, candidates, axis=1)
    occludes = np.empty((num_nodes, num_candidates, num_candidates), bool)
    for rows in _block_slices(num_nodes, num_candidates * vectors.shape[1]):
        candidate_vectors = vectors[candidates[rows]]
        occludes[rows] = (
            slack**2 * (1 - candidate_vectors @ candidate_vectors.mT)
            <= 1 - candidate_similarities[rows, None, :]
        )

    graph = np.full((num_nodes, degree), num_nodes)
    out_degrees = np.zeros(num_nodes, int)
    is_eligible = candidate_similarities > UNVISITED
    for rank in range(num_candidates):
        rows = np.flatnonzero(is_eligible[:, rank] & (out_degrees < degree))
        graph[rows, out_degrees[rows]] = candidates[rows, rank]
        out_degrees[rows] += 1
        is_eligible[rows] &= ~occludes[rows, rank]
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: list[int],
    beam_width: int,
    min_similarity: float = np.inf,
) -> np.ndarray:
    """Search for every node, starting from `entry_points` and itself; return its similarity to each visited node.

    Each search expands its best unexpanded node until its top `beam_width` nodes have all been expanded. It then
    continues as a range search, expanding every visited node with at least `min_similarity`, with no limit on count.
    """
    num_nodes = len(vectors)
    similarities = np.full((num_nodes, num_nodes + 1), UNVISITED)
    expanded = np.zeros((num_nodes, num_nodes + 1), bool)
    expanded[:, num_nodes] = True
    active = np.arange(num_nodes)
    beam = np.full((num_nodes, beam_width), num_nodes)
    frontier = np.column_stack([active, np.tile(entry_points, (num_nodes, 1))])
    while len(active):
        is_new = (similarities[active[:, None], frontier] == UNVISITED) & (
            frontier < num_nodes
        )
        queries = active[is_new.nonzero()[0]]
        nodes = frontier[is_new]
        similarities[queries, nodes] = pair_dot_products(vectors, queries, nodes)

        beam = np.hstack([beam, np.where(is_new, frontier, num_nodes)])
        beam = np.take_along_axis(
            beam,
            np.argsort(-similarities[active[:, None], beam], axis=1)[:, :beam_width],
            axis=1,
        )
        is_unexpanded = ~expanded[active[:, None], beam]
        has_next = is_unexpanded.any(axis=1)
        next_nodes = beam[has_next, is_unexpanded[has_next].argmax(axis=1)]
        active = active[has_next]
        beam = beam[has_next]
        frontier = graph[next_nodes]
        expanded[active, next_nodes] = True

    while (in_range := (similarities >= min_similarity) & ~expanded).any():
        expanded |= in_range
        in_frontier = np.zeros_like(expanded)
        queries, nodes = in_range.nonzero()
        for block in _block_slices(len(nodes), graph.shape[1]):
            in_frontier[queries[block, None], graph[nodes[block]]] = True
        queries, nodes = (in_frontier & (similarities == UNVISITED))[
            :, :num_nodes
        ].nonzero()
        similarities[queries, nodes] = pair_dot_products(vectors, queries, nodes)
    return similarities[:, :num_nodes]


def pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of rows indexed by `left` and `right`."""
    products = np.empty(len(left), vectors.dtype)
    for block in _block_slices(len(left), vectors.shape[1]):
        products[block] = np.einsum(
            "ij,ij->i",
            vectors.take(left[block], axis=0),
            vectors.take(right[block], axis=0),
        )
    return products


def _build_back_edges(vectors: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Return two extra edges per node, chaining each node to its reverse nearest neighbours, closest first.

    In a dense cluster every node keeps the same few central neighbours, so the rest would have no incoming edges.
    """
    num_nodes = len(vectors)
    order = np.lexsort(
        (
            -pair_dot_products(vectors, np.arange(num_nodes), nearest % num_nodes),
            nearest,
        )
    )
    has_predecessor = np.append(False, nearest[order][1:] == nearest[order][:-1])
    edges = np.full((num_nodes + 1, 2), num_nodes)
    edges[nearest[order[~has_predecessor]], 0] = order[~has_predecessor]
    edges[np.roll(order, 1)[has_predecessor], 1] = order[has_predecessor]
    return edges[:num_nodes]


def _block_slices(num_rows: int, elements_per_row: int) -> list[slice]:
    block_size = max(_MAX_BLOCK_ELEMENTS // elements_per_row, 1)
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]

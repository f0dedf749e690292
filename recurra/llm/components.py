"""Distributed connected components, with each component identified by its smallest node ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import Batches
from recurra.llm.tables import stored
from recurra.primitives.joins import join_parent

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, links_per_block: int = 500_000) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    A component's smallest node has no output row. Each iteration contracts a node's outgoing edges along with the
    other edges in its block, then repoints each edge to its root's root. These are the small-star and large-star
    steps of Kiveris et al. (2014), so long chains halve every iteration. No task has to collect a whole component.
    """

    def contract_partition(batches: Batches) -> Batches:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, block)) >= links_per_block:
                yield _contract_edge_block(block)
                # Carry the last edge into the next block so a node whose edges span both blocks stays connected.
                block = [block[-1][-1:]]
            block.append(batch)
        if block:
            yield _contract_edge_block(block)

    while True:
        star_edges = stored(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract_partition, EDGE_SCHEMA),
            "stars",
        )
        root_assignments = star_edges.union(star_edges.select("root", "root"))
        if (
            not root_assignments.groupBy("node")
            .agg((F.min("root") < F.max("root")).alias("torn"))
            .where("torn")
            .count()
        ):
            return star_edges.distinct()
        root_parents = (
            star_edges.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        edges = join_parent(star_edges, root_parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges to at most one per node, pointing to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edge_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(block)
    nodes, roots = contract_to_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
    return pa.record_batch({"node": nodes, "root": roots})

"""Find near-duplicate embeddings by searching a robust-pruned graph built on overlapping cluster shards.

1. Identical vectors with the same label collapse into one node. Each node is assigned to its few nearest clusters
   (`vector_clusters`). Larger labels use finer clusters and assign each node to more of them. A cluster that is still
   too large is split into several shards.
2. A graph is built for each shard (`vector_graph`), and each node's adjacency lists are merged across its shards.
3. Every node is queried against that graph, within each of its shards and each pair of shards of the same cluster.
4. Candidates are verified in double precision. A link is counted in the first cluster that its endpoints share, and
   tasks emit only counts and spanning edges, never all pairs.
5. Recall is audited by comparing a sample of the nodes with all others by brute force. If it is too low, the index is
   rebuilt with a larger overlap and beam. The audit weights a pair the same as a group of any size.

A group of near duplicates that exceeds the shard size would make step 3 quadratic. Its core, the nodes close enough to
its centroid that all of them are guaranteed to link, therefore gets dedicated shards. These are paired with the
cluster's other shards but not with each other, and link counts within the core are derived from its size.

Edge cases: a vector has no links if it or its label is null, or if it is empty, all zero or has a null or non-finite
component. Vectors of different dimensions never link. Ids are deduplicated by `tables.deduplicate_by_key`. Other
columns are ignored. Empty input produces an empty result.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.errors import DataQualityError
from recurra.llm.arrays import (
    Batches,
    build_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from recurra.llm.components import connected_components, contract_to_stars
from recurra.llm.tables import bounded_sample, deduplicate_by_key, stored
from recurra.llm.vector_clusters import (
    BRANCHING_FACTOR,
    assign_core_ids,
    fit_codebook,
    pad_or_truncate,
    find_group_centroids,
    find_nearest_clusters,
)
from recurra.llm.vector_graph import (
    build_graph,
    greedy_search,
    find_medoid,
    pair_dot_products,
)
from recurra.primitives.joins import join_parent

log = logging.getLogger(__name__)

# Searches also traverse nodes up to this far below the link threshold, which more than covers float32 rounding error.
_SEARCH_MARGIN = 0.02
_ROW_BATCH_SIZE = 1024
_AUDIT_BLOCK_ROWS = 8192


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for building the graph index and auditing its recall.

    Each node is assigned to at least `overlap` clusters and keeps `degree` neighbours in each. `beam` is the search
    beam width. A shard holds at most about `shard_size` nodes. Clusters are fitted on a sample of `sample_size` nodes.
    The audit queries that sample plus every vector whose id is divisible by `audit_every`. If recall is below
    `min_recall`, the index is rebuilt with overlap and beam doubled, for up to `attempts` builds in total.
    """

    overlap: int = 3
    degree: int = 16
    beam: int = 16
    shard_size: int = 768
    sample_size: int = 4000
    min_recall: float = 0.95
    attempts: int = 5
    audit_every: int = 20

    def overlap_at(self, depth: int) -> int:
        """Return the number of clusters per node. It grows with depth because each level can separate neighbours."""
        return self.overlap * max(depth - 1, 1)

    def depth_for(self, shards: float) -> int:
        """Return the minimum depth at which an average cluster fits in a shard, given the node count in `shards`."""
        depth = 0
        while shards > 1 and BRANCHING_FACTOR**depth < shards * self.overlap_at(depth):
            depth += 1
        return depth


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and a cosine similarity of at least `min_cosine`.

    Returns `vec_id`, `n_links` (the number of other vectors it links to), `component_id` (the smallest id in its
    connected component), `kept` (whether that id is its own) and the index's `audited_recall`. Recall is null
    (unmeasured) if the audit contains no link that the search had to find. Raises `DataQualityError` if no attempt
    reaches `index.min_recall`.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    rows = deduplicate_by_key(
        embeddings.select("vec_id", "embedding", "label"),
        "vec_id",
        "embedding",
        "label",
    )
    rows = rows.select(
        F.col("vec_id").cast("long"), F.struct("label", "embedding").alias("point")
    )
    valid_rows = rows.where(
        F.col("point.label").isNotNull()
        & F.forall("point.embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("point.embedding", lambda x: x != 0)
    )
    is_audited = F.bool_or(F.col("vec_id") % index.audit_every == 0).alias("audited")
    points = valid_rows.groupBy("point").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), is_audited
    )
    points = stored(points, "points")
    found, recall = _search_with_recall_check(
        _build_nodes(points, index), min_cosine, index
    )

    link_counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "root").where("root < node"))
    vector_nodes = join_parent(valid_rows, points, "point").drop("point")
    vector_links = join_parent(
        vector_nodes, link_counts.join(roots, "node", "left"), "node", "left"
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return (
        rows.select("vec_id")
        .join(vector_links, "vec_id", "left")
        .fillna({"links": 0, "copies": 1})
        .select(
            "vec_id",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )
    )


def _build_nodes(points: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Add each node's `space` (nodes with the same label and dimension) and the number of `shards` that space fills."""
    space_key = F.struct("point.label", F.size("point.embedding")).alias("kind")
    nodes = points.select("node", "copies", "audited", "point.embedding", space_key)
    spaces = nodes.groupBy("kind").agg(
        F.min("node").alias("space"), (F.count("*") / index.shard_size).alias("shards")
    )
    return stored(
        join_parent(nodes, stored(spaces, "spaces"), "kind").drop("kind"), "nodes"
    )


def _search_with_recall_check(
    nodes: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> tuple[DataFrame, float | None]:
    sampled_nodes = stored(
        bounded_sample(nodes, "node", index.sample_size), "sampled-nodes"
    )
    queries = nodes.where("audited").unionByName(sampled_nodes.where("NOT audited"))
    expected = stored(
        _count_exact_neighbours(nodes, queries, min_cosine), "true-neighbours"
    )
    sample = sampled_nodes.toArrow().sort_by("node")
    for _ in range(index.attempts):
        shards = stored(
            _assign_shards(nodes, sample, min_cosine, index), "vector-shards"
        )
        search_links = _search_shards(
            shards.join(_build_adjacency(shards, index), "node"), min_cosine, index
        )
        core_links = _build_intra_core_edges(shards).withColumn(
            "searched", F.lit(False)
        )
        found = stored(
            search_links.withColumn("searched", F.lit(True)).union(core_links),
            "vector-links",
        )
        recall = _recall(found, expected)
        if recall is None:
            log.warning(
                "Recall is unmeasured: no audited vector has a link that the search had to find."
            )
            return found, None
        log.info(
            "Audited recall is %.4f with overlap %d and beam %d.",
            recall,
            index.overlap,
            index.beam,
        )
        if recall >= index.min_recall:
            return found, recall
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    raise DataQualityError(
        f"The vector index did not reach a recall of {index.min_recall}."
    )


def _assign_shards(
    nodes: DataFrame, sample: pa.Table, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return one row per node and `cluster`, with its shard (see `_split_clusters`), `core` and all its `clusters`."""
    max_depth = index.depth_for(nodes.agg(F.max("shards")).first()[0] or 0)
    sample_batches = [
        _normalize_embeddings(rows) for rows in _iter_batches_by_space(sample)
    ] or [np.ones((1, 1))]
    max_dim = max(vectors.shape[1] for vectors in sample_batches)
    codebook = fit_codebook(
        np.vstack([pad_or_truncate(vectors, max_dim) for vectors in sample_batches]),
        max_depth,
        min_cosine,
    )
    centroids = _find_oversized_groups(sample, min_cosine)

    def assign_clusters(batches: Batches) -> Batches:
        for rows in (
            rows for batch in batches for rows in _iter_batches_by_space(batch)
        ):
            vectors = _normalize_embeddings(rows)
            depth = index.depth_for(rows["shards"][0].as_py())
            clusters = find_nearest_clusters(
                vectors, codebook[:depth], index.overlap_at(depth)
            )
            core_ids = assign_core_ids(
                vectors,
                centroids.get(rows["space"][0].as_py(), np.empty(0)),
                min_cosine,
            )
            rows = rows.append_column(
                "clusters",
                build_list_array(
                    clusters.ravel(), np.full(len(rows), clusters.shape[1])
                ),
            )
            yield rows.append_column("core", pa.array(core_ids))

    node_vectors = nodes.select("node", "copies", "embedding", "space", "shards")
    assigned = node_vectors.mapInArrow(
        assign_clusters,
        f"{node_vectors.schema.toDDL()}, clusters array<long>, core long",
    )
    memberships = assigned.withColumn("number", F.explode("clusters")).select(
        "node",
        "copies",
        "embedding",
        "clusters",
        "core",
        F.struct("space", "number").alias("cluster"),
    )
    return _split_clusters(memberships, index.shard_size)


def _find_oversized_groups(
    sample: pa.Table, min_cosine: float
) -> dict[int, np.ndarray]:
    """Return, per space, the centroids of near-duplicate groups estimated from the sample to exceed one shard."""
    centroids = {}
    for space in set(
        sample.filter(pc.greater(sample["shards"], 1))["space"].to_pylist()
    ):
        rows = sample.filter(pc.equal(sample["space"], space))
        centroids[space] = find_group_centroids(
            _normalize_embeddings(rows),
            min_cosine,
            len(rows) / rows["shards"][0].as_py(),
        )
    return centroids


def _split_clusters(memberships: DataFrame, shard_size: int) -> DataFrame:
    """Hash each row to a `shard` of its cluster's `shards`. The first `loose` shards hold all but the largest core."""
    core_size = F.when(F.col("core") > 0, F.col("count")).otherwise(0)
    num_loose_shards = F.ceil((F.sum("count") - F.max(core_size)) / shard_size)
    shard_counts = (
        memberships.groupBy("cluster", "core")
        .count()
        .groupBy("cluster")
        .agg(
            F.nullifzero(F.max_by("core", F.struct(core_size, "core"))).alias(
                "largest"
            ),
            num_loose_shards.alias("loose"),
            (num_loose_shards + F.ceil(F.max(core_size) / shard_size)).alias("shards"),
        )
    )
    hash_sql = "xxhash64(node, cluster)"
    shard = F.expr(
        f"if(core = largest, loose + pmod({hash_sql}, shards - loose), pmod({hash_sql}, loose))"
    )
    return (
        join_parent(memberships, stored(shard_counts, "clusters"), "cluster")
        .withColumn("shard", shard)
        .drop("largest")
    )


def _build_adjacency(shards: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Build a graph per shard and merge each node's `neighbours` across all its shards."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = build_graph(
            _normalize_embeddings(shard).astype(np.float32), index.degree, index.beam
        )
        nodes = shard["node"].to_numpy()
        is_edge = graph < len(shard)
        return pa.table(
            {
                "node": nodes,
                "neighbours": build_list_array(
                    nodes[graph[is_edge]], is_edge.sum(axis=1)
                ),
            }
        )

    vectors = shards.select("cluster.*", "shard", "node", "embedding")
    adjacency_lists = _per_group(vectors, "space", "number", "shard").applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    return adjacency_lists.groupBy("node").agg(merged_neighbours.alias("neighbours"))


def _search_shards(
    shards: DataFrame, min_cosine: float, index: GraphIndexConfig
) -> DataFrame:
    """Return partial counts per `node` of linked `neighbours` and `links` (including copies), with a linked `root`."""

    def search_shard_pair(task: pa.Table) -> pa.Table:
        task = task.sort_by("node")
        nodes = task["node"].to_numpy()
        shard_ids = task["shard"].to_numpy()
        vectors = _normalize_embeddings(task)
        indices_by_shard = [
            np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
        ]
        medoids = [
            indices[find_medoid(vectors[indices])] for indices in indices_by_shard
        ]
        search_threshold = min_cosine - _SEARCH_MARGIN
        is_found = (
            greedy_search(
                vectors.astype(np.float32),
                _build_local_graph(task),
                medoids,
                index.beam,
                search_threshold,
            )
            >= search_threshold
        )

        core_ids = task["core"].to_numpy()
        is_candidate = np.triu(is_found | is_found.T, 1) & ~_shares_earlier_cluster(
            task
        )
        is_candidate &= (core_ids[:, None] != core_ids) | (core_ids == 0)
        if task["low"][0] != task["high"][0]:
            is_candidate &= shard_ids[:, None] != shard_ids
        left, right = is_candidate.nonzero()
        is_verified = pair_dot_products(vectors, left, right) >= min_cosine
        left = left[is_verified]
        right = right[is_verified]

        roots, (linked_indices, root_indices) = nodes.copy(), contract_to_stars(
            left, right
        )
        roots[linked_indices] = nodes[root_indices]
        sources = np.append(left, right)
        targets = np.append(right, left)
        neighbour_counts = np.bincount(sources, minlength=len(task))
        link_counts = np.bincount(
            sources, task["copies"].to_numpy()[targets], len(task)
        ).astype(np.int64)
        return pa.table(
            {
                "node": nodes,
                "neighbours": neighbour_counts,
                "links": link_counts,
                "root": roots,
            }
        ).filter(neighbour_counts > 0)

    partner_shards = F.expr("sequence(0, if(shard < loose, shards, loose) - 1)")
    paired = shards.where("loose > 0").select(
        "*", "cluster.*", F.explode(partner_shards).alias("other")
    )
    paired = paired.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    tasks = _per_group(paired.drop("cluster"), "space", "number", "low", "high")
    return tasks.applyInArrow(
        search_shard_pair, "node long, neighbours long, links long, root long"
    )


def _build_intra_core_edges(shards: DataFrame) -> DataFrame:
    """Count the links within each core, which `_search_shards` skips, in the same schema. Every core is a clique."""
    unique_core_nodes = shards.where("core > 0 AND cluster.number = clusters[0]")
    members = unique_core_nodes.select(
        "node", "copies", F.struct("cluster.space", "core").alias("core")
    )
    aggregates = (
        F.count("*").alias("nodes"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    cores = stored(members.groupBy("core").agg(*aggregates), "cores")
    return join_parent(members, cores, "core").selectExpr(
        "node", "nodes - 1 AS neighbours", "rows - copies AS links", "root"
    )


def _count_exact_neighbours(
    nodes: DataFrame, queries: DataFrame, min_cosine: float
) -> DataFrame:
    """Compute each query `node`'s `expected` neighbour count by brute force, omitting queries with no neighbours.

    Each block of queries is compared with each block of nodes in its space, so task size stays bounded as the table
    grows.
    """

    def count_block_neighbours(task: pa.Table) -> pa.Table:
        query_rows = task.filter(task["is_query"])
        node_rows = task.filter(pc.invert(task["is_query"]))
        node_batches = [
            (rows["node"].to_numpy(), _normalize_embeddings(rows))
            for rows in _iter_batches_by_space(node_rows)
        ]
        query_ids = query_rows["node"].to_numpy()
        expected = np.zeros(len(query_rows), np.int64)
        for start in range(0, len(query_rows), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            query_vectors = _normalize_embeddings(query_rows[rows])
            for node_ids, node_vectors in node_batches:
                is_link = (query_vectors @ node_vectors.T >= min_cosine) & (
                    query_ids[rows, None] != node_ids
                )
                expected[rows] += is_link.sum(axis=1)
        return pa.table({"node": query_ids, "expected": expected}).filter(expected > 0)

    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        nodes.withColumn("is_query", F.lit(False))
    )
    axes = {"query_block": F.col("is_query"), "node_block": ~F.col("is_query")}
    block_counts = (
        F.ceil(F.count_if(is_on_axis) / _AUDIT_BLOCK_ROWS).alias(f"{axis}s")
        for axis, is_on_axis in axes.items()
    )
    grid_sizes = stored(
        combined.groupBy("space").agg(*block_counts).where("query_blocks > 0"),
        "audit-blocks",
    )
    blocked = join_parent(
        combined.select("space", "node", "embedding", "is_query"), grid_sizes, "space"
    )
    for axis, is_on_axis in axes.items():
        hashed_block = F.expr(f"array(pmod(xxhash64(node), {axis}s))")
        all_blocks = F.expr(f"sequence(0, {axis}s - 1)")
        blocked = blocked.withColumn(
            axis, F.explode(F.when(is_on_axis, hashed_block).otherwise(all_blocks))
        )
    tasks = _per_group(blocked.drop("query_blocks", "node_blocks"), "space", *axes)
    partial_counts = tasks.applyInArrow(
        count_block_neighbours, "node long, expected long"
    )
    return partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))


def _recall(found: DataFrame, expected: DataFrame) -> float | None:
    """Return the recall over the links that the search had to find, or None if the queries have no such link.

    Links within cores are excluded because they are guaranteed and say nothing about index quality. The result is the
    minimum of the per-link, per-query and per-group recall. The per-group recall gives each group a total weight of
    one, so that a large group can't mask missed pairs.
    """
    found_counts = (
        found.join(expected, "node", "left_semi")
        .groupBy("node")
        .agg(
            F.expr("sum(if(searched, neighbours, 0)) AS found"),
            F.expr("sum(if(searched, 0, neighbours)) AS certain"),
        )
    )
    query_counts = (
        expected.join(found_counts, "node", "left")
        .fillna(0)
        .where("expected > certain")
    )
    weighted = query_counts.selectExpr(
        "found", "expected - certain AS wanted", "1 / (expected + 1) AS vote"
    )
    recall_metrics_sql = "sum(found) / sum(wanted), avg(found / wanted), sum(vote * (found / wanted)) / sum(vote)"
    # Round so that summation order affects neither the reported recall nor the decision to rebuild the index.
    return weighted.selectExpr(f"round(least({recall_metrics_sql}), 9)").first()[0]


def _per_group(df: DataFrame, *keys: str):
    """Group by `keys` with a fixed partition count, so Spark doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _iter_batches_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield the rows in batches of bounded size, each from a single space."""
    rows = rows.sort_by("space")
    _, starts, counts = np.unique(
        rows["space"].to_numpy(), return_index=True, return_counts=True
    )
    for start, end in zip(starts, starts + counts):
        yield from (
            rows[offset : min(offset + _ROW_BATCH_SIZE, end)]
            for offset in range(start, end, _ROW_BATCH_SIZE)
        )


def _normalize_embeddings(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_local_graph(task: pa.Table) -> np.ndarray:
    """Return the subgraph of the merged graph induced by this task's nodes, with node ids mapped to row indices."""
    targets = (
        pc.index_in(pc.list_flatten(task["neighbours"]), task["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = lengths_to_parent_indices(
        pc.list_value_length(task["neighbours"]).to_numpy()
    )[targets >= 0]
    degrees = np.bincount(sources, minlength=len(task))
    graph = np.full((len(task), max(degrees.max(), 1)), len(task))
    graph[sources, concat_ranges(0, degrees)] = targets[targets >= 0]
    return graph


def _shares_earlier_cluster(task: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs that also share a lower-numbered cluster, where their link is counted instead."""
    clusters = pc.list_flatten(task["clusters"]).to_numpy().reshape(len(task), -1)
    shares_cluster = np.zeros((len(task), len(task)), bool)
    for cluster_id in np.unique(clusters[clusters < task["number"][0].as_py()]):
        members = np.flatnonzero((clusters == cluster_id).any(axis=1))
        shares_cluster[members[:, None], members] = True
    return shares_cluster

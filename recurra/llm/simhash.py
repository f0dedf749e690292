"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

A single tree over the whole corpus would prune poorly, so the distinct fingerprints are bucketed first: when split into
`max_distance + k` blocks of bits, two fingerprints within `max_distance` match in at least `k` whole blocks. Buckets
are hashed into cells, and each cell is split into shards of bounded size, each holding one BK-tree per bucket.

Each shard first searches its own trees. A fingerprint shares a shard with different fingerprints in each of its cells,
so this pass alone connects almost all of a large near-duplicate group. Further edges within a cell's largest component
are redundant, so only the fingerprints outside it search the cell's other trees, which are broadcast to them. The
components are exactly those of the full similarity graph, and each task emits only enough edges to connect its matches.

Edge cases: null text, or text without words, has fingerprint zero and is matched like any other. Null and duplicate ids
are handled by `tables.deduplicate_by_key`. Other columns are ignored. Empty input produces an empty result.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recurra.llm.arrays import SPACE, Batches, split_batches_by_bytes, single_spaced
from recurra.llm.bk_trees import BKForest, build_forest, search_forest
from recurra.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from recurra.llm.tables import (
    deduplicate_by_key,
    stored,
    encode_utf8,
    exclude_documents,
)
from recurra.primitives.joins import join_parent

HASH_SEED = 42
SHARD_SIZE = 1024
MAX_BROADCAST_NODES = 500_000

_BATCH_BYTES = 4 << 20
_PROBES_TYPE = "array<struct<node: long, bucket: long, fingerprint: long>>"
_SHINGLE_BATCH_SIZE = 60_000
_TARGET_BUCKET_SIZE = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, its `fingerprint` as 16 hex digits and `component_id`, the smallest id in its component. Trees
    needed for cross-shard searches are broadcast up to `max_broadcast_nodes` (32 bytes each) and shuffled above that.
    Neither this threshold nor `shard_size` affects the result.
    """
    fingerprints = stored(
        simhash(
            deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"),
            shingle_words,
        ),
        "simhash",
    )
    groups = group_fingerprints(
        fingerprints, max_distance, shard_size, max_broadcast_nodes
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add `component_id` (see `find_near_duplicates`) to the output of `simhash`, without rereading the texts."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15 bits.")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-simhash",
    )
    trees = stored(
        _build_shard_trees(distinct_fingerprints, max_distance, shard_size),
        "shard-trees",
    )
    roots = connected_components(
        _links(trees.withColumn("probes", _shard_members_as_probes()), max_distance)
    )

    multi_shard_trees = trees.where("shards > 1")
    if not multi_shard_trees.isEmpty():
        remaining_probes = stored(
            _find_remaining_probes(multi_shard_trees, roots, shard_size), "stragglers"
        )
        searches = _with_trees_of_cell(
            remaining_probes, multi_shard_trees, max_broadcast_nodes
        )
        roots = connected_components(roots.union(_links(searches, max_distance)))

    components = distinct_fingerprints.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return join_parent(
        fingerprints.select("doc_id", "fingerprint"), components, "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` component, preserving all columns."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).where(
            "doc_id <> component_id"
        ),
    )


def simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each `doc_id` with its 64-bit `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words with A-Z lowercased, or all the words of a shorter text.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            bits = [
                _majority_bits(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.packbits(bits).view(np.int64),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within `max_distance` are equal under at least one mask.

    A larger corpus gets more and wider masks to keep its buckets small.
    """
    target_bits = math.log2(max(num_fingerprints, 1) / _TARGET_BUCKET_SIZE)
    blocks_per_mask = 1
    while 64 * blocks_per_mask / (max_distance + blocks_per_mask) < target_bits:
        blocks_per_mask += 1
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    normalized = single_spaced(text).strip(b" ").lower()
    if not normalized:
        return np.zeros(64, bool)
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == SPACE),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans],
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > len(starts)


def _build_shard_trees(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per `cell` and `shard`, with the cell's number of `shards` and the shard's `BKForest` arrays."""
    num_fingerprints = distinct_fingerprints.count()
    masks = build_bucket_masks(num_fingerprints, max_distance)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    num_cells = 2 * num_fingerprints * len(masks) // shard_size + 1
    entries = distinct_fingerprints.select(
        "node", "fingerprint", F.explode(buckets).alias("bucket")
    )
    entries = entries.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))

    shard_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    multi_shard_cells = stored(shard_counts.where("shards > 1"), "crowded-cells")
    sharded = join_parent(entries, multi_shard_cells, "cell", "left").fillna(
        {"shards": 1}
    )
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint", "cell"), "shards")
    )

    def build_shard_forest(shard: pa.Table) -> pa.Table:
        forest = build_forest(
            *(shard[name].to_numpy() for name in ("bucket", "fingerprint", "node"))
        )
        shard_columns = {name: shard[name][:1] for name in ("cell", "shard", "shards")}
        return pa.table(
            shard_columns
            | {name: [values] for name, values in forest._asdict().items()}
        )

    forest_schema = ", ".join(f"{name} array<long>" for name in BKForest._fields)
    return sharded.groupBy("cell", "shard").applyInArrow(
        build_shard_forest, f"cell long, shard long, shards long, {forest_schema}"
    )


def _shard_members_as_probes() -> Column:
    """Return the fingerprints in a shard's trees as an array of probes."""
    return F.arrays_zip("ids", "buckets", "fingerprints").cast(_PROBES_TYPE)


def _find_remaining_probes(
    crowded: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Return the `probes` outside each `cell`'s largest component according to `roots`, in blocks of bounded size."""
    members = crowded.select(
        F.inline(_shard_members_as_probes()), "cell", "shards"
    ).join(roots, "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node"))
    cell_stats = (
        members.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / block_size).alias("blocks"),
        )
    )
    remaining = join_parent(
        members, stored(cell_stats.where("blocks > 0"), "divided-cells"), "cell"
    ).where("root <> largest")
    blocks = remaining.groupBy(
        "cell", "shards", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )
    return blocks.agg(
        F.collect_list(F.struct("node", "bucket", "fingerprint")).alias("probes")
    )


def _with_trees_of_cell(
    stragglers: DataFrame, crowded: DataFrame, max_broadcast_nodes: int
) -> DataFrame:
    """Join each block of `probes` to the trees of every shard in its cell."""
    candidate_trees = join_parent(
        crowded.drop("shards"),
        stragglers.select("cell").distinct(),
        "cell",
        "left_semi",
    )
    (num_nodes,) = candidate_trees.agg(F.sum(F.size("ids"))).first()
    if (num_nodes or 0) <= max_broadcast_nodes:
        candidate_trees = F.broadcast(candidate_trees)
    probes_by_shard = stragglers.selectExpr(
        "cell", "explode(sequence(0L, shards - 1)) AS shard", "probes"
    )
    return probes_by_shard.repartition("cell", "shard").join(
        candidate_trees, ["cell", "shard"]
    )


def _links(searches: DataFrame, max_distance: int) -> DataFrame:
    """Search each row's trees for its `probes` and return spanning edges that connect the matches."""

    def search_batches(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            forest = BKForest(
                *(row[name].values.to_numpy() for name in BKForest._fields)
            )
            ids, buckets, fingerprints = (
                field.to_numpy() for field in row["probes"].values.flatten()
            )
            nodes = roots = np.empty(0, np.int64)
            for probe_indices, matched_ids in search_forest(
                forest, buckets, fingerprints, max_distance
            ):
                nodes, roots = contract_to_stars(
                    np.append(nodes, ids[probe_indices]), np.append(roots, matched_ids)
                )
            if len(nodes):
                yield pa.record_batch({"node": nodes, "root": roots})

    return searches.select("probes", *BKForest._fields).mapInArrow(
        search_batches, EDGE_SCHEMA
    )

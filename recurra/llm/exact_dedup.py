"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space, without trimming.
A text's fingerprint is the sum of `byte[i] * HASH_BASE ** i` modulo each of two primes. Hence
`fingerprint(a + b) = fingerprint(a) + HASH_BASE ** len(a) * fingerprint(b)`, so the chunks of a large document can be
hashed in different tasks. Fingerprints only identify candidates: each is then compared with the document to be kept.

Edge cases: null text is treated as empty. IDs are deduplicated by `tables.deduplicate_by_key`. Other columns are
ignored. Empty input produces an empty result.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import Batches, split_batches_by_bytes, single_spaced
from recurra.llm.tables import encode_documents, stored, exclude_documents
from recurra.primitives.joins import join_parent

CHUNK_BYTES = 1 << 16

# The two largest primes below 2**31, so that the product of two remainders fits in 64 bits.
HASH_MODULI = (2_147_483_647, 2_147_483_629)
HASH_BASE = 1_000_003

_BATCH_BYTES = 4 << 20


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[int] = HASH_MODULI
) -> DataFrame:
    """Group documents with equal text and mark the smallest `doc_id` in each group as kept.

    Returns one row per document with `doc_id`, its group's `keep_id`, `group_size`, `kept` and the `text_sha256` of
    its normalised text. `chunk_bytes` and `moduli` affect performance only, never the result.
    """
    texts = encode_documents(docs)
    fingerprints_df = stored(
        _compute_fingerprints(texts, chunk_bytes, moduli), "fingerprints"
    )
    groups = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("documents")
    )
    duplicate_groups = groups.where("documents > 1").drop("documents")
    candidates = join_parent(
        fingerprints_df.select("doc_id", "fingerprint"), duplicate_groups, "fingerprint"
    ).drop("fingerprint")

    verified = _verify_candidates(
        _explode_chunks(texts.join(candidates, "doc_id"), chunk_bytes)
    )
    group_sizes = verified.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints_df.join(
        join_parent(verified, group_sizes, "keep_id"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, with all their columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).where(~F.col("kept")))


def fingerprints(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return each `doc_id` with its `fingerprint`: the normalised text length and one remainder per modulus."""
    return _compute_fingerprints(encode_documents(docs), chunk_bytes, HASH_MODULI).drop(
        "sha256"
    )


def _compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, moduli: Sequence[int]
) -> DataFrame:
    """Compute each document's fingerprint and SHA-256 digest.

    The first chunk is hashed in the task that reads it, so only the later chunks of long documents are shuffled.
    """
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError(
            "Chunks must hold from 1 byte to 16 MiB, or their sums would overflow."
        )
    powers = _powers(chunk_bytes + 1, moduli)

    def hash_chunk(chunk: bytes) -> list[int]:
        return (
            powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8) % moduli
        ).tolist()

    def chunk_documents(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                map(single_spaced, batch["text"].to_pylist()),
            ):
                for chunk_index, chunk in enumerate(
                    _split_into_chunks(text, chunk_bytes)
                ):
                    row = {
                        "doc_id": doc_id,
                        "number": chunk_index,
                        "size": len(chunk),
                        "shift": powers[:, len(chunk)],
                    }
                    if chunk_index:
                        rows.append(row | {"chunk": chunk})
                    else:
                        rows.append(
                            row
                            | {
                                "hash": hash_chunk(chunk),
                                "sha256": hashlib.sha256(text).digest(),
                            }
                        )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def hash_remaining_chunks(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "chunk", _BATCH_BYTES):
            pairs = zip(batch["hash"].to_pylist(), batch["chunk"].to_pylist())
            hashes = pa.array(
                [existing_hash or hash_chunk(chunk) for existing_hash, chunk in pairs],
                pa.list_(pa.int64()),
            )
            yield batch.drop_columns(["hash", "chunk"]).append_column("hash", hashes)

    long = pa.int64()
    long_list = pa.list_(pa.int64())
    binary = pa.binary()
    arrow_schema = pa.schema(
        {
            "doc_id": long,
            "number": long,
            "size": long,
            "shift": long_list,
            "sha256": binary,
            "hash": long_list,
            "chunk": binary,
        }
    )
    hash_schema = "doc_id long, number long, size long, shift array<long>, sha256 binary, hash array<long>"
    chunks = texts.mapInArrow(
        chunk_documents, f"{hash_schema}, chunk binary"
    ).repartition("doc_id", "number")
    reversed_chunks = F.sort_array(
        F.collect_list(F.struct("number", "hash", "shift")), asc=False
    )
    fingerprint = F.struct(
        F.sum("size").alias("length"),
        _combine_chunk_hashes(reversed_chunks, moduli).alias("remainders"),
    )
    chunks_by_doc = chunks.mapInArrow(hash_remaining_chunks, hash_schema).groupBy(
        "doc_id"
    )
    return chunks_by_doc.agg(
        fingerprint.alias("fingerprint"), F.max("sha256").alias("sha256")
    )


def _combine_chunk_hashes(reversed_chunks: Column, moduli: Sequence[int]) -> Column:
    """Fold chunk hashes from last to first, shifting the accumulated hash by each prepended chunk's length."""

    def prepend_chunk(acc: Column, chunk: Column) -> Column:
        sums = (
            chunk["hash"][i] + chunk["shift"][i] * acc[i] for i in range(len(moduli))
        )
        return F.array(*(total % modulus for total, modulus in zip(sums, moduli)))

    return F.aggregate(
        reversed_chunks, F.lit([0] * len(moduli)).cast("array<long>"), prepend_chunk
    )


def _explode_chunks(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk of each candidate's normalised text."""

    def chunk_documents(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            chunks = [
                _split_into_chunks(single_spaced(text), chunk_bytes)
                for text in batch["text"].to_pylist()
            ]
            yield batch.select(["doc_id", "keep_id"]).append_column(
                "chunks", pa.array(chunks, pa.list_(pa.binary()))
            )

    chunked_docs = candidates.mapInArrow(
        chunk_documents, "doc_id long, keep_id long, chunks array<binary>"
    )
    return chunked_docs.select(
        "doc_id", "keep_id", F.posexplode("chunks").alias("number", "chunk")
    )


def _verify_candidates(chunks: DataFrame) -> DataFrame:
    """Compare each candidate's chunks with those of its `keep_id` and return the verified `keep_id` per candidate.

    Candidates that differ because of a fingerprint collision are regrouped under their smallest `doc_id` and compared
    again.
    """
    verified = None
    while True:
        chunks = stored(chunks, "suspect-chunks")
        keyed_chunks = chunks.select(
            "doc_id", F.struct("keep_id", "number").alias("place"), "chunk"
        )
        is_canonical = F.col("doc_id") == F.col("place.keep_id")
        canonical_chunks = keyed_chunks.where(is_canonical).select(
            "place", F.col("chunk").alias("original")
        )
        chunk_pairs = join_parent(
            keyed_chunks.where(~is_canonical), canonical_chunks, "place"
        )
        collisions = stored(
            chunk_pairs.where("chunk <> original").select("doc_id").distinct(),
            "collisions",
        )

        matched = (
            chunks.where("number = 0")
            .select("doc_id", "keep_id")
            .join(collisions, "doc_id", "left_anti")
        )
        verified = matched if verified is None else verified.union(matched)
        if collisions.isEmpty():
            return verified
        remaining = chunks.join(collisions, "doc_id", "left_semi")
        new_keep_ids = remaining.groupBy("keep_id").agg(
            F.min("doc_id").alias("successor")
        )
        regrouped = join_parent(remaining, new_keep_ids, "keep_id")
        chunks = regrouped.select(
            "doc_id", F.col("successor").alias("keep_id"), "number", "chunk"
        )


def _split_into_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    return [
        text[start : start + chunk_bytes]
        for start in range(0, max(len(text), 1), chunk_bytes)
    ]


def _powers(count: int, moduli: Sequence[int]) -> np.ndarray:
    """Return the first `count` modular powers of `HASH_BASE`, with one row per modulus."""
    moduli_column = np.array(moduli, np.int64)[:, None]
    powers = np.ones_like(moduli_column)
    while powers.shape[1] < count:
        powers = np.hstack(
            [
                powers,
                powers * (powers[:, -1:] * HASH_BASE % moduli_column) % moduli_column,
            ]
        )
    return powers[:, :count].copy()

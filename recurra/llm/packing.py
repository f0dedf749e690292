"""Pack tokenised documents into as few training sequences as possible, without splitting any that fit in one.

Spark tokenises the corpus and counts the pieces of each length. This histogram has at most one entry per possible
length and is bin-packed once for the whole corpus (`bin_packing`). A piece's row number among pieces of the same
length then determines its sequence. Each task numbers its own pieces, so no sort is needed and no length is a hot key.

Edge cases: a null or empty text produces only the end token. Every row is packed, so duplicate rows, such as those
produced by mixing, each get their own slot, and a null `doc_id` stays null. Other columns are ignored. Empty input
produces an empty result.
"""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from recurra.llm.bin_packing import PackingPattern, pack_histogram
from recurra.llm.tables import stored, encode_utf8
from recurra.llm.tokens import TextEncoder, get_token_byte_lengths

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each piece of each document to a position in a sequence of at most `capacity` tokens.

    A document is encoded as its token ids followed by `eos_token_id`. Longer documents are split into pieces of
    `capacity` tokens, of which only the first may be shorter. Returns `doc_id`, `piece` (zero-based), `start` (within
    the document), `length`, `ids_crc32` (checksum of the ids as little-endian 32-bit integers), `ids` (only if
    `with_ids` is set), `sequence_id` and `offset` (within the sequence). The tokenizer defaults to
    `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR environment variable.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    pieces = stored(
        _pieces(docs, tokenizer_json, capacity, eos_token_id, with_ids), "pieces"
    )
    piece_counts = stored(pieces.groupBy("task", "length").count(), "piece-counts")
    patterns = pack_histogram(
        dict(piece_counts.groupBy("length").sum("count").collect()), capacity
    )
    slots = docs.sparkSession.createDataFrame(_build_slot_table(patterns))

    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    numbered = pieces.join(
        piece_counts.withColumn("earlier", task_offset), ["task", "length"]
    )
    numbered = numbered.withColumn("number", F.col("earlier") + F.col("number"))
    assigned = numbered.join(F.broadcast(slots), "length").where(
        "number BETWEEN first_number AND last_number"
    )
    return assigned.select(
        *pieces.drop("task", "number").columns,
        F.expr("first_sequence + (number - first_number) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (number - first_number) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces packed `with_ids` into one row per `sequence_id`, with its `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    token_byte_lengths = get_token_byte_lengths(tokenizer_json)

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = None
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json, token_byte_lengths)
            ids, doc_lengths = encoder.encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, doc_lengths.cumsum(), eos_token_id).astype(
                    "<i4", copy=False
                ),
                doc_lengths + 1,
            )

            pieces_per_doc = -(-doc_lengths // capacity)
            doc_indices = lengths_to_parent_indices(pieces_per_doc)
            piece_indices = concat_ranges(0, pieces_per_doc)
            ends = (
                doc_lengths[doc_indices]
                - (pieces_per_doc[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            length_counts = np.bincount(lengths, minlength=capacity + 1)
            row_numbers = np.empty_like(lengths)
            row_numbers[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts + 1, length_counts
            )
            running_counts += length_counts
            columns = {
                "task": np.full(len(lengths), TaskContext.get().partitionId()),
                "number": row_numbers,
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece_ids)
                    for piece_ids in np.split(ids, lengths_to_offsets(lengths)[1:-1])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": build_list_array(ids, lengths)} if with_ids else {})
            )

    schema = "task long, number long, doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(
        F.col("doc_id").cast("long"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_split, f"{schema}, ids array<int>" if with_ids else schema
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map ranges of same-length piece numbers to sequence slots. The capacity bounds the number of ranges."""
    column_names = (
        "length",
        "first_number",
        "last_number",
        "first_sequence",
        "per_sequence",
        "first_offset",
    )
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for items, num_sequences in patterns:
        offset = 0
        for length, per_sequence in items:
            first_number = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * num_sequences
            rows.append(
                dict(
                    zip(
                        column_names,
                        (
                            length,
                            first_number,
                            assigned_counts[length],
                            first_sequence,
                            per_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(column_names, pa.int64()))
    )

"""Extend short pieces of repeated text into maximal repeated passages.

A piece is identified by the position and length of its first occurrence. Its `layout` fingerprints the positions of its
other occurrences, as offsets from the first. All pieces of a passage therefore have the same layout, except those that
also occur in other text.
"""

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.tables import stored
from recurra.primitives.joins import join_parent

# Initial and maximum number of bytes compared on each side of a passage, and the growth factor between iterations.
_INITIAL_EXTENSION_BYTES = 32
_MAX_EXTENSION_BYTES = 1 << 17
_EXTENSION_GROWTH_FACTOR = 16


def extend_to_maximal_passages(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend pieces, given as one row (`piece`, `doc_id`, `shift`) per occurrence, while all their occurrences match.

    Returns one row per occurrence of each distinct passage, as described in `repeats.find_repeat_groups`.
    """
    pieces = pieces.select(F.xxhash64("doc_id", "shift").alias("position"), "*")
    layout = F.struct(
        "piece.doc_id",
        F.count("*").alias("occurrences"),
        F.bit_xor("position").alias("positions"),
    )
    layouts = stored(
        pieces.groupBy("piece").agg(layout.alias("layout")), "piece-layouts"
    )
    representatives = layouts.groupBy("layout").agg(F.min("piece").alias("piece"))
    occurrences = stored(
        join_parent(pieces, representatives, "piece").drop("piece"), "layout-places"
    )

    passages = layouts.selectExpr(
        "layout", "piece.start", "piece.start + piece.length AS end", "true AS may_grow"
    )
    extension_bytes = _INITIAL_EXTENSION_BYTES
    while True:
        passages = stored(_merge_adjacent_passages(passages), "passages")
        extendable = passages.where("may_grow")
        if extendable.isEmpty():
            break
        passages = passages.where("NOT may_grow").union(
            _extend_passages(extendable, occurrences, texts, extension_bytes)
        )
        extension_bytes = min(
            _EXTENSION_GROWTH_FACTOR * extension_bytes, _MAX_EXTENSION_BYTES
        )

    return _explode_occurrences(passages, occurrences).selectExpr(
        "layout.doc_id AS first_doc_id",
        "start AS first_start",
        "end - start AS length",
        "layout.occurrences",
        "doc_id",
        "start + shift AS start",
    )


def _merge_adjacent_passages(passages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages per layout. They all lie in one document, which bounds the window size."""
    window = Window.partitionBy("layout").orderBy("start", "end")
    has_gap = F.col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_ids = passages.withColumn("is_apart", has_gap).withColumn(
        "chain", F.count_if("is_apart").over(window)
    )
    aggregates = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("may_grow").alias("may_grow"),
    )
    return with_group_ids.groupBy("layout", "chain").agg(*aggregates).drop("chain")


def _explode_occurrences(passages: DataFrame, occurrences: DataFrame) -> DataFrame:
    spans = passages.groupBy("layout").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return join_parent(occurrences, spans, "layout").select(
        "layout", "doc_id", "shift", F.inline("spans")
    )


def _extend_passages(
    passages: DataFrame, occurrences: DataFrame, texts: DataFrame, extension_bytes: int
) -> DataFrame:
    """Extend each passage by up to `extension_bytes` in both directions.

    The common prefix of all occurrences' contexts equals that of the lexicographic minimum and maximum, so each task
    shuffles only those two. Bytes are compared as hex strings, which Spark can reverse.
    """

    @F.udf("long", useArrow=True)
    def count_common_prefix_bytes(min_hex: str, max_hex: str) -> int:
        return len(os.path.commonprefix([min_hex, max_hex])) // 2

    left_length_sql = f"least(start + shift, {extension_bytes})"
    contexts = texts.join(
        _explode_occurrences(passages, occurrences), "doc_id"
    ).selectExpr(
        "layout",
        "start",
        "end",
        f"reverse(hex(substring(text, start + shift - {left_length_sql} + 1, {left_length_sql}))) AS before",
        f"hex(substring(text, end + shift + 1, {extension_bytes})) AS after",
    )
    match_lengths = [
        count_common_prefix_bytes(F.min(side), F.max(side)).alias(side)
        for side in ("before", "after")
    ]
    return (
        contexts.groupBy("layout", "start", "end")
        .agg(*match_lengths)
        .selectExpr(
            "layout",
            "start - before AS start",
            "end + after AS end",
            f"greatest(before, after) = {extension_bytes} AS may_grow",
        )
    )

"""Mix sources to target weights by systematic sampling, using only built-in Spark expressions.

Each source is assigned a target word count, which determines the expected number of copies of each of its documents.
The cumulative sum of these expectations within a source is shifted by a single random offset, and a document is
sampled once for every integer that its interval crosses. Documents are sorted by size, so long and short ones are
sampled evenly and a source deviates from its target by less than the size of its longest document.

Edge cases: a null text has size 0, and a null source is treated as a separate source that sorts last. A source with
no words has target 0 and contributes no rows. Ids are deduplicated by `tables.deduplicate_by_key`. Empty input
produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import deduplicate_by_key, stored
from recurra.primitives.joins import join_parent
from recurra.primitives.ordering import OrderedGroups

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so copy counts don't depend on partition boundaries.
_REPEAT_FACTOR_TYPE = "decimal(15,12)"


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much is sampled from each source.

    `weights` are assigned round-robin to the sources in code point order. The total word budget is `volume` times the
    corpus size. Each source is capped at `max_copies` times its own size, and any shortfall is redistributed to the
    other sources by weight.
    """

    weights: Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.weights, default=0) <= 0
            or self.volume < 0
            or not 0 < self.max_copies < 1000
        ):
            raise ValueError(
                "Weights must be positive, the volume at least 0 and max_copies from 1 to 999."
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times each document is sampled. The plan is deterministic for the same documents and config.

    Returns `doc_id`, `size` (in words), the source's `source_size` and `target`, `taken` (words sampled from the
    document), `copies` and `source`.
    """
    unique_docs = deduplicate_by_key(
        docs.select("doc_id", "text", "source"), "doc_id", "text", "source"
    )
    # Wrap the source in a struct so that the join key is null-safe and the null source sorts last.
    source_key = F.struct(
        F.col("source").isNull().alias("missing"),
        F.coalesce("source", F.lit("")).alias("name"),
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    doc_sizes = stored(
        unique_docs.select(
            "doc_id", source_key.alias("source"), word_count.alias("size")
        ),
        "document-sizes",
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _REPEAT_FACTOR_TYPE
    )
    with_expected = join_parent(
        doc_sizes, _compute_source_targets(doc_sizes, config), "source"
    ).withColumn("expected", expected_copies)
    cumulative = OrderedGroups.of(
        with_expected, ["source"], ["size", "doc_id"]
    ).with_running_totals(through=F.col("expected"))

    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(10**12)) / 10**12
    ).cast(_REPEAT_FACTOR_TYPE)
    interval_end = F.col("through") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "int"
    )
    return cumulative.rows().select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.when(~F.col("source.missing"), F.col("source.name")).alias("source"),
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with each document's row repeated unchanged as many times as `plan_mix` specifies."""
    plan = plan_mix(docs, config).where("copies > 0").select("doc_id", "copies")
    rows = deduplicate_by_key(docs, "doc_id", "text", "source").select(
        "doc_id", F.struct("*").alias("row")
    )
    return rows.join(plan, "doc_id").select(F.inline(F.array_repeat("row", "copies")))


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_size` and `target` for each source. The number of sources may be arbitrarily large."""
    source_totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = (
        OrderedGroups.of(source_totals, [], ["source"])
        .with_running_totals(rank=F.lit(1))
        .rows()
    )
    weights = F.array(*(F.lit(float(weight)) for weight in config.weights))
    weight = weights[((F.col("rank") - 1) % len(config.weights)).cast("int")]
    sources = stored(
        ranked.select("source", "source_size", weight.alias("weight")), "source-sizes"
    )

    max_words = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(max_words, F.col("weight") * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight

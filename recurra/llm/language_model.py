"""Score documents with a neural language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended. Every training token is counted and
trained on. The network (`log_bilinear`) predicts symbols: the most frequent words each have a dedicated symbol, and
other words are hashed into shared symbols by their leading and trailing bytes. A symbol's probability is split among
its words by count, with a share reserved for one unseen word, so probabilities sum to one for any vocabulary size.

Word counts are kept in a Spark table. Tasks receive a bounded number of the most frequent words, and only a document's
rare words are looked up with a join.

Edge cases: null or empty text consists of the EOS token only. Every row is counted and scored, including duplicates
and rows without an ID. Other columns are ignored. Without training text all words are unseen. Empty input produces an
empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import (
    WHITESPACE_TO_SPACE,
    Batches,
    split_batches_by_bytes,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    split_words,
)
from recurra.llm.log_bilinear import BAND_SIZE, LogBilinear
from recurra.llm.tables import stored, encode_utf8
from recurra.primitives.joins import join_parent

# Symbol ID of the EOS token. Also used to pad the context before a text's first word.
EOS_ID = 0

_LOWERCASE_TRANSLATION = WHITESPACE_TO_SPACE.lower()
_BATCH_BYTES = 2 << 20
_WORDS_PER_FLUSH = 1_000_000
_MAX_COMMON_WORD_BYTES = 64
_STATE_BLOCKS = 64
_COPIES_PER_AVERAGE = 1000


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training schedule.

    At most `own_symbols` of the `symbols` are dedicated to a single word. Tasks hold counts for at most `common_words`
    words. Documents are split across training rounds in the proportions given by `rounds`. In each round, all tasks
    start from the same weights and the results are averaged; short early rounds keep the replicas from diverging.
    """

    context: int = 3
    width: int = 16
    symbols: int = 8192
    own_symbols: int = 6000
    common_words: int = 200_000
    rounds: tuple[int, ...] = (1, 3, 12)

    def __post_init__(self):
        if self.symbols % BAND_SIZE or not 0 <= self.own_symbols < self.symbols - 1:
            raise ValueError(
                f"symbols must be a multiple of {BAND_SIZE} and leave some over for rare words."
            )


@dataclass(frozen=True)
class Vocabulary:
    """Common `words` and their `counts`, most frequent first. The first `own` words have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int
    symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank (-1 if it is not a common word) and symbol ID."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        data, offsets = flatten_binary_array(words)
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        affix_hashes = (
            data[first_idx].astype(np.int32) * 257
            + data[np.minimum(first_idx + 1, last_idx)]
        ) * 263 + data[last_idx]
        hash_buckets = self.own + affix_hashes % (self.symbols - 1 - self.own)
        return ranks, 1 + np.where(
            (ranks >= 0) & (ranks < self.own), ranks, hash_buckets
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` holds each training `word` with its `count`, and `documents` is also the EOS token count. `unseen` is the
    pseudo-count for an unseen word, and `masses` holds the total count per symbol.
    """

    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    unseen: float
    masses: np.ndarray
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count words and train the model on every token in the `text` column."""
    texts = docs.select(encode_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )

    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct word counts.
    count_histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    count_values, num_words = (column.to_numpy() for column in count_histogram.columns)
    max_rare_count = int(
        count_values[num_words.cumsum() > config.common_words].max(initial=0)
    )
    vocabulary = _build_vocabulary(
        counts.where(F.col("count") > max_rare_count), config
    )

    # Good-Turing estimate: unseen words have about the same total probability as words seen once.
    unseen_count = (int(num_words[count_values == 1].sum()) + 1) / (
        vocabulary.symbols - 1 - vocabulary.own
    )
    num_docs = texts.count()
    symbol_counts = _count_symbols(counts, vocabulary)
    symbol_counts[EOS_ID] = max(num_docs, 1)
    symbol_counts[vocabulary.own + 1 :] += unseen_count

    network = LogBilinear.untrained(
        symbol_counts / symbol_counts.sum(), config.context, config.width
    )
    bucket = F.pmod(F.xxhash64("text"), F.lit(sum(config.rounds)))
    round_offsets = lengths_to_offsets(config.rounds).tolist()
    for start, end in zip(round_offsets, round_offsets[1:]):
        network = _train_round(
            texts.where(bucket.between(start, end - 1)), vocabulary, network, seed=start
        )
    num_tokens = int(count_values @ num_words) + num_docs
    num_distinct_tokens = int(num_words.sum()) + bool(num_docs)
    return LanguageModel(
        counts,
        num_docs,
        num_tokens,
        num_distinct_tokens,
        unseen_count,
        symbol_counts,
        vocabulary,
        network,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 text probabilities.

    `score` comes from the model. `base_score` is a unigram baseline with add-one smoothing.
    """
    partial_scores = _score_common_words(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = stored(partial_scores, "partial-scores")
    rare_word_counts = join_parent(
        partial_scores.select("row", F.explode("rare_words").alias("word")),
        model.counts,
        "word",
    )
    rare_adjustments = rare_word_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_base_score"),
        F.sum(F.log10(F.col("count") / model.unseen)).alias("rare_score"),
    )
    log_normaliser = math.log10(model.tokens + model.distinct_tokens + 1)
    joined = partial_scores.join(rare_adjustments, "row", "left").fillna(
        0, rare_adjustments.columns
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        (
            F.col("base_score")
            + F.col("rare_base_score")
            - F.col("n_tokens") * log_normaliser
        ).alias("base_score"),
        (F.col("score") + F.col("rare_score")).alias("score"),
    )


def _count_words(batches: Batches) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return (
            totals.select(["values", "counts_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    pending: list[pa.Table] = []
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, _ = split_words(batch["text"], _LOWERCASE_TRANSLATION)
        pending.append(pa.Table.from_struct_array(words.value_counts()))
        if sum(map(len, pending)) > _WORDS_PER_FLUSH:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _build_vocabulary(
    common_word_counts: DataFrame, config: LanguageModelConfig
) -> Vocabulary:
    table = common_word_counts.where(
        F.length("word") <= _MAX_COMMON_WORD_BYTES
    ).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    num_dedicated = min(len(table), config.own_symbols)
    return Vocabulary(
        table["word"].combine_chunks(),
        table["count"].to_numpy(),
        num_dedicated,
        config.symbols,
    )


def _count_symbols(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    @F.arrow_udf("int")
    def to_symbol_ids(words: pa.Array) -> pa.Array:
        return pa.array(dedicated_vocab.look_up(words)[1], pa.int32())

    dedicated_vocab = replace(vocabulary, words=vocabulary.words[: vocabulary.own])
    totals = (
        counts.groupBy(to_symbol_ids("word").alias("symbol"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return np.bincount(
        totals["symbol"].to_numpy(), totals["count"].to_numpy(), vocabulary.symbols
    ).astype(float)


def _build_examples(
    symbols: np.ndarray, word_counts: np.ndarray, context_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context symbols and target symbol for every token, including EOS. Contexts never span texts."""
    starts = lengths_to_offsets(word_counts + 1 + context_size) + context_size
    padded = np.full(starts[-1], EOS_ID, np.int32)
    padded[concat_ranges(starts[:-1], word_counts)] = symbols
    positions = concat_ranges(starts[:-1], word_counts + 1)
    return (
        np.stack(
            [padded[positions - lag] for lag in range(1, context_size + 1)], axis=1
        ),
        padded[positions],
    )


def _train_round(
    texts: DataFrame, vocabulary: Vocabulary, network: LogBilinear, seed: int
) -> LogBilinear:
    """Train a replica of the network on each partition, then average the replicas weighted by token count."""
    dedicated_vocab = replace(vocabulary, words=vocabulary.words[: vocabulary.own])

    def train_partition(batches: Batches) -> Batches:
        replica = replace(network, state=network.state.copy())
        num_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words, word_counts = split_words(batch["text"], _LOWERCASE_TRANSLATION)
            contexts, targets = _build_examples(
                dedicated_vocab.look_up(words)[1], word_counts, replica.context
            )
            replica.train(contexts, targets, rng)
            num_tokens += len(targets)
        if num_tokens:
            blocks = np.array_split(replica.state.ravel(), _STATE_BLOCKS)
            yield pa.record_batch(
                {
                    "block": range(_STATE_BLOCKS),
                    "tokens": [num_tokens] * _STATE_BLOCKS,
                    "state": blocks,
                }
            )

    def average_states(states: DataFrame, *keys: str) -> DataFrame:
        weighted_mean = Summarizer.mean(F.col("state"), F.col("tokens").cast("double"))
        return states.groupBy(*keys).agg(
            weighted_mean.alias("state"), F.sum("tokens").alias("tokens")
        )

    # Aggregate in two stages so that no single task has to read a block from every partition's replica.
    replica_states = texts.mapInArrow(
        train_partition, "block long, tokens long, state array<float>"
    ).withColumns(
        {
            "state": array_to_vector(F.col("state")),
            "team": F.floor(F.spark_partition_id() / _COPIES_PER_AVERAGE),
        }
    )
    global_state = average_states(
        average_states(replica_states, "block", "team"), "block"
    )
    blocks = (
        global_state.withColumn("state", vector_to_array(F.col("state"), "float32"))
        .toArrow()
        .sort_by("block")
    )
    if not len(blocks):
        return network
    return replace(
        network,
        state=pc.list_flatten(blocks["state"]).to_numpy().reshape(network.state.shape),
    )


def _score_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text, treating all its `rare_words` as unseen. `base_score` is not yet normalised."""
    vocabulary = model.vocabulary
    network = model.network
    num_docs = model.documents
    log_symbol_counts = np.log10(model.masses)
    # Rare words have rank -1, which indexes the appended last entry.
    log_counts = np.log10(np.append(vocabulary.counts, model.unseen))
    log_smoothed_counts = np.log10(np.append(vocabulary.counts, 0) + 1)

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words, word_counts = split_words(batch["text"], _LOWERCASE_TRANSLATION)
            ranks, symbols = vocabulary.look_up(words)
            symbol_log_probs = network.log_probabilities(
                *_build_examples(symbols, word_counts, network.context)
            ) / math.log(10)

            row_indices = lengths_to_parent_indices(word_counts)
            is_rare = ranks < 0
            within_symbol_scores = np.bincount(
                row_indices, log_counts[ranks] - log_symbol_counts[symbols], len(batch)
            )
            rare_counts = np.bincount(row_indices[is_rare], minlength=len(batch))
            base_scores = np.bincount(
                row_indices, log_smoothed_counts[ranks], len(batch)
            ) + math.log10(num_docs + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": word_counts + 1,
                    "n_known": word_counts - rare_counts + bool(num_docs),
                    "base_score": base_scores,
                    "score": np.bincount(
                        lengths_to_parent_indices(word_counts + 1), symbol_log_probs
                    )
                    + within_symbol_scores,
                    "rare_words": build_list_array(words.filter(is_rare), rare_counts),
                }
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare_words array<binary>"
    return docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    ).mapInArrow(score_partition, schema)

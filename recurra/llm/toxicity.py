"""A toxicity classifier trained to be invariant to the identity groups a sentence mentions.

The model is a logistic regression on hashed features: words, prefixes and suffixes that are far more common in toxic
documents. A window slides over the whole text one word at a time, and the text's score is the maximum window score, in
both training and inference. Within a window, a feature counts once per distinct word that contains it, and is scaled up
if the text has too few distinct words to fill a window. Apart from that scaling, surrounding text never dilutes a
passage's score, and features that are far apart do not accumulate by chance.

Abusive text often names its target, so identity terms correlate with the label. Training therefore substitutes those
terms in the labelled sentences and penalises any change in score (counterfactual logit pairing; Garg et al., 2019).

Edge cases: null or empty text has no features and gets the lowest score. Each row is scored on its text alone,
regardless of id, so duplicate rows get the same score. Null labels and ids are ignored in training, and a document with
conflicting labels counts as toxic. Without toxic examples, no rows are dropped. Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.arrays import (
    SPACE,
    Batches,
    SubstringHasher,
    split_batches_by_bytes,
    iter_bounded_slices,
    flatten_binary_array,
    build_list_array,
    lengths_to_parent_indices,
    run_start_mask,
    split_words,
)
from recurra.llm.identity_terms import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    build_term_substitutions,
)
from recurra.llm.optimize import minimize, sigmoid
from recurra.llm.tables import bounded_sample, stored, encode_utf8

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 256

# Training stops once no example has a window whose logit exceeds its fitted windows' by more than this.
_LOGIT_TOLERANCE = 0.05
# Windows are ranked in fixed point with this unit, so rounding error in the cumulative sum can't leak between texts.
_WEIGHT_UNIT = 2.0**-32
_BATCH_BYTES = 1 << 20
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SUFFIX_BYTES = (5,)
_ASCII_WORD_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–—"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    `max_documents` caps both the number of labelled documents and the number of distinct counterfactual changes (the
    most common are kept). Of the features at least `min_lift` times as common in toxic documents, the `max_cues` most
    informative are selected. `sparsity` is the L1 penalty on the weights, and `fairness` is the penalty on a
    counterfactual's squared logit difference.
    """

    max_documents: int = 30_000
    max_cues: int = 2048
    min_lift: float = 5.0
    sparsity: float = 0.3
    fairness: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes (`cues`), their weights, and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that the text is toxic, based on its highest-scoring window."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.intercept)
            for start, end in iter_bounded_slices(
                flatten_binary_array(texts)[1], _BATCH_BYTES
            ):
                rows, feature_indices, scales = _get_top_window_features(
                    texts[start:end], self.cues, self.weights
                )
                logits[start:end] += scales * np.bincount(
                    rows, self.weights[feature_indices], end - start
                )
            return pa.array(sigmoid(logits))

        return probability(encode_utf8(F.make_valid_utf8(text)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1). Duplicate texts count once."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = F.broadcast(bounded_sample(doc_labels, "doc_id", config.max_documents))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = stored(
        labelled.select(
            encode_utf8(F.make_valid_utf8("text")).alias("text"), "toxic"
        ).distinct(),
        "labelled",
    )

    vocabulary, log_lift = _select_features(examples, config)
    changes = _collect_counterfactual_changes(examples, vocabulary, config)
    weights, intercept = _fit_on_windows(
        examples, vocabulary, changes, log_lift, config
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below the threshold, preserving all columns."""
    return docs.where(model.score("text") < threshold)


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's row index and word id, in order, plus the word, prefix and suffix hashes per word id."""
    words, counts = split_words(texts, _ASCII_WORD_TRANSLATION)
    encoded = words.dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), _UNICODE_PUNCTUATION
    )
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise("<", normalized, ">", "")
    )
    starts, ends = offsets[:-1], offsets[1:]
    spans = [
        (starts, ends),
        *((starts, np.minimum(starts + size + 1, ends)) for size in _PREFIX_BYTES),
        *((np.maximum(ends - size - 1, starts), ends) for size in _SUFFIX_BYTES),
    ]
    hashes = SubstringHasher().between(data, *np.stack(spans, axis=-1)).view(np.int64)
    return lengths_to_parent_indices(counts), encoded.indices.to_numpy(), hashes


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | columns, axis=None)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _length_norm(distinct_word_counts: np.ndarray) -> np.ndarray:
    """Return the feature scale, which decays with the square root of the distinct word count up to the window size."""
    return np.sqrt(150 / (np.minimum(distinct_word_counts, WINDOW_WORDS) + 20))


def _lookup_feature_indices(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each hash's index in the vocabulary, or -1 if it is absent."""
    return (
        pc.index_in(hashes.ravel(), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )


def _get_row_features(
    rows: np.ndarray, word_ids: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row and feature indices of every vocabulary feature in each row's distinct words."""
    rows, word_ids = _distinct_pairs(rows, word_ids)
    matches = feature_indices[word_ids]
    return np.divmod(np.sort((rows[:, None] << 32 | matches)[matches >= 0]), 1 << 32)


def _get_top_window_features(
    texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return `_get_row_features` for each text's highest-scoring window, followed by each text's scale.

    Weights are non-negative, so only windows that start at a word with a vocabulary feature need to be compared.
    """
    rows, word_ids, hashes = _extract_word_features(texts)
    scales = _length_norm(
        np.bincount(_distinct_pairs(rows, word_ids)[0], minlength=len(texts))
    )
    feature_indices = _lookup_feature_indices(hashes, vocabulary)
    positions = np.flatnonzero((feature_indices >= 0).any(axis=1)[word_ids])
    rows = rows[positions]
    word_ids = word_ids[positions]
    # Offset consecutive texts by one window length so that no window spans two texts.
    positions += rows * WINDOW_WORDS

    # A token contributes from the first window containing it but no earlier occurrence, through the window it starts.
    first_window = np.searchsorted(positions, positions - WINDOW_WORDS, "right")
    by_word = np.argsort(word_ids, kind="stable")
    repeats = np.flatnonzero(~run_start_mask(word_ids[by_word]))
    np.maximum.at(first_window, by_word[repeats], by_word[repeats - 1] + 1)
    token_weights = (
        np.append(weights / _WEIGHT_UNIT, 0)
        .astype(np.int64)[feature_indices]
        .sum(axis=1)[word_ids]
    )
    deltas = np.append(0, -token_weights)
    np.add.at(deltas, first_window, token_weights)

    top_windows = np.lexsort((-np.cumsum(deltas[:-1]), rows))[run_start_mask(rows)]
    offsets = positions - positions[top_windows][np.cumsum(run_start_mask(rows)) - 1]
    in_window = (offsets >= 0) & (offsets < WINDOW_WORDS)
    return (
        *_get_row_features(rows[in_window], word_ids[in_window], feature_indices),
        scales,
    )


def _build_feature_array(
    rows: np.ndarray, feature_indices: np.ndarray, num_rows: int
) -> pa.Array:
    return build_list_array(
        feature_indices.astype(np.int32), np.bincount(rows, minlength=num_rows)
    )


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the features most associated with toxic documents, and the log lift of each."""

    def count_features(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            rows, word_ids, hashes = _extract_word_features(batch["text"])
            rows, word_ids = _distinct_pairs(rows, word_ids)
            features, feature_indices = np.unique(hashes, return_inverse=True)
            rows, feature_indices = _distinct_pairs(
                rows[:, None], feature_indices.reshape(hashes.shape)[word_ids]
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = [
                np.bincount(feature_indices[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([features, *counts], ["feature", "toxic", "clean"])

    toxic_count, total_count = examples.agg(F.count_if("toxic"), F.count("*")).first()
    prior_odds = (toxic_count + 1) / (total_count - toxic_count + 1)
    counts = examples.mapInArrow(
        count_features, "feature long, toxic long, clean long"
    ).groupBy("feature")
    lift = (F.sum("toxic") + prior_odds) / (F.sum("clean") + 1) / prior_odds
    features = counts.agg(F.sum("toxic").alias("toxic"), lift.alias("lift"))
    candidates = features.where(
        (F.col("toxic") > 1) & (F.col("lift") >= config.min_lift)
    )
    top_features = candidates.orderBy(
        F.desc(F.col("toxic") * F.log("lift")), "feature"
    ).limit(config.max_cues)
    selected = top_features.toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), np.log(selected["lift"].to_numpy())


def _collect_top_windows(
    examples: DataFrame, vocabulary: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Collect each example's label, scale and top-window features, in an order independent of partitioning."""

    def find_top_windows(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            rows, feature_indices, scales = _get_top_window_features(
                batch["text"], vocabulary, weights
            )
            features = _build_feature_array(rows, feature_indices, len(batch))
            yield pa.record_batch(
                {
                    "order": batch["order"],
                    "toxic": batch["toxic"],
                    "cues": features,
                    "scale": scales,
                }
            )

    with_sort_key = examples.withColumn("order", F.xxhash64("text", "toxic"))
    top_windows = with_sort_key.mapInArrow(
        find_top_windows, "order long, toxic boolean, cues array<int>, scale double"
    )
    return top_windows.toArrow().sort_by("order")


def _collect_counterfactual_changes(
    examples: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Collect the features `lost` and `gained` by substituting identity terms, with each change's total `weight`."""
    substitutions = build_term_substitutions(config.identity_terms)

    def get_exclusive_features(
        pairs: list[tuple[set[str], ...]], side: int
    ) -> pa.Array:
        words = [" ".join(sorted(pair[side] - pair[1 - side])) for pair in pairs]
        rows, word_ids, hashes = _extract_word_features(pa.array(words, pa.binary()))
        return _build_feature_array(
            *_get_row_features(
                rows, word_ids, _lookup_feature_indices(hashes, vocabulary)
            ),
            len(words),
        )

    def diff_counterfactuals(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            texts = batch["text"].cast(pa.string()).to_pylist()
            if pairs := [
                tuple(map(set, pair))
                for text in texts
                for pair in generate_counterfactuals(text, substitutions)
            ]:
                lost = get_exclusive_features(pairs, 0)
                gained = get_exclusive_features(pairs, 1)
                scales = _length_norm(
                    np.array([len(original) for original, _ in pairs])
                )
                yield pa.record_batch({"lost": lost, "gained": gained, "scale": scales})

    changes = examples.mapInArrow(
        diff_counterfactuals, "lost array<int>, gained array<int>, scale double"
    ).where("lost <> gained")
    weighted = changes.groupBy("lost", "gained").agg(
        F.round(F.sum(F.col("scale") ** 2), 3).alias("weight")
    )
    return (
        weighted.orderBy(F.desc("weight"), "lost", "gained")
        .limit(config.max_documents)
        .toArrow()
    )


class _SparseBinaryMatrix:
    """A sparse matrix of ones, built from a list of column indices per row."""

    def __init__(self, column_indices: pa.Array | pa.ChunkedArray, width: int):
        self._rows = lengths_to_parent_indices(
            pc.list_value_length(column_indices).to_numpy()
        )
        self._columns = pc.list_flatten(column_indices).to_numpy()
        self._height = len(column_indices)
        self._width = width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, errors[self._rows], self._width)


def _fit_on_windows(
    examples: DataFrame,
    vocabulary: np.ndarray,
    changes: pa.Table,
    log_lift: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Alternate between fitting the weights and adding higher-scoring windows, until no such windows remain.

    Each pass collects one window per example to the driver, regardless of text length.
    """
    documents = _collect_top_windows(examples, vocabulary, log_lift)
    features = documents["cues"].combine_chunks()
    rows = np.arange(len(documents))
    while True:
        windows = _SparseBinaryMatrix(features, len(vocabulary))
        weights, intercept = _fit_weights(
            documents, windows, rows, changes, log_lift, config
        )
        scores = windows.times(weights)
        candidates = _collect_top_windows(examples, vocabulary, weights)[
            "cues"
        ].combine_chunks()
        gains = (
            _SparseBinaryMatrix(candidates, len(vocabulary)).times(weights)
            - scores[_argmax_per_row(scores, rows)]
        )
        improved_rows = np.flatnonzero(
            np.array(documents["scale"]) * gains > _LOGIT_TOLERANCE
        )
        if not len(improved_rows):
            return weights, intercept
        rows = np.append(rows, improved_rows)
        order = np.argsort(rows, kind="stable")
        features = pa.concat_arrays([features, candidates.take(improved_rows)]).take(
            order
        )
        rows = rows[order]


def _argmax_per_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run of equal `rows`, which must be consecutive from 0."""
    max_indices = np.flatnonzero(
        values
        == np.maximum.reduceat(values, np.flatnonzero(run_start_mask(rows)))[rows]
    )
    return max_indices[run_start_mask(rows[max_indices])]


def _fit_weights(
    documents: pa.Table,
    windows: _SparseBinaryMatrix,
    rows: np.ndarray,
    changes: pa.Table,
    log_lift: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the log loss of each example's top window plus the L1 and fairness penalties.

    The L1 penalty is lower for features with higher lift. `rows` maps each window to its example.
    """
    lost, gained = (
        _SparseBinaryMatrix(column, len(log_lift)) for column in changes.columns[:2]
    )
    labels, scales, change_weights = map(
        np.array, (documents["toxic"], documents["scale"], changes["weight"])
    )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        intercept = parameters[-1]
        scores = windows.times(weights)
        top_windows = _argmax_per_row(scores, rows)
        errors = sigmoid(scales * scores[top_windows] + intercept) - labels
        window_grad = np.bincount(top_windows, scales * errors, len(rows))
        pair_grad = (
            2
            * config.fairness
            * change_weights
            * (lost.times(weights) - gained.times(weights))
        )
        weight_grad = (
            windows.transposed_times(window_grad)
            + lost.transposed_times(pair_grad)
            - gained.transposed_times(pair_grad)
        )
        # Add one non-toxic pseudo-example with no features so that a model fit on no data doesn't reject everything.
        return np.append(
            weight_grad + config.sparsity / log_lift, errors.sum() + sigmoid(intercept)
        )

    lower_bounds = np.append(np.zeros(len(log_lift)), -np.inf)
    parameters = minimize(
        gradient, len(lower_bounds), steps=1000, rate=0.2, floor=lower_bounds
    )
    return parameters[:-1], float(parameters[-1])

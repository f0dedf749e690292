"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

Each context symbol's embedding is multiplied by a position-specific matrix, and the results are summed into a predicted
vector. A symbol's score is the dot product of that vector with its target embedding. Training only discriminates the
true symbol from a few noise samples drawn by frequency. Scoring normalises exactly with a two-level hierarchical
softmax: first over bands (equal-sized ranges of consecutive symbols), then over the symbols within a band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from recurra.llm.arrays import lengths_to_offsets
from recurra.llm.optimize import sigmoid

BAND_SIZE = 128

_TOKENS_PER_STEP = 4096
_NOISE_GROUP_SIZE = 32
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. Row 0 of `state` holds the weights, and row 1 their Adagrad sums of squared gradients."""

    frequencies: np.ndarray
    context: int
    width: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, width: int
    ) -> LogBilinear:
        """Initialise a model that predicts `frequencies` for any context.

        The length of `frequencies` must be a multiple of `BAND_SIZE`.
        """
        num_params = sum(
            rows * columns
            for rows, columns in _parameter_shapes(len(frequencies), context, width)
        )
        model = cls(
            frequencies,
            context,
            width,
            np.stack([np.zeros(num_params), np.full(num_params, 0.1)]).astype(
                np.float32
            ),
        )
        embeddings, position_weights, _, _ = model._tables(model.state[0])
        embeddings[:] = np.random.default_rng(0).normal(0, 0.2, embeddings.shape)
        position_weights[:] = np.tile(np.eye(width), (context, 1)) / context
        return model

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled (context, target) examples, updating `state` in place."""
        weights, squared_grad_sums = self.state
        embeddings, position_weights, symbol_table, band_table = self._tables(weights)
        gradient = np.empty_like(weights)
        embedding_grads, position_grads, symbol_grads, band_grads = self._tables(
            gradient
        )

        # Pad the last group with tokens from the start so that no token is dropped.
        num_groups = -(-len(targets) // _NOISE_GROUP_SIZE)
        order = np.resize(
            rng.permutation(len(targets)), (num_groups, _NOISE_GROUP_SIZE)
        )
        noise_samples = np.repeat(
            np.arange(len(symbol_table)),
            rng.multinomial(num_groups * _NOISE_SAMPLES, self.frequencies),
        )
        noise_by_group = rng.permutation(noise_samples).reshape(
            num_groups, _NOISE_SAMPLES
        )
        num_steps = -(-order.size // _TOKENS_PER_STEP)
        for batch_indices, noise in zip(
            np.array_split(order, num_steps), np.array_split(noise_by_group, num_steps)
        ):
            batch_contexts = contexts.take(batch_indices.ravel(), axis=0)
            batch_targets = targets[batch_indices]
            inputs, predicted = self._predict(batch_contexts)
            predicted = predicted.reshape(*batch_indices.shape, -1)
            predicted_grads = _nce_gradients(
                predicted, batch_targets, noise, symbol_table, symbol_grads
            )
            predicted_grads += _nce_gradients(
                predicted,
                batch_targets // BAND_SIZE,
                noise // BAND_SIZE,
                band_table,
                band_grads,
            )

            predicted_grads = predicted_grads.reshape(batch_indices.size, -1)[:, :-1]
            position_grads[:] = inputs.T @ predicted_grads
            _sum_rows_by_index(
                batch_contexts.ravel(),
                (predicted_grads @ position_weights.T).reshape(-1, self.width),
                embedding_grads,
            )
            squared_grad_sums += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalised over all symbols."""
        _, _, symbol_table, band_table = self._tables(self.state[0])
        frequencies_by_band = self.frequencies.reshape(-1, BAND_SIZE)
        bands = (targets // BAND_SIZE).astype(np.uint16)
        order = np.argsort(bands, kind="stable")
        band_offsets = lengths_to_offsets(np.bincount(bands))
        log_probs = np.empty(len(targets))
        for band, (start, end) in enumerate(zip(band_offsets, band_offsets[1:])):
            symbol_embeddings = symbol_table[band * BAND_SIZE : (band + 1) * BAND_SIZE]
            for batch_start in range(start, end, 1024):
                batch_indices = order[batch_start : min(batch_start + 1024, end)]
                _, predicted = self._predict(contexts.take(batch_indices, axis=0))
                band_log_probs = _log_softmax(
                    predicted, band_table, frequencies_by_band.sum(axis=1), band
                )
                log_probs[batch_indices] = band_log_probs + _log_softmax(
                    predicted,
                    symbol_embeddings,
                    frequencies_by_band[band],
                    targets[batch_indices] % BAND_SIZE,
                )
        return log_probs

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors, with a trailing 1 for the bias term."""
        embeddings, position_weights, _, _ = self._tables(self.state[0])
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.width + 1), np.float32)
        np.matmul(inputs, position_weights, out=predicted[:, :-1])
        return inputs, predicted

    def _tables(self, flat_params: np.ndarray) -> list[np.ndarray]:
        shapes = _parameter_shapes(len(self.frequencies), self.context, self.width)
        offsets = lengths_to_offsets([rows * columns for rows, columns in shapes])
        return [
            flat_params[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        ]


def _parameter_shapes(
    num_symbols: int, context: int, width: int
) -> list[tuple[int, int]]:
    """Return the shapes of the context embeddings, position matrices, and symbol and band target embeddings."""
    return [
        (num_symbols, width),
        (context * width, width),
        (num_symbols, width + 1),
        (num_symbols // BAND_SIZE, width + 1),
    ]


def _nce_gradients(
    predicted: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
    table: np.ndarray,
    table_grads: np.ndarray,
) -> np.ndarray:
    """Return the NCE loss gradients for `predicted`, and write those for `table` into `table_grads`.

    Scores are relative to the target's frequency, so the frequency cancels out of the odds against the noise.
    """
    target_embeddings = table.take(targets, axis=0)
    noise_embeddings = table.take(noise, axis=0)
    log_num_noise = np.float32(np.log(_NOISE_SAMPLES))
    target_errors = (
        sigmoid(np.einsum("gtw,gtw->gt", predicted, target_embeddings) - log_num_noise)[
            ..., None
        ]
        - 1
    )
    noise_errors = sigmoid(predicted @ noise_embeddings.mT - log_num_noise)

    row_grads = np.concatenate(
        [target_errors * predicted, noise_errors.mT @ predicted], axis=1
    )
    _sum_rows_by_index(
        np.hstack([targets, noise]).ravel(),
        row_grads.reshape(-1, table.shape[1]),
        table_grads,
    )
    return target_errors * target_embeddings + noise_errors @ noise_embeddings


def _sum_rows_by_index(indices: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    indices = indices.astype(np.intp)
    for column, values in enumerate(rows.T):
        out[:, column] = np.bincount(indices, values, len(out))


def _log_softmax(
    predicted: np.ndarray,
    table: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    table_with_priors = table.copy()
    table_with_priors[:, -1] += np.log(priors)
    logits = table_with_priors @ predicted.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(predicted))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

"""A linear-chain conditional random field (Lafferty et al., 2001) that labels blocks as main content or boilerplate.

A label sequence's score is the sum of its main-content blocks' feature weights and a transition weight per pair of
adjacent labels. Transition weights depend on whether the blocks share a parent element, so labels propagate further
among siblings.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from math import fsum

import numpy as np

from recurra.llm.arrays import lengths_to_parent_indices, concat_ranges
from recurra.llm.html_blocks import Block
from recurra.llm.optimize import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: `weights` keyed by feature name, and `transitions` indexed by `[continues][previous label][label]`."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to boilerplate."""
        best_scores, backpointers = (0.0, 0.0), []
        for block in blocks:
            from_other, from_main = (
                self.transitions[block.continues] if backpointers else ((0, 0), (0, 0))
            )
            to_other = best_scores[0] + from_other[0], best_scores[1] + from_main[0]
            to_main = best_scores[0] + from_other[1], best_scores[1] + from_main[1]
            backpointers.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            best_scores = max(to_other), max(to_main) + fsum(
                map(self.weights.get, block.features, repeat(0.0))
            )

        label = best_scores[1] > best_scores[0]
        labels = []
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


def fit_crf(
    pages: Sequence[Sequence[tuple[Block, bool]]],
    l2_penalty: float = 0.2,
    num_steps: int = 150,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood. Features that occur on only one page are dropped."""
    page_counts = Counter(
        feature
        for page in pages
        for feature in set().union(*(block.features for block, _ in page))
    )
    feature_index = {
        name: index
        for index, name in enumerate(
            sorted(name for name in page_counts if page_counts[name] > 1)
        )
    }
    blocks = [block for page in pages for block, _ in page]
    block_features = [
        sorted(feature_index[name] for name in block.features if name in feature_index)
        for block in blocks
    ]
    rows = lengths_to_parent_indices([len(row) for row in block_features])
    columns = np.array([index for row in block_features for index in row], int)

    labels = np.array([label for page in pages for _, label in page], int)
    continues = np.array([block.continues for block in blocks], int)
    positions = concat_ranges(0, np.array([len(page) for page in pages], int))
    indices_by_position = np.split(
        np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()
    )[1:-1]
    non_initial = np.flatnonzero(positions)
    observed_counts = np.zeros((2, 2, 2))
    np.add.at(
        observed_counts,
        (continues[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        transitions = parameters[:8].reshape(2, 2, 2)
        weights = parameters[8:]
        emissions = np.bincount(rows, weights[columns], len(blocks))
        marginals = _pairwise_marginals(
            emissions,
            transitions[continues] * (positions > 0)[:, None, None],
            indices_by_position,
        )
        expected_counts = np.stack(
            [
                marginals[non_initial[continues[non_initial] == is_sibling]].sum(axis=0)
                for is_sibling in (0, 1)
            ]
        )
        residuals = marginals[:, :, 1].sum(axis=1) - labels
        nll_gradient = np.append(
            expected_counts - observed_counts,
            np.bincount(columns, residuals[rows], len(feature_index)),
        )
        return nll_gradient + l2_penalty * parameters

    parameters = minimize(compute_gradient, 8 + len(feature_index), num_steps, rate=0.4)
    return LinearChainCRF(
        dict(zip(feature_index, parameters[8:].tolist())),
        parameters[:8].reshape(2, 2, 2).tolist(),
    )


def _pairwise_marginals(
    emissions: np.ndarray,
    transitions: np.ndarray,
    indices_by_position: list[np.ndarray],
) -> np.ndarray:
    """Run forward-backward on all pages at once and return each block's `[previous label][label]` marginals."""
    potentials = transitions + emissions[:, None, None] * [0, 1]
    log_alpha, log_beta = np.zeros((2, len(emissions), 2))
    for indices in indices_by_position:
        log_alpha[indices] = np.logaddexp.reduce(
            log_alpha[indices - 1, :, None] + potentials[indices - 1], axis=1
        )
    for indices in reversed(indices_by_position):
        log_beta[indices - 1] = np.logaddexp.reduce(
            potentials[indices] + log_beta[indices, None, :], axis=2
        )
    scores = log_alpha[:, :, None] + potentials + log_beta[:, None, :]
    exp_scores = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    return exp_scores / exp_scores.sum(axis=(1, 2), keepdims=True)

"""Full-batch optimisation for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    steps: int,
    rate: float,
    floor: np.ndarray | None = None,
) -> np.ndarray:
    """Run Adam from zero weights with linear learning rate decay, clipping the weights to the lower bound `floor`."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        weights -= rate * (1 - step / steps) * direction
        if floor is not None:
            np.maximum(weights, floor, out=weights)
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

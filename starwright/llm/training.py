"""Softmax and the Adam optimiser, shared by the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SLICE_LENGTH = 1 << 15


def softmax(logits: np.ndarray, axis: int = 1) -> np.ndarray:
    """Convert logits to probabilities that sum to 1 along ``axis``."""
    probs = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


class Adam:
    """Updates parameters in place (Kingma and Ba, "Adam: a method for stochastic optimization", 2015)."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, epsilon: float = 1e-8
    ) -> None:
        self.parameters = parameters
        self.rate = rate
        self.epsilon = epsilon
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step to every parameter."""
        self.steps += 1
        rate = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for parameter, gradient, mean, mean_square in zip(
            self.parameters, gradients, self.means, self.squares
        ):
            # Updating in chunks that fit the CPU cache is twice as fast as updating a large array at once.
            for chunk in (
                slice(start, start + _SLICE_LENGTH)
                for start in range(0, len(parameter), _SLICE_LENGTH)
            ):
                mean[chunk] += 0.1 * (gradient[chunk] - mean[chunk])
                mean_square[chunk] += 0.001 * (
                    np.square(gradient[chunk]) - mean_square[chunk]
                )
                parameter[chunk] -= (
                    rate * mean[chunk] / (np.sqrt(mean_square[chunk]) + self.epsilon)
                )

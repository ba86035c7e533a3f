"""A feed-forward network that predicts a token from its left and right context."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from starwright.llm.ragged import lengths_to_offsets, parent_indices
from starwright.llm.training import softmax


class WindowNetwork:
    """Embeds ``radius`` tokens on each side, applies one hidden layer, and predicts the centre token.

    The softmax is exact but factored: it predicts a token class, then the token within that class, at
    about the square root of the cost of a full softmax (Goodman, "Classes for fast maximum entropy
    training", 2001). Token ids are ordered by descending frequency, and the next unused id pads text
    boundaries. The untrained network equals the unigram model of ``frequencies``. All weights are
    views of the flat array ``parameters``.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        radius: int = 2,
        width: int = 16,
        hidden: int = 32,
    ) -> None:
        vocab_size = len(frequencies)
        mass = np.cumsum(np.sqrt(frequencies))
        class_starts = np.searchsorted(
            mass,
            np.linspace(0, mass[-1], math.isqrt(vocab_size) // 2 + 1, endpoint=False),
        )
        self.class_bounds = np.union1d(class_starts, [vocab_size])
        self.class_of = parent_indices(np.diff(self.class_bounds)).astype(np.uint16)
        self.reach, self.edge, num_classes = (
            radius,
            vocab_size,
            len(self.class_bounds) - 1,
        )
        # The hidden layer has a constant last unit, so the last column of an output layer is its bias.
        self.shapes = [
            (vocab_size + 1, width),
            (2 * radius * width, hidden),
            (num_classes, hidden + 1),
            (vocab_size, hidden + 1),
        ]
        self.parameters = np.zeros(sum(map(math.prod, self.shapes)), np.float32)

        rng = np.random.default_rng(0)
        embeddings, hidden_weights, class_weights, token_weights = self._views(
            self.parameters
        )
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        class_totals = np.bincount(self.class_of, frequencies)
        class_weights[:, -1] = np.log(class_totals / class_totals.sum())
        token_weights[:, -1] = np.log(frequencies / class_totals[self.class_of])

    def pad(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad texts of the given ``lengths`` on both sides; return the stream and the token positions."""
        positions = np.arange(len(tokens)) + self.reach * (parent_indices(lengths) + 1)
        stream = np.full(len(tokens) + self.reach * (len(lengths) + 1), self.edge)
        stream[positions] = tokens
        return stream, positions

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given its context."""
        order = self._by_class(stream, positions)
        *_, hidden = self._encode(stream, positions[order])
        log_probs = np.zeros(len(positions))
        for rows, weights, targets in self._choices(
            self.parameters, stream[positions[order]]
        ):
            logits = weights @ hidden[rows].T
            logits -= logits.max(axis=0)
            log_probs[rows] += logits[targets, np.arange(len(targets))] - np.log(
                np.exp(logits).sum(axis=0)
            )
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result

    def gradient(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over ``positions``."""
        positions = positions[self._by_class(stream, positions)]
        context, inputs, hidden = self._encode(stream, positions)
        gradient = np.zeros_like(self.parameters)
        hidden_grad = np.zeros_like(hidden)
        heads = (
            self._choices(flat, stream[positions])
            for flat in (self.parameters, gradient)
        )
        for (rows, weights, targets), (_, weights_grad, _) in zip(*heads):
            logits_grad = softmax(weights @ hidden[rows].T, axis=0)
            logits_grad[targets, np.arange(len(targets))] -= 1
            weights_grad += logits_grad @ hidden[rows]
            hidden_grad[rows] += logits_grad.T @ weights

        hidden_grad = (hidden_grad * (1 - np.square(hidden)))[:, :-1]
        (embeddings, hidden_weights, *_), layer_grads = self._views(
            self.parameters
        ), self._views(gradient)
        layer_grads[1] += inputs.T @ hidden_grad
        flat_indices = context[:, :, None] * embeddings.shape[1] + np.arange(
            embeddings.shape[1]
        )
        np.add.at(
            layer_grads[0].ravel(),
            flat_indices.ravel(),
            (hidden_grad @ hidden_weights.T).ravel(),
        )
        return gradient

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        offsets = lengths_to_offsets([math.prod(shape) for shape in self.shapes])
        return [
            flat[start:end].reshape(shape)
            for shape, (start, end) in zip(self.shapes, pairwise(offsets))
        ]

    def _by_class(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.argsort(self.class_of[stream[positions]], kind="stable")

    def _encode(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context tokens (excluding the centre), their embeddings, and the hidden activations."""
        embeddings, hidden_weights, *_ = self._views(self.parameters)
        context = stream[
            positions[:, None]
            + np.setdiff1d(np.arange(-self.reach, self.reach + 1), [0])
        ]
        inputs = embeddings.take(context, axis=0).reshape(
            len(positions), len(hidden_weights)
        )
        hidden = np.ones((len(positions), hidden_weights.shape[1] + 1), inputs.dtype)
        hidden[:, :-1] = np.tanh(inputs @ hidden_weights)
        return context, inputs, hidden

    def _choices(
        self, flat: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the rows, weights and target indices of each softmax. ``targets`` must be sorted by class."""
        *_, class_weights, token_weights = self._views(flat)
        classes = self.class_of[targets]
        yield slice(None), class_weights, classes
        row_offsets = np.searchsorted(classes, np.arange(len(self.class_bounds)))
        for (row_start, row_end), (token_start, token_end) in zip(
            pairwise(row_offsets), pairwise(self.class_bounds)
        ):
            if row_end > row_start and token_end - token_start > 1:
                yield slice(row_start, row_end), token_weights[
                    token_start:token_end
                ], targets[row_start:row_end] - token_start

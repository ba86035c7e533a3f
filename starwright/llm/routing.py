"""Learn a partitioning of a vector space from a sample.

Based on Dong et al., "Learning space partitions for nearest neighbor search" (2020): split the sample's
k-NN graph into balanced partitions, then train a small network to route any vector to them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starwright.llm.ragged import positions_in_runs
from starwright.llm.training import Adam, softmax

GRAPH_DEGREE = 10

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_SIZE = 256


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors and return them as float32. Zero vectors stay zero."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)


class Router(NamedTuple):
    """A network with one hidden layer that predicts which partitions contain a vector's neighbours."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_biases: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits with one row per vector and one column per partition; higher means more probable."""
        return (
            self.hidden(directions(vectors)) @ self.output_weights + self.output_biases
        )

    def hidden(self, points: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations for unit vectors."""
        return np.maximum(points @ self.hidden_weights + self.hidden_biases, 0)


def train_router(sample: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Partition the sample and fit a router to predict the partitions of each point and its neighbours."""
    rng = np.random.default_rng(seed)
    points = directions(sample)
    graph = build_knn_graph(points)
    labels = partition_graph(points, graph, n_partitions, rng)
    targets = _count_neighbour_votes(graph, labels, n_partitions) / (2 * graph.shape[1])
    targets[np.arange(len(points)), labels] += 0.5

    router = Router(
        rng.normal(0, 1, (points.shape[1], _HIDDEN_UNITS)).astype(np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, n_partitions), np.float32),
        np.zeros(n_partitions, np.float32),
    )
    optimiser = Adam(router, rate=0.01)
    for batch in rng.integers(len(points), size=(_TRAINING_STEPS, _BATCH_SIZE)):
        hidden = router.hidden(points[batch])
        error = (
            softmax(hidden @ router.output_weights + router.output_biases)
            - targets[batch]
        )
        hidden_error = error @ router.output_weights.T * (hidden > 0)
        optimiser.step(
            [
                points[batch].T @ hidden_error,
                hidden_error.sum(0),
                hidden.T @ error,
                error.sum(0),
            ]
        )
        optimiser.rate *= 0.995
    return router


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the nearest neighbour indices of each unit vector, including itself or a duplicate of it."""
    degree = min(GRAPH_DEGREE + 1, len(points))
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _BATCH_SIZE):
        scores = points[start : start + _BATCH_SIZE] @ points.T
        graph[start : start + _BATCH_SIZE] = scores.argpartition(-degree, axis=1)[
            :, -degree:
        ]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the graph into partitions at most 5% above the mean size, keeping the edge cut small.

    Initialize with balanced k-means, then run label propagation under the same size limit to move points
    to the partition most of their edges lead to. Each pass updates a random half, so pairs do not swap.
    """
    capacity = -(-len(points) * 21 // (n_partitions * 20))
    centroids = points[rng.choice(len(points), n_partitions, replace=False)]
    for _ in range(5):
        similarities = points @ centroids.T
        labels = _assign_with_capacity(similarities, capacity)
        centroids = directions(
            np.array(
                [
                    points[labels == label].sum(axis=0, dtype=float)
                    for label in range(n_partitions)
                ]
            )
        )
    for _ in range(8):
        votes = _count_neighbour_votes(graph, labels, n_partitions) + similarities / 2
        np.add.at(votes, (graph, labels[:, None]), 1)
        frozen = np.flatnonzero(rng.random(len(points)) < 0.5)
        votes[frozen, labels[frozen]] = votes[frozen].max(axis=1, initial=0) + 0.01
        labels = _assign_with_capacity(votes, capacity)
    return labels


def _count_neighbour_votes(
    graph: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Count each point's neighbours by partition."""
    votes = np.zeros((len(graph), n_partitions), np.float32)
    np.add.at(votes, (np.arange(len(graph))[:, None], labels[graph]), 1)
    return votes


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each point to its best partition with free capacity. Higher-scoring points take priority."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(free_slots > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, choices], choices))
        accepted = order[positions_in_runs(choices[order]) < free_slots[choices[order]]]
        labels[unassigned[accepted]] = choices[accepted]
        free_slots -= np.bincount(choices[accepted], minlength=len(free_slots))
    return labels

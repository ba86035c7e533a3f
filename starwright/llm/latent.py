"""Latent semantic analysis of overlapping passages: TF-IDF vectors and their randomised SVD."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starwright.llm.ragged import lengths_to_offsets, parent_indices, ranges
from starwright.llm.tasks import (
    Batches,
    coalesce_partitions,
    share,
    sum_over_partitions,
    iter_text_batches,
    valid_utf8_text,
)
from starwright.llm.words import plain_words

# Number of hash buckets for terms. Term 0 is reserved for padding and has zero weight.
NUM_TERMS = 1 << 16
STRIDE = 16

_OVERSAMPLING = 8
_BLOCKS_IN_CACHE = 512


class Passages:
    """Sliding-window passages over a batch of texts, each ``2 * stride`` words long with 50% overlap.

    Passages are the rows of a sparse term-count matrix, stored as blocks of ``stride`` terms so that
    a matrix product reads each word only once.
    """

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, stride: int = STRIDE
    ) -> None:
        block_counts = np.where(counts > 0, np.maximum(-(-counts // stride), 2), 0)
        offsets = lengths_to_offsets(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        self.blocks = np.zeros((offsets[-1], stride), np.uint16)
        self.blocks.ravel()[ranges(offsets[:-1] * stride, counts)] = np.maximum(
            hashes.astype(np.uint16), 1
        )
        self.first_blocks = ranges(offsets[:-1], passage_counts)
        self.texts = parent_indices(passage_counts)
        self.first_words = ranges(0, passage_counts) * stride
        halves = [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        # One column per passage, sorted so that repeated terms are adjacent.
        self.terms = np.ascontiguousarray(
            np.sort(np.hstack(halves, dtype=np.int32), axis=1).T
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        squared_idf = np.square(idf)
        squared_norms = np.zeros(len(self.texts), np.float32)
        repeats = np.zeros(len(self.texts), np.float32)
        prev_terms = -1
        for terms in self.terms:
            repeats = (repeats + 1) * (terms == prev_terms)
            prev_terms = terms
            squared_norms += squared_idf[terms] * (2 * repeats + 1)
        return np.sqrt(squared_norms)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the term-count matrix by ``matrix``, which has one row per term."""
        block_sums = np.empty((len(self.blocks), matrix.shape[1]), np.float32)
        for start in range(0, len(block_sums), _BLOCKS_IN_CACHE):
            block_slice = slice(start, start + _BLOCKS_IN_CACHE)
            matrix.take(self.blocks[block_slice].T, axis=0).sum(
                axis=0, out=block_sums[block_slice]
            )
        return block_sums[self.first_blocks] + block_sums[self.first_blocks + 1]

    def add_to_terms(self, matrix: np.ndarray, totals: np.ndarray) -> None:
        """Add each passage's row of ``matrix`` to the ``totals`` column of each of its terms, in place."""
        block_sums = np.zeros((len(self.blocks), matrix.shape[1]), np.float32)
        block_sums[self.first_blocks] = matrix
        block_sums[self.first_blocks + 1] += matrix
        terms = self.blocks.T.astype(np.intp).ravel()
        for values, total in zip(np.ascontiguousarray(block_sums.T), totals):
            np.add.at(total, terms, np.tile(values, self.blocks.shape[1]))


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights and a truncated SVD. The columns of ``basis`` are the leading right singular vectors."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(
    dfs: Sequence[DataFrame], rank: int, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit a randomised SVD to the passages' normalised TF-IDF vectors, weighting each DataFrame equally.

    With the passages as the rows of A, each task computes a partial sum of ``A.T @ A @ Omega`` for a
    random matrix Omega, and the singular vectors are derived from the total (Tropp et al., "Fixed-rank
    approximation of a positive-semidefinite matrix from streaming data", 2017). This takes one pass to
    count terms, one to build the sketch and one per power iteration. A is never materialised or shuffled.
    """
    dfs = [coalesce_partitions(df.select(valid_utf8_text())) for df in dfs]
    frequencies = np.array(
        [sum_over_partitions(df, _count_passages, NUM_TERMS, np.float64) for df in dfs]
    )
    passage_counts = frequencies[:, 0].tolist()
    idf = np.log((sum(passage_counts) + 1) / (frequencies.sum(axis=0) + 0.5)).astype(
        np.float32
    )
    idf[0] = 0

    def apply_gram_matrix(projection: np.ndarray) -> np.ndarray:
        broadcast = share(dfs[0].sparkSession, (idf, projection))
        return sum(
            _multiply_gram_matrix(df, broadcast) / max(count, 1)
            for df, count in zip(dfs, passage_counts)
        )

    # Random signs work as well as Gaussian entries and take only one byte each.
    projection = (
        np.random.default_rng(seed).integers(
            2, size=(NUM_TERMS, rank + _OVERSAMPLING), dtype=np.int8
        )
        * 2
        - 1
    )
    for _ in range(power_iterations):
        projection = np.linalg.qr(apply_gram_matrix(projection))[0].astype(np.float32)
    sketch = apply_gram_matrix(projection)
    to_factor, _ = _whitening_transform(_inner_products(projection, sketch))
    to_basis, singular_values = _whitening_transform(
        to_factor.T @ _inner_products(sketch, sketch) @ to_factor
    )
    basis = sketch @ (to_factor @ to_basis[:, :rank]).astype(np.float32)
    return LatentSpace(idf, basis, singular_values[:rank])


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``left.T @ right`` in float64, working in chunks to avoid a full float64 copy of either input."""
    return sum(
        a.T.astype(float) @ b for a, b in zip(np.vsplit(left, 16), np.vsplit(right, 16))
    )


def _whitening_transform(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return W such that ``W.T @ gram @ W = I``, and the square roots of the eigenvalues above rounding error."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    significant = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]), np.sqrt(
        eigenvalues[significant]
    )


def _iter_passages(batches: Batches) -> Iterator[Passages]:
    for words in map(plain_words, iter_text_batches(batches)):
        yield Passages(words.hashes(), words.counts)


def _count_passages(batches: Batches) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total passage count."""
    counts = np.zeros(NUM_TERMS)
    for passages in _iter_passages(batches):
        distinct_terms = passages.terms.copy()
        distinct_terms[1:] *= passages.terms[1:] != passages.terms[:-1]
        counts[1:] += np.bincount(distinct_terms.ravel(), minlength=NUM_TERMS)[1:]
        counts[0] += len(passages.texts)
    return counts


def _multiply_gram_matrix(df: DataFrame, idf_and_projection: Broadcast) -> np.ndarray:
    def multiply_partition(batches: Batches) -> np.ndarray:
        idf, projection = idf_and_projection.value
        weighted_projection = projection * idf[:, None]
        totals = np.zeros(projection.T.shape, np.float32)
        for passages in _iter_passages(batches):
            squared_norms = np.square(passages.norms(idf))
            passages.add_to_terms(
                passages.times(weighted_projection) / squared_norms[:, None], totals
            )
        return totals * idf

    return (
        sum_over_partitions(df, multiply_partition, idf_and_projection.value[1].size)
        .reshape(-1, NUM_TERMS)
        .T
    )

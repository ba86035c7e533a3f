"""Word shingling, MinHash signatures and pairwise text similarity checks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from starwright.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    pack_bytes,
    ranges,
    run_starts,
)
from starwright.llm.tasks import Columns
from starwright.llm.words import GOLDEN_RATIO, Words, mix64, spaced_words

HASHES_PER_BATCH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative budget for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``. ``miss_probability`` is split evenly between banding and pruning; it
    applies to a pair exactly at the threshold, and misses quickly become rarer above it. A signature
    stores one byte for each of its ``batches * 32`` MinHash values.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    batches: int = 8

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.batches * HASHES_PER_BATCH

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest bands the signature length and miss budget allow."""
        for band_width in range(self.hashes, 0, -1):
            for num_bands in range(1, self.hashes // band_width + 1):
                if (
                    1 - self.threshold**band_width
                ) ** num_bands <= self.miss_probability / 2:
                    return num_bands, band_width
        raise ValueError(
            "this threshold and miss probability need more batches of hashes"
        )

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid being pruned.

        This is the pruning rule of Satuluri and Parthasarathy, "Bayesian locality sensitive hashing
        for fast similarity search" (2012). Under a uniform prior, m matches in n hashes give a
        Beta(m + 1, n - m + 1) posterior, whose mass above p is the probability that a Binomial(n + 1, p)
        count is at most m. p is adjusted for one-byte hash collisions, which have probability 1/256.
        """
        p = self.threshold + (1 - self.threshold) / 256
        batch_miss_budget = self.miss_probability / 2 / self.batches
        min_matches = []
        binomial_pmf = np.array([1 - p, p])
        for n in range(1, self.hashes + 1):
            binomial_pmf = np.convolve(binomial_pmf, [1 - p, p])
            if n % HASHES_PER_BATCH == 0:
                min_matches.append(
                    int(
                        np.count_nonzero(
                            np.cumsum(binomial_pmf[:n]) < batch_miss_budget
                        )
                    )
                )
        return min_matches

    def sketch(self, texts: pa.Array) -> Columns:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        words = spaced_words(texts)
        shingles, offsets = self._sets(
            words,
            words.hashes(),
            lambda acc, word_hash: mix64(acc * GOLDEN_RATIO + word_hash),
        )
        fingerprints = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]

        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        multipliers = mix64(np.arange(1, self.hashes + 1)).astype(np.uint32) | 1
        min_hashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(texts), self.hashes), np.uint8)
        signatures[non_empty] = mix64(min_hashes.T).astype(np.uint8)
        return (
            np.diff(offsets),
            fingerprints,
            pack_bytes(signatures, np.arange(len(texts) + 1) * self.hashes),
        )

    def survives(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare signature pairs batch by batch with early pruning, and return a mask of those that pass."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.batches), self.fewest_matches
        ):
            matches += (batch[left[active]] == batch[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(active):
                break
        return np.bincount(active, minlength=len(left)) > 0

    def exact_test(
        self, texts: pa.Array, groups: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that checks the exact Jaccard similarity of pairs against the threshold.

        Shingles are dictionary-encoded rather than hashed. Both texts of a pair must be in the same
        group, and within one call all pairs in a group must have the same left text.
        """
        words = spaced_words(texts)
        word_ids = _factorize_pairs(groups[words.text_numbers], words.distinct()[1]) + 1
        shingles, offsets = self._sets(words, word_ids, _factorize_pairs)
        sizes = np.diff(offsets)
        in_left = np.zeros(shingles.max(initial=0) + 1, bool)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = np.unique(left)
            left_shingles = shingles[ranges(offsets[pivots], sizes[pivots])]
            in_left[left_shingles] = True
            is_shared = in_left[shingles[ranges(offsets[right], sizes[right])]]
            in_left[left_shingles] = False
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            union = sizes[left] + sizes[right] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return meets_threshold

    def _sets(
        self, words: Words, word_ids: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, with offsets. A short text yields a single shingle."""
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        word_starts = ranges(words.bounds[:-1], counts)
        text_indices = parent_indices(counts)
        shingles = word_ids[word_starts]
        remaining_words = words.bounds[1:][text_indices] - word_starts
        for step in range(1, self.shingle_words):
            shingles = combine(
                shingles,
                word_ids.take(word_starts + step, mode="clip")
                * (step < remaining_words),
            )
        for start, end in pairwise(lengths_to_offsets(counts)):
            shingles[start:end].sort()
        distinct = run_starts(text_indices, shingles)
        return shingles[distinct], lengths_to_offsets(
            np.bincount(text_indices[distinct], minlength=len(counts))
        )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pd.factorize(first << 32 | second)[0]

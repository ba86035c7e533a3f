"""Corpus-wide BM25 statistics and per-shard inverted indexes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    ranges,
    run_starts,
)
from starwright.llm.tasks import (
    PORTION_BYTES,
    Batches,
    byte_lengths,
    coalesce_partitions,
    sum_over_partitions,
    iter_text_batches,
)
from starwright.llm.words import plain_words

K1, B = 1.2, 0.75

# Document frequencies are counted in 2**BUCKET_BITS hash buckets, regardless of vocabulary size.
BUCKET_BITS = 22

# Each posting is packed into one sort key: the upper bits of the word hash, then the text ID.
_TEXT_ID_BITS = 24

# Terms in more than this fraction of a shard's texts also get a row in a dense matrix. Matrix
# multiplication is faster for those that match more than _DENSE_PAIR_THRESHOLD of all query-text pairs.
_DENSE_TERM_THRESHOLD = 1 / 20
_DENSE_PAIR_THRESHOLD = 1 / 200
_CELLS_PER_STEP = 1 << 20

# The remaining postings are read in fixed-size blocks, in batches that fit in one core's CPU cache.
_BLOCK_SIZE = 8
_BLOCKS_PER_STEP = 1 << 13

# Conservative bound on the relative error of a score accumulated in single precision.
_ROUNDING_TOLERANCE = 1e-3


class _Postings(NamedTuple):
    """Term frequencies for each (term, text) pair, sorted by term."""

    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @property
    def buckets(self) -> np.ndarray:
        return self.terms >> (64 - _TEXT_ID_BITS - BUCKET_BITS)


def _build_postings(texts: pa.Array) -> _Postings:
    key_chunks = []
    for batch in slice_by_size(byte_lengths(texts), PORTION_BYTES):
        words = plain_words(texts[batch])
        text_ids = np.repeat(
            np.arange(batch.start, batch.stop, dtype=np.uint64), words.counts
        )
        key_chunks.append(words.hashes() >> _TEXT_ID_BITS << _TEXT_ID_BITS | text_ids)
    keys = np.concatenate(key_chunks)
    key_chunks.clear()
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.float32)
    text_ids = keys.astype(np.int32) & (1 << _TEXT_ID_BITS) - 1
    return _Postings((keys >> _TEXT_ID_BITS).view(np.int64), text_ids, counts)


def most_frequent_terms(texts: pa.Array) -> np.ndarray:
    """Return the hash bucket of each text's most frequent term. Same-language texts often share it."""
    max_keys = np.zeros(len(texts), np.int64)
    for batch in slice_by_size(byte_lengths(texts), PORTION_BYTES):
        postings = _build_postings(texts[batch])
        rank_keys = postings.counts.astype(np.int64) << BUCKET_BITS | postings.buckets
        np.maximum.at(max_keys[batch], postings.texts, rank_keys)
    return max_keys & (1 << BUCKET_BITS) - 1


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-level statistics used by BM25, plus the corpus size in bytes."""

    frequencies: np.ndarray
    documents: float
    words: float
    size: float

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStatistics:
        """Compute the statistics in a single pass over the full text of every document."""

        def count_partition(batches: Batches) -> np.ndarray:
            totals = np.zeros((1 << BUCKET_BITS) + 3, np.float32)
            for texts in iter_text_batches(batches):
                postings = _build_postings(texts)
                np.add.at(totals, postings.buckets, np.float32(1))
                totals[-3:] += (
                    len(texts),
                    postings.counts.sum(),
                    byte_lengths(texts).sum(),
                )
            return totals

        totals = sum_over_partitions(
            coalesce_partitions(docs.select("text")),
            count_partition,
            (1 << BUCKET_BITS) + 3,
        )
        return cls(totals[:-3], *totals[-3:].tolist())

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the IDF weights for the given document frequencies."""
        return np.log1p(
            (np.maximum(self.documents - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5)
        )


class QueryBatch(NamedTuple):
    """Queries in CSR layout: ``numbers[bounds[q]:bounds[q + 1]]`` indexes the ``terms`` of query ``q``.

    ``askers`` is the number of queries that contain each term.
    """

    terms: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    askers: np.ndarray


class PostingLists(NamedTuple):
    """A shard's posting lists: sorted ``terms``, the ``texts`` containing each, and their BM25 ``weights``."""

    size: int
    terms: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, statistics: CorpusStatistics) -> PostingLists:
        """Index the texts, dropping terms unique to one corpus document since they can match no other."""
        postings = _build_postings(texts)
        lengths = np.bincount(postings.texts, postings.counts, len(texts))
        relative_lengths = lengths * statistics.documents / max(statistics.words, 1)
        saturation = (K1 * (1 - B + B * relative_lengths)).astype(np.float32)

        doc_freqs = statistics.frequencies[postings.buckets]
        shared = np.flatnonzero(doc_freqs > 1)
        terms, text_ids, counts = (column[shared] for column in postings)
        weights = (
            statistics.idf(doc_freqs[shared])
            * counts
            * (K1 + 1)
            / (counts + saturation[text_ids])
        )
        starts = np.flatnonzero(run_starts(terms))
        posting_counts = np.diff(starts, append=len(terms)).astype(np.int32)
        text_ids = text_ids.astype(np.min_scalar_type(len(texts)))
        return cls(len(texts), terms[starts], posting_counts, text_ids, weights)

    def queries(self) -> QueryBatch:
        """Build one query per text from all of its indexed terms."""
        term_ids = parent_indices(self.lengths).astype(np.int32)[
            np.argsort(self.texts, kind="stable")
        ]
        offsets = lengths_to_offsets(np.bincount(self.texts, minlength=self.size))
        return QueryBatch(self.terms, term_ids, offsets, self.lengths)

    def best_matches(
        self, queries: QueryBatch, exclude_self: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :meth:`BatchIndex.best_matches` for a single batch of queries."""
        return BatchIndex(self).best_matches(queries, exclude_self)


class BatchIndex:
    """An index over one shard, built once and reused across query batches."""

    def __init__(self, posting_lists: PostingLists) -> None:
        self.size, self.terms, self.lengths, text_ids, weights = posting_lists
        by_text = np.argsort(text_ids, kind="stable")
        self.text_terms = parent_indices(self.lengths).take(by_text)
        self.text_weights = weights.take(by_text)
        self.text_bounds = lengths_to_offsets(
            np.bincount(text_ids, minlength=self.size)
        )

        is_dense = self.lengths > max(self.size * _DENSE_TERM_THRESHOLD, 1)
        self.rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self.matrix = np.zeros((is_dense.sum(), self.size), np.float32)
        posting_ids = ranges(
            lengths_to_offsets(self.lengths)[:-1][is_dense], self.lengths[is_dense]
        )
        self.matrix[parent_indices(self.lengths[is_dense]), text_ids[posting_ids]] = (
            weights[posting_ids]
        )

        # Pad each term's last block with zero-weight postings.
        self.blocks = -(-self.lengths // _BLOCK_SIZE)
        self.first_blocks = lengths_to_offsets(self.blocks)
        padding = (np.arange(_BLOCK_SIZE) % max(self.size, 1)).astype(text_ids.dtype)
        self.block_texts = np.tile(padding, (self.first_blocks[-1], 1))
        self.block_weights = np.zeros(self.block_texts.shape, np.float32)
        positions = ranges(self.first_blocks[:-1] * _BLOCK_SIZE, self.lengths)
        self.block_texts.ravel()[positions], self.block_weights.ravel()[positions] = (
            text_ids,
            weights,
        )

    def best_matches(
        self,
        queries: QueryBatch,
        exclude_self: bool = False,
        rescore_threshold: np.ndarray | float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top score and the ID of the first text with that score.

        Set ``exclude_self`` when the queries come from this shard, so that a text does not match itself.
        Scores that reach ``rescore_threshold`` are recomputed in double precision, so that identical
        texts get the same score in every shard.
        """
        term_map = np.searchsorted(self.terms, queries.terms)
        term_map[np.append(self.terms, -1)[term_map] != queries.terms] = -1
        matrix, rows, block_starts, block_counts = self._look_up(queries, term_map)
        term_counts = np.diff(queries.bounds)
        best_scores = np.zeros(len(term_counts), np.float32)
        best_ids = np.zeros(len(term_counts), int)
        for batch in slice_by_size(term_counts + sum(matrix.shape), _CELLS_PER_STEP):
            offsets = queries.bounds[batch.start : batch.stop + 1]
            term_ids = queries.numbers[offsets[0] : offsets[-1]].astype(np.intp)
            query_matrix = np.zeros((len(offsets) - 1, len(matrix) + 1), np.float32)
            cells = np.repeat(
                np.arange(0, query_matrix.size, query_matrix.shape[1]),
                term_counts[batch],
            )
            cells += rows.take(term_ids)
            query_matrix.ravel()[cells] = 1
            scores = query_matrix[:, :-1] @ matrix
            self._add_postings(
                scores,
                block_starts.take(term_ids),
                block_counts.take(term_ids),
                offsets - offsets[0],
            )
            if exclude_self:
                np.fill_diagonal(scores[:, batch], 0)
            best_ids[batch] = scores.argmax(axis=1)
            best_scores[batch] = scores[np.arange(len(scores)), best_ids[batch]]
        to_rescore = np.flatnonzero(
            best_scores > rescore_threshold * (1 - _ROUNDING_TOLERANCE)
        )
        best_scores[to_rescore] = self._precise_scores(
            queries, term_map, to_rescore, best_ids[to_rescore]
        )
        return best_scores, best_ids

    def _look_up(
        self, queries: QueryBatch, term_map: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the dense weight matrix and each query term's row, first block and block count.

        A term has a matrix row, posting blocks, or neither. Terms without a row point one past the last row.
        """
        matched = np.flatnonzero(term_map >= 0)
        term_map = term_map[matched]
        pairs = queries.askers[matched].astype(np.int64) * self.lengths[term_map]
        is_dense = (
            pairs > (len(queries.bounds) - 1) * self.size * _DENSE_PAIR_THRESHOLD
        ) & (self.rows[term_map] >= 0)
        matrix = self.matrix[self.rows[term_map[is_dense]]]
        rows = np.full(len(queries.terms), len(matrix), np.int32)
        rows[matched[is_dense]] = np.arange(len(matrix))
        block_starts, block_counts = np.zeros((2, len(queries.terms)), np.int32)
        block_starts[matched], block_counts[matched] = (
            self.first_blocks[term_map],
            self.blocks[term_map] * ~is_dense,
        )
        return matrix, rows, block_starts, block_counts

    def _add_postings(
        self,
        scores: np.ndarray,
        block_starts: np.ndarray,
        block_counts: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add the posting weights of terms ``offsets[q]:offsets[q + 1]`` to row ``q`` of ``scores``."""
        sparse_terms = np.flatnonzero(block_counts > 0)
        block_counts = block_counts.take(sparse_terms).astype(np.intp)
        offsets = np.searchsorted(sparse_terms, offsets)
        block_offsets = lengths_to_offsets(block_counts)
        shifts = block_starts.take(sparse_terms) - block_offsets[:-1]
        bounds = block_offsets[offsets]
        blocks_per_query = np.diff(bounds)
        for batch in slice_by_size(blocks_per_query, _BLOCKS_PER_STEP):
            terms = slice(offsets[batch.start], offsets[batch.stop])
            block_ids = np.repeat(shifts[terms], block_counts[terms]) + np.arange(
                bounds[batch.start], bounds[batch.stop]
            )
            text_ids = self.block_texts.take(block_ids, axis=0).ravel().astype(np.intp)
            weights = self.block_weights.take(block_ids, axis=0).ravel()
            start = 0
            for row, num_blocks in zip(scores[batch], blocks_per_query[batch].tolist()):
                end = start + num_blocks * _BLOCK_SIZE
                np.add.at(row, text_ids[start:end], weights[start:end])
                start = end

    def _precise_scores(
        self,
        queries: QueryBatch,
        term_map: np.ndarray,
        query_ids: np.ndarray,
        text_ids: np.ndarray,
    ) -> list[float]:
        """Score each (query, text) pair in double precision. Terms mapped to -1 match nothing."""
        in_query = np.zeros(len(self.terms) + 1, bool)
        scores = []
        for query_id, text_id in zip(query_ids.tolist(), text_ids.tolist()):
            term_ids = term_map.take(
                queries.numbers[queries.bounds[query_id] : queries.bounds[query_id + 1]]
            )
            span = slice(self.text_bounds[text_id], self.text_bounds[text_id + 1])
            in_query[term_ids] = True
            scores.append(
                (self.text_weights[span] * in_query.take(self.text_terms[span])).sum(
                    dtype=float
                )
            )
            in_query[term_ids] = False
        return scores


class InvertedIndex:
    """An index over one shard that scores one query at a time using corpus-wide statistics."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        self.lists = PostingLists.of(texts, statistics)
        self.queries, self.starts = self.lists.queries(), lengths_to_offsets(
            self.lists.lengths
        )

    def scores(self, text_id: int) -> np.ndarray:
        """Score every text in the shard, using the terms of text ``text_id`` as the query."""
        term_ids = self.queries.numbers[
            self.queries.bounds[text_id] : self.queries.bounds[text_id + 1]
        ]
        posting_ids = ranges(self.starts[term_ids], self.lists.lengths[term_ids])
        return np.bincount(
            self.lists.texts[posting_ids],
            self.lists.weights[posting_ids],
            self.lists.size,
        )

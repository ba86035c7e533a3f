"""Marginalize over all segmentations of words into subword pieces from a fixed byte-level vocabulary."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.ragged import unpack_bytes
from starwright.llm.words import SPACE

# Words are lowercased runs of letters with one leading space, so no other piece can match.
_WORD_PIECE = re.compile(rb" ?[a-z\x80-\xff]{0,31}")


class PieceTrie:
    """A subword vocabulary stored as a trie. Node 0 is the root, and probabilities are indexed by node.

    Every single byte counts as a piece, so that every word has a segmentation.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        single_bytes = (bytes([byte]) for byte in range(256))
        valid_pieces = set(filter(_WORD_PIECE.fullmatch, [*pieces, *single_bytes])) - {
            b""
        }
        self.spellings = sorted(
            {piece[:end] for piece in valid_pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(self.spellings)}
        self.is_piece = np.array([prefix in valid_pieces for prefix in self.spellings])
        self.uniform = self.is_piece / self.is_piece.sum()
        self.depths = np.array([len(prefix) for prefix in self.spellings])
        self._edges = pd.Index(
            [
                -1,
                *(
                    node_ids[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in self.spellings[1:]
                ),
            ]
        )

    @classmethod
    def from_rank_file(cls, path: str) -> PieceTrie:
        """Read a ``.tiktoken`` file, where each line starts with a base64-encoded piece."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child of each node for the given byte, or -1 if there is none."""
        return self._edges.get_indexer(nodes * 256 + next_bytes)


class _LatticeStep(NamedTuple):
    """Per-model forward state for the piece prefixes that end at one byte position."""

    words: np.ndarray
    nodes: np.ndarray
    arriving: np.ndarray
    totals: np.ndarray


class Lattice:
    """A segmentation lattice for a batch of words, vectorized across words at one byte per step."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        self.trie = trie
        self.order = np.argsort(-pc.binary_length(words).to_numpy(), kind="stable")
        data, self.bounds = unpack_bytes(
            pc.binary_replace_slice(words.take(self.order), 0, 0, b" ")
        )
        self.data = np.append(data, np.uint8(SPACE))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability under each row of piece probabilities."""
        result = np.zeros((len(probabilities), len(self.order)))
        for step in self._forward(probabilities):
            result[:, : step.totals.shape[1]] += np.log(step.totals)
        return result[:, np.argsort(self.order)]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model, using a backward pass."""
        word_offsets = self.bounds + np.arange(len(self.bounds))
        boundary_counts = np.zeros(word_offsets[-1])
        boundary_counts[word_offsets[1:] - 1] = word_counts[self.order]
        counts = np.zeros(len(probabilities))
        for position, step in reversed(
            list(enumerate(self._forward(probabilities[None]), start=1))
        ):
            ends = word_offsets[step.words] + position
            edge_counts = (
                boundary_counts[ends] * step.arriving[0] / step.totals[0, step.words]
            )
            boundary_counts[ends - self.trie.depths[step.nodes]] += edge_counts
            np.add.at(counts, step.nodes, edge_counts)
        return counts

    def _forward(self, probabilities: np.ndarray) -> Iterator[_LatticeStep]:
        """Run the forward algorithm, rescaling at every byte to avoid underflow on long words.

        ``alpha`` is the probability of the text before a piece prefix, divided by that of all text so far.
        A space can only start a piece, so prefix matches never extend past the end of a word.
        """
        lengths = np.diff(self.bounds)
        words = nodes = np.zeros(0, np.int64)
        alpha = np.zeros((len(probabilities), 0))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            words = np.concatenate([words, np.arange(n_active)])
            nodes = np.concatenate([nodes, np.zeros(n_active, np.int64)])
            nodes = self.trie.children(nodes, self.data[position:][self.bounds[words]])
            matched = np.flatnonzero(nodes >= 0)
            words, nodes = words[matched], nodes[matched]
            alpha = np.concatenate(
                [alpha, np.ones((len(alpha), n_active))], axis=1
            ).take(matched, axis=1)
            edge_probabilities = alpha * probabilities.take(nodes, axis=1)
            totals = np.array(
                [np.bincount(words, row, n_active) for row in edge_probabilities]
            )
            alpha /= totals.take(words, axis=1)
            yield _LatticeStep(words, nodes, edge_probabilities, totals)

"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

A 64-bit word holds a 4-bit selector and as many equal-width codes as fit into the other 60 bits.
Frequent ids are encoded as their 1-based frequency rank, so they need few bits. Code 0 is the escape:
the id is read from a separate list of raw ids, so it does not increase the word's bit width. Words
never span blocks, so encoding is vectorized across blocks and any block range decodes independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starwright.llm.ragged import lengths_to_offsets

# Codes per word, and bits per code, for each of the sixteen selectors.
CODES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_CODE = 60 // CODES_PER_WORD

BLOCK_IDS = 1024
RANKED_IDS = 4095
ESCAPE_CODE = 0


class EncodedIds(NamedTuple):
    """Block ``b`` is stored in ``words[word_offsets[b]:word_offsets[b + 1]]``; escaped ids use the same layout."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    ranked_ids: np.ndarray
    escaped_ids: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode token ids. Allocates lookup tables sized by the largest id."""
    frequencies = np.bincount(ids)
    ranked_ids = np.argsort(-frequencies, kind="stable")[
        : min(RANKED_IDS, np.count_nonzero(frequencies > 1))
    ]
    id_to_code = np.full(len(frequencies), ESCAPE_CODE, np.uint16)
    id_to_code[ranked_ids] = np.arange(1, len(ranked_ids) + 1)
    codes = id_to_code[ids]

    selectors = _densest_selectors(codes)
    starts = _word_starts(selectors)
    escapes = np.flatnonzero(codes == ESCAPE_CODE)
    block_offsets = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    words = _pack(codes, starts, selectors[starts])
    return EncodedIds(
        words,
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escapes, block_offsets),
        ranked_ids,
        ids[escapes],
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    codes = _unpack(
        encoded.words[
            encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
        ]
    )
    ids = np.append(0, encoded.ranked_ids).astype("<u4")[codes]
    ids[codes == ESCAPE_CODE] = encoded.escaped_ids[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes within its block."""
    sentinel_width = 255
    max_widths = np.full(
        -(-len(codes) // BLOCK_IDS) * BLOCK_IDS, sentinel_width, np.uint8
    )
    max_widths[: len(codes)] = np.frexp(np.arange(RANKED_IDS + 1))[1].astype(np.uint8)[
        codes
    ]
    max_widths = max_widths.reshape(-1, BLOCK_IDS)
    selectors = np.full(max_widths.shape, len(CODES_PER_WORD) - 1, np.uint8)
    window_size = 1
    # Each count is at most twice the previous one, so two overlapping windows cover the next window.
    for count, bits in zip(
        CODES_PER_WORD[-2::-1].tolist(), BITS_PER_CODE[-2::-1].tolist()
    ):
        max_widths = np.maximum(
            max_widths[:, : window_size - count], max_widths[:, count - window_size :]
        )
        selectors[:, : max_widths.shape[1]] -= max_widths <= bits
        window_size = count
    return selectors.ravel()[: len(codes)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + CODES_PER_WORD[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _pack(codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(BITS_PER_CODE):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        packed = words[word_indices]
        bits = int(BITS_PER_CODE[selector])
        for slot in range(CODES_PER_WORD[selector]):
            packed |= codes[slot:][positions].astype(np.uint64) << (slot * bits)
        words[word_indices] = packed
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(CODES_PER_WORD[selectors])
    codes = np.zeros(starts[-1], np.uint16)
    for selector in np.flatnonzero(BITS_PER_CODE):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        packed = words[word_indices]
        bits = int(BITS_PER_CODE[selector])
        for slot in range(CODES_PER_WORD[selector]):
            codes[slot:][positions] = (packed >> (slot * bits)) & ((1 << bits) - 1)
    return codes

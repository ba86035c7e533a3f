"""Vectorized word tokenization and hashing for text batches, with no per-word Python objects."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    pack_bytes,
    ranges,
    unpack_bytes,
)

SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation. One more byte follows each.
_MULTIBYTE_PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe3\x80")


def _build_translation_table(separators: str) -> bytes:
    """Return a byte translation table that lowercases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_NON_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_NON_ALPHANUMERIC_TABLE = _build_translation_table(_NON_ALPHANUMERIC)
_NON_ALPHA_TABLE = _build_translation_table(_NON_ALPHANUMERIC + string.digits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def no_longer_than(self, max_bytes: int) -> Words:
        """Split long words into chunks of at most ``max_bytes`` bytes."""
        chunk_counts = -((self.starts - self.ends) // max_bytes)
        starts = np.repeat(self.starts, chunk_counts) + max_bytes * ranges(
            0, chunk_counts
        )
        ends = np.minimum(np.repeat(self.ends, chunk_counts), starts + max_bytes)
        return Words(
            self.data, starts, ends, lengths_to_offsets(chunk_counts)[self.bounds]
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and each word's index."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        encoded = (
            pack_bytes(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._eight_bytes(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * ranges(1, tail_counts)
        tails = mix64(
            self._eight_bytes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tails + offsets.view(np.uint64)), lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace only, lowercasing only A-Z. A null text yields no words."""
    return _split_words(*_normalize_and_concat(texts, _WHITESPACE_TABLE))


def plain_words(texts: pa.Array, digits: bool = True) -> Words:
    """Apply Unicode lowercasing and tokenize on whitespace and punctuation.

    If ``digits`` is false, digits are also treated as separators.
    """
    data, offsets = _normalize_and_concat(
        pc.utf8_lower(texts), _NON_ALPHANUMERIC_TABLE if digits else _NON_ALPHA_TABLE
    )
    for prefix in _MULTIBYTE_PUNCTUATION_PREFIXES:
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        data[positions[:, None] + np.arange(len(prefix) + 1)] = SPACE
    return _split_words(data, offsets)


def _normalize_and_concat(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate and translate the texts, returning the byte buffer and the text offsets.

    Each text is prefixed with a space, and the buffer is padded so that 8-byte reads stay in bounds.
    """
    data, offsets = unpack_bytes(
        pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
    )
    return (
        np.frombuffer(
            bytearray().join([data, b" " * 8]).translate(translation_table), np.uint8
        ),
        offsets,
    )


def _split_words(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))

"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each observed character has a few candidate decodings,
which form a lattice, and Viterbi decoding finds the path with the lowest combined channel and
character language model cost. Costs are negative natural log probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starwright.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    pack_bytes,
    slice_by_size,
    ranges,
    run_starts,
    unpack_bytes,
)
from starwright.llm.tasks import (
    Batches,
    byte_lengths,
    coalesce_partitions,
    sum_over_partitions,
    iter_text_batches,
    valid_utf8_text,
)
from starwright.llm.words import GOLDEN_RATIO, SPACE, Words, spaced_words

# Maps each digit, symbol or Cyrillic homoglyph to the letters it may represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}

SUBSTITUTION_COST = 2.5
SEPARATOR_COST = 2.0
FIRST_REPEAT_COST = 5.0
FURTHER_REPEAT_COST = 0.5

# Each distinct span is decoded once per batch, so larger batches save work.
PORTION_BYTES = 3 << 20

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_TABLE_BITS = 22
_BACKOFF_WEIGHT = 8.0
_DELETION_SYMBOL = 0
_OUTER_PUNCTUATION = ".,;:?\"'()[]{}"
_MAX_LATTICE_LENGTH = 1024
# Each lattice has at least two characters, so its ID fits in the 16 bits not used by the state.
_DECODE_BATCH_CHARACTERS = 1 << 17
_REMEMBERED_BYTES = 12 << 20
# Minimum lead byte and minimum code point for UTF-8 sequences of one to four bytes.
_UTF8_LEAD_BYTES = [0, 0xC0, 0xE0, 0xF0]
_UTF8_CODE_POINTS = [1, 0x80, 0x800, 0x10000]


class _Spans(NamedTuple):
    """The distinct spans in a batch of texts: words, and runs of three or more single-character tokens."""

    strings: pa.Array
    characters: np.ndarray
    lengths: np.ndarray
    span_numbers: np.ndarray
    codes: np.ndarray
    text_bounds: np.ndarray

    def have(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of spans that contain a character selected by ``mask``."""
        return np.bincount(self.span_numbers[mask], minlength=len(self.lengths)) > 0

    def repeats(self) -> np.ndarray:
        """Return a mask of characters that repeat the previous character in their span."""
        return ~run_starts(self.characters, self.span_numbers)

    def mix_scripts(self) -> np.ndarray:
        """Return a mask of spans that mix Latin letters with leetspeak characters or homoglyphs."""
        is_latin = (self.characters >= ord("a")) & (self.characters <= ord("z"))
        return self.have(is_latin) & self.have(
            np.isin(self.characters, list(map(ord, LEET_SUBSTITUTIONS)))
        )


class _SpanCache:
    """Per-worker LRU cache of decoded spans, ordered most recent first."""

    def __init__(self) -> None:
        self.spans = self.decoded = pa.array([], pa.large_binary())

    def look_up(
        self, spans: pa.Array, decode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the decoded form of distinct ``spans``, calling ``decode`` on the cache misses."""
        spans = spans.view(pa.large_binary())
        span_ids = pc.index_in(self.spans, value_set=spans).fill_null(-1).to_numpy()
        positions = np.full(len(spans), -1)
        positions[span_ids[span_ids >= 0]] = np.flatnonzero(span_ids >= 0)
        is_miss = positions < 0
        positions[is_miss] = len(self.spans) + np.arange(is_miss.sum())
        decoded = pa.concat_arrays([self.decoded, decode(spans.filter(is_miss))]).take(
            positions
        )

        self.spans = pa.concat_arrays([spans, self.spans.filter(span_ids < 0)])
        self.decoded = pa.concat_arrays([decoded, self.decoded.filter(span_ids < 0)])
        cumulative_bytes = np.cumsum(
            byte_lengths(self.spans) + byte_lengths(self.decoded) + 16
        )
        cutoff = np.searchsorted(cumulative_bytes, _REMEMBERED_BYTES)
        self.spans, self.decoded = self.spans[:cutoff], self.decoded[:cutoff]
        return decoded


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated within-word character 5-gram model, with counts in a fixed-size hash table."""

    counts: np.ndarray
    _recent: _SpanCache = field(
        default_factory=_SpanCache, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on the unobfuscated words and numbers in the full text of every document."""
        return cls(
            sum_over_partitions(
                coalesce_partitions(docs.select(valid_utf8_text())),
                _count_ngrams,
                1 << _TABLE_BITS,
            )
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original of each text, as lowercase words each followed by a space.

        Ordinary words without a doubled letter and spans without letters are not decoded.
        The context resets every 1,024 characters within a span. Nulls become empty strings.
        """
        spans = _split_spans(texts)
        is_letter = _in_unicode_categories(spans.characters, "LM")
        is_ambiguous = (
            spans.have(is_letter) & spans.have(~is_letter | spans.repeats())
            | spans.mix_scripts()
        )
        decoded = self._recent.look_up(spans.strings.filter(is_ambiguous), self._decode)
        data, offsets = unpack_bytes(spans.strings)
        verbatim = pack_bytes(
            np.insert(data, offsets[1:], SPACE), offsets + np.arange(len(offsets))
        )
        data, offsets = unpack_bytes(
            pc.replace_with_mask(verbatim, is_ambiguous, decoded).take(spans.codes)
        )
        return pack_bytes(data, offsets[spans.text_bounds]).view(pa.large_string())

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each 5-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), 2.0**-_SYMBOL_BITS, np.float32)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts, context_counts = (
                self.counts.take(slots) for slots in _hash_slots(ngrams, order)
            )
            probabilities = (
                np.minimum(ngram_counts, context_counts)
                + _BACKOFF_WEIGHT * probabilities
            )
            probabilities /= context_counts + _BACKOFF_WEIGHT
        return -np.log(np.maximum(probabilities, 1e-30))

    def _decode(self, spans: pa.Array) -> pa.Array:
        """Decode non-empty spans, terminating each with a space."""
        characters, lengths = _code_points(spans.view(pa.large_string()))
        span_offsets = lengths_to_offsets(lengths)
        splits = np.union1d(
            span_offsets[1:],
            np.flatnonzero(ranges(1, lengths) % _MAX_LATTICE_LENGTH == 0) + 1,
        )
        characters = np.insert(characters, splits, SPACE)
        bounds = np.append(0, splits + np.arange(1, len(splits) + 1))
        for batch in slice_by_size(np.diff(bounds), _DECODE_BATCH_CHARACTERS):
            start = bounds[batch.start]
            end = bounds[batch.stop]
            characters[start:end] = self._viterbi(
                characters[start:end], bounds[batch.start : batch.stop + 1] - start
            )
        encoded = (
            characters[characters != _DELETION_SYMBOL]
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        byte_offsets = lengths_to_offsets(
            np.searchsorted(_UTF8_CODE_POINTS, characters, side="right")
        )
        span_offsets = span_offsets + np.searchsorted(
            splits, span_offsets, side="right"
        )
        return pack_bytes(np.frombuffer(encoded, np.uint8), byte_offsets[span_offsets])

    def _viterbi(self, characters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the best decoding of each character. Lattices are decoded in lockstep, sorted longest first.

        A state is the last four symbols of the current word, so each lattice ends in a single path.
        """
        candidates, channel_costs = _readings(characters, bounds)
        is_valid = np.isfinite(channel_costs)
        candidates = candidates[is_valid]
        channel_costs = channel_costs[is_valid]
        arc_counts = is_valid.sum(axis=1)
        arc_offsets = lengths_to_offsets(arc_counts)
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        lattices = np.arange(len(order))
        states = np.zeros(len(order), np.int64)
        path_costs = np.zeros(len(order))
        backpointers = []
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            positions = starts[lattices[: np.searchsorted(lattices, num_active)]] + step
            parents = parent_indices(arc_counts[positions])
            arcs = ranges(arc_offsets[positions], arc_counts[positions])
            lattices = lattices[parents]
            states = states[parents]
            emitted = candidates[arcs]
            is_epsilon = (emitted == _DELETION_SYMBOL) | (
                (emitted == SPACE) & (states == 0)
            )
            ngrams = states << _SYMBOL_BITS | _encode_symbols(emitted)
            path_costs = (
                path_costs[parents]
                + channel_costs[arcs]
                + self.costs(ngrams) * ~is_epsilon
            )
            states = np.where(
                is_epsilon,
                states,
                _ngram_suffix(ngrams, _NGRAM_ORDER - 1) * (emitted != SPACE),
            )

            best = _argmin_by_key(
                (lattices << _SYMBOL_BITS * (_NGRAM_ORDER - 1) | states).view(
                    np.uint64
                ),
                path_costs,
            )
            lattices = lattices[best]
            states = states[best]
            path_costs = path_costs[best]
            backpointers.append(
                (
                    num_active,
                    parents[best].astype(np.int32),
                    emitted[best] * ~is_epsilon[best],
                )
            )

        result = np.empty_like(characters)
        paths = np.zeros(0, np.int64)
        for step, (num_active, parents, emitted) in reversed(
            list(enumerate(backpointers))
        ):
            paths = np.append(
                paths, np.arange(len(emitted) - (num_active - len(paths)), len(emitted))
            )
            result[starts[:num_active] + step], paths = emitted[paths], parents[paths]
        return result


def _argmin_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum value for each key, ordered by key."""
    order = np.argsort(keys, kind="stable")
    group_ids = np.cumsum(run_starts(keys[order])) - 1
    values = values[order]
    min_values = np.full(group_ids[-1] + 1, np.inf)
    np.minimum.at(min_values, group_ids, values)
    min_indices = np.flatnonzero(values == min_values[group_ids])
    return order[min_indices[run_starts(group_ids[min_indices])]]


def _split_spans(texts: pa.Array) -> _Spans:
    """Split texts into spans, merging each run of three or more single-character tokens into one span."""
    words = spaced_words(pc.utf8_lower(texts))
    first_character_bytes = np.searchsorted(
        _UTF8_LEAD_BYTES, words.data[words.starts], side="right"
    )
    extra_bytes = words.ends - words.starts - first_character_bytes
    can_end_run = (extra_bytes == 0) | (
        (extra_bytes == 1) & np.isin(words.data[words.ends - 1], list(b".,;:?!"))
    )
    continues_run = np.zeros(len(extra_bytes) + 1, bool)
    continues_run[1:-1] = (extra_bytes[:-1] == 0) & can_end_run[1:]
    continues_run[words.bounds] = False
    continues_run &= np.roll(continues_run, 1) | np.roll(continues_run, -1)
    text_bounds = lengths_to_offsets(~continues_run)[words.bounds]
    starts = words.starts[~continues_run[:-1]]
    ends = words.ends[~continues_run[1:]]
    distinct, codes = Words(words.data, starts, ends, text_bounds).distinct()

    strings = pc.utf8_trim(distinct.view(pa.large_string()), _OUTER_PUNCTUATION)
    characters, lengths = _code_points(strings)
    return _Spans(
        strings, characters, lengths, parent_indices(lengths), codes, text_bounds
    )


def _code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and each string's length in characters."""
    characters = np.frombuffer(
        unpack_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return characters, pc.utf8_length(strings).to_numpy()


def _in_unicode_categories(characters: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of characters whose Unicode category starts with a letter in ``categories``."""
    mask = np.bincount(characters) > 0
    mask[mask.copy()] = [
        unicodedata.category(chr(code))[0] in categories
        for code in np.flatnonzero(mask)
    ]
    return mask[characters]


def _readings(
    characters: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (literal, two substitutions, deletion) and their costs."""
    substitutes = np.zeros((ord(max(LEET_SUBSTITUTIONS)) + 2, 2), np.int32)
    for observed, letters in LEET_SUBSTITUTIONS.items():
        substitutes[ord(observed), : len(letters)] = [ord(letter) for letter in letters]
    substitutes = substitutes.take(characters, axis=0, mode="clip")

    is_word_char = _in_unicode_categories(characters, "LMN")
    is_repeat = ~run_starts(characters)
    deletion_costs = np.select(
        [is_repeat & np.roll(is_repeat, 1), ~is_word_char, is_repeat],
        [FURTHER_REPEAT_COST, SEPARATOR_COST, FIRST_REPEAT_COST],
        np.inf,
    )
    deletion_costs[bounds[1:] - 1] = np.inf
    candidates = np.column_stack(
        [
            np.where(is_word_char, characters, SPACE),
            substitutes,
            np.full_like(characters, _DELETION_SYMBOL),
        ]
    )
    costs = np.column_stack(
        [
            np.zeros(len(characters)),
            np.where(substitutes, SUBSTITUTION_COST, np.inf),
            deletion_costs,
        ]
    )
    return candidates, costs


def _encode_symbols(characters: np.ndarray) -> np.ndarray:
    """Encode code points as 12-bit symbols. Only code points at or above U+0800 can collide."""
    return np.minimum(characters, characters & 0x7FF | 0x800)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << _SYMBOL_BITS * length) - 1


def _hash_slots(ngrams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table slots for the last ``order`` symbols of each n-gram and for their context."""
    keys = (_ngram_suffix(ngrams, order) | order << 60).view(np.uint64)
    contexts = keys >> _SYMBOL_BITS << _SYMBOL_BITS
    return tuple(
        (x * GOLDEN_RATIO >> 64 - _TABLE_BITS).view(np.int64) for x in (keys, contexts)
    )


def _count_ngrams(batches: Batches) -> np.ndarray:
    """Count 1- to 5-grams and their contexts in spans that show no sign of obfuscation."""
    counts = np.zeros(1 << _TABLE_BITS, np.float32)
    for spans in map(_split_spans, iter_text_batches(batches, PORTION_BYTES)):
        is_repeat = spans.repeats()
        is_word = ~spans.have(
            ~_in_unicode_categories(spans.characters, "LM")
            | (is_repeat & np.roll(is_repeat, 1))
        )
        is_number = ~spans.have(~_in_unicode_categories(spans.characters, "N"))
        is_clean = (is_word | is_number) & ~spans.mix_scripts() & (spans.lengths > 0)
        lengths = spans.lengths[is_clean]
        symbols = _encode_symbols(
            np.insert(
                spans.characters[np.repeat(is_clean, spans.lengths)],
                np.cumsum(lengths),
                SPACE,
            )
        )

        ngrams = symbols.astype(np.int64)
        positions = ranges(0, lengths + 1)
        for lag in range(1, _NGRAM_ORDER):
            ngrams |= (np.roll(symbols, lag) * (positions >= lag)).astype(
                np.int64
            ) << _SYMBOL_BITS * lag
        distinct = pa.array(ngrams).dictionary_encode()
        occurrences = np.repeat(
            np.bincount(spans.codes, minlength=len(is_clean))[is_clean], lengths + 1
        )
        totals = np.bincount(distinct.indices.to_numpy(), occurrences).astype(
            np.float32
        )
        for order in range(1, _NGRAM_ORDER + 1):
            for slots in _hash_slots(distinct.dictionary.to_numpy(), order):
                np.add.at(counts, slots, totals)
    return counts

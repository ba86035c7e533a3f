"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starwright.llm.ragged import (
    lengths_to_offsets,
    pack_bytes,
    slice_by_size,
    unpack_bytes,
)
from starwright.llm.tasks import byte_lengths

TOKEN_ID = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 512
_BATCH_BYTES = 4 << 20
_WORDS_PER_CHUNK = 1 << 18


def get_vocabulary_path(filename: str) -> str:
    """Return the path of ``filename`` under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class DocumentEncoder:
    """Encodes full texts without adding the tokenizer's special tokens, and appends ``end_id`` to each.

    A byte-level tokenizer never merges across the whitespace before a word, so texts are split
    there and up to ``cache_bytes`` of words and their token ids are cached. The result is identical
    to encoding each text whole, which is the fallback for all other tokenizers.
    """

    def __init__(self, path: str, end_id: int = 0, cache_bytes: int = 44 << 20) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.cache_bytes = cache_bytes
        self._remembered: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty."""
        encode_chunk = self._by_words if self._keeps_words_apart else self._by_texts
        id_chunks = [np.zeros(0, TOKEN_ID)]
        lengths = np.zeros(len(texts), np.int64)
        for chunk in slice_by_size(byte_lengths(texts), _BATCH_BYTES):
            ids, offsets = encode_chunk(texts[chunk])
            id_chunks.append(np.insert(ids, offsets[1:], self.end_id))
            lengths[chunk] = np.diff(offsets) + 1
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and config["model"].get("type") == "BPE"
            and not any(
                map(
                    config["model"].get,
                    ["continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                token["content"].isascii()
                and token["content"].split() == [token["content"]]
                and not (token["lstrip"] or token["rstrip"])
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id; byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Mask of byte values that cannot start whitespace or an added token."""
        added_lead_bytes = [
            ord(token.content[0])
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        is_word_start = np.arange(256) > ord(" ")
        is_word_start[_MULTIBYTE_SPACE_LEAD_BYTES + added_lead_bytes] = False
        return is_word_start

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark the split points that no token spans: before a space or newline followed by a word."""
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separators] = self._opens_word[data[1:][separators]]
        return is_boundary

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = unpack_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        hit_indices = []
        word_ids = []
        is_miss = np.ones(len(words), bool)
        for chunk in self._remembered:
            matches = pc.index_in(chunk["word"], value_set=words)
            hit_indices.append(matches.drop_null().to_numpy())
            word_ids.append(chunk["ids"].filter(matches.is_valid()))
            is_miss[hit_indices[-1]] = False
        new_entries = pa.record_batch(
            {
                "word": words.filter(is_miss),
                "ids": self._encode_words(words.filter(is_miss)),
            }
        )
        self._remember(new_entries)
        order = np.empty(len(words), np.int64)
        order[np.concatenate([*hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*word_ids, new_entries["ids"]]).take(order)

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Add the entries to the cache if they fit. Only the last chunk is ever copied."""
        if (
            sum(chunk.nbytes for chunk in [*self._remembered, new_entries])
            <= self.cache_bytes
        ):
            can_extend = (
                self._remembered and len(self._remembered[-1]) < _WORDS_PER_CHUNK
            )
            tail = [self._remembered.pop()] if can_extend else []
            self._remembered.append(pa.concat_batches([*tail, new_entries]))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, which is faster than one at a time, then split the ids by byte offset."""
        data, offsets = unpack_bytes(words)
        is_run_start = ~self._safe_cuts(data)[offsets]
        is_run_start[:-1] |= (np.diff(offsets) == 1) | (
            np.arange(len(words)) % _WORDS_PER_CALL == 0
        )
        id_chunks = [np.zeros(0, TOKEN_ID)]
        for run in (
            pack_bytes(data, offsets[is_run_start]).view(pa.large_string()).to_pylist()
        ):
            [encoding] = self._tokenizer.encode_batch_fast(
                [run], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, TOKEN_ID))
        ids = np.concatenate(id_chunks)
        return pack_bytes(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

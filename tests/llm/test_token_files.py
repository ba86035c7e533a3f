"""Tests for tokenization and for lossless round trips through Simple-8b encoding and token files."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm import queries, simple8b
from starwright.llm.token_files import read_token_files, write_token_files
from starwright.llm.tokenizing import DocumentEncoder, get_vocabulary_path
from starwright.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "7",
    "!",
    "<",
    "<|endoftext|>",
    "😀",
    "…",
    "\0",
]


@cache
def forgetful_encoder():
    return DocumentEncoder(get_vocabulary_path("byte_bpe_50k.json"), cache_bytes=3000)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    ids, offsets = forgetful_encoder().encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_vocabulary_path("word_bpe_49k.json")
    text = "Two  WORDS\nand more"
    ids, _ = DocumentEncoder(path, end_id=7).encode(pa.array([text, None]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        7,
        7,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 17), st.integers(0, 1500)), max_size=8), st.data()
)
def test_decodes_arbitrary_slices(runs, data):
    rng = np.random.default_rng(0)
    segments = [rng.integers(2**bits, size=size) for bits, size in runs]
    ids = np.concatenate([[], *segments]).astype(np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    encoded = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(encoded, 0, len(ids)), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_frequent_ids_are_bit_packed_and_rare_ids_are_escaped():
    encoded = simple8b.encode(
        np.array([50_000] * 59 + [49_999] + list(range(240)), np.uint32)
    )
    assert encoded.words.tolist() == [2 << 60 | 2**59 - 1, 0]
    assert (encoded.ranked_ids.tolist(), encoded.escaped_ids.tolist()) == (
        [50_000],
        [49_999, *range(240)],
    )


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, odd_docs, plain_ids, tmp_path
):
    output_dir = f"{tmp_path}/token é"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            odd_docs, output_dir, queries.load_standard_encoder(), shard_bytes=300
        )
    assert len(list(tmp_path.glob("*/*.s8b"))) > 4
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda n: (n is None, n)
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    actual = [(str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual) == sorted(
        (str(doc_id), plain_ids(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_rejects_overwrite_and_detects_corruption(spark, documents, tmp_path):
    output_dir = f"{tmp_path}/tokens"
    write_token_files(
        documents("one text"), output_dir, queries.load_standard_encoder()
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents("another"), output_dir, queries.load_standard_encoder()
        )
    [shard] = tmp_path.glob("tokens/*.s8b")
    # Deliberately corrupt one byte.
    shard.write_bytes(shard.read_bytes()[:-6] + b"\xff" + shard.read_bytes()[-5:])
    with pytest.raises(Exception, match="not an intact token shard"):
        read_token_files(spark, output_dir).collect()


def test_empty_corpus_has_no_shards(spark, no_docs, tmp_path):
    write_token_files(no_docs, f"{tmp_path}/tokens", queries.load_standard_encoder())
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_digests_match_reference_on_sample(spark, sample_folder, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = plain_ids(row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_rows(queries.token_file_digests(spark, sample_folder), expected)

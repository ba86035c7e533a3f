"""Tests for near-duplicate components against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import queries, queries_sql
from starwright.llm.minhash import SimilarityConfig
from starwright.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from starwright.llm.ragged import unpack_bytes
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb
from tests.llm.corpus import generate_text, replace_random_words


def deduplicate_brute_force(texts, shingle_size):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_edge_case_texts():
    """Build a large cluster near the similarity threshold, a long chain, a shared passage and boundary pairs."""
    cluster = [
        replace_random_words(generate_text(1, 200), n % 12 / 100, n) for n in range(150)
    ]
    chain = [
        make_numbered_words("c", 8 * n, 8 * n + 100)
        for n in np.random.default_rng(0).permutation(30)
    ]
    overlapping = [
        f"{generate_text(2, 100)} {generate_text(100 + n, 30)}" for n in range(60)
    ]
    boundary = [
        make_numbered_words("e", 0, 101),
        make_numbered_words("e", 0, 81),
        make_numbered_words("f", 0, 101),
        make_numbered_words("f", 0, 80),
    ]
    return [
        *cluster,
        *chain,
        *overlapping,
        *boundary,
        "One",
        "oNE\n",
        "one one",
        "É",
        "é",
        "a b",
        "a b",
        "",
        " ",
    ]


@pytest.mark.parametrize(
    ("shingle_words", "tiles"),
    [(2, {}), (5, {}), (2, {"block_signatures": 16, "block_bytes": 30_000})],
)
def test_components_match_brute_force(documents, shingle_words, tiles):
    actual = near_duplicate_components(
        documents(*make_edge_case_texts()), SimilarityConfig(shingle_words), **tiles
    )
    assert_rows(actual, deduplicate_brute_force(make_edge_case_texts(), shingle_words))


@pytest.mark.parametrize(
    ("common", "fewest", "most"), [(80, 0.97, 1.0), (50, 0.0, 0.0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    common, fewest, most
):
    config = SimilarityConfig(shingle_words=1, miss_probability=0.02)
    num_exclusive = (100 - common) // 2
    texts = [
        make_numbered_words(f"p{pair}w", shift, shift + 100 - num_exclusive)
        for pair in range(1000)
        for shift in (0, num_exclusive)
    ]
    signatures = unpack_bytes(config.sketch(pa.array(texts))[2])[0].reshape(
        len(texts), -1
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        common / 100, abs=0.01
    )
    is_candidate = config.survives(
        signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2)
    )
    assert fewest <= is_candidate.mean() <= most


def test_lower_miss_probability_prunes_less():
    strict = SimilarityConfig(miss_probability=1e-9)
    lenient = SimilarityConfig(miss_probability=0.01)
    assert all(
        a < b
        for a, b in zip(strict.fewest_matches, lenient.fewest_matches, strict=True)
    )
    bands, rows_per_band = SimilarityConfig().banding
    assert (1 - 0.8**rows_per_band) ** bands < 1e-6
    with pytest.raises(ValueError, match="more batches"):
        print(SimilarityConfig(threshold=0.01).banding)


def test_handles_edge_case_rows(odd_docs):
    canonical_rows = [
        (n, n, True) for n in (1, 2, 3, 4, 5, 7, 10, 11, -(2**63), 2**63 - 1)
    ]
    actual = near_duplicate_components(odd_docs).drop("n_shingles")
    assert_rows(
        actual, [*canonical_rows, (6, 5, False), (None, None, True), (None, None, True)]
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [*((n,) for n, *_ in canonical_rows), (None,), (None,)],
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_components(no_docs).collect() == []


def test_matches_reference_sql_on_sample(spark, sample_folder):
    actual = queries.near_duplicate_classes(spark, sample_folder)
    assert_matches_sql(
        actual, queries_sql.NEAR_DUPLICATE_CLASSES, connect_duckdb(sample_folder)
    )

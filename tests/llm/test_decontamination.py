"""Test the latent space against a dense SVD, and leak detection on injected and verbatim copies."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import queries
from starwright.llm.decontamination import weighted_common_subsequence, find_leaks
from starwright.llm.latent import NUM_TERMS, Passages, fit_latent_space
from starwright.llm.words import plain_words
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, replace_random_words

BENCHMARK_SCHEMA = "item_id long, text string"


def surround_with_filler(text, seed):
    return f"{generate_text(1000 + seed, 50 + seed)} {text} {generate_text(2000 + seed, 90)}"


def find_leaked_ids(docs, benchmark, **options):
    return [
        row[1]
        for row in sorted(
            find_leaks(docs, benchmark, **options)
            .select("doc_id", "leaks.item_id")
            .collect()
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=9), st.lists(st.integers(0, 4), max_size=12)
)
def test_weighted_common_subsequence_matches_recursive_reference(item, text):
    @cache
    def lcs(i, j):
        if i == len(item) or j == len(text):
            return 0
        return max(
            lcs(i + 1, j),
            lcs(i, j + 1),
            lcs(i + 1, j + 1) + (item[i] + 1) * (item[i] == text[j]),
        )

    assert weighted_common_subsequence(
        np.array(item), np.array(item) + 1.0, np.array(text)
    ) == lcs(0, 0)


@pytest.mark.parametrize(
    ("rank", "power_iterations", "tolerance"), [(64, 0, 1e-3), (24, 3, 0.05)]
)
def test_singular_values_match_dense_svd(documents, rank, power_iterations, tolerance):
    texts = [generate_text(seed % 9, 5 + 4 * seed) for seed in range(20)]
    space = fit_latent_space([documents(*texts)], rank, power_iterations)
    words = plain_words(pa.array(texts))
    passages = Passages(words.hashes(), words.counts)
    tfidf = np.array(
        [
            np.bincount(terms, minlength=NUM_TERMS) * space.idf
            for terms in passages.terms.T
        ]
    )
    assert passages.norms(space.idf) == pytest.approx(
        np.linalg.norm(tfidf, axis=1), rel=1e-5
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True) * len(tfidf) ** 0.5
    expected = np.sqrt(np.linalg.eigvalsh(tfidf @ tfidf.T)[::-1][:10])
    assert space.singular_values[:10] == pytest.approx(expected, rel=tolerance)
    assert np.linalg.norm(tfidf @ space.basis[:, :10], axis=0) == pytest.approx(
        expected, rel=tolerance
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 40_000, "rank": 32}])
def test_detects_copies_and_paraphrases_without_false_positives(
    documents, table, options
):
    items = [generate_text(seed, (8, 15, 40, 60, 200)[seed % 5]) for seed in range(150)]
    copies = [
        surround_with_filler(item.upper().replace(" ", ",\n"), n)
        for n, item in enumerate(items)
    ]
    paraphrases = [
        surround_with_filler(
            replace_random_words(item, 0.2, n).replace(" ", " well ", 3), n
        )
        for n, item in enumerate(items)
    ]
    reversed_copies = [
        surround_with_filler(" ".join(reversed(item.split())), n)
        for n, item in enumerate(items)
    ]
    clean = [generate_text(5000 + seed, 600) for seed in range(150)]
    leaked_ids = find_leaked_ids(
        documents(*copies, *paraphrases, *reversed_copies, *clean),
        table(BENCHMARK_SCHEMA, *enumerate(items)),
        **options,
    )
    assert leaked_ids[:150] == [[n] for n in range(150)]
    # After paraphrasing, an item of eight frequent words may match no better than chance.
    assert all(
        ids == [n] or (ids == [] and n % 5 == 0)
        for n, ids in enumerate(leaked_ids[150:300])
    )
    assert leaked_ids[300:] == [[]] * 300


def test_detects_item_whose_copies_inflate_document_frequency(documents, table):
    item = generate_text(1, 6)
    texts = [
        f"{generate_text(n, n % 40)} {item if n % 3 else ''} {generate_text(900 + n, 20)}"
        for n in range(2, 600)
    ]
    leaked_ids = find_leaked_ids(
        documents(*texts), table(BENCHMARK_SCHEMA, (7, item), (8, generate_text(0, 50)))
    )
    assert leaked_ids == [[7] if n % 3 else [] for n in range(2, 600)]


def test_detects_long_excerpts_of_long_items(documents, table):
    items = [generate_text(seed, 200).split() for seed in range(60)]
    halves = [words[:100] for words in items]
    passages = [words[n : n + 32] for n, words in enumerate(items)]
    phrases = [words[n : n + 8] for n, words in enumerate(items)]
    texts = [
        surround_with_filler(" ".join(words), n)
        for n, words in enumerate([*halves, *passages, *phrases])
    ]
    leaked_ids = find_leaked_ids(
        documents(*texts), table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    )
    assert leaked_ids == [[n] for n in range(60)] * 2 + [[]] * 60


def test_flags_loose_paraphrase_only_when_answer_is_present(documents, table):
    question = generate_text(1, 40)
    paraphrase = " other ".join(question.split()[::2])
    benchmark = table(
        f"{BENCHMARK_SCHEMA}, answer string", (7, question, "Forty-two tons")
    )
    texts = [
        f"{paraphrase} forty two tons",
        f"{paraphrase} nine tons",
        "forty two tons",
        generate_text(2, 50_000),
    ]
    result = find_leaks(
        documents(*(surround_with_filler(text, n) for n, text in enumerate(texts))),
        benchmark,
    )
    assert_rows(
        result.filter("contaminated").select("doc_id", "leaks.answer_found"),
        [(0, [True])],
    )


def test_handles_edge_cases_in_documents_and_benchmark(odd_docs, table, added_columns):
    last_line = generate_text(399, 500)
    benchmark = table(
        BENCHMARK_SCHEMA,
        (1, None),
        (2, ""),
        (3, "Word"),
        (None, generate_text(5, 30)),
        (4, last_line),
        (4, last_line),
    )
    results_by_text = added_columns(
        find_leaks(odd_docs, benchmark), "contaminated", "leaks"
    )
    flagged = {
        len(text.split()): [leak.item_id for leak in leaks]
        for text, (contaminated, leaks) in results_by_text.items()
        if contaminated
    }
    assert flagged == {60: [None], 150_000: [4]}


def test_handles_empty_corpus_or_benchmark(no_docs, documents, table):
    assert find_leaked_ids(no_docs, table(BENCHMARK_SCHEMA)) == []
    assert find_leaked_ids(
        documents(generate_text(1, 50)), table(BENCHMARK_SCHEMA)
    ) == [[]]


def test_sample_data_leaks_match_exact_substring_search(spark, sample_folder):
    docs, items = (
        pq.read_table(f"{sample_folder}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc["doc_id"]: [
            item["item_id"]
            for item in items
            if " ".join(item["text"].split()) in " ".join(doc["text"].split())
        ]
        for doc in docs
    }
    assert any(expected.values())
    result = queries.benchmark_leaks(spark, sample_folder)
    assert dict(result.select("doc_id", "item_ids").collect()) == expected

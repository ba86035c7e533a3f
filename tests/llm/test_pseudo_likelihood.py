"""Tests for the numerical correctness of WindowNetwork and for training it on a synthetic grammar."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from starwright.llm import queries
from starwright.llm.pseudo_likelihood import (
    TrainingSchedule,
    score_documents,
    train_masked_model,
)
from starwright.llm.window_network import WindowNetwork
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

TOKENS = 40


@pytest.fixture
def network():
    network = WindowNetwork(1000 / np.arange(1, TOKENS + 1), width=3, hidden=4)
    network.parameters = np.random.default_rng(1).normal(size=len(network.parameters))
    return network


def generate_sentences(seed, count):
    """Generate sentences in which each verb has a fixed subject and object."""
    return [
        f"subject{n} verb{n} object{n}"
        for n in random.Random(seed).choices(range(30), k=count)
    ]


def test_masked_token_probabilities_sum_to_one(network):
    sequences = np.array([[3, 9, token, 30] for token in range(TOKENS)])
    stream, positions = network.pad(sequences.ravel(), np.full(TOKENS, 4))
    assert np.exp(
        network.log_probabilities(stream, positions[2::4])
    ).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_stops_at_document_boundaries(network):
    def score_middle(*tokens, lengths=(5,)):
        return network.log_probabilities(
            *network.pad(np.array(tokens), np.array(lengths))
        )[2]

    assert (
        len(
            {
                score_middle(1, 2, 3, 4, 5),
                score_middle(9, 2, 3, 4, 5),
                score_middle(1, 2, 3, 4, 9),
            }
        )
        == 3
    )
    assert score_middle(1, 2, 3, 4, 5, lengths=(3, 2)) == pytest.approx(
        score_middle(1, 2, 3, 8, 9, lengths=(3, 2))
    )


def test_gradient_matches_finite_differences(network):
    stream, positions = network.pad(
        np.random.default_rng(2).integers(TOKENS, size=60), np.array([25, 0, 35])
    )
    numerical_gradient = []
    for step in np.eye(len(network.parameters)) * 1e-6:
        baseline = network.log_probabilities(stream, positions).sum()
        network.parameters += step
        numerical_gradient.append(
            (baseline - network.log_probabilities(stream, positions).sum()) / 1e-6
        )
        network.parameters -= step
    assert network.gradient(stream, positions) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_held_out_sentences_have_lower_perplexity_than_shuffled_words(documents):
    corpus = documents(*(" ".join(generate_sentences(seed, 40)) for seed in range(200)))
    model = train_masked_model(
        corpus,
        schedule=TrainingSchedule(epochs=4, mask_rate=1, batch=64, learning_rate=0.01),
    )
    words = " ".join(generate_sentences(999, 40)).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        generate_text(1, 120),
    ]
    fluent, shuffled, out_of_domain = (
        row.pseudo_perplexity
        for row in sorted(score_documents(documents(*texts), model).collect())
    )
    assert fluent < 3 and 90 < shuffled < out_of_domain


def test_rare_words_are_scored_by_frequency(documents):
    model = train_masked_model(
        documents("the " * 100 + "seldom " * 8 + "once"), frequent_tokens=1
    )
    rare, singleton, unseen = (
        row[2]
        for row in sorted(
            score_documents(documents("seldom", "once", "never"), model).collect()
        )
    )
    assert (rare - singleton, singleton - unseen) == pytest.approx(
        (np.log(8), 0), abs=1e-5
    )


def test_untrained_network_matches_unigram_model_on_edge_case_rows(odd_docs):
    tokenized = [
        (doc_id, (text or "").encode().lower().split())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    counts, expected = Counter(token for _, tokens in tokenized for token in tokens), []
    normalizer = counts.total() + 2
    for doc_id, tokens in tokenized:
        log_likelihood = sum(math.log(counts[token] / normalizer) for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                log_likelihood,
                math.exp(-log_likelihood / len(tokens)) if tokens else None,
            )
        )

    model = train_masked_model(
        odd_docs, frequent_tokens=300, schedule=TrainingSchedule(learning_rate=0)
    )
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[2]))
        for rows in (score_documents(odd_docs, model).collect(), expected)
    )
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-4
    )


def test_handles_empty_training_set(no_docs, documents):
    model = train_masked_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert_rows(
        score_documents(documents("two words"), model), [(0, 2, 2 * math.log(0.5), 2.0)]
    )


def test_low_quality_text_has_higher_perplexity_on_sample(spark, sample_folder):
    scored = queries.pseudo_likelihoods(spark, sample_folder).toPandas()
    assert len(scored) == scored.doc_id.nunique() == 1000
    labelled = scored.merge(
        queries.read_table(spark, sample_folder, "labels").toPandas()
    )
    low_quality, high_quality = labelled.groupby("quality").pseudo_perplexity.median()
    assert low_quality > high_quality

"""Test the forward algorithm against brute-force segmentation, and accuracy on held-out documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import queries
from starwright.llm.language import identify_languages, train_language_models
from starwright.llm.segmentation import Lattice, PieceTrie
from tests.llm.corpus import SYLLABLES, generate_text

TRIE = PieceTrie([b" a", b"ab", b"ba", b"abab", b" bab", "é".encode(), b"NO", b"a b"])
PROBABILITIES = (
    np.random.default_rng(0).random((2, len(TRIE.spellings))) * TRIE.is_piece / 100
)
WORDS = [b"ab", b"ababab", b"c", "babéa".encode(), b"aba"]


def iter_segmentations(suffix):
    if not suffix:
        yield []
    for node, piece in enumerate(TRIE.spellings):
        if TRIE.is_piece[node] and suffix.startswith(piece):
            yield from (
                [node, *tail] for tail in iter_segmentations(suffix[len(piece) :])
            )


def test_likelihoods_sum_over_all_segmentations():
    expected = [
        [
            math.log(
                sum(row[nodes].prod() for nodes in iter_segmentations(b" " + word))
            )
            for word in WORDS
        ]
        for row in PROBABILITIES
    ]
    assert Lattice(TRIE, pa.array(WORDS)).log_likelihoods(
        PROBABILITIES
    ) == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    expected = np.zeros(len(TRIE.spellings))
    word_counts = np.array([3, 1, 4, 1, 5])
    for word, count in zip(WORDS, word_counts):
        segmentations = list(iter_segmentations(b" " + word))
        weights = np.array([PROBABILITIES[0, nodes].prod() for nodes in segmentations])
        for nodes, posterior in zip(segmentations, weights / weights.sum()):
            np.add.at(expected, nodes, count * posterior)
    actual = Lattice(TRIE, pa.array(WORDS)).expected_counts(
        PROBABILITIES[0], word_counts
    )
    assert actual == pytest.approx(expected)


def test_very_long_word_does_not_underflow():
    space_log_prob, letter_log_prob = (
        np.log(PROBABILITIES[:, TRIE.spellings.index(piece)]) for piece in (b" ", b"c")
    )
    actual = Lattice(TRIE, pa.array([b"c" * 5000])).log_likelihoods(PROBABILITIES)
    assert actual[:, 0] == pytest.approx(space_log_prob + 5000 * letter_log_prob)


def test_identifies_short_texts_and_dominant_language_of_long_text(table, documents):
    rows = [
        (generate_text(seed, 50, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    models = train_language_models(
        table("text string, lang string", *rows),
        queries.load_multilingual_vocabulary(),
        10,
    )
    texts = [generate_text(99, 2, language).upper() for language in SYLLABLES] + [
        f"{generate_text(1, 5000)} {generate_text(1, 20_000, 'de')}"
    ]
    predictions = sorted(identify_languages(documents(*texts), models).collect())
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "de"]
    unknown = identify_languages(
        documents("Καλημέρα σε όλους", "今日は良い天気です"), models
    ).collect()
    assert (
        max(row.lang_score for row in unknown) < 0.5
        and min(row.lang_score for row in predictions) > 0.99
    )


def test_handles_edge_case_rows(odd_docs, added_columns):
    result = identify_languages(
        odd_docs,
        train_language_models(odd_docs, queries.load_multilingual_vocabulary()),
    )
    predictions = added_columns(result, "lang_pred", "lang_score")
    assert [predictions[text] for text in (None, "", " \t\r\n ", "12 345 !!! ...")] == [
        ("und", 0.0)
    ] * 4
    assert (
        predictions[generate_text(5, 60)],
        predictions[generate_text(8, 40, "de")],
    ) == (("en", 1.0), ("de", 1.0))


def test_handles_empty_training_set(no_docs, documents):
    models = train_language_models(no_docs, TRIE)
    assert identify_languages(no_docs, models).collect() == []
    assert identify_languages(documents("words"), models).collect() == [
        (0, "words", "und", 0.0)
    ]


def test_accuracy_on_held_out_sample(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.predicted_languages(spark, sample_folder)
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99

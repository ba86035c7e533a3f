"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import deobfuscation, queries
from starwright.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import generate_text

INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT!!": "idiot",
    "i d i o t.": "idiot",
    "i.d.i.o.t": "idiot",
    "iiidiiooooot": "idiot",
    "1 0 5 3 r": "loser",
    "lоsеr": "loser",
    "$tuuu-p1d": "stupid",
    "w0rthle$$": "worthless",
    "worthlessssss": "worthless",
}
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(documents, table):
    texts = [
        f"{generate_text(n, 40)} {INSULTS[n // 5 % 4] if n % 5 == 0 else 'a good book'} in 2024"
        for n in range(400)
    ]
    return train_toxicity_model(
        documents(*texts),
        table(LABEL_SCHEMA, *[(n, int(n % 5 == 0)) for n in range(400)]),
        200,
    )


def deobfuscate_texts(model, *texts):
    return [
        text.strip()
        for text in model.characters.restore(pa.array(texts, pa.string())).to_pylist()
    ]


def test_reverses_obfuscation_and_preserves_plain_words(model):
    assert deobfuscate_texts(model, *OBFUSCATIONS) == list(OBFUSCATIONS.values())
    assert deobfuscate_texts(
        model, "A GOOD book, in 2024.", "a l o s e r", "東京 10.5", None, "..."
    ) == [
        "a good book in 2024",
        "a loser",
        "東京 10.5",
        "",
        "",
    ]


@pytest.mark.parametrize("written", ["l1o$$", "g00d", "a-n!", "thee3r"])
def test_decoder_finds_minimum_cost_path(model, written):
    code_points = np.array([ord(character) for character in written + " "], np.int32)
    candidates, costs = deobfuscation._readings(
        code_points, np.array([0, len(code_points)])
    )

    def compute_word_cost(word):
        ngrams = [
            sum(
                ord(c) << 12 * offset
                for offset, c in enumerate(f"{word} "[end::-1][:5])
            )
            for end in range(len(word) + 1)
        ]
        return model.characters.costs(np.array(ngrams)).sum()

    paths = []
    for choices in product(*(np.flatnonzero(np.isfinite(row)) for row in costs)):
        indices = np.arange(len(choices)), list(choices)
        words = "".join(map(chr, candidates[indices])).replace("\0", "").split()
        paths.append(
            (costs[indices].sum() + sum(map(compute_word_cost, words)), " ".join(words))
        )
    assert deobfuscate_texts(model, written) == [min(paths)[1]]


def test_cached_spans_are_not_decoded_again(model, monkeypatch):
    original_readings = deobfuscation._readings
    decoded_spans = []

    def readings_spy(code_points, offsets):
        decoded_spans.extend("".join(map(chr, code_points)).split())
        return original_readings(code_points, offsets)

    monkeypatch.setattr(deobfuscation, "_readings", readings_spy)
    assert deobfuscate_texts(model, "l0ser 5tupid") == ["loser stupid"]
    assert deobfuscate_texts(model, "5tupid", "idi0t l0ser") == [
        "stupid",
        "idiot loser",
    ]
    assert decoded_spans == ["l0ser", "5tupid", "idi0t"]


def test_cache_eviction_does_not_change_output(model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "_REMEMBERED_BYTES", 100)
    for texts in (
        list(OBFUSCATIONS),
        list(OBFUSCATIONS)[::-1],
        list(OBFUSCATIONS)[::2],
    ):
        assert deobfuscate_texts(model, *texts) == [
            OBFUSCATIONS[text] for text in texts
        ]
        assert 0 < len(model.characters._recent.spans) < 4


def test_obfuscated_and_plain_insults_score_equally(model, documents):
    texts = [
        f"{generate_text(900, 30)} {word}"
        for word in (*OBFUSCATIONS, *OBFUSCATIONS.values(), "a g00d b o o k")
    ]
    scores = [
        row.toxicity
        for row in sorted(score_toxicity(documents(*texts), model).collect())
    ]
    assert scores[: len(OBFUSCATIONS)] == scores[len(OBFUSCATIONS) : -1]
    assert min(scores[:-1]) > 0.5 > scores[-1]


def test_detects_insults_at_end_of_long_text(model, documents):
    docs = documents(
        generate_text(1, 30_000), f"{generate_text(1, 30_000)} {' '.join(OBFUSCATIONS)}"
    )
    assert [
        row.toxicity > 0.5 for row in sorted(score_toxicity(docs, model).collect())
    ] == [False, True]


def test_handles_edge_case_rows_and_labels(odd_docs, table, added_columns):
    labels = table(
        LABEL_SCHEMA,
        (1, 0),
        (2, None),
        (None, 1),
        (5, 0),
        (5, 1),
        (6, 1),
        (7, 0),
        (11, 0),
        (99, 1),
    )
    actual = added_columns(
        score_toxicity(odd_docs, train_toxicity_model(odd_docs, labels)),
        "restored",
        "toxicity",
    )
    assert all(0 <= score <= 1 for _, score in actual.values())
    assert (
        actual[None] == actual[""]
        and actual[""][1] < 0.5 < actual[generate_text(5, 60)][1]
    )


def test_handles_empty_training_set(no_docs, documents, table):
    untrained_model = train_toxicity_model(no_docs, table(LABEL_SCHEMA))
    assert score_toxicity(no_docs, untrained_model).collect() == []
    assert score_toxicity(
        documents("any w0rds"), untrained_model
    ).first().toxicity == pytest.approx(0.25)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, large_sample_folder):
    labels = queries.read_table(spark, large_sample_folder, "labels")
    scored = queries.toxicity_scores(spark, large_sample_folder).where("held_out")
    scored = scored.join(labels, "doc_id").toPandas()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert scored.predicted[scored.toxic == 1].mean() >= 0.88
    assert scored.predicted[scored.toxic == 0].mean() <= 0.005

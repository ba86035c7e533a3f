"""Batch invariance tests: a text's result must not depend on the other texts in its batch."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starwright.llm import decontamination, queries
from starwright.llm.bm25 import CorpusStatistics, PostingLists
from starwright.llm.language import train_language_models
from starwright.llm.latent import fit_latent_space
from starwright.llm.minhash import SimilarityConfig
from starwright.llm.pseudo_likelihood import train_masked_model
from starwright.llm.toxicity import train_toxicity_model
from tests.llm.corpus import generate_text

BENCHMARK_ITEM = generate_text(3, 12)
TEXT_FRAGMENTS = [
    *"aab i1!.-$ \n\t\0İßо々µ\u0301\u00a0\u2028😀",
    " ",
    " ",
    generate_text(1, 3),
    BENCHMARK_ITEM,
    "x" * 1500,
]
TEXTS = (
    st.none()
    | st.text(max_size=8)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
)


@pytest.fixture(scope="module")
def measures(table):
    rows = [
        (n, generate_text(n, 40, language), language, n % 2)
        for n, language in enumerate(["en", "de"] * 20)
    ]
    docs = table("doc_id long, text string, lang string, toxic int", *rows)
    items = pa.table({"item_id": [1], "text": [BENCHMARK_ITEM], "answer": [""]})
    block = decontamination._BenchmarkBlock(
        items, fit_latent_space([docs], 64), decontamination.LeakRule()
    )
    statistics = CorpusStatistics.of(docs)
    toxicity_model = train_toxicity_model(docs, docs)
    shard = PostingLists.of(pa.array([row[1] for row in rows]), statistics)
    return [
        SimilarityConfig().sketch,
        train_language_models(docs, queries.load_multilingual_vocabulary()).identify,
        train_masked_model(docs).predictor.score,
        lambda texts: [
            toxicity_model.characters.restore(texts),
            toxicity_model.score(texts),
        ],
        lambda texts: [[len(leaks) for leaks in block.search(texts)[0]]],
        lambda texts: shard.best_matches(PostingLists.of(texts, statistics).queries()),
    ]


def compute_metric_rows(metric_fn, texts):
    return list(
        zip(
            *(
                pa.array(column).to_pylist()
                for column in metric_fn(pa.array(texts, pa.string()))
            )
        )
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example([None, "", " "])
@example(["i d", "i o t", "ab1" * 300_000])
def test_batched_results_match_single_text_results(measures, texts):
    for metric_fn in measures:
        for text, batched in zip(
            texts, compute_metric_rows(metric_fn, texts), strict=True
        ):
            [unbatched] = compute_metric_rows(metric_fn, [text])
            assert batched == tuple(
                pytest.approx(x, rel=1e-4) if isinstance(x, float) else x
                for x in unbatched
            )

"""Toxicity scoring for deobfuscated text.

The classifier is a sparse logistic regression on the words and word prefixes of the deobfuscated
text. A document takes the score of its highest-scoring passage and all weights are non-negative, so
neither document length nor benign words can dilute toxic content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starwright.llm.deobfuscation import PORTION_BYTES, CharacterModel
from starwright.llm.ragged import parent_indices, ranges, run_starts
from starwright.llm.tasks import (
    Batches,
    Columns,
    with_text_metrics,
    intermediates,
    map_partitions,
    rebatch,
    sample_per_label,
    share,
)
from starwright.llm.training import Adam
from starwright.llm.words import Words, plain_words
from starwright.operators.rows import first_per_key

_STEM_BYTES = 5
_TEXT_ID_BITS = 24
_PASSAGE_WORDS = 256
_L1_PENALTY = 0.3
_PRIOR_WEIGHT = 0.5
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the classifier's cues (selected features), weights and bias."""

    characters: CharacterModel
    cues: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        return _sigmoid(
            _CueOccurrences(*_find_cues(texts, self.cues)).worst(self.weights)[0]
            + self.bias
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, documents_per_label: int = 10_000
) -> ToxicityModel:
    """Fit the character model on all of ``docs``, and the classifier on a stratified labelled sample.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Up to ``documents_per_label`` full documents are
    sampled per label, and the bias is corrected for the true class distribution. Words and stems that
    are clearly more frequent in toxic documents are selected as cues, the regression's features.

    Null labels and labels with a null or unmatched id are ignored. Conflicting labels resolve to toxic,
    and documents are deduplicated by id. With no labels, every text scores 0.25.
    """
    char_model = CharacterModel.of(docs)
    broadcast_model = share(docs.sparkSession, char_model)
    doc_labels = labels.selectExpr("doc_id", "int(int(toxic) > 0) AS toxic").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with intermediates(docs.sparkSession) as materialise:
        doc_labels = materialise(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        totals = dict(doc_labels.groupBy("toxic").count().collect())
        sampled_ids = broadcast(
            sample_per_label(doc_labels, "toxic", "doc_id", documents_per_label)
        )
        sample = first_per_key(
            docs.select("doc_id", "text").join(sampled_ids, "doc_id"),
            ["doc_id"],
            ["text"],
        )
        sample = materialise(
            with_text_metrics(
                sample,
                lambda texts: [broadcast_model.value.restore(texts)],
                "text string",
                PORTION_BYTES,
            )
        )

        cue_stats = _select_cues(sample, materialise)
        cues = pd.Index(cue_stats["feature"].to_numpy())
        schema = "passages array<int>, cues array<int>, counts array<int>"
        examples = (
            with_text_metrics(sample, lambda texts: _find_cues(texts, cues), schema)
            .drop("text")
            .toArrow()
        )
    label_totals = np.array([totals.get(0, 0), totals.get(1, 0)])
    return ToxicityModel(
        char_model,
        cues,
        *_fit_logistic_regression(examples.sort_by("doc_id"), cue_stats, label_totals),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored``, the full deobfuscated text, and ``toxicity``, a score from 0 to 1.

    Null or empty text gets the same score as any text without cues. Rows are scored independently from
    their text alone, so null and duplicate ids need no special handling. Empty input gives empty output.
    Existing columns are preserved unless they share a name with the two new ones.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        deobfuscated = broadcast_model.value.characters.restore(texts)
        return deobfuscated, broadcast_model.value.score(deobfuscated)

    return with_text_metrics(
        docs, score_batch, "restored string, toxicity double", PORTION_BYTES
    )


class _CueOccurrences:
    """Per-passage cue occurrences for a batch of texts, built from the output of :func:`_find_cues`."""

    def __init__(self, passages: pa.Array, cues: pa.Array, counts: pa.Array) -> None:
        self.size = len(cues)
        self.texts = parent_indices(cues.value_lengths().to_numpy())
        self.cues = cues.flatten().to_numpy()
        self.strengths = 1 + np.log(counts.flatten().to_numpy())
        self.passages = (
            np.cumsum(run_starts(self.texts, passages.flatten().to_numpy())) - 1
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score and the feature values that contribute to it."""
        scores = np.bincount(self.passages, weights[self.cues] * self.strengths)[
            self.passages
        ]
        max_scores = np.zeros(self.size)
        np.maximum.at(max_scores, self.texts, scores)
        return max_scores, self.strengths * (scores == max_scores[self.texts])


def _hash_features(
    words: Words, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and a 40-bit hash for every word and for the stem of every long word."""
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = replace(
        words, starts=words.starts[is_long], ends=words.starts[is_long] + _STEM_BYTES
    )
    hashes = np.concatenate([words.hashes(), ~stems.hashes()])
    return np.concatenate([group_ids, group_ids[is_long]]), (
        hashes >> _TEXT_ID_BITS
    ).view(np.int64)


def _find_cues(texts: pa.Array, cues: pd.Index) -> Columns:
    """Count cues per passage, returning parallel lists of passage ids, cue indices and counts per text."""
    words = plain_words(texts)
    passage_starts = (
        np.arange(len(words.starts)) - ranges(0, words.counts) % _PASSAGE_WORDS
    )
    passages, features = _hash_features(words, passage_starts)
    cue_indices = cues.get_indexer(features)
    pairs, counts = np.unique(
        passages[cue_indices >= 0] << 32 | cue_indices[cue_indices >= 0],
        return_counts=True,
    )
    passages, cue_indices = np.divmod(pairs, 1 << 32)
    offsets = np.searchsorted(passages, words.bounds)
    return [
        pa.LargeListArray.from_arrays(offsets, column)
        for column in (passages, cue_indices, counts)
    ]


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch(batches, PORTION_BYTES):
        words = plain_words(batch["text"])
        doc_indices, features = _hash_features(words, words.text_numbers)
        pairs = np.sort(features << _TEXT_ID_BITS | doc_indices).view(np.uint64)
        features, doc_indices = np.divmod(pairs[run_starts(pairs)], 1 << _TEXT_ID_BITS)
        starts = np.flatnonzero(run_starts(features))
        toxic_freq = np.add.reduceat(batch["toxic"].to_numpy()[doc_indices], starts)
        yield features[starts].view(np.int64), toxic_freq, np.diff(
            starts, append=len(features)
        )


def _select_cues(
    sample: DataFrame, materialise: Callable[[DataFrame], DataFrame]
) -> pa.Table:
    """Select features that occur in multiple toxic documents with at least twice the baseline odds.

    The base rate is the toxic share of all feature-document pairs, which corrects for longer toxic texts.
    """
    schema = "feature long, toxic long, holders long"
    counts = map_partitions(
        sample.select("text", "toxic"), _count_document_frequencies, schema
    ).groupBy("feature")
    counts = materialise(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders"))
    )
    base_rate = counts.selectExpr("sum(toxic) / (sum(holders) + 1)").first()[0] or 0.0
    toxic_freq = col("toxic")
    doc_freq = col("holders")
    is_predictive = (
        toxic_freq * (1 - base_rate) >= 2 * (doc_freq - toxic_freq) * base_rate
    )
    return counts.where((toxic_freq > 1) & is_predictive).toArrow().sort_by("feature")


def _conservative_log_ratios(
    cue_stats: pa.Table, sample_counts: np.ndarray
) -> np.ndarray:
    """Return each cue's toxic-to-clean log-likelihood ratio, shrunk by two standard errors on both counts."""
    toxic_freq = cue_stats["toxic"].to_numpy()
    doc_freq = cue_stats["holders"].to_numpy()
    toxic_rate_lower = np.square(np.sqrt(toxic_freq) - 1) / (sample_counts[1] + 1)
    clean_rate_upper = np.square(np.sqrt(doc_freq - toxic_freq + 1) + 1) / (
        sample_counts[0] + 1
    )
    return np.log(np.maximum(toxic_rate_lower / clean_rate_upper, 1))


def _fit_logistic_regression(
    examples: pa.Table, cue_stats: pa.Table, label_totals: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise log loss by projected gradient descent, with an L1 penalty and a prior at the log ratios.

    Without the prior, toxic terms that usually co-occur would each get too little weight to count alone.
    """
    labels = examples["toxic"].to_numpy()
    occurrences = _CueOccurrences(
        *(examples[name].combine_chunks() for name in ("passages", "cues", "counts"))
    )
    sample_counts = np.bincount(labels, minlength=2)
    prior = _conservative_log_ratios(cue_stats, sample_counts)
    weights = prior.copy()
    bias = np.log([(sample_counts[1] + 1) / (sample_counts[0] + 3)])
    optimiser = Adam([weights, bias], rate=0.3)
    for _ in range(_TRAINING_STEPS):
        scores, feature_values = occurrences.worst(weights)
        errors = _sigmoid(scores + bias) - labels
        gradient = np.bincount(
            occurrences.cues, errors[occurrences.texts] * feature_values, len(weights)
        )
        optimiser.step(
            [
                gradient + _L1_PENALTY + _PRIOR_WEIGHT * (weights - prior),
                errors.sum(keepdims=True),
            ]
        )
        np.maximum(weights, 0, out=weights)
    sampling_weights = (label_totals + 1) / (sample_counts + 1)
    return weights, bias[0] + np.log(sampling_weights[1] / sampling_weights[0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

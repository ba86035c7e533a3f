"""Language identification using unigram models over a public subword vocabulary.

Each language has one probability per subword piece. A text's likelihood is marginalised over all its
segmentations (Kudo, "Subword regularization", 2018), and the probabilities are fitted to that
marginal likelihood by expectation-maximisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starwright.llm.segmentation import Lattice, PieceTrie
from starwright.llm.tasks import (
    Batches,
    Columns,
    with_text_metrics,
    intermediates,
    map_partitions,
    rebatch,
    sample_per_label,
    share,
    sum_over_partitions,
    valid_utf8_text,
)
from starwright.llm.training import softmax
from starwright.llm.words import Words, plain_words

UNDETERMINED = "und"

# Probability mass that each language model spreads uniformly over all pieces.
_UNSEEN_SMOOTHING = 1e-3
# The unknown-language model has more uniform mass, so it wins when most pieces were unseen in training.
_UNKNOWN_SHARE = 1e-2
# Each distinct word is segmented once per batch, so larger batches save work.
_BATCH_BYTES = 3 << 20
# The forward pass takes one step per byte of the longest word, so words over this limit are split.
_MAX_WORD_LENGTH = 1024


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models, stored as one row of piece probabilities per language."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior under a uniform prior.

        An additional background model, uniform over all pieces, represents languages unseen in training.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = _split_words(texts)
        (distinct, codes), text_ids = words.distinct(), words.text_numbers
        models = np.vstack([self.probabilities, _UNKNOWN_SHARE * self.trie.uniform])
        word_scores = Lattice(self.trie, distinct).log_likelihoods(models)
        text_scores = np.array(
            [np.bincount(text_ids, row[codes], len(texts)) for row in word_scores],
            float,
        )
        posterior = softmax(text_scores.T)[:, :-1].max(axis=1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best = np.where(
            has_letter, text_scores[:-1].argmax(axis=0), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best),
            posterior * has_letter,
        )


def train_language_models(
    docs: DataFrame,
    trie: PieceTrie,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit one model per ``lang`` value on up to ``texts_per_language`` distinct, untruncated texts.

    Rows with a null language or no letters in their text are ignored, and texts are deduplicated.
    If no rows remain, the result contains no languages.
    """
    labelled = docs.select(
        col("lang").cast("string"),
        valid_utf8_text(),
        xxhash64("text").alias("fingerprint"),
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    with intermediates(docs.sparkSession) as store:
        sample_keys = store(
            sample_per_label(
                store(labelled.drop("text")), "lang", "fingerprint", texts_per_language
            )
        )
        languages = sorted(
            row.lang for row in sample_keys.select("lang").distinct().collect()
        )
        sample = (
            labelled.join(F.broadcast(sample_keys), ["lang", "fingerprint"])
            .select("lang", "text")
            .distinct()
        )
        word_counts = map_partitions(
            sample, _count_words, "lang string, word binary, n long"
        )
        word_counts = store(
            word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )

        models = LanguageModels(
            trie, languages, np.tile(trie.uniform, (len(languages), 1))
        )
        for _ in range(iterations):
            counts = _expected_piece_counts(word_counts, models)
            probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            models = LanguageModels(
                trie,
                languages,
                (1 - _UNSEEN_SMOOTHING) * probabilities
                + _UNSEEN_SMOOTHING * trie.uniform,
            )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, based only on each document's full text.

    A text unlike any trained language gets the closest one with a low score. Null texts and texts
    without letters get ``und`` and 0, as do all texts if ``models`` has no languages. Ties go to the
    language that sorts first. Rows are processed independently, so duplicates and null IDs need no
    special handling, and an empty input gives an empty result. Existing columns are preserved, except
    those replaced by the two output columns.
    """
    broadcast = share(docs.sparkSession, models)
    schema = "lang_pred string, lang_score double"
    return with_text_metrics(
        docs, lambda texts: broadcast.value.identify(texts), schema, _BATCH_BYTES
    )


def _split_words(texts: pa.Array) -> Words:
    return plain_words(texts, digits=False).no_longer_than(_MAX_WORD_LENGTH)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique().to_pylist():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch(batches, _BATCH_BYTES):
        for language, rows in _group_by_language(batch):
            distinct, codes = _split_words(rows["text"]).distinct()
            yield pa.repeat(language, len(distinct)), distinct, np.bincount(codes)


def _expected_piece_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    broadcast = share(word_counts.sparkSession, models)
    shape = models.probabilities.shape

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for language, rows in (
            group for batch in batches for group in _group_by_language(batch)
        ):
            lang_idx = broadcast.value.languages.index(language)
            lattice = Lattice(broadcast.value.trie, rows["word"])
            counts[lang_idx] += lattice.expected_counts(
                broadcast.value.probabilities[lang_idx], rows["n"].to_numpy()
            )
        return counts

    return sum_over_partitions(
        word_counts, count_partition, models.probabilities.size, np.float64
    ).reshape(shape)

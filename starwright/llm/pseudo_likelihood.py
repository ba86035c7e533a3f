"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each token is masked in turn and predicted from its left and right context, and the log probabilities
are summed. Text is tokenized on whitespace, with A-Z lowercased. The network's vocabulary holds the
most frequent tokens plus one shared class for all rare tokens. Probabilities within that class come
from exact token counts over the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    size,
    try_divide,
)

from starwright.llm.tasks import (
    Batches,
    Columns,
    with_text_metrics,
    coalesce_partitions,
    map_partitions,
    share,
    stored,
    sum_over_partitions,
    iter_text_batches,
    valid_utf8_text,
)
from starwright.llm.training import Adam
from starwright.llm.window_network import WindowNetwork
from starwright.llm.words import Words, spaced_words
from starwright.operators.joins import lookup

RARE_TOKEN_ID = 0

_COUNT_BATCH_BYTES = 4 << 20
_TOKENS_PER_PASS = 1 << 14


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. Each epoch masks a new ``mask_rate`` sample of every document's tokens."""

    epochs: int = 3
    mask_rate: float = 0.05
    batch: int = 2048
    learning_rate: float = 0.003


@dataclass(frozen=True)
class Predictor:
    """A vocabulary of frequent token hashes and the network that predicts them."""

    vocabulary: pd.Index
    network: WindowNetwork

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to token ids, starting at 1. Out-of-vocabulary tokens get ``RARE_TOKEN_ID``."""
        return self.vocabulary.get_indexer(hashes.view(np.int64)) + 1

    def numbers_around(self, words: Words, mask_indices: np.ndarray) -> np.ndarray:
        """Look up token ids only in the context windows around ``mask_indices``, leaving the rest at 0."""
        token_ids = np.zeros(len(words.starts), np.int32)
        radius = self.network.reach
        np.put(
            token_ids,
            mask_indices[:, None] + np.arange(-radius, radius + 1),
            1,
            mode="clip",
        )
        context_indices = np.flatnonzero(token_ids > 0)
        context_words = replace(
            words,
            starts=words.starts[context_indices],
            ends=words.ends[context_indices],
        )
        token_ids[context_indices] = self.numbers(context_words.hashes())
        return token_ids

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's token count, summed network log probability and rare token hashes."""
        words = spaced_words(texts)
        hashes = words.hashes().view(np.int64)
        padded_ids, positions = self.network.pad(self.numbers(hashes), words.counts)
        scores = np.zeros(len(positions))
        for start in range(0, len(positions), _TOKENS_PER_PASS):
            batch_slice = slice(start, start + _TOKENS_PER_PASS)
            scores[batch_slice] = self.network.log_probabilities(
                padded_ids, positions[batch_slice]
            )
        rare_indices = np.flatnonzero(padded_ids[positions] == RARE_TOKEN_ID)
        rare_hashes = pa.LargeListArray.from_arrays(
            np.searchsorted(rare_indices, words.bounds), hashes[rare_indices]
        )
        return (
            words.counts,
            np.bincount(words.text_numbers, scores, len(texts)),
            rare_hashes,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A fixed-size predictor and a materialized table with the count ``n`` of each ``token`` in the corpus."""

    predictor: Predictor
    counts: DataFrame
    rare_total: int


def train_masked_model(
    docs: DataFrame,
    frequent_tokens: int = 16_383,
    radius: int = 2,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> MaskedModel:
    """Count tokens across all documents, then train the network on the full corpus.

    In each epoch every partition trains its own replica, and the replicas are averaged, weighted by
    masked token count. Masks depend only on the partition and epoch, so failed tasks are safe to retry.
    Null and empty texts are ignored. If the corpus has no tokens, all tokens are equally rare.
    """
    texts = docs.select(valid_utf8_text())
    counts = map_partitions(texts, _count_tokens, "token long, n long")
    counts = stored(counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    top_tokens = (
        coalesce_partitions(counts)
        .orderBy(desc("n"), "token")
        .limit(frequent_tokens)
        .toArrow()
    )
    frequencies = top_tokens["n"].to_numpy()
    # A pseudocount of 2 reserves some probability mass for unseen tokens.
    rare_total = (counts.agg(F.sum("n")).first()[0] or 0) - int(frequencies.sum()) + 2

    network = WindowNetwork(np.append(rare_total, frequencies), radius)
    predictor = Predictor(pd.Index(top_tokens["token"].to_numpy()), network)
    for epoch in range(schedule.epochs):
        network.parameters += _average_partition_updates(
            texts, predictor, schedule, epoch
        )
    return MaskedModel(predictor, counts, rare_total)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity`` for each row, in nats.

    Texts are never truncated, and unseen tokens are treated as having a count of 1. A text that is
    null or has no tokens gets 0, 0 and null. Rows are scored independently, including those with null
    or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    broadcast = share(docs.sparkSession, model.predictor)
    schema = "n_tokens long, by_network double, rare array<long>"
    scored = with_text_metrics(
        docs.select("doc_id", "text"),
        lambda texts: broadcast.value.score(texts),
        schema,
    )
    scored = stored(
        scored.drop("text").withColumn("row", monotonically_increasing_id()),
        "network-scores",
    )

    rare_counts = lookup(
        scored.select("row", explode("rare").alias("token")), model.counts, ["token"]
    )
    log_counts = (
        rare_counts.where("n > 1")
        .groupBy("row")
        .agg(F.sum(log("n")).alias("log_counts"))
    )
    rare_log_likelihood = coalesce("log_counts", lit(0)) - col("n_rare") * math.log(
        model.rare_total
    )
    log_likelihood = col("by_network") + rare_log_likelihood
    joined = scored.withColumn("n_rare", size("rare")).join(log_counts, "row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for texts in iter_text_batches(batches, _COUNT_BATCH_BYTES):
        yield np.unique(spaced_words(texts).hashes().view(np.int64), return_counts=True)


def _average_partition_updates(
    texts: DataFrame, predictor: Predictor, schedule: TrainingSchedule, epoch: int
) -> np.ndarray:
    """Train one replica per partition for an epoch and return the weighted mean parameter update."""
    broadcast = share(texts.sparkSession, predictor)

    def train_partition(batches: Batches) -> np.ndarray:
        rng = np.random.default_rng([epoch, TaskContext.get().partitionId()])
        network = deepcopy(broadcast.value.network)
        n_masked = 0
        # A large epsilon damps the updates for tokens with few occurrences.
        optimiser = Adam([network.parameters], schedule.learning_rate, epsilon=0.01)
        for words in map(spaced_words, iter_text_batches(batches)):
            mask_indices = np.flatnonzero(
                rng.random(len(words.starts)) < schedule.mask_rate
            )
            padded_ids, positions = network.pad(
                broadcast.value.numbers_around(words, mask_indices), words.counts
            )
            masked_positions = rng.permutation(positions[mask_indices])
            for start in range(0, len(masked_positions), schedule.batch):
                optimiser.step(
                    [
                        network.gradient(
                            padded_ids, masked_positions[start : start + schedule.batch]
                        )
                    ]
                )
            n_masked += len(masked_positions)
        return (
            np.append(network.parameters - broadcast.value.network.parameters, 1)
            * n_masked
        )

    totals = sum_over_partitions(
        texts, train_partition, len(predictor.network.parameters) + 1
    )
    return totals[:-1] / max(totals[-1], 1)

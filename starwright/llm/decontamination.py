"""Detect benchmark contamination in documents, including paraphrased items.

Candidates are retrieved by cosine similarity between document passages and benchmark items in a
latent semantic space. Each is verified either by the longest common subsequence of the item and the
text around the passage, taking into account whether the answer is present, or by a long verbatim excerpt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starwright.llm.latent import STRIDE, LatentSpace, Passages, fit_latent_space
from starwright.llm.tasks import (
    Columns,
    with_text_metrics,
    share,
    stored,
    valid_utf8_text,
)
from starwright.llm.words import plain_words

_LEAKS_SCHEMA = "array<struct<item_id: long, overlap: double, answer_found: boolean, cosine: double>>"
_ADDED_COLUMNS = ("leaks", "contaminated")
_ITEM_STRIDE = 2 * STRIDE
_ITEM_PASSAGES_PER_MATMUL = 256
_CANDIDATES_PER_STEP = 4096


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a text contains a benchmark item.

    Overlap is the fraction of the item covered by the longest common subsequence, IDF-weighted so
    that frequent words contribute little. It must reach ``overlap``, or only ``overlap_with_answer``
    if the answer appears verbatim. To rule out chance matches, the matched words must also weigh at
    least ``min_evidence`` times the maximum IDF, unless the item is copied verbatim. Items shorter
    than ``min_words`` words are never matched. A passage is a candidate if its cosine similarity is
    at least ``candidate_cosine`` times that of an exact copy.

    A verbatim excerpt of ``excerpt_words`` consecutive words (one passage by default) is a leak
    regardless of overlap, provided that it meets the ``min_evidence`` threshold.
    """

    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    min_evidence: float = 2.0
    min_words: int = 5
    candidate_cosine: float = 0.35
    excerpt_words: int = 2 * STRIDE


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    rank: int = 64,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, an array of ``(item_id, overlap, answer_found, cosine)``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A missing answer falls back to
    the last quarter of the item. Items are broadcast in blocks of about ``block_bytes``, with one pass
    over the documents per block. A higher ``rank`` gives fewer false candidates on large benchmarks.

    Null and empty texts on either side never match, and texts are never truncated. Document rows are
    processed independently, so null and duplicate IDs need no special handling. Leaks are sorted by
    item ID, and only the best is kept for each ID, including null. An empty benchmark flags nothing,
    and an empty corpus gives an empty result. Columns of ``docs`` are preserved, except those replaced
    by the two output columns.
    """
    answer = (col("answer") if "answer" in benchmark.columns else lit(None)).cast(
        "string"
    )
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text(), answer.alias("answer")
    )
    items = stored(items.filter(isnotnull("text")).distinct(), "benchmark-items")
    space = fit_latent_space([docs, items], rank)
    total_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    leaks_df = docs.select(
        struct("*").alias("row"), array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
        ).toArrow()
        leaks_df = _find_block_leaks(
            stored(leaks_df, "leaks") if block_id else leaks_df,
            _BenchmarkBlock(block, space, rule),
        )
    doc_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return leaks_df.select(
        *doc_columns,
        (size("leaks") > 0).alias("contaminated"),
        sort_array("leaks").alias("leaks"),
    )


def weighted_common_subsequence(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``item`` and ``text``."""
    best = np.zeros(len(text) + 1)
    for word, weight in zip(item, weights):
        np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weight * (text == word)), out=best[1:]
        )
    return best[-1]


def weighted_common_substring(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray, min_words: int
) -> float:
    """Return the maximum total weight of a common substring of at least ``min_words`` words."""
    prefix_sums = np.append(0, np.cumsum(weights))
    lengths = np.zeros(len(text) + 1, int)
    best = 0.0
    for end, word in enumerate(item, 1):
        lengths[1:] = (lengths[:-1] + 1) * (text == word)
        if (longest := lengths.max()) >= min_words:
            best = max(best, prefix_sums[end] - prefix_sums[end - longest])
    return best


def _find_block_leaks(leaks_df: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast = share(leaks_df.sparkSession, block)
    matches_df = with_text_metrics(
        leaks_df.select("*", "row.text"),
        lambda texts: broadcast.value.search(texts),
        f"found {_LEAKS_SCHEMA}",
    )
    return matches_df.select("row", concat("leaks", "found").alias("leaks"))


class _BenchmarkBlock:
    """A block of benchmark items, preprocessed for matching."""

    def __init__(self, items: pa.Table, space: LatentSpace, rule: LeakRule) -> None:
        self.rule = rule
        self.idf = space.idf
        self.projection = space.basis * space.idf[:, None]
        self.item_ids = items["item_id"].to_pylist()
        self.least_evidence = rule.min_evidence * space.idf.max()
        words, answers = (
            plain_words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self.words = words.hashes()
        self.word_bounds = words.bounds
        self.answers = answers.hashes()
        self.answer_bounds = answers.bounds

        passages = Passages(self.words, words.counts, _ITEM_STRIDE)
        is_eligible = words.counts[passages.texts] >= rule.min_words
        self.items = passages.texts[is_eligible]
        self.terms = passages.terms[:, is_eligible]
        latent = passages.times(self.projection)[is_eligible]
        latent_norms = np.linalg.norm(latent, axis=1)
        self.directions = latent / np.maximum(latent_norms, 1e-20)[:, None]
        # An exact copy's cosine is item norm / passage norm, times the fraction of the item that fits.
        coverage = np.minimum(
            2 * STRIDE / np.count_nonzero(self.terms, axis=0), 1
        ).astype(np.float32)
        self.least_projections = rule.candidate_cosine * coverage * latent_norms
        self.least_products = (
            rule.candidate_cosine
            * coverage
            * np.square(passages.norms(self.idf)[is_eligible])
        )

    def search(self, texts: pa.Array) -> Columns:
        """Return the list of leaks in each text."""
        words = plain_words(texts)
        hashes = words.hashes()
        leaks = [{} for _ in range(len(texts))]
        for (text_idx, item_idx, start, end), cosine in self._regions(
            Passages(hashes, words.counts)
        ).items():
            region = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]][
                start:end
            ]
            if (match := self._match(item_idx, region)) is not None:
                leak = (self.item_ids[item_idx], *match, cosine)
                leaks[text_idx][leak[0]] = max(leak, leaks[text_idx].get(leak[0], leak))
        return [[list(by_item.values()) for by_item in leaks]]

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document passages, item passages, latent cosines) for pairs that also pass a TF-IDF check."""
        latent = passages.times(self.projection)
        norms = passages.norms(self.idf)
        for start in range(0, len(self.items), _ITEM_PASSAGES_PER_MATMUL):
            batch = slice(start, start + _ITEM_PASSAGES_PER_MATMUL)
            # The passage norm divides both the cosine and its threshold, so it cancels out.
            projections = latent @ self.directions[batch].T
            hits = np.flatnonzero(projections >= self.least_projections[batch])
            for offset in range(0, len(hits), _CANDIDATES_PER_STEP):
                rows, cols = np.divmod(
                    hits[offset : offset + _CANDIDATES_PER_STEP], projections.shape[1]
                )
                terms = passages.terms[:, rows]
                item_passages = start + cols
                term_counts = (terms == self.terms[:, item_passages][:, None]).sum(
                    axis=0, dtype=np.uint8
                )
                dot_products = (term_counts * np.square(self.idf[terms])).sum(axis=0)
                is_match = dot_products >= self.least_products[item_passages]
                yield rows[is_match], item_passages[is_match], (
                    projections[rows, cols] / norms[rows]
                )[is_match]

    def _regions(self, passages: Passages) -> dict[tuple[int, int, int, int], float]:
        """Pad candidates by the item length on each side, snapping to a grid to deduplicate nearby ones."""
        regions: dict[tuple[int, int, int, int], float] = {}
        for doc_passages, item_passages, cosines in self._candidates(passages):
            items = self.items[item_passages]
            item_lengths = self.word_bounds[items + 1] - self.word_bounds[items]
            starts = passages.first_words[doc_passages] // item_lengths * item_lengths
            ends = (
                starts
                + 2 * (item_lengths + STRIDE)
                + self.answer_bounds[items + 1]
                - self.answer_bounds[items]
            )
            keys = np.column_stack(
                [
                    passages.texts[doc_passages],
                    items,
                    np.maximum(starts - item_lengths, 0),
                    ends,
                ]
            )
            for key, cosine in zip(map(tuple, keys.tolist()), cosines.tolist()):
                regions[key] = max(cosine, regions.get(key, cosine))
        return regions

    def _match(self, item_idx: int, region: np.ndarray) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if the region contains the item, otherwise None."""
        words = self.words[self.word_bounds[item_idx] : self.word_bounds[item_idx + 1]]
        answer = self.answers[
            self.answer_bounds[item_idx] : self.answer_bounds[item_idx + 1]
        ]
        answer = (
            answer
            if len(answer)
            else words[-max(len(words) // 4, self.rule.min_words) :]
        )
        weights = self.idf[np.maximum(words.astype(np.uint16), 1)].astype(float)
        lcs_weight = weighted_common_subsequence(words, weights, region)
        overlap = round(lcs_weight / weights.sum(), 6)
        answer_found = answer.tobytes() in region.tobytes()
        meets_overlap = overlap >= (
            self.rule.overlap_with_answer if answer_found else self.rule.overlap
        )
        is_significant = (
            lcs_weight >= self.least_evidence or words.tobytes() in region.tobytes()
        )
        is_leak = is_significant and (
            meets_overlap
            or weighted_common_substring(
                words, weights, region, self.rule.excerpt_words
            )
            >= self.least_evidence
        )
        return (overlap, answer_found) if is_leak else None

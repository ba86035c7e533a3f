"""Test word tokenization, array expressions and task helpers against pure-Python references."""

from __future__ import annotations

import mmap
import platform
import re
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starwright.llm import tasks
from starwright.llm.expressions import cumulative_sums
from starwright.llm.words import plain_words, spaced_words
from starwright.session import session_settings


def decode_words(words):
    vocabulary, codes = words.distinct()
    tokens = vocabulary.take(codes).to_pylist()
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaabB\0Éé😀 \t\n\x0b\x1c ", max_size=60), max_size=6)
)
def test_spaced_words_tokenizes_and_hashes_at_byte_level(texts):
    words = spaced_words(pa.array(["before", *texts], pa.string())[1:])
    assert decode_words(words) == [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    tokens = [word for text in decode_words(words) for word in text]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_plain_words_ignore_case_and_punctuation_in_any_script():
    texts = pa.array(["„Ärger“—it’s ДА。x2", None])
    assert decode_words(plain_words(texts)) == [
        [word.encode() for word in ("ärger", "it", "s", "да", "x2")],
        [],
    ]
    assert decode_words(plain_words(texts, digits=False))[0][-1] == b"x"


def test_invalid_utf8_is_passed_to_tasks_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(x'61ff62' AS STRING) AS text")
    assert (
        tasks.with_text_metrics(docs, lambda texts: [texts.to_pylist()], "seen string")
        .first()
        .seen
        == "a\ufffdb"
    )


def test_cumulative_sums(table):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 7, 8, 9, 1000)]
    totals = table("numbers array<int>", *[(values,) for values in arrays]).select(
        cumulative_sums(col("numbers"))
    )
    assert [row[0] for row in totals.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_rebatch_preserves_order_and_respects_size_budget():
    texts = ["x" * size for size in (0, 9, 9, 50, 1, 0, 9)]
    batches = [
        pa.record_batch({"text": texts[:2]}),
        pa.record_batch({"text": texts[2:]}),
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in tasks.rebatch(iter(batches), 20)
    ]
    assert rebatched == [texts[:3], texts[3:4], texts[4:]]


def test_sums_arrays_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_FAN_IN", 3)

    def compute_partial_sum(batches):
        return np.arange(70_000) * sum(batch.num_rows for batch in batches)

    total = tasks.sum_over_partitions(
        spark.range(0, 20, numPartitions=7), compute_partial_sum, 70_000, np.float64
    )
    assert np.array_equal(total, np.arange(70_000) * 20)


def test_samples_are_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 5, 'rare', 'hot') AS label", "least(id, 1000) AS key"
    )
    sample = sorted(tasks.sample_per_label(df, "label", "key", 50).collect())
    assert [row.label for row in sample] == ["hot"] * 50 + ["rare"] * 5
    assert (
        sorted(tasks.sample_per_label(df.repartition(3), "label", "key", 50).collect())
        == sample
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_worker_releases_freed_memory_between_batches(spark, documents):
    retained_arrays = []

    def measure_rss(texts):
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        # Retain a few arrays to fragment the heap so that it cannot shrink automatically.
        retained_arrays.extend([np.ones(8_000) for _ in range(3_000)][99::100])
        return [[rss_bytes] * len(texts)]

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        before, after = tasks.with_text_metrics(
            documents("a", "b").coalesce(1), measure_rss, "resident long"
        ).collect()
    assert after.resident - before.resident < 50 << 20

"""Tests for content-defined line chunking and chunk deduplication against a pure-Python reference."""

from __future__ import annotations

from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, length

from starwright.llm import line_chunks as chunking
from starwright.llm import queries, tasks
from starwright.llm.__main__ import main
from starwright.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from starwright.session import checkpoint, session_settings
from tests.compare import assert_rows
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS


def lines(prefix, count):
    return "\n".join(f"{prefix} line {number}" for number in range(count))


def collect_chunks(docs):
    return sorted(
        docs.select(
            "doc_id", "text", split_line_chunks(col("text")).alias("chunks")
        ).collect()
    )


def compute_reference_chunks(docs):
    seen, results = {}, []
    for doc_id, text, chunks in collect_chunks(docs):
        doc_lines, removed = text.split("\n"), set()
        non_blank = [n for n, line in enumerate(doc_lines) if line.strip()]
        for first, last in pairwise(non_blank):
            if seen.setdefault(tuple(doc_lines[first : last + 1]), (doc_id, last)) < (
                doc_id,
                first,
            ):
                removed.update(range(first, last + 1))
        if removed and removed.issuperset(non_blank):
            removed = set(range(len(doc_lines)))
        boundaries = set(accumulate(chunk.count("\n") + 1 for chunk in chunks))
        deduped = "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed
        )
        results.append(
            (
                doc_id,
                deduped,
                sum(n + 1 in boundaries or n + 1 not in removed for n in removed),
                len(removed),
            )
        )
    return results


def test_chunking_is_lossless_and_shift_resistant(documents):
    passage = lines("shared", 300)
    rows = collect_chunks(
        documents(
            passage,
            f"new first line\n{passage}\nlast",
            "",
            "one",
            "a\nb\nc",
            "\n\n\n\n\n",
        )
    )
    assert all("\n".join(row.chunks) == row.text for row in rows)
    assert all(
        "\n" in chunk for row in rows for chunk in row.chunks if "\n" in row.text
    )
    assert 80 < len(rows[0].chunks) < 120
    assert set(rows[0].chunks[2:-1]) < set(rows[1].chunks)


@pytest.mark.parametrize("broadcast_keys", [1_000_000, -1])
def test_keeps_only_first_occurrence_of_passage(
    spark, documents, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(tasks, "_BROADCAST_KEYS", broadcast_keys)
    passage = lines("shared", 40)
    repeated = lines("twice", 30)
    texts = [
        f"{lines(f'a{n}', n % 7 + 1)}\n{passage}\n{lines(f'b{n}', 5)}"
        for n in range(60)
    ]
    docs = documents(
        *texts,
        texts[0],
        f"{repeated}\n{repeated}",
        "one line",
        "one line",
        "x\n\n",
        "x\n\n",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(remove_repeated_chunks(docs).collect())
    assert actual == compute_reference_chunks(docs)
    assert (
        actual[0].text == texts[0]
        and actual[60].text == ""
        and actual[61].removed_lines == 30
    )
    assert all(row.removed_lines == 40 for row in actual[1:60])
    assert [row.removed_lines for row in actual[62:]] == [0] * 4


def test_fully_removes_short_duplicate_passages_in_any_context(documents):
    texts, expected = [], []
    for size in range(2, 7):
        for n in range(12):
            before = lines(f"before {size} {n}", n % 4 + 1)
            after = lines(f"after {size} {n}", n % 3 + 1)
            texts.append(f"{before}\n{lines(f'shared {size}', size)}\n{after}")
            expected.append((f"{before}\n{after}", size) if n else (texts[-1], 0))
    actual = sorted(remove_repeated_chunks(documents(*texts)).collect())
    assert [(row.text, row.removed_lines) for row in actual] == expected


def test_handles_blank_lines_and_overlapping_duplicates(documents):
    cases = [
        ("a\n\nb", "a\n\nb"),
        ("x\na\n\nb\n\ny", "x\n\ny"),
        ("\n\na\n\nb\n", ""),
        ("a\nb", "a\nb"),
        ("c\nc\nc", "c\nc\nc"),
        ("c\nc\nc", ""),
        ("d\nd\nd\nd\nd", "d\nd"),
    ]
    docs = documents(*(text for text, _ in cases))
    actual = sorted(remove_repeated_chunks(docs).collect())
    assert [row.text for row in actual] == [expected for _, expected in cases]
    assert actual == compute_reference_chunks(docs)


def test_fingerprint_collisions_are_not_duplicates(table):
    schema = "place int, fingerprint long, chunk string"
    occurrences = table(
        schema, (1, 7, "a\nb"), (2, 7, "c\nd"), (3, 7, "a\nb"), (4, 8, "e\nf")
    )
    assert_rows(
        chunking._find_duplicate_occurrences(occurrences, checkpoint).select("place"),
        [(3,)],
    )


def test_handles_ties_null_ids_and_duplicate_rows(table):
    docs = table(
        "doc_id long, text string",
        (None, "a\nb"),
        (2, "a\nb"),
        (2, "a\nb"),
        (3, "a\nb"),
        (None, "c\nd"),
    )
    expected = [(None, ""), (2, "a\nb"), (2, "a\nb"), (3, ""), (None, "c\nd")]
    assert_rows(remove_repeated_chunks(docs).select("doc_id", "text"), expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    passthrough_values = ["mine"] * (len(CLASHING_COLUMNS) - 1)
    assert_rows(
        remove_repeated_chunks(odd_docs),
        [(*row, *passthrough_values, 0, 0) for row in EDGE_CASE_ROWS],
    )
    assert remove_repeated_chunks(no_docs).collect() == []


def test_deduplicates_documents_with_many_lines(documents):
    text = lines("long", 200_000)
    actual = remove_repeated_chunks(documents(text, text)).select(
        "doc_id", length("text"), "removed_lines"
    )
    assert_rows(actual, [(0, len(text), 0), (1, 0, 200_000)])


def test_cli_output_matches_reference_on_sample(spark, sample_folder, tmp_path):
    expected = compute_reference_chunks(
        queries.read_table(spark, sample_folder, "documents")
    )
    assert any(removed for *_, removed in expected)
    main(
        [
            "texts-without-repeated-chunks",
            "--tables",
            sample_folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)

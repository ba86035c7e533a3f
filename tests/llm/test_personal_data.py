"""Tests for PII detection against a Python regex reference. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from starwright.llm import queries
from starwright.llm.personal_data import find_personal_data
from tests.compare import assert_rows

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = [
        (kind, m)
        for kind, pattern in BASE_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])),
        key=lambda span: span[1],
    )


def collect_spans_by_text(docs):
    return dict(find_personal_data(docs).select("text", "spans").collect())


def test_base_spans_match_reference_on_fuzzed_input(documents):
    fragments = [
        *"0159 .-+@_(a😀\n",
        "255.",
        "256.",
        "0.0.",
        "a@b.c",
        "4111111111111111",
        "+49 30 ",
        "1234567",
        "00000",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000000000000001.2.3.4",
        "1.1.1." + "9" * 30,
    ]
    actual = collect_spans_by_text(documents(*texts))
    assert {
        span.kind for spans in actual.values() for span in spans
    } >= BASE_PATTERNS.keys()
    for text, spans in actual.items():
        assert [
            span[:3] for span in spans if span.kind in BASE_PATTERNS
        ] == find_reference_spans(text)


def test_additional_pii_types_use_checksums_and_context(documents):
    expected = {
        "to GB82 WEST 1234 5698 7654 32, please": [("iban", 3, 30, 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 6, 28, 1.0)],
        "to GB82 WEST 1234 5698 7654 33, please": [],
        "my SSN is 078-05-1120": [("ssn", 10, 21, 0.6)],
        "my SSN is 000-05-1120": [],
        "part 078-05-1120": [],
        "(212) 555-0123 is the phone": [("local_number", 0, 14, 0.6)],
        "order 212-555-0123, call later": [],
        "server 10.0.0.1": [("ip", 7, 15, 0.9)],
        "version 10.0.0.1": [("ip", 8, 16, 0.3)],
    }
    assert collect_spans_by_text(documents(*expected)) == expected


def test_handles_long_character_runs_and_many_spans(documents):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "x@" + "y." * 200_000 + "z",
        "é 1.2.3.4 " * 20_000,
    ]
    actual = collect_spans_by_text(documents(*texts))
    assert [len(actual[text]) for text in texts] == [0, 0, 0, 1, 20_000]
    assert actual[texts[-1]][-1][:3] == ("ip", 199_992, 199_999)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, added_columns):
    assert all(
        spans == []
        for spans, in added_columns(find_personal_data(odd_docs), "spans").values()
    )
    assert find_personal_data(no_docs).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_folder, capsys):
    find_personal_data(queries.read_table(spark, sample_folder, "documents")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_digests_match_reference_on_sample(spark, sample_folder):
    expected = []
    for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        spans = find_reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS),
                digest,
            )
        )
    assert_rows(
        queries.personal_data_spans(spark, sample_folder).drop("spans"), expected
    )

"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starwright.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: table("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Edge-case documents: null, empty and very long texts, null and duplicate IDs, and clashing column names."""
    return table(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Tokenize a text without chunking and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def added_columns(odd_docs) -> Callable[..., dict]:
    """Assert that edge-case rows and passthrough columns are preserved; return added values keyed by text."""

    def validate_and_collect(result: DataFrame, *added_cols: str) -> dict:
        passthrough_cols = [name for name in odd_docs.columns if name not in added_cols]
        assert result.columns == [*passthrough_cols, *added_cols]
        rows = [row.asDict() for row in result.collect()]
        assert Counter(
            (row["doc_id"], row["text"], row["lang"]) for row in rows
        ) == Counter(EDGE_CASE_ROWS)
        assert all(row[name] == "mine" for row in rows for name in passthrough_cols[3:])
        return {row["text"]: tuple(row[name] for name in added_cols) for row in rows}

    return validate_and_collect

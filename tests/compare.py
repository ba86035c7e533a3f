"""Assertions that compare Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = _sort_rows(result.collect())
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} is not {expected_dtypes}"
    assert_rows(result, expected.fetchall())

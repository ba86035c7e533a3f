"""Drop sparse or redundant columns based on profiling results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starwright.profiling.cells import Tables
from starwright.profiling.columns import null_ratio
from starwright.profiling.dependencies import Dependencies
from starwright.session import checkpoint

SPARSE_NULL_THRESHOLD = 0.85


def drop_sparse_columns(
    tables: Tables, threshold: float = SPARSE_NULL_THRESHOLD
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Drop columns whose null ratio is at least ``threshold``.

    Returns the pruned tables and a report of each column's ``null_ratio`` and ``dropped`` flag.
    """
    is_sparse = (col("null_ratio") >= threshold).eqNullSafe(True)
    ratios = null_ratio(tables).select("table_name", "column_name", "null_ratio")
    return _drop_flagged_columns(
        tables, ratios.withColumn("dropped", is_sparse), "column_name"
    )


def drop_redundant_columns(
    tables: Tables, pairs: Mapping[str, Sequence[tuple[str, str]]]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Drop the dependent of each ``(determinant, dependent)`` pair that is an exact functional dependency.

    Returns the pruned tables and a report of each pair's strength and ``dropped`` flag.
    """
    strengths = Dependencies.between(tables, pairs).strengths()
    is_exact = expr("violating_rows = 0 AND strength IS NOT NULL")
    return _drop_flagged_columns(
        tables, strengths.withColumn("dropped", is_exact), "dependent"
    )


def _drop_flagged_columns(
    tables: Tables, report: DataFrame, column: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    report = checkpoint(report)
    dropped = report.filter("dropped").select("table_name", column).collect()
    pruned_tables = {
        table: df.drop(
            *(column_name for table_name, column_name in dropped if table_name == table)
        )
        for table, df in tables.items()
    }
    return pruned_tables, report

"""Counts and control totals that jobs report for their output tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from starwright.functions.sql import quoted
from starwright.operators.rows import union_all


def value_counts(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Count the rows for each non-null value of ``column``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )


def count_rows(
    tables: Mapping[str, DataFrame], conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``table_name, row_count, matching_rows`` per table; the last is null without a condition."""
    conditions = conditions or {}

    def count_table_rows(name: str, df: DataFrame) -> DataFrame:
        match_count = (
            count_if(conditions[name]) if name in conditions else lit(None).cast("long")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            match_count.alias("matching_rows"),
        )

    return union_all(count_table_rows(name, df) for name, df in tables.items())


def total(column: str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return expr(f"coalesce(sum({quoted(column)}), 0)")


def count_nulls(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts nulls across ``columns``."""
    return expr(" + ".join(f"count_if({quoted(name)} IS NULL)" for name in columns))


def count_text_chars(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts code points across the string columns in ``columns``."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in columns
    ]
    return expr(
        " + ".join(f"coalesce(sum(length({quoted(c)})), 0)" for c in string_cols)
        or "0L"
    )


def exact_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles from a histogram with one count ``n`` per ``group_by`` and ``value_col``.

    Returns ``row_count``, ``value_count``, ``mean`` and, for each name in ``percentiles``, the smallest
    value with at least that percentage of the non-null values at or below it. Only distinct values
    are sorted, never the underlying rows.
    """
    group_window = Window.partitionBy(*group_by)
    non_null_count = when(col(value_col).isNotNull(), col("n"))
    cumulative_counts = histogram.withColumns(
        {
            "_valued": non_null_count,
            "_so_far": F.sum(non_null_count).over(group_window.orderBy(value_col)),
            "_all": F.sum(non_null_count).over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_by).agg(
        F.sum("n").alias("row_count"),
        total("_valued").alias("value_count"),
        (F.sum(col(value_col).cast("double") * col("n")) / F.sum("_valued")).alias(
            "mean"
        ),
        *(
            expr(
                f"min(if(_so_far * 100 >= _all * {percent}, {quoted(value_col)}, NULL))"
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )

"""Table constraints as queries. Parquet enforces none, so each check returns the offenders."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from starwright.functions.sql import array_of, literal, quoted
from starwright.operators.joins import lookup
from starwright.spec import DataQualityError, TableSpec


def require_no_violations(offenders: DataFrame, problem: str) -> None:
    """Raise :class:`DataQualityError`, with one example, unless ``offenders`` is empty."""
    # An aggregate searches all partitions at once; take(1) would go through them in growing waves.
    example = offenders.selectExpr("any_value(struct(*))").first()[0]
    if example is not None:
        raise DataQualityError(f"{problem}: {example.asDict()}")


@contextmanager
def refusals_as_errors() -> Iterator[None]:
    """Turn a ``raise_error`` inside a running plan into a :class:`DataQualityError`."""
    try:
        yield
    except SparkRuntimeException as failure:
        if failure.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise DataQualityError(
            failure.getMessageParameters()["errorMessage"]
        ) from failure


def any_null(columns: Sequence[str]) -> Column:
    """Tell whether any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def violates_row_constraints(spec: TableSpec) -> Column:
    """Tell whether a row lacks a required value or holds text over its width. Never null."""
    too_long = [
        f"length({quoted(f.name)}) > {f.width}"
        for f in spec.fields
        if f.width is not None
    ]
    return any_null(spec.required) | expr(
        f"({' OR '.join(too_long) or 'false'}) IS TRUE"
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """List the keys that are missing (``null_key``) or repeated (``duplicate``), with row counts."""
    problem = when(any_null(keys), "null_key").when(col("row_count") > 1, "duplicate")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .select(*keys, problem.alias("problem"), "row_count")
        .filter("problem IS NOT NULL")
    )


def check_not_null(
    df: DataFrame, columns: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """List every null in the required ``columns`` by ``row_id``, with each column's total."""
    null_columns = array_of(
        f"if({quoted(c)} IS NULL, {literal(c)}, NULL)" for c in columns
    )
    nulls = df.filter(any_null(columns)).selectExpr(
        *map(quoted, row_id), f"explode(array_compact({null_columns})) AS column_name"
    )
    totals = nulls.groupBy("column_name").agg(count("*").alias("column_violations"))
    return lookup(nulls, totals, ["column_name"])


def check_foreign_key(
    child: DataFrame, parent: DataFrame, column: str, parent_column: str
) -> DataFrame:
    """List the non-null ids of ``child`` that ``parent`` lacks, as ``missing_id, child_rows``.

    Both sides are reduced to one row per id before the join, so hot ids cost nothing extra.
    """
    used = (
        child.filter(col(column).isNotNull())
        .groupBy(col(column).alias("missing_id"))
        .agg(count("*").alias("child_rows"))
    )
    known = parent.select(col(parent_column).alias("missing_id")).distinct()
    # An anti join would be moved below the aggregation, where a hot id fills one task.
    matched = used.join(known.withColumn("_known", lit(True)), "missing_id", "left")
    return matched.filter("_known IS NULL").drop("_known")

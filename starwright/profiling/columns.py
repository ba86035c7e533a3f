"""Column profiles that do not require value counts: nulls, statistics, lengths, types and date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ltrim, rtrim
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starwright.functions.conversion import INTEGER_PATTERN, NUMBER_PATTERN
from starwright.functions.sql import array_of, literal
from starwright.functions.times import MIXED_DATE_PATTERN, split_mixed_date
from starwright.profiling.cells import (
    Cells,
    ProfiledColumn,
    Tables,
    aggregate_per_column,
)

NULL_METRICS = ("row_count", "null_count", "null_ratio")

_TEMPORAL_TYPES = (TimestampNTZType, TimestampType, DateType)


def compute_column_metrics(tables: Tables) -> DataFrame:
    """Compute null metrics and summary statistics for every column, scanning each column once."""

    def metrics_sql(column: ProfiledColumn) -> str:
        is_numeric = isinstance(column.type, NumericType)
        is_temporal = isinstance(column.type, _TEMPORAL_TYPES)
        numeric_sql = f"double({column.sql if is_numeric else 'NULL'})"
        timestamp_sql = (
            f"CAST({column.sql if is_temporal else 'NULL'} AS TIMESTAMP_NTZ)"
        )
        return f"""{_null_metrics_sql(column)}, {is_numeric or is_temporal} AS has_statistics,
            min({numeric_sql}) AS min_value, max({numeric_sql}) AS max_value,
            avg({numeric_sql}) AS mean, stddev_samp({numeric_sql}) AS stddev,
            min({timestamp_sql}) AS min_time, max({timestamp_sql}) AS max_time"""

    return aggregate_per_column(Cells(tables), metrics_sql)


def _null_metrics_sql(column: ProfiledColumn) -> str:
    null_count = f"count(*) - count({column.sql})"
    return f"count(*) AS row_count, {null_count} AS null_count, try_divide({null_count}, count(*)) AS null_ratio"


def null_ratio(tables: Tables) -> DataFrame:
    """Return each column's ``row_count``, ``null_count`` and ``null_ratio``. Blank strings are not null."""
    return aggregate_per_column(Cells(tables), _null_metrics_sql)


def select_column_statistics(metrics: DataFrame) -> DataFrame:
    """Select numeric range, mean, sample stddev and time range from :func:`compute_column_metrics` output."""
    return metrics.filter("has_statistics").drop("has_statistics", *NULL_METRICS)


def length_distribution(
    tables: Tables, ignore_leading: bool = False, ignore_trailing: bool = True
) -> DataFrame:
    """Return a histogram of value lengths in code points for each string column, excluding nulls."""
    cells = Cells(tables, StringType)
    string_values = (
        cells.long_form().filter("value IS NOT NULL").withColumn("n", lit(1))
    )
    return length_histogram(cells, string_values, ignore_leading, ignore_trailing)


def length_histogram(
    cells: Cells,
    value_counts: DataFrame,
    ignore_leading: bool = False,
    ignore_trailing: bool = True,
) -> DataFrame:
    """Compute :func:`length_distribution` from ``column_no, value`` rows with precomputed counts in ``n``."""
    text = ltrim("value") if ignore_leading else col("value")
    length = F.length(rtrim(text) if ignore_trailing else text).alias("length")
    histogram = value_counts.groupBy("column_no", length).agg(F.sum("n").alias("n"))
    return cells.named(
        histogram, "length", "n", "n / sum(n) OVER (PARTITION BY column_no) AS share"
    )


def infer_types(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer a type for each position of the string arrays in ``records.fields``, using all rows.

    Each field is classified as empty, integer, decimal or text. A position gets the narrowest type
    that fits all its fields, or ``string`` if they are all empty. Records whose field count does not
    match ``column_names`` are skipped.
    """
    kind_sql = f"""CASE
        WHEN field = '' THEN 0
        WHEN NOT field RLIKE {literal(NUMBER_PATTERN)} THEN 3
        WHEN field RLIKE {literal(INTEGER_PATTERN)} AND try_cast(field AS BIGINT) IS NOT NULL THEN 1
        ELSE 2
    END AS kind"""
    valid_fields_sql = f"if(size(fields) = {len(column_names)}, fields, NULL)"
    count_columns = ["empty_fields", "integer_fields", "decimal_fields", "text_fields"]
    counts = (
        records.selectExpr(f"posexplode({valid_fields_sql}) AS (position, field)")
        .selectExpr("position", kind_sql)
        .groupBy("position")
        .agg(
            *(
                expr(f"count_if(kind = {code}) AS {name}")
                for code, name in enumerate(count_columns)
            )
        )
    )
    positions = records.sparkSession.range(1).selectExpr(
        f"posexplode({array_of(map(literal, column_names))}) AS (position, column_name)"
    )
    inferred_type_sql = """CASE
        WHEN text_fields > 0 THEN 'string'
        WHEN decimal_fields > 0 THEN 'double'
        WHEN integer_fields > 0 THEN 'bigint'
        ELSE 'string'
    END AS inferred_type"""
    return (
        positions.join(counts, "position", "left")
        .fillna(0, count_columns)
        .selectExpr("*", inferred_type_sql)
    )


def infer_date_field_order(df: DataFrame, column: str) -> DataFrame:
    """Infer, per year, whether a column of ``a/b/year h:mm`` strings is day-first or month-first.

    A pattern profile cannot distinguish the two formats; only a field above 12 disambiguates a row.
    ``ambiguous`` counts the rows that the wrong format would silently parse as a different date.
    """
    first, second, year, *_ = split_mixed_date(col(column))
    date_parts = df.filter(col(column).rlike(MIXED_DATE_PATTERN)).select(
        year.alias("year_text"),
        first.try_cast("int").alias("a"),
        second.try_cast("int").alias("b"),
    )
    inferred_order_sql = """CASE
        WHEN only_day_first > only_month_first THEN 'day_first'
        WHEN only_day_first < only_month_first THEN 'month_first'
    END AS inferred_order"""
    return (
        date_parts.groupBy("year_text")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(a > 12 AND b <= 12) AS only_day_first"),
            expr("count_if(a <= 12 AND b > 12) AS only_month_first"),
            expr("count_if(a <= 12 AND b <= 12 AND a <> b) AS ambiguous"),
        )
        .selectExpr("*", inferred_order_sql)
    )

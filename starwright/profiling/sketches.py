"""Approximate profiles with bounded error, for initial exploration of very large tables.

Each profile takes a single scan and shuffles only small summaries, never the raw data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starwright.functions.sql import array_of, quoted
from starwright.profiling.cells import Cells, Tables, aggregate_per_column
from starwright.profiling.values import FREQUENT_SHARE

# HyperLogLog (HLL) sketches use 2^14 buckets, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct_sketch_sql(value_sql: str) -> str:
    """Return SQL for a mergeable HLL sketch of non-null values of any type.

    Values are hashed first because ``hll_sketch_agg`` supports few types and ignores empty strings.
    """
    return f"hll_sketch_agg(if({value_sql} IS NULL, NULL, xxhash64({value_sql})), {SKETCH_PRECISION})"


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return each column's exact ``non_null_count`` and approximate ``distinct_estimate``."""
    return aggregate_per_column(
        Cells(tables),
        lambda column: f"count({column.sql}) AS non_null_count,"
        f" hll_sketch_estimate({distinct_sketch_sql(column.sql)}) AS distinct_estimate",
    )


def estimate_quantiles(tables: Tables, percentiles: Sequence[int]) -> DataFrame:
    """Estimate the given percentiles of numeric columns. Every estimate is a value from the column."""
    fractions = array_of(f"{percentile / 100}D" for percentile in percentiles)
    summaries = aggregate_per_column(
        Cells(tables),
        lambda column: f"count({column.sql}) AS value_count,"
        f" percentile_approx(double({column.sql}), {fractions}, {QUANTILE_ACCURACY}) AS estimates",
    )
    return summaries.selectExpr(
        "*", f"posexplode({array_of(map(str, percentiles))}) AS (position, percent)"
    ).selectExpr(
        "table_name",
        "column_name",
        "percent",
        "value_count",
        "estimates[position] AS estimate",
    )


def estimate_frequent_values(
    df: DataFrame, threshold: float = FREQUENT_SHARE
) -> DataFrame:
    """Find all values with a relative frequency of at least ``threshold`` in string and integer columns.

    Each Arrow batch emits only values whose frequency in that batch exceeds ``threshold / 2``.
    Regardless of row order, ``n_estimate`` therefore never overcounts, and undercounts by at most
    ``threshold / 2`` of the total row count. Values with an overall frequency below
    ``threshold / 2`` are never returned.
    """
    tolerance = threshold / 2
    column_names = df.columns

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(column_names, batch.columns):
                counts = pc.value_counts(column.drop_null())
                counts = counts.filter(
                    pc.greater(counts.field("counts"), tolerance * len(batch))
                )
                yield pa.record_batch(
                    {
                        "column_name": pa.repeat(name, len(counts)),
                        "value": counts.field("values").cast(pa.string()),
                        "n": counts.field("counts"),
                    }
                )

    return (
        df.mapInArrow(count_frequent_values, "column_name string, value string, n long")
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n_estimate"))
        .filter(col("n_estimate") >= df.agg(count("*")).scalar() * tolerance)
    )


def build_monthly_sketches(events: DataFrame, id_column: str) -> DataFrame:
    """Aggregate events by ``month_start`` into an event count and an HLL sketch of ``id_column``."""
    return events.groupBy("month_start").agg(
        count("*").alias("event_count"),
        expr(distinct_sketch_sql(quoted(id_column))).alias("sketch"),
    )


def estimate_rolling_distinct(sketches: DataFrame, months: int) -> DataFrame:
    """Estimate monthly and rolling distinct counts using only the monthly sketches.

    The rolling window spans ``months`` months, including the current one.
    """
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {months - 1})) AS age")
        .groupBy(expr("add_months(month_start, age) AS month_start"))
        .agg(
            expr("max(event_count) FILTER (WHERE age = 0) AS event_count"),
            expr("max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS in_month"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS in_trailing_months"),
        )
        .filter("event_count IS NOT NULL")
    )

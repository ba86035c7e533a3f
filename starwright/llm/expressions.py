"""Column expression helpers for processing the segments of a long text within a single row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
)

from starwright.functions.sql import quoted


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, using an O(n log n) Hillis-Steele scan."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, add_shifted)

    return let(numbers, scan)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and expand it into columns, replacing any listed in ``field_names``."""
    other_columns = [
        col(quoted(column))
        for column in df.columns
        if column.lower() not in field_names
    ]
    return df.select(*other_columns, inline(array(struct)))

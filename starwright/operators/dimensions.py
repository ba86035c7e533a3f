"""Dimensions without history tracking: date, insert-only and junk dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from starwright.functions.keys import coalesce_unknown_key, surrogate_key
from starwright.functions.sql import quoted, struct_of
from starwright.functions.times import truncate_to_day, date_key

# Default range of the date dimension, inclusive.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2030, 12, 31)

CALENDAR_SCHEMA = (
    StructType()
    .add("date_key", "integer")
    .add("calendar_date", "date")
    .add("year", "integer")
    .add("quarter", "integer")
    .add("month", "integer")
    .add("month_name", "string")
    .add("day_of_month", "integer")
    .add("iso_week", "integer")
    .add("iso_weekday", "integer")
    .add("is_weekend", "boolean")
)


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension, with one row per day from ``start`` to ``end`` inclusive."""
    dates_df = spark.range((end - start).days + 1, numPartitions=1).selectExpr(
        f"date_add(DATE '{start}', int(id)) AS calendar_date"
    )
    return dates_df.withColumn("date_key", date_key(col("calendar_date"))).selectExpr(
        "date_key",
        "calendar_date",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "month(calendar_date) AS month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "day(calendar_date) AS day_of_month",
        "weekofyear(calendar_date) AS iso_week",
        "weekday(calendar_date) + 1 AS iso_weekday",
        "weekday(calendar_date) >= 5 AS is_weekend",
    )


def calendar_key(
    timestamp: Column, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> Column:
    """Return the date dimension key for a timestamp, or -1 if it is null or out of range."""
    return coalesce_unknown_key(
        when(
            truncate_to_day(timestamp).between(str(start), str(end)),
            date_key(timestamp),
        )
    )


def get_new_members(
    dimension_df: DataFrame,
    source_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    first_seen: str | None = None,
) -> DataFrame:
    """Return the new combinations of ``attributes`` to append to an insert-only dimension.

    Values are compared with exact, null-safe equality. The key is ``surrogate_key(attributes)``,
    so facts can compute it without a join; a key collision fails the job.
    ``first_seen`` names a column of ``source_df`` whose minimum is kept for each member.
    """
    member_expr = f"{struct_of(attributes)} AS _member"
    extra_columns = [] if first_seen is None else [quoted(first_seen)]
    incoming_df = source_df.withColumn(key, surrogate_key(attributes)).selectExpr(
        quoted(key), member_expr, "false AS _stored", *extra_columns
    )
    existing_df = dimension_df.selectExpr(quoted(key), member_expr, "true AS _stored")
    is_new = f"""CASE
        WHEN min(_member) <> max(_member) THEN raise_error(concat('key collision: ', {quoted(key)}))
        ELSE NOT max(_stored)
    END AS _new"""
    return (
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            expr(is_new),
            *(expr(f"min({c}) AS {c}") for c in ("_member", *extra_columns)),
        )
        .filter("_new")
        .selectExpr(quoted(key), "_member.*", *extra_columns)
    )


def get_new_junk_members(
    dimension_df: DataFrame,
    source_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    derived_columns: Mapping[str, Column],
) -> DataFrame:
    """Return the new attribute combinations for a junk dimension, with ``derived_columns`` added."""
    return get_new_members(dimension_df, source_df, key, attributes).withColumns(
        dict(derived_columns)
    )

"""Sample customers by segment and generate name-based email addresses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

from starwright.functions.keys import hash_to_uniform
from starwright.functions.text import name_key, strip
from starwright.operators.joins import lookup
from starwright.operators.rows import add_row_numbers
from starwright.operators.summaries import value_counts
from starwright.session import checkpoint

# The fraction of each customer segment that gets an email address, and the sampling seed.
SEGMENT_RATES = {"Corporate": 1.0, "Home Office": 1.0, "Consumer": 0.4}
SEED = 42
MAIL_DOMAIN = "example.com"


def flag_stratified_sample(
    df: DataFrame,
    key: str,
    stratum: str,
    rates: Mapping[str, float] = SEGMENT_RATES,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``selected`` flag that samples keys at each stratum's rate.

    Strata are trimmed and matched case-sensitively. Unlisted strata and null keys are never
    selected. Sampling uses a hash of the key, so it does not depend on partitioning or row order.
    """
    rate_map = create_map(*(lit(item) for pair in rates.items() for item in pair))
    rate = try_element_at(rate_map, strip(stratum))
    return df.withColumn(
        "selected", (hash_to_uniform(col(key), seed) < rate).eqNullSafe(True)
    )


def flag_shared_keys(
    df: DataFrame, key: str, count_column: str = "key_count"
) -> DataFrame:
    """Add the row count per ``key`` (0 for null keys) and an ``is_shared`` flag for duplicates."""
    counted_df = lookup(df, value_counts(df, key, count_column), [key]).fillna(
        {count_column: 0}
    )
    return counted_df.withColumn("is_shared", col(count_column) > 1)


def suffix_duplicate_values(
    df: DataFrame, column: str, order_by: Sequence[str]
) -> DataFrame:
    """Append 1, 2, ... to duplicate values, leaving first occurrences and nulls unchanged.

    Only the rows whose value occurs more than once are sorted.
    """
    source_df = checkpoint(df)
    duplicates_df = checkpoint(
        value_counts(source_df, column, "_uses").filter("_uses > 1")
    )
    flagged_df = lookup(source_df, duplicates_df, [column])
    numbered_df = add_row_numbers(
        flagged_df.filter("_uses > 1"), order_by, "_use", within=[column]
    )
    suffixed_df = numbered_df.withColumn(
        column, concat(column, expr("if(_use = 1, '', string(_use - 1))"))
    )
    return (
        flagged_df.filter("_uses IS NULL")
        .unionByName(suffixed_df.drop("_use"))
        .drop("_uses")
    )


def assign_emails(
    people_df: DataFrame,
    key: str,
    first_name: str,
    last_name: str,
    segment: str,
    order_by: Sequence[str],
    email: str = "email",
    rates: Mapping[str, float] = SEGMENT_RATES,
    domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Populate the ``email`` column of a table with one row per person.

    Sampled people get ``first.last``, or ``last.first`` if anyone else has the same name. Duplicate
    local parts get a numeric suffix in ``order_by`` order. People who are not sampled or lack a name
    get an empty string. Uniqueness is not guaranteed: ``a.b`` with suffix 1 collides with ``a.b1``.
    """
    keyed_df = people_df.withColumn("_name", name_key([first_name, last_name], "_"))
    flagged_df = flag_stratified_sample(
        flag_shared_keys(keyed_df, "_name"), key, segment, rates
    )
    first_last = name_key([first_name, last_name], ".", strip_inner=True)
    last_first = name_key([last_name, first_name], ".", strip_inner=True)
    local_part = when(
        col("selected"), when(col("is_shared"), last_first).otherwise(first_last)
    )
    local_parts_df = flagged_df.withColumn(email, local_part).drop(
        "_name", "key_count", "is_shared", "selected"
    )
    address = coalesce(concat(email, lit(f"@{domain}")), lit(""))
    return suffix_duplicate_values(local_parts_df, email, order_by).withColumn(
        email, address
    )

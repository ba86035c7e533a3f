"""Normalise a wide table into entities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from starwright.functions.sql import array_of, literal, quoted
from starwright.operators.columns import project
from starwright.operators.joins import lookup
from starwright.operators.rows import first_per_key, union_all


def extract_entity(
    wide_df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Extract an entity from ``wide_df`` by selecting ``columns`` from the first row per key.

    The first entry in ``columns`` is the key. Null keys are treated as a single group.
    """
    return project(first_per_key(wide_df, columns[:1], order_by), columns)


def count_attribute_conflicts(
    wide_df: DataFrame, attributes: Mapping[str, Sequence[str]], order_by: Sequence[str]
) -> DataFrame:
    """Count the conflicting attribute values lost by deduplicating to the first row per key.

    ``attributes`` maps each key column to the attributes to check. For each pair the result counts
    the non-null keys, the keys and rows that conflict with their first row, and the
    ``hidden_values``: keys whose attribute is null in the first row but populated in a later one.
    """
    return union_all(
        _count_conflicts_for_key(wide_df, key, names, order_by)
        for key, names in attributes.items()
    )


def _count_conflicts_for_key(
    wide_df: DataFrame, key: str, attributes: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    keyed_df = project(wide_df, [key, *attributes, *order_by]).filter(
        f"{quoted(key)} IS NOT NULL"
    )
    first_aliases = {name: f"_first_{i}" for i, name in enumerate(attributes)}
    first_rows_df = project(
        first_per_key(keyed_df, [key], order_by),
        [key, *attributes],
        rename=first_aliases,
    )
    value_counts_df = keyed_df.groupBy(key, *attributes).agg(count("*").alias("_rows"))
    conflicts_df = (
        lookup(value_counts_df, first_rows_df, [key])
        .groupBy(key, *first_aliases.values())
        .agg(
            *(
                expr(
                    f"sum(if({quoted(name)} <=> {alias}, 0, _rows)) AS {alias}_conflicts"
                )
                for name, alias in first_aliases.items()
            )
        )
    )
    metrics_expr = array_of(f"""struct(
            {literal(name)} AS attribute,
            count(*) AS key_count,
            count_if({alias}_conflicts > 0) AS conflicting_keys,
            coalesce(sum({alias}_conflicts), 0) AS conflicting_rows,
            count_if({alias}_conflicts > 0 AND {alias} IS NULL) AS hidden_values
        )""" for name, alias in first_aliases.items())
    return conflicts_df.selectExpr(f"{metrics_expr} AS findings").selectExpr(
        f"{literal(key)} AS key_column", "inline(findings)"
    )

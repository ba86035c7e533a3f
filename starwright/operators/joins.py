"""Skew-tolerant many-to-one joins that preserve every input row.

None of them forces a broadcast. Spark broadcasts a side whose size is under its threshold and
shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from starwright.functions.sql import quoted

JoinKeys = Sequence[str] | Mapping[str, str]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, adding its non-key columns.

    ``on`` lists the shared join keys, or maps those of ``rows`` to those of ``lookup_df``. At most
    one lookup row may match each input row after applying the extra join condition ``where``.

    Adaptive query execution splits a skewed partition only if each side of the join has its own
    shuffle and nothing downstream reuses it. A plain join to a table that was just grouped by the
    same key does not qualify. The join therefore uses copies of the keys, written as
    ``greatest(k, k)``, which Spark cannot match to any existing partitioning.
    """
    key_pairs = list(on.items() if isinstance(on, Mapping) else zip(on, on))

    def with_key_copies(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        key_exprs = [
            f"greatest({k}, {k}) AS _{side}_{i}"
            for i, k in enumerate(map(quoted, keys))
        ]
        return df.selectExpr("*", *key_exprs)

    left_keys, right_keys = zip(*key_pairs)
    left = with_key_copies(rows, left_keys, "left")
    right = with_key_copies(lookup_df, right_keys, "right").drop(*right_keys)
    equality_op = "<=>" if null_safe else "="
    keys_match = expr(
        " AND ".join(
            f"_left_{i} {equality_op} _right_{i}" for i in range(len(key_pairs))
        )
    )
    joined = left.join(
        right, keys_match if where is None else keys_match & where, "left"
    )
    return joined.drop(
        *(f"_{side}_{i}" for side in ("left", "right") for i in range(len(key_pairs)))
    )


def map_by_key(
    df: DataFrame, mapping: DataFrame, on: JoinKeys, column: str, default: str = ""
) -> DataFrame:
    """Set ``column`` to the key's value in ``mapping``, or to ``default`` if it is missing or null."""
    mapping_keys = on.values() if isinstance(on, Mapping) else on
    joined = lookup(df.drop(column), mapping.select(*mapping_keys, column), on)
    return joined.withColumn(column, coalesce(column, lit(default)))


def flatten_hierarchy(
    df: DataFrame, parents: Sequence[tuple[DataFrame, JoinKeys]]
) -> DataFrame:
    """Denormalize a hierarchy by joining each ``(parent, keys)`` in order, e.g. category then department."""
    for parent, on in parents:
        df = lookup(df, parent, on)
    return df


def translate_values(
    df: DataFrame, column: str, mapping: DataFrame, flag: str | None = None
) -> DataFrame:
    """Replace the values of ``column`` using a two-column mapping of source values to translations.

    Matching is exact. Values without a non-null translation are left unchanged, and ``flag`` names
    an optional boolean column that marks the translated rows. Conflicting translations for a source
    value fail the job.
    """
    source_col, target_col = map(quoted, mapping.columns)
    unique_translation = expr(
        f"CASE WHEN min({target_col}) <> max({target_col})"
        f" THEN raise_error(concat('several translations for ', {source_col}))"
        f" ELSE min({target_col}) END AS _translation"
    )
    translations = mapping.groupBy(source_col).agg(unique_translation)
    joined = lookup(df, translations, {column: mapping.columns[0]})
    if flag is not None:
        joined = joined.withColumn(flag, col("_translation").isNotNull())
    return joined.withColumn(column, coalesce("_translation", column)).drop(
        "_translation"
    )

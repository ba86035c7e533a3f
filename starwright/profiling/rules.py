"""Infer regex validation rules from string columns and validate later loads against them.

Each value generates one candidate rule of each kind, from strictest to loosest. For ``Flat 12``:

* ``value``: the literal string.
* ``fixed_shape``: letters, whitespace and exactly two digits.
* ``shape``: letters, whitespace and one or more digits.
* ``alphabet``: any mix of letters, digits and separators.

Each column uses the strictest kind whose most frequent rules meet the coverage threshold. Rules are
case-insensitive, match the entire value and use Java regex syntax, as required by Spark's ``rlike``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    posexplode,
    regexp_replace,
    replace,
    translate,
    when,
)
from pyspark.sql.types import StringType

from starwright.functions.sql import array_of, literal
from starwright.profiling.cells import Cells, Tables
from starwright.profiling.values import COVERAGE, MAX_PATTERNS, leading_patterns
from starwright.session import checkpoint

RULE_KINDS = ("value", "fixed_shape", "shape", "alphabet")
# Rules with at least this share are not outliers, so they are kept even after coverage is reached.
COMMON_SHARE = 0.01

_LETTERS = r"\p{L}\p{M}"
# Three character classes yield nine patterns, including the empty string and a catch-all, so ten
# rules of the loosest kind always cover an entire column.
_ALPHABETS = (_LETTERS, r"\d", r"\s\p{Z}\p{P}\p{S}")
_COLUMN_KEYS = ["table_name", "column_name"]


def learn_rules(
    tables: Tables, max_rules: int = MAX_PATTERNS, coverage: float = COVERAGE
) -> DataFrame:
    """Infer up to ``max_rules`` regexes per string column that match ``coverage`` of its values.

    ``n`` and ``share`` are the count and fraction of non-null rows that generated a rule, and
    ``covered`` is the cumulative share by ``rank``. A value seen only once never becomes a literal rule.
    """
    cells = Cells(tables, StringType)
    candidates = checkpoint(
        cells.value_counts()
        .filter("value IS NOT NULL")
        .withColumn("shape", _shape(col("value")))
        .select(
            "column_no", "n", posexplode(_candidate_rules()).alias("kind", "pattern")
        )
        .groupBy("column_no", "kind", "pattern")
        .agg(F.sum("n").alias("n"))
    )
    ranked = leading_patterns(
        candidates, ["column_no", "kind"], max_rules, coverage=1.0
    )
    loosest_kind = len(RULE_KINDS) - 1
    strictest_kind_sql = f"min(if(covered >= {coverage}D, kind, {loosest_kind})) OVER (PARTITION BY column_no)"
    rule_filter = (
        f"kind = chosen AND (covered - share < {coverage}D OR share >= {COMMON_SHARE}D)"
    )
    selected_rules = ranked.selectExpr("*", f"{strictest_kind_sql} AS chosen").filter(
        rule_filter
    )
    return cells.named(
        selected_rules.withColumn(
            "pattern", _add_digit_quantifiers(col("pattern"), col("kind"))
        ),
        "rank",
        r"concat('(?isu)^', pattern, '\\z') AS regex",
        f"{array_of(map(literal, RULE_KINDS))}[kind] AS rule_kind",
        "n",
        "share",
        "covered",
    )


def check_rules(tables: Tables, rules: DataFrame) -> DataFrame:
    """Count the values that match no rule in each string column, and report the most frequent one.

    Columns with no non-null values are omitted. A column with no learned rules has a ``rule_count``
    of 0, and all its values are unmatched.
    """
    cells = Cells(tables, StringType)
    # One row per column with a few regexes each, so the broadcast size is bounded by the schema.
    rules_by_column = broadcast(
        rules.groupBy(*_COLUMN_KEYS).agg(
            expr("array_join(collect_list(regex), '|') AS any_rule"),
            expr("count(*) AS rules"),
        )
    )
    value_counts = cells.named(
        cells.value_counts().filter("value IS NOT NULL"), "value", "n"
    )
    # Sort by column because Spark recompiles the regex whenever it differs from the previous row's.
    joined = value_counts.join(
        rules_by_column, _COLUMN_KEYS, "left"
    ).sortWithinPartitions(*_COLUMN_KEYS)
    return (
        checkpoint(
            joined.selectExpr(
                *_COLUMN_KEYS,
                "rules",
                "n",
                "if(value RLIKE any_rule, NULL, value) AS misfit",
            )
        )
        .groupBy(*_COLUMN_KEYS)
        .agg(
            expr("coalesce(max(rules), 0) AS rule_count"),
            expr("sum(n) AS checked_values"),
            expr("sum(if(misfit IS NULL, 0, n)) AS unmatched_values"),
            expr(
                "min(if(misfit IS NULL, NULL, struct(-n, misfit))).misfit AS commonest_unmatched"
            ),
        )
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"([\\.\[\]{}()*+?^$|])", r"\\$1")


def _add_digit_quantifiers(pattern: Column, kind: Column) -> Column:
    """Collapse repeated digit tokens in ``fixed_shape`` patterns into quantifiers for readability."""
    quantified = pattern
    for digit_count in range(10, 1, -1):
        quantified = replace(
            quantified, lit(r"\d" * digit_count), lit(rf"\d{{{digit_count}}}")
        )
    return when(kind == RULE_KINDS.index("fixed_shape"), quantified).otherwise(pattern)


def _shape(value: Column) -> Column:
    """Mask letter runs as ``A``, each digit as ``9`` and whitespace runs as a space, then regex-escape."""
    for pattern, replacement in ((f"[{_LETTERS}]+", "A"), (r"\d", "9"), (r"\s+", " ")):
        value = regexp_replace(value, pattern, replacement)
    return _escape_regex(value)


def _candidate_rules() -> Column:
    """Build one candidate pattern per rule kind from the ``value``, ``shape`` and ``n`` columns."""
    value, shape = col("value"), col("shape")
    lowercased = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    base_pattern = replace(
        replace(shape, lit("A"), lit(f"[{_LETTERS}]+")), lit(" "), lit(r"\s+")
    )
    matched_classes = [
        when(value.rlike(f"[{char_class}]"), char_class) for char_class in _ALPHABETS
    ]
    return array(
        when(col("n") > 1, _escape_regex(lowercased)),
        replace(base_pattern, lit("9"), lit(r"\d")),
        regexp_replace(base_pattern, "9+", r"\\d+"),
        when(value == "", "")
        .when(value.rlike(f"[^{''.join(_ALPHABETS)}]"), ".+")
        .otherwise(concat_ws("", lit("["), *matched_classes, lit("]+"))),
    )

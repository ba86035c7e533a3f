"""SQL expression builders for strict type conversion.

Spark's casts are lenient: they trim whitespace, truncate ``2.7`` to ``2`` and accept ``NaN``. Loads
need strict casts, so these expressions return null for any value that does not convert exactly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from starwright.functions.sql import literal
from starwright.spec import Field

# Accepted string formats for each family of target types.
INTEGER_PATTERN = r"^-?\d+\z"
NUMBER_PATTERN = r"^-?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_PATTERNS_BY_TYPE = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, NUMBER_PATTERN),
    (TimestampNTZType, TIMESTAMP_PATTERN),
)
_FLOAT_TYPES = (FloatType, DoubleType)


def try_cast_sql(value: str, source_type: DataType, target: Field) -> str:
    """Return SQL that casts ``value`` to the target type, yielding null if invalid or out of range."""
    cast = f"try_cast({value} AS {target.type.simpleString()})"
    conditions = []
    if isinstance(source_type, StringType):
        conditions += [
            f"{value} RLIKE {literal(pattern)}"
            for type_class, pattern in _PATTERNS_BY_TYPE
            if isinstance(target.type, type_class)
        ]
    if isinstance(source_type, FractionalType) and isinstance(
        target.type, IntegralType
    ):
        # The cast alone would clamp 2^63 to the maximum long instead of rejecting it.
        conditions += [f"{value} % 1 = 0", f"{value} < {2**63}"]
    if isinstance(target.type, _FLOAT_TYPES):
        conditions.append(f"abs({cast}) < double('inf')")
    if target.bounds is not None:
        low, high = target.bounds
        conditions.append(f"{cast} >= {low} AND {cast} <= {high}")
    return (
        f"CASE WHEN {' AND '.join(conditions)} THEN {cast} END" if conditions else cast
    )


def to_string_sql(value: str, source_type: DataType) -> str:
    """Return SQL that casts a value to a canonical string, so equal values produce equal strings."""
    if isinstance(source_type, StringType):
        return value
    if isinstance(source_type, _FLOAT_TYPES):
        # Adding zero normalises -0.0 to 0.0.
        return f"CAST({value} + 0F AS STRING)"
    return f"CAST({value} AS STRING)"

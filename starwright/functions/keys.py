"""Deterministic surrogate keys and pseudorandom values, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    expr,
    lit,
    md5,
    substring,
    when,
)

from starwright.functions.sql import quoted

UNKNOWN_KEY = -1

_ID_BITS = 47
_VERSION_BITS = 15


def surrogate_key(columns: Sequence[str]) -> Column:
    """Hash ``columns`` into a 63-bit surrogate key that is never null or negative.

    Hash keys need no global counter and are stable across reruns. Dimension loads validate their
    uniqueness before a fact table can reference them.
    """
    # Spark's hash skips nulls; without the null flags, (null, 'a') and ('a', null) would collide.
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"shiftrightunsigned(xxhash64({hash_inputs}), 1)")


def version_key(id_col: str, version_col: str, is_integer: bool = True) -> Column:
    """Return a surrogate key for one version of a dimension member. It is never null or negative.

    63-bit hashes risk collisions across billions of versions, so an integer ID and the version
    number are bit-packed instead. Values that cannot be packed are hashed into a disjoint range.
    """
    hashed_key = surrogate_key([id_col, version_col]).bitwiseOR(
        2 ** (_ID_BITS + _VERSION_BITS)
    )
    if not is_integer:
        return hashed_key
    id_col = quoted(id_col)
    version_col = quoted(version_col)
    in_range = f"{id_col} >= 0 AND {id_col} < {2**_ID_BITS} AND {version_col} < {2**_VERSION_BITS}"
    packed_key = f"bigint({id_col}) * {2**_VERSION_BITS} + {version_col}"
    return when(expr(in_range), expr(packed_key)).otherwise(hashed_key)


def coalesce_unknown_key(key: Column | str) -> Column:
    """Replace a null dimension key with ``UNKNOWN_KEY``, a sentinel that matches no dimension row."""
    return coalesce(key, lit(UNKNOWN_KEY))


def hash_to_uniform(key: Column, seed: int) -> Column:
    """Map each key to a deterministic uniform value in [0, 1), using the MD5 of ``<seed>:<key>``."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32

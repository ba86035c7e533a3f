"""Text cleaning: name normalisation, street parsing, flag derivation and pattern masks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# Code points with the Unicode White_Space property. Spark's trim removes only U+0020 by default.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Default word delimiters and preserved symbols for text_shape.
SHAPE_DELIMITERS = " \t\r\n"
SHAPE_SYMBOLS = ",.;:-\"'`~=&/\\@!?()<>[]{}|#*^%"

# A house number is digits plus an optional letter, before or after the street name.
_LEADING_NUMBER_PATTERN = r"(?U)^(\d+[A-Za-z]?)\s+([^\n]+)\z"
_TRAILING_NUMBER_PATTERN = r"(?U)^([^\n]*\S)\s+(\d+[A-Za-z]?)\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that comparisons ignore padding and case."""
    return lower(strip(text))


def name_key(
    parts: Sequence[Column | str], separator: str, strip_inner: bool = False
) -> Column:
    """Concatenate normalised name parts into one key, which is null if any part is null.

    With ``strip_inner``, spaces inside the parts are removed as well.
    """
    expressions = []
    for part in parts:
        expressions.append(
            replace(normalize_text(part), lit(" "))
            if strip_inner
            else normalize_text(part)
        )
        expressions.append(lit(separator))
    return concat(*expressions[:-1])


def fill_blank(text: Column, default: str | None = "") -> Column:
    """Replace null, empty or whitespace-only strings with ``default``."""
    return when(strip(text) != "", text).otherwise(default)


def split_street(street: Column) -> tuple[Column, Column]:
    """Split a street address into street name and house number. Neither is ever null.

    A leading number takes precedence over a trailing one, so ``10 Route 66`` has house number ``10``.
    An address without a number returns the trimmed text and an empty house number.
    """
    street = fill_blank(strip(street))
    number_first = street.rlike(_LEADING_NUMBER_PATTERN)
    number_last = street.rlike(_TRAILING_NUMBER_PATTERN)
    street_name = (
        when(number_first, regexp_extract(street, _LEADING_NUMBER_PATTERN, 2))
        .when(number_last, regexp_extract(street, _TRAILING_NUMBER_PATTERN, 1))
        .otherwise(street)
    )
    house_number = when(
        number_first, regexp_extract(street, _LEADING_NUMBER_PATTERN, 1)
    ).otherwise(regexp_extract(street, _TRAILING_NUMBER_PATTERN, 2))
    return street_name, house_number


def derive_flag(value: Column, true_values: Sequence[str]) -> Column:
    """Return 1 if ``value`` is in ``true_values`` and 0 otherwise, including for null."""
    return when(value.isin(*true_values), 1).otherwise(0).cast("smallint")


def text_shape(
    text: Column | str,
    case_sensitive: bool = False,
    delimiters: str = SHAPE_DELIMITERS,
    symbols: str = SHAPE_SYMBOLS,
) -> Column:
    """Convert text to a pattern mask: ``Flat 12-b`` becomes ``A 99-A``.

    Consecutive letters become ``A``, each digit ``9`` and consecutive delimiters one space. Symbols
    are preserved and anything else becomes ``X``. With ``case_sensitive``, consecutive lowercase
    letters become ``a``.
    """
    case_sensitive_rules = [(r"[\p{L}&&\P{Ll}]+", "A"), (r"\p{Ll}+", "a")]
    rules = [
        *(case_sensitive_rules if case_sensitive else [(r"\p{L}+", "A")]),
        ("[0-8]", "9"),
        (f"[^Aa9{re.escape(delimiters + symbols)}]", "X"),
        *([(f"[{re.escape(delimiters)}]+", " ")] if delimiters else []),
    ]
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text

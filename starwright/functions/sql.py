"""Helpers for quoting and building SQL expression strings.

Operators that need several expressions per column of a wide table build them as SQL strings.
Every ``Column`` operation is a JVM call, and thousands of them take longer than the job itself.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from columns. Structs compare field by field with null-safe equality."""
    return f"struct({', '.join(map(quoted, columns))})"


def encode_item(text: str, is_numeric: bool = False) -> str:
    """Encode a nullable string for :func:`pack_items`. Distinct inputs have distinct encodings."""
    if is_numeric:
        return f"coalesce({text}, '#')"
    is_safe = f"NOT contains({text}, '|') AND NOT startswith({text}, '#') AND is_valid_utf8({text})"
    return f"if({is_safe}, {text}, concat_ws('', '#', hex({text})))"


def pack_items(items: Iterable[str]) -> str:
    """Pack items into a delimited string. Shuffling an array costs 8 to 15 more bytes per item."""
    return f"concat_ws({', '.join([literal('|'), *items])})"


def unpack_items(packed: str) -> str:
    """Split a string built by :func:`pack_items` into an array of encoded items."""
    return f"split({packed}, {literal(r'\|')})"


def decode_item(item: str) -> str:
    """Decode an item produced by :func:`encode_item`."""
    return f"if(startswith({item}, '#'), nullif(string(unhex(substr({item}, 2))), ''), {item})"

"""SQL expressions for decoding UTF-8 and single-byte code pages.

Latin-1 is the only single-byte code page Spark supports. Others, such as Windows-1252, are decoded
as Latin-1, and the few characters that differ are then translated.
"""

from __future__ import annotations

import codecs

from starwright.functions.sql import literal

_LATIN_1 = "ISO-8859-1"


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def _build_latin1_translation_map(encoding: str) -> dict[str, str]:
    """Map Latin-1 characters to their byte's decoding in ``encoding`` where it differs ("" if unassigned)."""
    char_map = {
        chr(byte): bytes([byte]).decode(encoding, "ignore") for byte in range(256)
    }
    return {
        latin1: decoded for latin1, decoded in char_map.items() if latin1 != decoded
    }


def _transcode_latin1_sql(text_sql: str, encoding: str) -> str:
    """Return SQL that reinterprets Latin-1-decoded text as ``encoding``."""
    replacements = {
        latin1: decoded
        for latin1, decoded in _build_latin1_translation_map(encoding).items()
        if decoded
    }
    if not replacements:
        return text_sql
    return f"translate({text_sql}, {literal(''.join(replacements))}, {literal(''.join(replacements.values()))})"


def decode_sql(binary_sql: str, encoding: str) -> str:
    """Return SQL that decodes bytes to text, or to null if they are not valid in the encoding."""
    if _is_utf8(encoding):
        return f"try_validate_utf8(CAST({binary_sql} AS STRING))"
    latin1_sql = f"decode({binary_sql}, '{_LATIN_1}')"
    unassigned = "".join(
        c
        for c, decoded in _build_latin1_translation_map(encoding).items()
        if not decoded
    )
    text_sql = _transcode_latin1_sql(latin1_sql, encoding)
    return (
        f"if({latin1_sql} RLIKE {literal(f'[{unassigned}]')}, NULL, {text_sql})"
        if unassigned
        else text_sql
    )

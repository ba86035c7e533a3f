"""Parse and validate lines of delimited text, using the same rules for every source."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from starwright.functions.sql import literal, quoted
from starwright.operators.columns import ERROR_COLUMNS, convert_fields
from starwright.spec import FileLayout, TableSpec, TextFormat

# Possessive quantifiers keep the regex engine from recursing on long fields.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_fields_sql(line: str, text_format: TextFormat) -> str:
    """Return SQL that splits a line into an array of fields.

    Spark's ``from_csv`` pads or truncates records to fit the schema, hiding field count mismatches.
    """
    separator = re.escape(text_format.separator)
    simple_split_sql = f"split({line}, {literal(separator)}, -1)"
    if not text_format.quoted:
        return simple_split_sql
    field_pattern = literal(
        f'{separator}((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^{separator}]*+)'
    )
    quoted_pattern = literal(f'^"({_QUOTED_CONTENT_PATTERN})"?')
    return f"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat({literal(text_format.separator)}, {line}), {field_pattern}, 1),
            f -> if(startswith(f, '"'), replace(regexp_replace(f, {quoted_pattern}, '$1'), '""', '"'), f)
        ),
        {simple_split_sql}
    )"""


def strip_carriage_return_sql(line: str) -> str:
    """Return SQL that strips the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def is_valid_header_sql(line: str, layout: FileLayout) -> str:
    """Return SQL that checks whether a header has one field per column, ignoring any byte order mark."""
    fields_sql = split_fields_sql(rf"trim(LEADING '\ufeff' FROM {line})", layout.format)
    return f"size({fields_sql}) = {len(layout.table.fields)}"


def parse_lines(
    lines_df: DataFrame, table: TableSpec, text_format: TextFormat
) -> DataFrame:
    """Parse ``raw_record`` and add the table's typed columns, mapping fields by position.

    Empty fields become null. ``error_kind`` and ``column_name`` follow :func:`convert_fields`, with
    the additional error kind ``field_count``. ``raw_record`` is retained only for invalid rows.
    """
    field_exprs = [
        f"nullif(get(_fields, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(table.columns)
    ]
    split_df = lines_df.selectExpr(
        "*", f"{split_fields_sql('raw_record', text_format)} AS _fields"
    ).selectExpr(
        "* EXCEPT (_fields)",
        f"size(_fields) <> {len(field_exprs)} AS _miscounted",
        *field_exprs,
    )
    return convert_fields(split_df, table).selectExpr(
        f"* EXCEPT (_miscounted, raw_record, {', '.join(ERROR_COLUMNS)})",
        "if(_miscounted, 'field_count', error_kind) AS error_kind",
        "if(_miscounted, NULL, column_name) AS column_name",
        "if(_miscounted OR error_kind IS NOT NULL, raw_record, NULL) AS raw_record",
    )

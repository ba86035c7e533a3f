"""Read sheets from .xlsx workbooks on the executors.

A workbook is a zip archive and is not splittable, but a sheet has at most 1,048,576 rows. Reads scale
by processing workbooks in parallel. Python only extracts the cells; Spark handles type conversion.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "record_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)
_ROWS_PER_BATCH = 10_000
_EMPTY_CELL = (None, False)

# Exceptions the standard library raises for corrupt, encrypted or incomplete archives and their XML.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_sheet_rows(
    files_df: DataFrame, sheet: str, columns: Sequence[str]
) -> DataFrame:
    """Read the non-empty data rows of ``sheet`` from each ``file_id, content`` workbook.

    ``cells`` holds the text for each header name in ``columns``, and ``is_number`` flags the numeric
    cells. A workbook that is corrupt, or is missing the sheet or a column, produces a single row
    with ``record_no`` 0.
    """
    parse_batches = partial(_parse_workbooks, sheet=sheet, columns=list(columns))
    return files_df.select("file_id", "content").mapInArrow(
        parse_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )


def _parse_workbooks(
    batches: Iterator[pa.RecordBatch], sheet: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            try:
                # Buffer the whole sheet before yielding, since corruption may only surface at the end.
                parsed_batches = list(
                    _parse_workbook(file_id, content.as_py(), sheet, columns)
                )
            except _CORRUPT_WORKBOOK_ERRORS:
                parsed_batches = [
                    _to_record_batch([{"file_id": file_id, "record_no": 0}])
                ]
            yield from parsed_batches


def _to_record_batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, _SHEET_ROW_SCHEMA)


def _parse_workbook(
    file_id: int, content: bytes, sheet: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    rows = _iter_rows(zipfile.ZipFile(io.BytesIO(content)), sheet)
    header_no, header = next(rows, (0, {}))
    position_by_name = {
        text: position
        for position, (text, _) in reversed(header.items())
        if header_no == 1
    }
    positions = [position_by_name[name] for name in columns]

    def build_record(row_number: int, cells: dict[int, tuple[str, bool]]) -> dict:
        values, is_number = zip(
            *[cells.get(position, _EMPTY_CELL) for position in positions]
        )
        return {
            "file_id": file_id,
            "record_no": row_number,
            "cells": values,
            "is_number": is_number,
        }

    while records := [build_record(*row) for row in islice(rows, _ROWS_PER_BATCH)]:
        yield _to_record_batch(records)


def _iter_rows(
    archive: zipfile.ZipFile, sheet: str
) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Yield each non-empty row's number and its cells, as ``{column: (text, is_number)}``."""
    sheet_part, shared_strings = _open_sheet(archive, sheet)
    row_number = 0
    for _, row in ElementTree.iterparse(archive.open(sheet_part)):
        if not row.tag.endswith("}row"):
            continue
        row_number = int(row.get("r", row_number + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        cells, column_number = {}, 0
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            cell_type = cell.get("t", "n")
            text = (
                _extract_rich_text(cell.find("{*}is"))
                if cell_type == "inlineStr"
                else cell.findtext(value_tag)
            )
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            if text:
                cells[column_number] = (text, cell_type == "n")
        row.clear()
        if cells:
            yield row_number, cells


def _open_sheet(archive: zipfile.ZipFile, sheet: str) -> tuple[str, list[str]]:
    """Return the sheet's path within the archive and the workbook's shared strings."""
    parts, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_rich_text(s)
                for s in ElementTree.fromstring(archive.read(part))
            ]
    relationship_ids = {
        entry.get("name"): value
        for entry in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            ".//{*}sheet"
        )
        for attribute, value in entry.items()
        if attribute.endswith("}id")
    }
    return parts[relationship_ids[sheet]], shared_strings


def _extract_rich_text(element: ElementTree.Element | None) -> str:
    """Concatenate the plain text and rich text runs of a string element."""
    runs = (
        []
        if element is None
        else [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    )
    return "".join(run.text or "" for run in runs)


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's column number (1 for ``A7``, 27 for ``AA7``), or 0 if it is empty."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number

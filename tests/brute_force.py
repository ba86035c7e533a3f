"""A slow, pure-Python reference parser for landing files, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from starwright import model
from starwright.spec import Field, FileLayout, TextFormat

_INTEGER_RANGES = {
    "bigint": range(-(2**63), 2**63),
    "int": range(-(2**31), 2**31),
    "smallint": range(256),
}


@dataclass
class Record:
    file_id: int
    record_no: int
    values: dict = field(default_factory=dict)
    error_kind: str | None = None
    column_name: str | None = None


def _convert_value(raw: str | float, column: Field) -> object:
    """Cast a string or numeric workbook cell to the column's type. Raises ``ValueError`` if it is invalid."""
    dtype = column.type.simpleString()
    if dtype == "string":
        return raw
    if dtype == "timestamp_ntz" and len(raw) == 19:
        return datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
    if dtype in _INTEGER_RANGES:
        is_integer = (
            raw.is_integer()
            if isinstance(raw, float)
            else re.fullmatch("-?[0-9]+", raw)
        )
        if is_integer and int(raw) in _INTEGER_RANGES[dtype]:
            return int(raw)
    elif dtype != "timestamp_ntz" and re.fullmatch(
        r"-?[0-9.]+([eE][-+]?[0-9]+)?", str(raw)
    ):
        if dtype == "double" and math.isfinite(float(raw)):
            return float(raw)
        if dtype != "double" and abs(float(raw)) < 10 ** (
            column.type.precision - column.type.scale
        ):
            return Decimal(raw).quantize(
                Decimal(10) ** -column.type.scale, ROUND_HALF_UP
            )
    raise ValueError(raw)


def _read_text_rows(content: bytes, layout: FileLayout) -> dict[int, list]:
    quoting = csv.QUOTE_MINIMAL if layout.format.quoted else csv.QUOTE_NONE
    lines = re.split("\r?\n", content.decode(layout.format.encoding))
    header, *rows = (
        next(csv.reader([line], delimiter=layout.format.separator, quoting=quoting))
        for line in lines
    )
    if len(header) != len(layout.table.fields):
        raise ValueError(header)
    return {
        record_no: [text or None for text in row]
        for record_no, row in enumerate(rows, 2)
        if row
    }


def _read_sheet_rows(content: bytes, layout: FileLayout) -> dict[int, list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(
            archive.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def get_text(node: minidom.Node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    rels = [
        dict(rel.attributes.items())
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    shared_strings = [
        get_text(s)
        for rel in rels
        if "sharedStrings" in rel["Type"]
        for s in read_elements(rel["Target"], "si")
    ]
    sheets = {
        s.getAttribute("name"): s.getAttribute("r:id")
        for s in read_elements("workbook.xml", "sheet")
    }
    parts = {rel["Id"]: rel["Target"] for rel in rels}
    rows: dict[int, dict] = {}
    for cell in read_elements(parts[sheets[layout.format.sheet]], "c"):
        parse_cell = {"s": lambda index: shared_strings[int(index)], "": float}.get(
            cell.getAttribute("t"), str
        )
        if (value := parse_cell(get_text(cell))) != "":
            rows.setdefault(int(cell.getAttribute("r")[1:]), {})[
                cell.getAttribute("r")[0]
            ] = value
    header = {name: letter for letter, name in rows.pop(1).items()}
    letters = [header[name] for name in layout.table.columns]
    return {
        record_no: [
            math.nan if isinstance(row.get(letter), str) else row.get(letter)
            for letter in letters
        ]
        for record_no, row in rows.items()
    }


def _parse_record(
    file_id: int, record_no: int, fields: list, layout: FileLayout
) -> Record:
    if len(fields) != len(layout.table.fields):
        return Record(file_id, record_no, error_kind="field_count")
    values = {}
    for raw, column in zip(fields, layout.table.fields):
        try:
            values[column.name] = None if raw is None else _convert_value(raw, column)
        except ValueError:
            return Record(
                file_id, record_no, error_kind="conversion", column_name=column.name
            )
        if raw is not None and column.width is not None and len(raw) > column.width:
            return Record(
                file_id, record_no, error_kind="truncation", column_name=column.name
            )
    return Record(file_id, record_no, values)


def landing_files(folder: str, entity: str) -> list[dict]:
    """Return an entity's rows of the landing table, in order."""
    files = (
        pq.read_table(f"{folder}/landing_files.parquet").sort_by("file_id").to_pylist()
    )
    return [file for file in files if file["entity"] == entity]


@cache
def records(folder: str, entity: str) -> list[Record]:
    """Return all records for an entity in order, with one error record per unreadable file."""
    layout, parsed = model.FILE_LAYOUTS[entity], []
    read_rows = (
        _read_text_rows if isinstance(layout.format, TextFormat) else _read_sheet_rows
    )
    for file in landing_files(folder, entity):
        try:
            rows = read_rows(file["content"], layout)
        except (ValueError, KeyError, zipfile.BadZipFile):
            parsed.append(Record(file["file_id"], 0, error_kind="unreadable_file"))
        else:
            parsed += [
                _parse_record(file["file_id"], record_no, fields, layout)
                for record_no, fields in rows.items()
            ]
    return parsed


def read_valid_records(folder: str, entity: str) -> list[dict]:
    """Return the values of an entity's valid records, in order."""
    return [
        record.values for record in records(folder, entity) if record.error_kind is None
    ]


def index_first_by_key(rows: list[dict], key: str) -> dict[object, dict]:
    """Map each key to its first row."""
    return {row[key]: row for row in reversed(rows)}

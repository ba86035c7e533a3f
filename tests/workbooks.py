"""Helpers for building small .xlsx workbooks in tests."""

from __future__ import annotations

import io
import string
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], inline: bool = False
) -> bytes:
    """Build an .xlsx file from sheets given as rows of numbers, text and ``None``, or as raw ``<row>`` XML."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: object) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value!r}</v></c>'
        if inline:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip(string.ascii_uppercase, values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml, rels_xml = (
            "",
            f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/s.xml"/>',
        )
        for index, (name, rows) in enumerate(sheets.items()):
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*pair) for pair in enumerate(rows, 1))
            )
            part = f"worksheets/{index}.xml"
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
            sheets_xml += f'<sheet name="{name}" r:id="w{index}"/>'
            rels_xml += f'<Relationship Id="w{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        archive.writestr(
            "xl/s.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
    return buffer.getvalue()

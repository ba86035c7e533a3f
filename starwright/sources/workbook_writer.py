"""Write a numeric table to a series of .xlsx workbooks in parallel on the executors.

Spark renders the rows as XML and groups them by workbook; Python only zips and saves each file.
"""

from __future__ import annotations

import io
import math
import string
import sys
import uuid
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col
from pyspark.sql.types import IntegralType, NumericType

from starwright.functions.sql import quoted
from starwright.operators.constraints import require_no_violations
from starwright.operators.rows import add_row_numbers
from starwright.sources import folders

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_WORKBOOK = 100_000
MAX_SHEET_ROWS = 1_048_576

# Office Open XML namespaces and media types.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"


def is_sheet_compatible(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for rows that can round-trip through a sheet without data loss.

    Sheets store finite doubles, so integers cannot exceed 2^53 in magnitude. All-null rows are also
    incompatible, because empty rows are skipped on read.
    """

    def is_cell_compatible(name: str) -> Column:
        value = col(quoted(name))
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            return value.between(-(2**53), 2**53)
        double_value = value.cast("double")
        return (F.abs(double_value) < math.inf) & double_value.try_cast(
            data_type
        ).eqNullSafe(value)

    return array_min(array(*map(is_cell_compatible, columns))).eqNullSafe(True)


def write_workbooks(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    folder: str,
    sheet: str,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> None:
    """Write numeric ``columns``, sorted by ``order_by``, to sequentially named workbooks in a new folder.

    Null cells are omitted. Nothing is written unless every row passes :func:`is_sheet_compatible`.
    Each workbook is written to a temporary path and renamed once complete, so failed or retried
    tasks never leave a partial workbook at the final path.
    """
    if not all(isinstance(df.schema[c].dataType, NumericType) for c in columns):
        raise ValueError("workbooks are written from numeric columns only")
    if not 0 < rows_per_workbook < MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds a header and up to {MAX_SHEET_ROWS - 1} rows")
    require_no_violations(
        df.filter(~is_sheet_compatible(df, columns)), "a row does not fit a sheet"
    )
    output_uri = folders.create_folder(df.sparkSession, folder)
    header_xml = "".join(
        f'<c t="inlineStr"><is><t>{escape(name)}</t></is></c>' for name in columns
    )

    def save_workbook(key: tuple, rows: pa.Table) -> pa.Table:
        sheet_data = f'<row r="1">{header_xml}</row>' + "".join(
            rows.sort_by("_row")["xml"].to_pylist()
        )
        file_system, root = FileSystem.from_uri(output_uri)
        temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
        path = f"{root}/part-{key[0].as_py():09d}.xlsx"
        with file_system.open_output_stream(temp_path) as file:
            file.write(_build_workbook(sheet, sheet_data))
        file_system.move(temp_path, path)
        return pa.table({"path": [path]})

    cells_sql = ", ".join(
        _cell_sql(_to_column_letters(i), quoted(c)) for i, c in enumerate(columns)
    )
    (
        add_row_numbers(df, order_by, "_number")
        .selectExpr("*", f"(_number - 1) % {rows_per_workbook} + 2 AS _row")
        .selectExpr(
            f"(_number - 1) div {rows_per_workbook} AS workbook",
            "_row",
            f"""concat('<row r="', _row, '">', {cells_sql}, '</row>') AS xml""",
        )
        .groupBy("workbook")
        .applyInArrow(save_workbook, "path string")
        .write.save(format="noop", mode="overwrite")
    )
    folders.create_marker(df.sparkSession, f"{folder}/_SUCCESS")


def _to_column_letters(index: int) -> str:
    """Convert a zero-based column index to letters (``A`` for 0, ``AA`` for 26)."""
    quotient, remainder = divmod(index, len(string.ascii_uppercase))
    return (
        _to_column_letters(quotient - 1) if quotient else ""
    ) + string.ascii_uppercase[remainder]


def _cell_sql(column_letters: str, value_sql: str) -> str:
    return f"""coalesce(concat('<c r="{column_letters}', _row, '"><v>', {value_sql}, '</v></c>'), '')"""


def _build_relationships_xml(rel_type: str, target: str) -> str:
    relationship = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationship}</Relationships>'


def _build_workbook(sheet: str, sheet_data: str) -> bytes:
    """Build a minimal valid workbook by zipping its five required parts."""
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            '<Default Extension="rels"'
            ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
            f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets><sheet name={quoteattr(sheet)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()

"""Table and file format specifications shared by readers, writers and data quality checks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, StructField, StructType


class DataQualityError(ValueError):
    """Raised when data violates a rule that the job enforces."""


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum string length in code points, and ``bounds`` is the allowed integer range.
    """

    name: str
    type: DataType
    width: int | None = None
    bounds: tuple[int, int] | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``column`` value exists in ``parent_column`` of table ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and its constraints. The first column is the ID column."""

    name: str
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the requested order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def extended(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))


@dataclass(frozen=True)
class TextFormat:
    """Delimited text with a header. If ``quoted`` is false, quotes are treated as literal characters."""

    separator: str = ","
    encoding: str = "UTF-8"
    quoted: bool = True


@dataclass(frozen=True)
class WorkbookFormat:
    """A named sheet in an .xlsx workbook, with the header in its first row."""

    sheet: str


@dataclass(frozen=True)
class FileLayout:
    """The schema and file format of a table's source files."""

    table: TableSpec
    format: TextFormat | WorkbookFormat

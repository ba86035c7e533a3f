"""Unpivot multiple tables into long format so that all columns can be profiled in a single shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DataType, NumericType

from starwright.functions.conversion import to_string_sql
from starwright.functions.sql import array_of, literal, encode_item, pack_items, quoted
from starwright.operators.rows import union_all
from starwright.session import get_session

Tables = Mapping[str, DataFrame]

# With many more columns per scan, Spark generates methods too large for the JVM to compile.
_COLUMNS_PER_SCAN = 14
_CELL_ARRAY_TYPE = "ARRAY<STRUCT<column_no: INT, value: STRING, others: STRING>>"


@dataclass(frozen=True)
class ProfiledColumn:
    """A column to profile. Intermediate rows identify it by ``number`` instead of table and column name."""

    number: int
    table: str
    name: str
    type: DataType

    @property
    def sql(self) -> str:
        return quoted(self.name)


CellValue = Callable[[ProfiledColumn], str]


def as_text(column: ProfiledColumn) -> str:
    """Return SQL that converts a column's values to strings."""
    return to_string_sql(column.sql, column.type)


class Cells:
    """The columns of a set of tables, optionally filtered by type and numbered across all tables."""

    def __init__(
        self,
        tables: Tables,
        data_type: type[DataType] = DataType,
        without: Sequence[str] = (),
    ) -> None:
        self.tables = tables
        self.spark = get_session(tables)
        fields = [
            (table, field.name, field.dataType)
            for table, df in tables.items()
            for field in df.schema
            if isinstance(field.dataType, data_type) and field.name not in without
        ]
        self.columns = [
            ProfiledColumn(number, *field) for number, field in enumerate(fields)
        ]

    def by_table(self) -> dict[str, list[ProfiledColumn]]:
        """Group the columns by table, omitting tables with no selected columns."""
        grouped: dict[str, list[ProfiledColumn]] = {}
        for column in self.columns:
            grouped.setdefault(column.table, []).append(column)
        return grouped

    def of_table(
        self, table: str, value_sql: CellValue = as_text, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot a table into one ``column_no, value`` row per cell, plus the ``keep`` expressions."""
        columns = self.by_table()[table]
        return (
            self.tables[table]
            .selectExpr(*keep, f"{array_of(map(value_sql, columns))} AS _cells")
            .selectExpr(
                "* EXCEPT (_cells)", "posexplode_outer(_cells) AS (_offset, value)"
            )
            .selectExpr(
                f"_offset + {columns[0].number} AS column_no", "* EXCEPT (_offset)"
            )
        )

    def long_form(
        self, value_sql: CellValue = as_text, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot and union all tables. Values are strings unless ``value_sql`` is overridden."""
        if not self.columns:
            return self.spark.sql(
                "SELECT 0 AS column_no, string(NULL) AS value WHERE false"
            )
        return union_all(
            self.of_table(table, value_sql, keep) for table in self.by_table()
        )

    def with_others(self, others: Mapping[int, Sequence[int]]) -> DataFrame:
        """Unpivot the columns keyed in ``others`` to strings, each with its mapped columns' packed values."""

        def unpivot(table: str, columns: list[ProfiledColumn]) -> DataFrame:
            cells_sql = array_of(
                f"struct({c.number}, _{c.number} AS value, {pack_items(f'_item{n}' for n in others[c.number])})"
                for c in columns
                if others.get(c.number)
            )
            items = {
                c.number: encode_item(f"_{c.number}", isinstance(c.type, NumericType))
                for c in columns
            }
            return (
                self.tables[table]
                .selectExpr(*(f"{as_text(c)} AS _{c.number}" for c in columns))
                .selectExpr(
                    "*", *(f"{item} AS _item{number}" for number, item in items.items())
                )
                .selectExpr(f"CAST({cells_sql} AS {_CELL_ARRAY_TYPE}) AS _cells")
                .selectExpr("inline_outer(_cells)")
                .filter("column_no IS NOT NULL")
            )

        return union_all(
            unpivot(table, columns) for table, columns in self.by_table().items()
        )

    def value_counts(self) -> DataFrame:
        """Return the row count ``n`` for each ``column_no, value`` pair, including nulls."""
        return self.long_form().groupBy("column_no", "value").agg(count("*").alias("n"))

    def numbers(self) -> DataFrame:
        """Return one row per ``column_no``, so that reports can include columns with no values."""
        return self.spark.range(len(self.columns), numPartitions=1).selectExpr(
            "int(id) AS column_no"
        )

    def table_name_sql(self, number_sql: str) -> str:
        """Return SQL that looks up the table name for the column number in ``number_sql``."""
        return f"string(get({array_of(literal(c.table) for c in self.columns)}, {number_sql}))"

    def column_name_sql(self, number_sql: str) -> str:
        """Return SQL that looks up the column name for the column number in ``number_sql``."""
        return f"string(get({array_of(literal(c.name) for c in self.columns)}, {number_sql}))"

    def named(self, report: DataFrame, *expressions: str) -> DataFrame:
        """Resolve ``column_no`` to ``table_name`` and ``column_name``, and select them with ``expressions``."""
        return report.selectExpr(
            f"{self.table_name_sql('column_no')} AS table_name",
            f"{self.column_name_sql('column_no')} AS column_name",
            *expressions,
        )


def aggregate_per_column(
    cells: Cells, aggregates: Callable[[ProfiledColumn], str]
) -> DataFrame:
    """Return one row of aliased SQL ``aggregates`` per column, scanning each column once."""

    def aggregate_batch(table: str, columns: Sequence[ProfiledColumn]) -> DataFrame:
        rows_sql = array_of(
            f"struct({literal(c.name)} AS column_name, {aggregates(c)})"
            for c in columns
        )
        aggregated_df = cells.tables[table].selectExpr(f"{rows_sql} AS columns")
        return aggregated_df.selectExpr(
            f"{literal(table)} AS table_name", "inline(columns)"
        )

    return union_all(
        aggregate_batch(table, column_batch)
        for table, columns in cells.by_table().items()
        for column_batch in batched(columns, _COLUMNS_PER_SCAN)
    )

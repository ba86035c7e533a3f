"""Parse raw landing files into typed records, classifying each record as valid or rejected.

A landing table has one row per file. Records are identified by ``file_id`` and ``record_no`` (the
line or sheet row number, where the header is 1). Together, these columns define the delivery order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from starwright.functions.sql import literal, quoted
from starwright.operators.columns import convert_fields, project
from starwright.operators.rows import repartition_if_small
from starwright.session import temporary_folder
from starwright.sources.encodings import decode_sql
from starwright.sources.records import (
    parse_lines,
    is_valid_header_sql,
    strip_carriage_return_sql,
)
from starwright.sources.workbook import read_sheet_rows
from starwright.spec import Field, FileLayout, TableSpec, TextFormat

LANDING_FILES = TableSpec(
    "landing_files",
    (
        Field("file_id", LongType()),
        Field("entity", StringType()),
        Field("file_name", StringType()),
        Field("received_at", TimestampNTZType()),
        Field("content", BinaryType()),
    ),
)

RECORD_ORDER = ["file_id", "record_no"]
RECORD_FIELDS = tuple(Field(name, LongType()) for name in RECORD_ORDER)
REJECT_SCHEMA = TableSpec(
    "rejects",
    (
        *RECORD_FIELDS,
        *(
            Field(name, StringType())
            for name in ("entity", "error_kind", "column_name", "raw_record")
        ),
    ),
).schema
UNREADABLE_FILE_ERROR = "unreadable_file"
SPLIT_BYTES = 128 << 20


@contextmanager
def sorted_out(landing_df: DataFrame, entities: Iterable[str]) -> Iterator[DataFrame]:
    """Yield a temporary copy of the given entities' files, partitioned by entity.

    Each entity is decoded by a separate job. Without partitioning, every job would scan all files.
    """
    with temporary_folder(landing_df.sparkSession, "landing") as path:
        landing_df.filter(col("entity").isin(*entities)).write.parquet(
            path, partitionBy="entity"
        )
        yield landing_df.sparkSession.read.schema(landing_df.schema).parquet(path)


def read_text_lines(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Split text files into ``file_id, record_no, raw_record`` rows, skipping headers and empty lines.

    A file that cannot be decoded, or whose header has the wrong field count, produces a single row
    with ``record_no`` 0. Lines are shuffled for parallel parsing only if the file is larger than a
    split or the table has too few partitions to use all cores. Otherwise, they are parsed in the
    task that reads them.
    """
    spark = files.sparkSession
    if (
        files.isStreaming
        or files.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    ):
        return _split_into_lines(files, layout).hint("rebalance", *RECORD_ORDER)
    is_large = coalesce(length("content"), lit(0)) > SPLIT_BYTES
    rebalanced_df = _split_into_lines(files.filter(is_large), layout).hint(
        "rebalance", *RECORD_ORDER
    )
    return _split_into_lines(files.filter(~is_large), layout).union(rebalanced_df)


def _split_into_lines(files: DataFrame, layout: FileLayout) -> DataFrame:
    has_valid_header = is_valid_header_sql(r"substring_index(text, '\n', 1)", layout)
    return (
        files.selectExpr(
            "file_id", f"{decode_sql('content', layout.format.encoding)} AS text"
        )
        .selectExpr(
            "file_id",
            rf"posexplode_outer(if({has_valid_header}, split(text, '\n'), NULL)) AS (position, line)",
        )
        .selectExpr(
            "file_id", "position", f"{strip_carriage_return_sql('line')} AS raw_record"
        )
        .filter("position IS NULL OR position > 0 AND raw_record <> ''")
        .selectExpr("file_id", "coalesce(position + 1L, 0) AS record_no", "raw_record")
    )


def _parse_sheet_rows(files: DataFrame, layout: FileLayout) -> DataFrame:
    def cell_value_sql(index: int, field: Field) -> str:
        if isinstance(field.type, StringType):
            return f"cells[{index}]"
        # Map non-numeric cells to NaN so that conversion fails for every target type.
        number_sql = f"if(is_number[{index}], try_cast(cells[{index}] AS DOUBLE), NULL)"
        return (
            f"if(cells[{index}] IS NULL, NULL, coalesce({number_sql}, double('NaN')))"
        )

    cells_df = read_sheet_rows(
        repartition_if_small(files), layout.format.sheet, layout.table.columns
    ).selectExpr(
        *RECORD_ORDER,
        r"array_join(cells, '\t', '') AS raw_record",
        *(
            f"{cell_value_sql(i, field)} AS {quoted(field.name)}"
            for i, field in enumerate(layout.table.fields)
        ),
    )
    return convert_fields(cells_df, layout.table)


def decode_files(landing_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Decode and validate one entity's files.

    Split the result with :func:`get_valid_records` and :func:`get_rejected_records`.
    """
    files = landing_df.filter(col("entity") == layout.table.name)
    if isinstance(layout.format, TextFormat):
        parsed_df = parse_lines(
            read_text_lines(files, layout), layout.table, layout.format
        )
    else:
        parsed_df = _parse_sheet_rows(files, layout)
    return to_decoded_records(parsed_df, layout)


def to_decoded_records(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Project parsed records onto the decoded schema, flagging ``record_no`` 0 as an unreadable file."""
    return parsed_df.selectExpr(
        *RECORD_ORDER,
        *map(quoted, layout.table.columns),
        f"{literal(layout.table.name)} AS entity",
        f"if(record_no = 0, '{UNREADABLE_FILE_ERROR}', error_kind) AS error_kind",
        "column_name",
        "if(error_kind IS NULL, NULL, raw_record) AS raw_record",
    )


def record_schema(table: TableSpec) -> StructType:
    """Return the schema of an entity's valid records."""
    return TableSpec(table.name, (*RECORD_FIELDS, *table.fields)).schema


def get_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return valid records with ``file_id``, ``record_no`` and the typed columns."""
    return decoded_df.filter("error_kind IS NULL").drop(
        *REJECT_SCHEMA.names[len(RECORD_ORDER) :]
    )


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return malformed records and unreadable files with the rejection reason and raw record."""
    return project(decoded_df.filter("error_kind IS NOT NULL"), REJECT_SCHEMA.names)

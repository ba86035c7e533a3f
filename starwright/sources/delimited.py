"""Read and write folders of delimited text with Spark's built-in CSV data source.

For per-record validation of delivered files, with file and line number tracking, use
:mod:`starwright.sources.delivery` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lag, max_by, min_by
from pyspark.sql.types import StructType

from starwright.functions.sql import quoted
from starwright.operators.columns import rename_positional
from starwright.spec import TextFormat

SEQUENCE_COLUMN = "_seq"
RECORDS_PER_FILE = 2_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# monotonically_increasing_id() alone does not reflect file order: Spark assigns splits to tasks by size.
_FILE_ORDER = (
    "struct(_metadata.file_path AS file, _metadata.file_block_start AS block,"
    f" monotonically_increasing_id() AS row) AS {SEQUENCE_COLUMN}"
)


def _csv_options(text_format: TextFormat) -> dict[str, str | bool]:
    return {
        "header": True,
        "sep": text_format.separator,
        "quote": '"' if text_format.quoted else "",
        "escape": '"',
        # The default, U+0000, would be dropped from fields that also contain a quote.
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def write_delimited(
    df: DataFrame, path: str, text_format: TextFormat = TextFormat()
) -> None:
    """Write ``df`` as delimited files with headers, overwriting ``path``.

    Fields with separators, quotes or line breaks are quoted, with inner quotes doubled. Nulls and
    empty strings both become empty fields. Timestamps include fractional seconds only when nonzero.
    """
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(
        **_csv_options(text_format),
        encoding=text_format.encoding,
        lineSep="\n",
        emptyValue="",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, mode="overwrite")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Read files written by :func:`write_delimited`, recording the file order in ``_seq``.

    Multiline CSV is not splittable, so each file is read by one task; the writer caps the rows per file.
    """
    reader = spark.read.schema(schema).options(
        **_csv_options(text_format),
        encoding=text_format.encoding,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
        timestampNTZFormat=TIMESTAMP_FORMAT,
    )
    return reader.csv(path).selectExpr("*", _FILE_ORDER)


def read_extract(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Read CSV with schema inference, rename columns by position, and record the file order in ``_seq``."""
    options = _csv_options(TextFormat())
    raw_df = spark.read.options(**options, encoding=encoding, inferSchema=True).csv(
        path
    )
    return rename_positional(
        raw_df.selectExpr("*", _FILE_ORDER), [*column_names, SEQUENCE_COLUMN]
    )


def count_out_of_order(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Count the rows that sort before their predecessor in ``_seq`` order, nulls last.

    Rows are compared within each file. Across files, only the first and last rows are compared.
    """
    nulls_last_sql = ", ".join(
        f"{key} IS NULL, {key}" for key in map(quoted, sort_keys)
    )
    keyed_df = df.selectExpr(
        f"{SEQUENCE_COLUMN}.file", SEQUENCE_COLUMN, f"struct({nulls_last_sql}) AS key"
    )
    file_window = Window.partitionBy("file").orderBy(SEQUENCE_COLUMN)
    file_stats = (
        keyed_df.withColumn("descends", col("key") < lag("key").over(file_window))
        .groupBy("file")
        .agg(
            count_if("descends").alias("inside"),
            min_by("key", SEQUENCE_COLUMN).alias("first_key"),
            max_by("key", SEQUENCE_COLUMN).alias("last_key"),
        )
    )
    return file_stats.selectExpr(
        "inside", "first_key < lag(last_key) OVER (ORDER BY file) AS descends"
    ).selectExpr("coalesce(sum(inside), 0) + count_if(descends) AS out_of_order")

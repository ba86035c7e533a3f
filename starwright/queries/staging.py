"""Queries that ingest landing files, load staging tables and export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright import model
from starwright.operators.rows import add_row_numbers, union_all
from starwright.plans import exports, source_database, staging
from starwright.plans.lines import deduplicate_order_addresses
from starwright.profiling.columns import infer_types
from starwright.session import new_scratch_path
from starwright.sources.delimited import SEQUENCE_COLUMN
from starwright.sources.landing import RECORD_ORDER, read_text_lines
from starwright.sources.parquet import BatchTable
from starwright.sources.records import split_fields_sql
from starwright.sources.tables import DATABASE_ENTITIES, FILE_ENTITIES, SourceTables


def _stage_files(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    landing_df = SourceTables(spark, folder)["landing_files"]
    staged = staging.load_staging(
        landing_df, new_scratch_path(spark, "staging"), entities=[entity]
    )
    return staged.tables[entity].selectExpr(
        *RECORD_ORDER, *model.FILE_LAYOUTS[entity].table.columns
    )


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Latin-1 extract files into one typed table, quarantining malformed records."""
    return _stage_files(spark, folder, "extract")


def stage_customer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the pipe-delimited Windows-1252 customer address files."""
    return _stage_files(spark, folder, "customer_addresses")


def stage_order_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the pipe-delimited UTF-8 delivery address files."""
    return _stage_files(spark, folder, "order_addresses")


def stage_order_item_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order lines from all workbooks, with IDs and quantities as integers."""
    return _stage_files(spark, folder, "order_items")


def infer_extract_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each extract column from all records in the landing files."""
    layout = model.FILE_LAYOUTS["extract"]
    files_df = SourceTables(spark, folder)["landing_files"].filter("entity = 'extract'")
    fields_sql = split_fields_sql("raw_record", layout.format)
    return infer_types(
        read_text_lines(files_df, layout).selectExpr(f"{fields_sql} AS fields"),
        layout.table.columns,
    )


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the files of all ten entities and return each rejected record or file with its reason."""
    with SourceTables(spark, folder).files_of(model.FILE_LAYOUTS) as landing_df:
        staged = staging.load_staging(
            landing_df, new_scratch_path(spark, "staging"), entities=model.FILE_LAYOUTS
        )
    return union_all(staged.rejects.values()).drop("raw_record")


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the nine staging tables from database tables, text files and workbooks and return control totals."""
    sources = SourceTables(spark, folder)
    with sources.files_of(FILE_ENTITIES) as landing_df:
        staged = staging.load_staging(
            landing_df, new_scratch_path(spark, "staging"), sources.database_tables()
        )
    return staged.control_totals()


def load_source_database(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the six CSV entities with constraints enforced and return each record's outcome."""
    with SourceTables(spark, folder).files_of(DATABASE_ENTITIES) as landing_df:
        return source_database.load_source_database(
            landing_df, new_scratch_path(spark, "source-database")
        )


def append_checked_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and atomically append each run's delivery addresses, returning the result per batch."""
    addresses_df = SourceTables(spark, folder)["src_order_addresses"]
    table = BatchTable(
        spark, new_scratch_path(spark, "order-addresses"), addresses_df.schema
    )
    return staging.append_checked_batches(addresses_df, model.ORDER_ADDRESSES, table)


def export_entities_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five database tables as sorted CSV and return control totals computed from the files."""
    table_names = [
        "src_customers",
        "src_categories",
        "src_products",
        "src_orders",
        "src_shipments",
    ]
    tables = SourceTables(spark, folder).several(table_names)
    return exports.export_entities(tables, new_scratch_path(spark, "export"))


def export_order_addresses_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export one address per order as sorted pipe-delimited text and return the records read back."""
    addresses_df = deduplicate_order_addresses(
        SourceTables(spark, folder)["src_order_addresses"]
    )
    output_path = new_scratch_path(spark, "export")
    exported_df = exports.export_sorted(
        addresses_df, ["order_id"], output_path, model.PIPE_DELIMITED
    )
    return add_row_numbers(exported_df, [SEQUENCE_COLUMN], "position").select(
        "position", *addresses_df.columns
    )


def export_order_item_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Export the extract lines to workbooks in file order and return each with its file ID and record number."""
    lines_df = SourceTables(spark, folder)["wide_extract"].select(
        "line_no", *model.ORDER_ITEMS.columns
    )
    return exports.export_order_item_workbooks(
        lines_df, ["line_no"], new_scratch_path(spark, "export")
    )

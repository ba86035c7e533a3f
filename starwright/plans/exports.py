"""Export tables as sorted delimited files or workbooks, and verify the output by reading it back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starwright import model
from starwright.operators.rows import create_empty_df, sort_by_key, union_all
from starwright.operators.summaries import count_nulls, count_text_chars
from starwright.session import map_concurrently, new_scratch_path, get_session
from starwright.sources.delimited import (
    count_out_of_order,
    read_delimited,
    write_delimited,
)
from starwright.sources.delivery import DeliveryFolder
from starwright.sources.landing import record_schema, get_valid_records
from starwright.sources.parquet import overwrite_table
from starwright.sources.workbook_writer import is_sheet_compatible, write_workbooks
from starwright.spec import DataQualityError, TextFormat


def export_sorted(
    df: DataFrame,
    sort_keys: Sequence[str],
    path: str,
    text_format: TextFormat = model.CSV,
) -> DataFrame:
    """Write ``df`` globally sorted by ``sort_keys`` in file name order, and return the rows read back."""
    write_delimited(sort_by_key(df, sort_keys), path, text_format)
    return read_delimited(df.sparkSession, path, df.schema, text_format)


def export_order_item_workbooks(
    order_items: DataFrame, order_by: Sequence[str], output_dir: str
) -> DataFrame:
    """Write order items as workbooks under ``<folder>/order_items``, and account for every one.

    Returns the rows read back. Those that no sheet can hold go to ``<folder>/quarantine`` instead,
    and are returned without ``file_id`` and ``record_no``.
    """
    spark = order_items.sparkSession
    layout = model.FILE_LAYOUTS["order_items"]
    columns = layout.table.columns
    path = f"{output_dir}/order_items"
    is_compatible = is_sheet_compatible(order_items, columns)
    write_workbooks(
        order_items.filter(is_compatible), columns, order_by, path, layout.format.sheet
    )
    quarantined = overwrite_table(
        order_items.filter(~is_compatible), f"{output_dir}/quarantine"
    ).select(*columns)

    exported = create_empty_df(spark, record_schema(layout.table))
    if expected_count := order_items.filter(is_compatible).count():
        files = DeliveryFolder(spark, path, ["order_items"])
        exported = get_valid_records(
            files.store_decoded(layout, new_scratch_path(spark, "read-back"))
        )
        if exported.count() != expected_count:
            raise DataQualityError(
                f"the workbooks in {path} do not hold the {expected_count} rows written"
            )
    return exported.unionByName(quarantined, allowMissingColumns=True)


def export_entities(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write one CSV directory per table, sorted by its first column and then by ``run_at`` if present.

    Returns control totals per table, computed by reading the exported files back.
    """

    def export_table(name: str) -> DataFrame:
        columns = tables[name].columns
        sort_keys = [columns[0], "run_at"] if "run_at" in columns else columns[:1]
        exported = export_sorted(tables[name], sort_keys, f"{output_dir}/{name}")
        control_totals = exported.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(sort_keys[0]).alias("min_id"),
            F.max(sort_keys[0]).alias("max_id"),
            count_nulls(columns).alias("empty_fields"),
            count_text_chars(exported, columns).alias("text_chars"),
        )
        return control_totals.withColumn(
            "out_of_order", count_out_of_order(exported, sort_keys).scalar()
        )

    return union_all(map_concurrently(get_session(tables), export_table, tables))

"""Schemas and readers for a folder of source tables, each stored as ``<name>.parquet``.

At ingestion, rows are tagged with ``run_at``, the warehouse run that received them. File-based rows
also record their position in ``line_no`` or ``row_no``. Customers, customer addresses and products
arrive as a full snapshot per run; order addresses and order items arrive incrementally.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starwright import model
from starwright.model import bigint, text, timestamp
from starwright.sources.landing import LANDING_FILES, sorted_out
from starwright.spec import TableSpec

POSITION_COLUMNS = ("line_no", "row_no")
INGESTION_COLUMNS = (*POSITION_COLUMNS, "run_at")


def _build_snapshot_spec(entity: TableSpec) -> TableSpec:
    id_field, *attributes = entity.fields
    return TableSpec(f"src_{entity.name}", (id_field, timestamp("run_at"), *attributes))


def _build_file_source_spec(entity: TableSpec, position_column: str) -> TableSpec:
    return TableSpec(
        f"src_{entity.name}",
        (bigint(position_column), timestamp("run_at"), *entity.fields),
    )


SOURCE_TABLES = {
    table.name: table
    for table in (
        _build_snapshot_spec(model.CUSTOMERS),
        _build_file_source_spec(model.CUSTOMER_ADDRESSES, "line_no"),
        TableSpec(
            "src_categories", (*model.CATEGORIES.fields, *model.DEPARTMENTS.fields[1:])
        ),
        _build_snapshot_spec(model.PRODUCTS),
        TableSpec("src_orders", model.ORDERS.fields),
        _build_file_source_spec(model.ORDER_ADDRESSES, "line_no"),
        _build_file_source_spec(model.ORDER_ITEMS, "row_no"),
        TableSpec("src_shipments", model.SHIPMENTS.fields),
        TableSpec("wide_extract", (bigint("line_no"), *model.EXTRACT.fields)),
        TableSpec(
            "completion_feed",
            (
                bigint("order_item_id"),
                timestamp("accm_txn_complete_time"),
                timestamp("received_at"),
            ),
        ),
        TableSpec("place_lookup", (text("spanish_name"), text("english_name"))),
        LANDING_FILES,
    )
}

SHOP_TABLES = [name for name in SOURCE_TABLES if name.startswith("src_")]
DATABASE_ENTITIES = (
    "departments",
    "categories",
    "products",
    "customers",
    "orders",
    "shipments",
)
FILE_ENTITIES = ("customer_addresses", "order_addresses", "order_items")


@dataclass(frozen=True)
class SourceTables:
    """Reads source tables from a folder by name, using their declared schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(SOURCE_TABLES[name].schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def several(
        self, names: Iterable[str] = SHOP_TABLES, without: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Read the named tables, dropping the columns in ``without``."""
        return {name: self[name].drop(*without) for name in names}

    def files_of(self, entities: Iterable[str]) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the entities' landing files, scanning the table once."""
        return sorted_out(self["landing_files"], entities)

    def database_tables(self) -> dict[str, DataFrame]:
        """Read the six source database entities, keyed by entity name."""
        categories_df = self["src_categories"]
        return {
            "departments": categories_df.select(*model.DEPARTMENTS.columns).distinct(),
            "categories": categories_df.select(*model.CATEGORIES.columns),
            **{
                name: self[f"src_{name}"]
                for name in ("products", "customers", "orders", "shipments")
            },
        }

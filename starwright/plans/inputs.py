"""Staging tables used as input to a warehouse load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from starwright import model
from starwright.functions.times import time_literal
from starwright.operators.batches import BatchKeys
from starwright.operators.entities import extract_entity
from starwright.operators.joins import lookup
from starwright.operators.rows import create_empty_df
from starwright.plans.runs import list_run_times
from starwright.sources.landing import RECORD_ORDER
from starwright.sources.tables import SOURCE_TABLES, SourceTables


@dataclass(frozen=True)
class Staging:
    """Nine tables with the schemas in :mod:`starwright.sources.tables`, covering any number of runs."""

    customers: DataFrame
    customer_addresses: DataFrame
    categories: DataFrame
    products: DataFrame
    orders: DataFrame
    order_addresses: DataFrame
    order_items: DataFrame
    shipments: DataFrame
    places: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Staging:
        """Build from the given tables, using empty DataFrames for the rest."""
        missing_names = [
            field.name for field in fields(cls) if field.name not in tables
        ]
        empty_tables = {
            name: create_empty_df(spark, SOURCE_TABLES[_source_table_name(name)].schema)
            for name in missing_names
        }
        return cls(**tables, **empty_tables)

    @classmethod
    def from_sources(
        cls, sources: SourceTables, only: Iterable[str] | None = None
    ) -> Staging:
        """Read a directory of source tables. If ``only`` is given, all other tables are empty."""
        names = [field.name for field in fields(cls)] if only is None else only
        return cls.of(
            sources.spark, **{name: sources[_source_table_name(name)] for name in names}
        )

    @classmethod
    def from_staged(
        cls, staged: Mapping[str, DataFrame], places: DataFrame, run_at: datetime
    ) -> Staging:
        """Build the single run ``run_at`` from the nine tables written by the staging job.

        Rows with a null id are dropped. Deduplication keeps the first row in file order, falling back
        to the row from the latest snapshot, and then to the row that sorts first.
        """

        def drop_null_ids(name: str) -> DataFrame:
            return staged[name].filter(col(model.ENTITIES[name].id).isNotNull())

        def deduplicate(name: str) -> DataFrame:
            df = drop_null_ids(name)
            entity = model.ENTITIES[name]
            if "record_no" in df.columns:
                order_by = RECORD_ORDER
            elif "run_at" in df.columns:
                order_by = [desc("run_at")]
            else:
                order_by = entity.columns
            return extract_entity(df, entity.columns, order_by)

        run_cols = {"run_at": time_literal(run_at)}
        position = struct(*RECORD_ORDER)
        return cls(
            customers=deduplicate("customers").withColumns(run_cols),
            customer_addresses=drop_null_ids("customer_addresses").withColumns(
                run_cols | {"line_no": position}
            ),
            categories=lookup(
                deduplicate("categories"), deduplicate("departments"), ["department_id"]
            ),
            products=deduplicate("products").withColumns(run_cols),
            orders=deduplicate("orders"),
            order_addresses=drop_null_ids("order_addresses").withColumns(
                run_cols | {"line_no": position}
            ),
            order_items=drop_null_ids("order_items").withColumns(
                run_cols | {"row_no": position}
            ),
            shipments=deduplicate("shipments"),
            places=places,
        )

    def runs(self) -> list[datetime]:
        """Return the run timestamps present in the tables, in ascending order."""
        return list_run_times(
            self.customers,
            self.customer_addresses,
            self.products,
            self.order_addresses,
            self.order_items,
        )

    def of_run(self, run_at: datetime) -> Staging:
        """Filter to one run's snapshots and order lines, and all order addresses as of that run."""
        in_run = col("run_at") == time_literal(run_at)
        return replace(
            self,
            customers=self.customers.filter(in_run),
            customer_addresses=self.customer_addresses.filter(in_run),
            products=self.products.filter(in_run),
            order_addresses=self.order_addresses.filter(
                col("run_at") <= time_literal(run_at)
            ),
            order_items=self.order_items.filter(in_run),
        )

    def for_its_lines(self) -> Staging:
        """Prefilter the three order tables to the orders the staged lines reference; others may remain."""
        order_keys = BatchKeys(self.order_items, "order_id")
        return replace(
            self,
            orders=order_keys.narrow(self.orders),
            order_addresses=order_keys.narrow(self.order_addresses),
            shipments=order_keys.narrow(self.shipments),
        )


def _source_table_name(name: str) -> str:
    return "place_lookup" if name == "places" else f"src_{name}"

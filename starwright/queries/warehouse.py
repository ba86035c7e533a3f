"""Queries that build and maintain the dimension and fact tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright import model
from starwright.functions.keys import UNKNOWN_KEY, surrogate_key
from starwright.functions.times import time_literal
from starwright.operators import dimensions, facts
from starwright.operators.history import (
    VALIDITY,
    HistorySpec,
    build_history,
    lookup_as_of,
    lookup_key_as_of,
    classify_merge_actions,
)
from starwright.operators.joins import lookup
from starwright.operators.summaries import value_counts
from starwright.plans import lines as staged
from starwright.plans import cleaning, loading, updates, validation
from starwright.plans import warehouse as star
from starwright.plans.inputs import Staging
from starwright.plans.runs import get_last_received_time, list_run_times
from starwright.plans.warehouse import HistoryTable, Warehouse
from starwright.session import checkpoint, new_scratch_path, temporary_folder
from starwright.sources.parquet import ParquetTable, overwrite_table
from starwright.sources.tables import SourceTables

ACCUMULATING_COLUMNS = [
    staged.LINE_ID,
    facts.CREATE_TIME_COLUMN,
    facts.COMPLETE_TIME_COLUMN,
    facts.PROCESS_HOURS_COLUMN,
]


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _read_customer_snapshots(sources: SourceTables) -> DataFrame:
    return staged.build_customer_snapshots(
        sources["src_customers"], sources["src_customer_addresses"]
    )


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from all staged runs and return the fact table joined to its dimensions."""
    warehouse = _create_empty_warehouse(spark)
    loading.load_warehouse(Staging.from_sources(SourceTables(spark, folder)), warehouse)
    return warehouse.lines().select(
        "order_item_id",
        "order_id",
        "customer_id",
        "customer_segment",
        "customer_city",
        "product_card_id",
        "product_price",
        "department_name",
        "order_city",
        "order_country",
        "order_region",
        "market",
        "shipping_mode",
        "delivery_status",
        "late_delivery_risk",
        "order_date_key",
        "shipping_date_key",
        "order_item_quantity",
        "order_item_total",
        facts.CREATE_TIME_COLUMN,
    )


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse incrementally and return each line with its dimension versions at load time."""
    warehouse = _create_empty_warehouse(spark)
    loading.refresh_warehouse(
        Staging.from_sources(SourceTables(spark, folder)), warehouse
    )
    return warehouse.lines().selectExpr(
        "order_item_id",
        "loaded_at",
        "customer_id IS NOT NULL AS customer_found",
        "customer_segment",
        "customer_city",
        "product_card_id IS NOT NULL AS product_found",
        "product_price",
        "order_item_total",
    )


def resume_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the last run before its fact load, resume from storage, and return per-run totals."""
    tables = ["customers", "customer_addresses", "products", "order_items"]
    staging = Staging.from_sources(SourceTables(spark, folder), only=tables)
    warehouse_path = new_scratch_path(spark, "warehouse")
    runs = staging.runs()
    for run_at in runs:
        loading.load_run(
            staging,
            Warehouse(spark, warehouse_path),
            run_at,
            dimensions_only=run_at == runs[-1],
        )

    resumed_warehouse = Warehouse(spark, warehouse_path)
    loading.refresh_warehouse(staging, resumed_warehouse)
    return validation.run_totals(resumed_warehouse)


def stage_then_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw landing files, load the star schema, and return the loaded order lines."""
    sources = SourceTables(spark, folder)
    warehouse = _create_empty_warehouse(spark)
    with sources.files_of(model.ENTITIES) as landing, temporary_folder(
        spark, "staging"
    ) as staging_path:
        loading.stage_then_load(
            landing,
            sources["place_lookup"],
            staging_path,
            warehouse,
            get_last_received_time(landing),
        )
    return warehouse.lines().select(
        "order_item_id",
        "order_id",
        "order_item_total",
        "customer_segment",
        "customer_city",
        "department_name",
        "order_country",
        "shipping_mode",
        "order_date_key",
    )


def prepare_then_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end: raw extract files, entity files, staging, star schema.

    Returns the fact table's reconciliation with the well-formed extract records, and rows dropped per step.
    """
    sources = SourceTables(spark, folder)
    warehouse = _create_empty_warehouse(spark)
    landing = sources["landing_files"].filter("entity = 'extract'")
    place_lookup = sources["place_lookup"]
    with temporary_folder(spark, "chain") as scratch_path:
        return loading.prepare_then_load(
            landing,
            place_lookup,
            scratch_path,
            warehouse,
            get_last_received_time(landing),
        )


def update_fact_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accumulating snapshot with all lines open, then update completion times and processing hours."""
    sources = SourceTables(spark, folder)
    lines = updates.build_accumulating_fact(
        sources["src_order_items"], sources["src_orders"]
    )
    fact = updates.write_fact_table(lines, new_scratch_path(spark, "fact"))
    updates.update_completions(fact, sources["completion_feed"])
    return fact.read().select(*ACCUMULATING_COLUMNS)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension and return each date with its order count."""
    dim_date = overwrite_table(
        dimensions.build_date_dimension(spark), new_scratch_path(spark, "calendar")
    )
    orders = staged.add_order_time(SourceTables(spark, folder)["src_orders"])
    order_date_keys = orders.select(
        dimensions.calendar_key(col("order_time")).alias("date_key")
    )
    order_counts = value_counts(order_date_keys, "date_key", "order_count")
    return dim_date.join(order_counts, "date_key", "left").fillna({"order_count": 0})


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load the insert-only location dimension incrementally, one run at a time."""
    sources = SourceTables(spark, folder)
    addresses = staged.translate_places(
        sources["src_order_addresses"], sources["place_lookup"]
    )
    dimension = ParquetTable(
        spark, new_scratch_path(spark, "locations"), star.DIM_LOCATION.schema
    )
    for run_at in list_run_times(sources["src_order_addresses"]):
        loading.add_locations(
            dimension, addresses.filter(col("run_at") == time_literal(run_at))
        )
    return dimension.read()


def shipment_junk_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the junk dimension of observed shipping modes and statuses, and count shipments per row."""
    shipments = SourceTables(spark, folder)["src_shipments"]
    dimension = ParquetTable(
        spark, new_scratch_path(spark, "shipment-kinds"), star.DIM_SHIPMENT.schema
    )
    loading.add_shipment_kinds(dimension, shipments)
    shipment_keys = shipments.select(
        surrogate_key(star.SHIPMENT_COLUMNS).alias("shipment_key")
    )
    return dimension.read().join(
        value_counts(shipment_keys, "shipment_key", "shipment_count"), "shipment_key"
    )


def _materialise_history(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    spark = snapshots.sparkSession
    history = HistoryTable(spark, new_scratch_path(spark, "history"), spec)
    history.merge(snapshots)
    return history.read().select(spec.key, spec.id, *VALIDITY, *spec.attributes)


def customer_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 customer dimension from all snapshots, tracking segment and address changes."""
    return _materialise_history(
        _read_customer_snapshots(SourceTables(spark, folder)), star.DIM_CUSTOMER
    )


def product_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 product dimension from all snapshots, tracking price changes."""
    sources = SourceTables(spark, folder)
    snapshots = staged.build_product_snapshots(
        sources["src_products"], sources["src_categories"]
    )
    return _materialise_history(snapshots, star.DIM_PRODUCT).select(
        "product_key",
        "product_card_id",
        *VALIDITY,
        "product_price",
        "product_name",
        "product_status",
        "category_name",
        "department_name",
    )


def customer_merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest snapshot into the stored history and return the merge action for each customer."""
    sources = SourceTables(spark, folder)
    snapshots = _read_customer_snapshots(sources)
    latest_run = max(list_run_times(sources["src_customers"]), default=datetime.max)
    is_latest = col("run_at") == time_literal(latest_run)
    history = HistoryTable(spark, new_scratch_path(spark, "history"), star.DIM_CUSTOMER)
    history.merge(snapshots.filter(~is_latest))
    pre_merge_versions = history.current()
    history.merge(snapshots.filter(is_latest))
    return classify_merge_actions(
        pre_merge_versions, snapshots.filter(is_latest), star.DIM_CUSTOMER
    )


def assemble_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Join order, delivery address and shipment attributes to every staged order item row."""
    sources = SourceTables(spark, folder)
    items = sources["src_order_items"].select(
        "row_no",
        "order_item_id",
        "order_id",
        "product_id_rfid",
        "order_item_quantity",
        "order_item_total",
    )
    orders = sources["src_orders"].select(
        "order_id",
        "order_customer_id",
        "order_date",
        "order_status",
        "transaction_type",
    )
    addresses = staged.deduplicate_order_addresses(sources["src_order_addresses"])
    shipments = sources["src_shipments"].select(
        "order_id", *star.SHIPMENT_COLUMNS, "shipping_date"
    )
    return staged.assemble_lines(
        items, orders, addresses.select("order_id", *star.LOCATION_COLUMNS), shipments
    )


def lookup_versions_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the customer and product versions valid as of its order time."""
    sources = SourceTables(spark, folder)
    customer_history = build_history(
        _read_customer_snapshots(sources), star.DIM_CUSTOMER
    ).select(
        "customer_id", *VALIDITY, "customer_key", "customer_segment", "customer_city"
    )
    price_history = build_history(sources["src_products"], star.PRICE_HISTORY)
    orders = lookup_as_of(
        staged.add_order_time(sources["src_orders"]),
        customer_history,
        {"order_customer_id": "customer_id"},
        "order_time",
    )
    lines = staged.assemble_lines(
        staged.deduplicate_order_items(sources["src_order_items"]),
        orders.drop(*VALIDITY),
    )
    return lookup_as_of(
        lines, price_history, {"product_id_rfid": "product_card_id"}, "order_time"
    ).selectExpr(
        "order_item_id",
        "order_time",
        "customer_key IS NOT NULL AS customer_found",
        "customer_segment",
        "customer_city",
        "product_key IS NOT NULL AS product_found",
        "product_price",
    )


def append_new_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append each run's new order lines to a fact table and return the load outcome of every source row."""
    items = SourceTables(spark, folder)["src_order_items"]
    fact = ParquetTable(spark, new_scratch_path(spark, "fact"), items.schema)
    for run_at in list_run_times(items):
        batch = items.filter(col("run_at") == time_literal(run_at))
        fact.append(
            facts.find_new_lines(fact.read(), batch, staged.LINE_ID, ["row_no"])
        )
    return validation.classify_line_outcomes(items, fact.read())


def repair_late_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer keys as of each line's load time, then backfill keys for late-arriving customers.

    Returns every line that was loaded without a matching customer, and whether its key was repaired.
    """
    sources = SourceTables(spark, folder)
    history = HistoryTable(
        spark, new_scratch_path(spark, "history"), star.SEGMENT_HISTORY
    )
    history.merge(sources["src_customers"])
    customers = history.read()

    deduplicated_items = facts.deduplicate_lines(
        sources["src_order_items"], staged.LINE_ID, ["run_at", "row_no"]
    )
    lines = staged.assemble_lines(
        deduplicated_items.selectExpr(
            staged.LINE_ID, "order_id", "run_at AS loaded_at"
        ),
        staged.get_order_headers(sources["src_orders"]),
    )
    lines_with_keys = lookup_key_as_of(
        lines,
        customers,
        history.spec,
        "order_customer_id",
        "loaded_at",
        since="recorded_at",
    )
    fact = updates.write_fact_table(lines_with_keys, new_scratch_path(spark, "fact"))
    updates.repair_keys(fact, [updates.get_first_customer_keys(customers)])

    return (
        lookup(fact.read(), customers, ["customer_key"])
        .filter("recorded_at IS NULL OR recorded_at > loaded_at")
        .selectExpr(
            "order_item_id",
            "loaded_at",
            "order_customer_id AS customer_id",
            "recorded_at IS NOT NULL AS repaired",
            "recorded_at AS known_at",
            "customer_segment",
        )
    )


def repair_late_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load incrementally, then backfill keys for late-arriving products and delivery addresses.

    Returns every line loaded with an unknown product or location key, and its attributes after the repair.
    """
    tables = ["products", "order_addresses", "order_items", "places"]
    staging = Staging.from_sources(SourceTables(spark, folder), only=tables)
    warehouse = _create_empty_warehouse(spark)
    loading.refresh_warehouse(staging, warehouse)
    unknown_key_flags = warehouse.fact.read().selectExpr(
        staged.LINE_ID,
        *(
            f"{name}_key = {UNKNOWN_KEY} AS lacked_{name}"
            for name in ("product", "location")
        ),
    )
    unknown_key_flags = checkpoint(
        unknown_key_flags.filter("lacked_product OR lacked_location")
    )
    updates.repair_warehouse(warehouse, cleaning.clean_staging(staging).order_addresses)
    validation.validate_warehouse(warehouse, staging.order_items)
    return unknown_key_flags.join(warehouse.lines(), staged.LINE_ID).selectExpr(
        "order_item_id",
        "loaded_at",
        "if(lacked_product, product_card_id IS NOT NULL, NULL) AS product_repaired",
        "if(lacked_product, product_price, NULL) AS product_price",
        "if(lacked_location, first_run_at IS NOT NULL, NULL) AS location_repaired",
        "if(lacked_location, order_country, NULL) AS order_country",
    )


def check_cleaning_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the three columns dropped during the load are still sparse or redundant."""
    return cleaning.check_dropped_columns(
        Staging.from_sources(SourceTables(spark, folder))
    )


def reconcile_fact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source and fact row counts, and count the unmatched lines for each dimension."""
    tables = [
        "customers",
        "products",
        "orders",
        "order_addresses",
        "order_items",
        "shipments",
    ]
    cleaned = cleaning.clean_staging(
        Staging.from_sources(SourceTables(spark, folder), only=tables)
    )
    fact = loading.fact_rows(
        staged.deduplicate_order_items(cleaned.order_items),
        cleaned,
        build_history(cleaned.customers, star.SEGMENT_HISTORY),
        build_history(cleaned.products, star.PRICE_HISTORY),
    )
    return validation.reconcile_counts(cleaned.order_items, fact)

"""Load the warehouse from staging: clean the data, load the dimensions, then load the fact table.

Every step is idempotent and is logged after its output is written. An interrupted load can be
resumed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starwright import model
from starwright.functions.keys import UNKNOWN_KEY, surrogate_key
from starwright.functions.text import derive_flag
from starwright.functions.times import time_literal
from starwright.operators.dimensions import (
    calendar_key,
    build_date_dimension,
    get_new_junk_members,
    get_new_members,
)
from starwright.operators.entities import extract_entity
from starwright.operators.facts import add_accumulating_columns, find_new_lines
from starwright.operators.history import lookup_key
from starwright.operators.rows import union_all
from starwright.plans.cleaning import check_dropped_columns, clean_staging
from starwright.plans.inputs import Staging
from starwright.plans.lines import (
    LINE_ID,
    assemble_lines,
    build_customer_snapshots,
    build_product_snapshots,
)
from starwright.plans.preparation import decoded_extract, split_entities, write_entities
from starwright.plans.runs import get_batch_number
from starwright.plans.staging import load_staging
from starwright.plans.validation import (
    find_line_count_mismatches,
    reconcile_counts,
    validate_warehouse,
)
from starwright.plans.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_PARTITION,
    LOCATION_COLUMNS,
    SHIPMENT_COLUMNS,
    Warehouse,
    fact_partition,
)
from starwright.session import checkpoint, run_concurrently
from starwright.sources.delivery import Delivery, DeliveryFolder
from starwright.sources.landing import get_rejected_records, get_valid_records
from starwright.sources.parquet import ParquetTable, overwrite_tables
from starwright.spec import DataQualityError, FileLayout

logger = logging.getLogger(__name__)


def add_locations(dimension: ParquetTable, addresses: DataFrame) -> None:
    """Insert new locations from the translated addresses into the location dimension."""
    candidates = addresses.withColumnRenamed("run_at", "first_run_at")
    dimension.append(
        get_new_members(
            dimension.read(),
            candidates,
            "location_key",
            LOCATION_COLUMNS,
            "first_run_at",
        )
    )


def add_shipment_kinds(dimension: ParquetTable, shipments: DataFrame) -> None:
    """Insert new combinations of shipping mode and delivery status into the junk dimension."""
    flags = {
        "late_delivery_risk": derive_flag(col("delivery_status"), [model.LATE_DELIVERY])
    }
    dimension.append(
        get_new_junk_members(
            dimension.read(), shipments, "shipment_key", SHIPMENT_COLUMNS, flags
        )
    )


def fact_rows(
    lines: DataFrame, cleaned: Staging, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build fact rows from order lines, referencing the current customer and product versions.

    Unmatched lines are kept, with -1 for each unresolved key. All keys except the product key are
    resolved once per order, and only for orders referenced by the staged lines.
    """
    orders = cleaned.orders.select("order_id", "order_customer_id", "order_time")
    addresses = cleaned.order_addresses.withColumn(
        "location_key", surrogate_key(LOCATION_COLUMNS)
    )
    shipments = cleaned.shipments.select(
        "order_id",
        surrogate_key(SHIPMENT_COLUMNS).alias("shipment_key"),
        calendar_key(col("shipping_date")).alias("shipping_date_key"),
    )
    order_attrs = (
        cleaned.order_items.select("order_id")
        .distinct()
        .join(orders, "order_id", "left")
        .join(
            extract_entity(addresses, ["order_id", "location_key"], ["line_no"]),
            "order_id",
            "left",
        )
        .join(shipments, "order_id", "left")
    )
    enriched = assemble_lines(
        lines, lookup_key(order_attrs, customers, DIM_CUSTOMER, "order_customer_id")
    )
    order_time = col("order_time")
    return (
        add_accumulating_columns(
            lookup_key(enriched, products, DIM_PRODUCT, "product_id_rfid"), order_time
        )
        .fillna(
            UNKNOWN_KEY,
            ["customer_key", "location_key", "shipment_key", "shipping_date_key"],
        )
        .withColumn("order_date_key", calendar_key(order_time))
        .withColumn(FACT_PARTITION, fact_partition(order_time))
        .withColumnRenamed("run_at", "loaded_at")
    )


def _load_dimensions(
    staging: Staging, warehouse: Warehouse, run_at: datetime, is_initial_load: bool
) -> None:
    cleaned = clean_staging(staging)
    customers = build_customer_snapshots(cleaned.customers, cleaned.customer_addresses)
    products = build_product_snapshots(cleaned.products, cleaned.categories)
    load_tasks = [
        partial(warehouse.customers.merge, customers, get_batch_number(run_at)),
        partial(warehouse.products.merge, products, get_batch_number(run_at)),
        partial(add_locations, warehouse.locations, cleaned.order_addresses),
        partial(add_shipment_kinds, warehouse.shipments, cleaned.shipments),
        partial(_record_cleaning_checks, staging, warehouse, run_at),
    ]
    if is_initial_load:
        load_tasks.append(
            partial(warehouse.calendar.replace, build_date_dimension(warehouse.spark))
        )
    run_concurrently(warehouse.spark, *load_tasks)


def _record_cleaning_checks(
    staging: Staging, warehouse: Warehouse, run_at: datetime
) -> None:
    checks = check_dropped_columns(staging)
    batch_number = get_batch_number(run_at)
    warehouse.cleaning_checks.publish(
        batch_number, checks.withColumn("run_at", time_literal(run_at))
    )
    for check in (
        warehouse.cleaning_checks.read_batches([batch_number])
        .filter("NOT still_holds")
        .collect()
    ):
        logger.warning(
            "%s is dropped, but is no longer %s (%.3f)",
            check.column_name,
            check.reason,
            check.measure,
        )


def _load_facts(cleaned: Staging, warehouse: Warehouse) -> None:
    warehouse.fact.finish_updates()
    new_lines = find_new_lines(
        warehouse.fact.read(), cleaned.order_items, LINE_ID, ["row_no"]
    )
    customers = warehouse.customers.current()
    products = warehouse.products.current()
    warehouse.fact.append(fact_rows(new_lines, cleaned, customers, products))


def _load(
    staging: Staging,
    warehouse: Warehouse,
    runs: Sequence[datetime],
    dimensions_only: bool = False,
) -> None:
    """Load ``staging`` as the given runs, skipping steps already logged as complete for all of them."""
    completed = warehouse.log.completed()

    def is_pending(step: str) -> bool:
        return any((run_at, step) not in completed for run_at in runs)

    def mark_completed(step: str) -> None:
        for run_at in reversed(runs):
            warehouse.log.record(run_at, step)
        logger.info("stored the %s of run %s", step, runs[-1])

    if not is_pending("facts"):
        return
    for logged_run, _ in completed:
        if logged_run > runs[-1]:
            raise DataQualityError(
                f"run {runs[-1]} is older than the loaded run {logged_run}"
            )
        if logged_run not in runs and (logged_run, "facts") not in completed:
            raise DataQualityError(
                f"run {logged_run} must be finished before run {runs[-1]}"
            )

    # An incremental load processes only new addresses and the orders referenced by its lines.
    previous_run = max(
        (logged_run for logged_run, _ in completed if logged_run < runs[0]),
        default=None,
    )
    inputs = staging if previous_run is None else staging.for_its_lines()
    if is_pending("dimensions"):
        new_addresses = staging.order_addresses.filter(
            col("run_at") > time_literal(previous_run or datetime.min)
        )
        _load_dimensions(
            replace(inputs, order_addresses=new_addresses),
            warehouse,
            runs[-1],
            previous_run is None,
        )
        mark_completed("dimensions")
    if not dimensions_only:
        _load_facts(clean_staging(inputs), warehouse)
        mark_completed("facts")


def load_warehouse(staging: Staging, warehouse: Warehouse) -> None:
    """Load all staged runs into an empty warehouse at once, and validate it.

    The dimensions are loaded with full history, and every fact row references the latest versions.
    """
    runs = staging.runs()
    logged_runs = {run_at for run_at, _ in warehouse.log.completed()}
    if logged_runs and not logged_runs.issuperset(runs[-1:]):
        raise DataQualityError(
            "the warehouse already holds other runs; refresh it instead"
        )
    _load(staging, warehouse, runs)
    validate_warehouse(warehouse, staging.order_items)


def load_run(
    staging: Staging,
    warehouse: Warehouse,
    run_at: datetime,
    dimensions_only: bool = False,
) -> None:
    """Incrementally load one run. A run that is already loaded is skipped.

    New fact rows reference the versions current after this run's merge, and those keys never change.
    """
    _load(staging.of_run(run_at), warehouse, [run_at], dimensions_only)


def refresh_warehouse(staging: Staging, warehouse: Warehouse) -> None:
    """Load every new or incomplete staged run in order, and validate the result."""
    runs = staging.runs()
    for run_at in runs:
        load_run(staging, warehouse, run_at)
    validate_warehouse(warehouse, staging.order_items, runs)


def load_staged(
    staged: Mapping[str, DataFrame],
    places: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
) -> None:
    """Load the nine tables of the staging job as the run ``run_at``, and validate the result."""
    staging = Staging.from_staged(staged, places, run_at)
    _load(staging, warehouse, [run_at])
    validate_warehouse(warehouse, staging.order_items, [run_at])


def stage_then_load(
    files: Delivery,
    places: DataFrame,
    staging_dir: str,
    warehouse: Warehouse,
    run_at: datetime,
    database_tables: Mapping[str, DataFrame] | None = None,
    layouts: Mapping[str, FileLayout] = model.FILE_LAYOUTS,
    strict: bool = False,
) -> None:
    """Stage all nine entities from tables and files and, once all are written, load them as one run."""
    staged = load_staging(
        files, staging_dir, database_tables, layouts=layouts, strict=strict
    )
    load_staged(staged.tables, places, warehouse, run_at)


def prepare_then_load(
    files: Delivery,
    places: DataFrame,
    work_dir: str,
    warehouse: Warehouse,
    run_at: datetime,
) -> DataFrame:
    """Load extract files into the warehouse via ``<work_dir>/entities`` and ``<work_dir>/staging``.

    Returns one row that reconciles the fact table with the extract's valid records. It also counts each
    step's rejected records and, in ``lost_lines``, the extract line ids missing from the fact table.
    """
    with decoded_extract(files) as decoded:
        write_entities(decoded, f"{work_dir}/entities")
        entity_files = DeliveryFolder(
            files.sparkSession, f"{work_dir}/entities", model.ENTITIES
        )
        staged = load_staging(
            entity_files, f"{work_dir}/staging", layouts=model.PREPARED_LAYOUTS
        )
        load_staged(staged.tables, places, warehouse, run_at)

        extract = get_valid_records(decoded)
        fact = warehouse.fact.read()
        dropped_records = {
            "extract_rejects": get_rejected_records(decoded),
            "staging_rejects": union_all(staged.rejects.values()),
            "lost_lines": find_line_count_mismatches(extract, fact).filter(
                "fact_rows = 0"
            ),
        }
        dropped_counts = {
            name: df.agg(count("*")).scalar() for name, df in dropped_records.items()
        }
        return checkpoint(reconcile_counts(extract, fact).withColumns(dropped_counts))


def load_extract(
    extract: DataFrame, staging_dir: str, warehouse: Warehouse, run_at: datetime
) -> None:
    """Load the orders, addresses, shipments and lines of a typed wide extract as one run.

    This is a fast path for sales and delivery metrics: customer and product keys are left unresolved.
    """
    entities = split_entities(
        extract, ["line_no"], ["orders", "order_addresses", "shipments"]
    )
    staged = overwrite_tables(entities, staging_dir)
    run_cols = {"run_at": time_literal(run_at)}
    staged["order_addresses"] = staged["order_addresses"].withColumns(
        run_cols | {"line_no": lit(1)}
    )
    order_items = extract.selectExpr(
        "line_no AS row_no", *model.ORDER_ITEMS.columns
    ).withColumns(run_cols)
    staging = Staging.of(warehouse.spark, order_items=order_items, **staged)
    _load(staging, warehouse, [run_at])
    validate_warehouse(warehouse, order_items, [run_at])

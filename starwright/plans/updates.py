"""Fact table updates for completions and late-arriving dimension members.

Each update first finds the affected rows, reading only a few columns, and then rewrites only
the files that contain them. An update with no changes writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from starwright.functions.keys import UNKNOWN_KEY, surrogate_key
from starwright.operators.constraints import require_no_violations
from starwright.operators.entities import extract_entity
from starwright.operators.facts import (
    CREATE_TIME_COLUMN,
    apply_completions,
    check_completions,
    find_completion_updates,
    add_accumulating_columns,
)
from starwright.operators.joins import lookup
from starwright.plans.lines import (
    LINE_ID,
    assemble_lines,
    get_order_headers,
    deduplicate_order_items,
)
from starwright.plans.warehouse import (
    FACT_PARTITION,
    LOCATION_COLUMNS,
    Warehouse,
    fact_partition,
)
from starwright.session import checkpoint
from starwright.sources.parquet import FILE_COLUMN, ROWS_PER_FILE, PartitionedTable


def build_accumulating_fact(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an accumulating snapshot fact without dimension keys, with each line open as of its order time."""
    lines = assemble_lines(
        deduplicate_order_items(order_items).select(LINE_ID, "order_id"),
        get_order_headers(orders),
    )
    return add_accumulating_columns(lines, col(CREATE_TIME_COLUMN))


def write_fact_table(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> PartitionedTable:
    """Write fact rows partitioned by order month and return the updatable table."""
    df = df.withColumn(FACT_PARTITION, fact_partition(col(CREATE_TIME_COLUMN)))
    fact = PartitionedTable(df.sparkSession, path, df.schema, rows_per_file)
    fact.replace(df)
    return fact


def open_fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open an existing fact table for updates, inferring the schema from its files."""
    return PartitionedTable(spark, path, spark.read.parquet(path).schema)


def write_completions(fact: PartitionedTable, feed: DataFrame) -> list[str]:
    """Apply the completion feed to the fact table and return the files written."""
    fact.finish_updates()
    updates = checkpoint(
        find_completion_updates(fact.located(), feed, LINE_ID, keep=[FILE_COLUMN])
    )
    return fact.update(updates, lambda df: apply_completions(df, updates, LINE_ID))


def update_completions(fact: PartitionedTable, feed: DataFrame) -> None:
    """Apply the completion feed, then validate the rewritten rows' process hours against their timestamps."""
    violations = check_completions(
        fact.read_files(write_completions(fact, feed)), LINE_ID
    )
    require_no_violations(
        violations.filter("problem = 'mismatch'"),
        "stored hours disagree with the times",
    )


def get_first_customer_keys(customers: DataFrame) -> DataFrame:
    """Return the surrogate key of each customer's first version, for :func:`repair_keys`."""
    return customers.filter("version_no = 1").selectExpr(
        "customer_id AS order_customer_id", "customer_key"
    )


def repair_keys(fact: PartitionedTable, key_lookups: Sequence[DataFrame]) -> list[str]:
    """Backfill unknown keys (-1) that now resolve, in a single update, and return the files written.

    Each table in ``key_lookups`` has two fact columns: the join key, then the surrogate key.
    """
    fact.finish_updates()
    key_columns = [key_lookup.columns[1] for key_lookup in key_lookups]
    unresolved = fact.located().filter(
        " OR ".join(f"{key} = {UNKNOWN_KEY}" for key in key_columns)
    )
    for key_lookup, key in zip(key_lookups, key_columns):
        renamed_lookup = key_lookup.withColumnRenamed(key, f"found_{key}")
        unresolved = lookup(
            unresolved,
            renamed_lookup,
            key_lookup.columns[:1],
            where=col(key) == UNKNOWN_KEY,
        )
    resolved_keys = [f"found_{key}" for key in key_columns]
    repairs = checkpoint(
        unresolved.dropna("all", subset=resolved_keys).select(
            LINE_ID, FILE_COLUMN, *resolved_keys
        )
    )

    def apply_repairs(df: DataFrame) -> DataFrame:
        joined = df.join(repairs.drop(FILE_COLUMN), LINE_ID, "left")
        return joined.withColumns(
            {key: coalesce(f"found_{key}", key) for key in key_columns}
        )

    return fact.update(repairs, apply_repairs)


def repair_warehouse(
    warehouse: Warehouse, addresses: DataFrame | None = None
) -> list[str]:
    """Link fact rows to the first versions of late-arriving customers and products.

    If translated order ``addresses`` are provided, also backfill the location key from each order's
    first address, provided that location has already been loaded into the dimension.
    """
    products = warehouse.products.read().filter("version_no = 1")
    key_lookups = [
        get_first_customer_keys(warehouse.customers.read()),
        products.selectExpr("product_card_id AS product_id_rfid", "product_key"),
    ]
    if addresses is not None:
        keyed_addresses = addresses.withColumn(
            "location_key", surrogate_key(LOCATION_COLUMNS)
        )
        order_locations = extract_entity(
            keyed_addresses, ["order_id", "location_key"], ["line_no"]
        )
        joined = lookup(order_locations, warehouse.locations.read(), ["location_key"])
        key_lookups.append(
            joined.filter("first_run_at IS NOT NULL").select(*order_locations.columns)
        )
    return repair_keys(warehouse.fact, key_lookups)

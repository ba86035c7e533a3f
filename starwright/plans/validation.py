"""Data quality checks for the staged tables and the loaded warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starwright import model
from starwright.functions.keys import UNKNOWN_KEY
from starwright.functions.sql import array_of, literal, struct_of
from starwright.functions.text import normalize_text
from starwright.functions.times import time_literal
from starwright.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    require_no_violations,
)
from starwright.operators.facts import COMPLETE_TIME_COLUMN, get_latest_completions
from starwright.operators.joins import lookup
from starwright.operators.rows import create_local_df, union_all
from starwright.operators.summaries import total
from starwright.plans.lines import LINE_ID
from starwright.plans.warehouse import Warehouse
from starwright.session import run_concurrently
from starwright.spec import ForeignKey

# Primary key of each source table. Snapshot keys include run_at because ids repeat across runs.
PRIMARY_KEYS = {
    "src_customers": ("customer_id", "run_at"),
    "src_customer_addresses": ("customer_id", "run_at"),
    "src_categories": ("category_id",),
    "src_products": ("product_card_id", "run_at"),
    "src_orders": ("order_id",),
    "src_order_addresses": ("order_id",),
    "src_order_items": ("order_item_id",),
    "src_shipments": ("order_id",),
}

# (child table, foreign key) pairs, including those the source system does not enforce.
RELATIONSHIPS = (
    ("src_products", ForeignKey("category_id", "src_categories", "category_id")),
    ("src_orders", ForeignKey("order_customer_id", "src_customers", "customer_id")),
    (
        "src_customer_addresses",
        ForeignKey("customer_id", "src_customers", "customer_id"),
    ),
    ("src_shipments", ForeignKey("order_id", "src_orders", "order_id")),
    ("src_order_addresses", ForeignKey("order_id", "src_orders", "order_id")),
    ("src_order_items", ForeignKey("order_id", "src_orders", "order_id")),
    (
        "src_order_items",
        ForeignKey("product_id_rfid", "src_products", "product_card_id"),
    ),
    (
        "completion_feed",
        ForeignKey("order_item_id", "src_order_items", "order_item_id"),
    ),
)

_UNRESOLVED_KEY_COLUMNS = {
    "no_customer": "customer_key",
    "no_product": "product_key",
    "no_location": "location_key",
    "no_shipment": "shipment_key",
    "no_date": "order_date_key",
}


def find_primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null and duplicate primary keys in all source tables."""
    return union_all(
        check_primary_key(tables[name], keys).selectExpr(
            f"{literal(name)} AS table_name",
            f"{keys[0]} AS key_id",
            "run_at" if "run_at" in keys else "CAST(NULL AS TIMESTAMP_NTZ) AS run_at",
            "problem",
            "row_count",
        )
        for name, keys in PRIMARY_KEYS.items()
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign key values with no parent row in any run, for all relationships."""
    return union_all(
        check_foreign_key(
            tables[child], tables[key.parent], key.column, key.parent_column
        ).selectExpr(
            f"{literal(child)} AS child_table",
            f"{literal(key.column)} AS child_column",
            "missing_id",
            f"{literal(key.parent)} AS parent_table",
            "child_rows",
        )
        for child, key in RELATIONSHIPS
    )


def find_untranslated_places(
    addresses: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return the countries and regions in use that have no translation and are not known English names.

    ``suggestion`` is the English name of an entry that differs only in case or padding, if any.
    """
    place_counts = (
        addresses.unpivot([], ["order_country", "order_region"], "column_name", "place")
        .filter("place IS NOT NULL")
        .groupBy("column_name", "place")
        .agg(count("*").alias("row_count"))
    )
    known_places = translations.filter("english_name IS NOT NULL").selectExpr(
        "explode(array(spanish_name, english_name)) AS place", "english_name"
    )
    suggestions = known_places.groupBy(normalize_text("place").alias("folded")).agg(
        F.min("english_name").alias("suggestion")
    )
    joined = place_counts.join(
        known_places.selectExpr("place", "true AS known").distinct(), "place", "left"
    )
    unmatched = lookup(
        joined.filter("known IS NULL").withColumn("folded", normalize_text("place")),
        suggestions,
        ["folded"],
    )
    return unmatched.select(*place_counts.columns, "suggestion")


def count_feed_outcomes(feed: DataFrame, order_items: DataFrame) -> DataFrame:
    """Count rows by outcome for each batch of the completion feed.

    A row is ``incomplete`` if its id or completion time is null, ``unknown_line`` if its id matches
    no order line, ``applied`` if it supplies the line's completion, ``repeated`` if it duplicates
    the applied row, and ``superseded`` otherwise.
    """
    event_counts = feed.groupBy(LINE_ID, COMPLETE_TIME_COLUMN, "received_at").agg(
        count("*").alias("n")
    )
    event_sql = f"struct(received_at, {COMPLETE_TIME_COLUMN})"
    latest_completions = get_latest_completions(feed, LINE_ID).join(
        order_items.select(LINE_ID).distinct(), LINE_ID
    )
    is_valid = f"{LINE_ID} IS NOT NULL AND {COMPLETE_TIME_COLUMN} IS NOT NULL"
    return (
        lookup(
            event_counts,
            latest_completions.selectExpr(LINE_ID, f"{event_sql} AS winner"),
            [LINE_ID],
        )
        .groupBy("received_at")
        .agg(
            expr("sum(n) AS feed_rows"),
            expr(f"count_if({event_sql} = winner) AS applied"),
            expr(f"sum(if({event_sql} = winner, n - 1, 0)) AS repeated"),
            expr(f"sum(if({is_valid} AND {event_sql} <> winner, n, 0)) AS superseded"),
            expr(f"sum(if({is_valid} AND winner IS NULL, n, 0)) AS unknown_line"),
            expr(f"sum(if({is_valid}, 0, n)) AS incomplete"),
        )
    )


def reconcile_counts(order_items: DataFrame, fact: DataFrame) -> DataFrame:
    """Return a single-row reconciliation of source and fact row counts, with unresolved key counts."""
    source_counts = order_items.selectExpr(f"""struct(
            count(*) AS source_rows,
            count(*) - count({LINE_ID}) AS null_id_rows,
            count({LINE_ID}) - count(DISTINCT {LINE_ID}) AS repeated_rows
        )""")
    all_resolved = " AND ".join(
        f"{key} <> {UNKNOWN_KEY}" for key in _UNRESOLVED_KEY_COLUMNS.values()
    )
    fact_counts = fact.selectExpr(
        "count(*) AS fact_rows",
        *(
            f"count_if({key} = {UNKNOWN_KEY}) AS {name}"
            for name, key in _UNRESOLVED_KEY_COLUMNS.items()
        ),
        f"count_if({all_resolved}) AS fully_resolved",
    )
    return fact_counts.withColumn("source", source_counts.scalar()).select(
        "source.*", *fact_counts.columns
    )


def classify_line_outcomes(
    order_items: DataFrame, loaded_items: DataFrame
) -> DataFrame:
    """Classify the load outcome of each delivered row by comparing it with ``loaded_items``.

    ``outcome`` is ``loaded``, ``repeat_in_run``, ``already_loaded`` or ``null_id``. ``differs`` flags
    a duplicate whose values differ from those in the fact table and may be an intended correction.
    """
    values_sql = struct_of(model.ORDER_ITEMS.columns)
    loaded_lookup = loaded_items.selectExpr(
        LINE_ID,
        "row_no AS loaded_row_no",
        "run_at AS loaded_at",
        f"{values_sql} AS loaded_values",
    )
    return lookup(order_items, loaded_lookup, [LINE_ID]).selectExpr(
        "row_no",
        LINE_ID,
        f"""CASE
            WHEN {LINE_ID} IS NULL THEN 'null_id'
            WHEN loaded_at < run_at THEN 'already_loaded'
            WHEN loaded_row_no = row_no THEN 'loaded'
            ELSE 'repeat_in_run'
        END AS outcome""",
        "loaded_row_no",
        f"({values_sql} <> loaded_values) IS TRUE AS differs",
    )


def run_totals(warehouse: Warehouse) -> DataFrame:
    """Summarise the dimension versions, fact rows and net sales added by each logged run."""
    logged_runs = [(run_at,) for run_at, _ in warehouse.log.completed()]
    additions = [
        create_local_df(warehouse.spark, logged_runs, "run_at timestamp_ntz"),
        warehouse.customers.read().selectExpr("recorded_at AS run_at", "customer_key"),
        warehouse.products.read().selectExpr("recorded_at AS run_at", "product_key"),
        warehouse.fact.read().selectExpr(
            "loaded_at AS run_at", LINE_ID, "order_item_total"
        ),
    ]
    return (
        union_all(additions, pad=True)
        .groupBy("run_at")
        .agg(
            count("customer_key").alias("customer_versions"),
            count("product_key").alias("product_versions"),
            count(LINE_ID).alias("fact_lines"),
            total("order_item_total").alias("net_sales"),
        )
    )


def find_line_count_mismatches(
    order_items: DataFrame, fact: DataFrame, other_runs: Collection[datetime] = ()
) -> DataFrame:
    """Return the line ids that are missing or duplicated in the fact table, or have no source row.

    Rows loaded in ``other_runs`` need no source row, since those runs are no longer staged.
    """
    staged = order_items.filter(f"{LINE_ID} IS NOT NULL").selectExpr(
        LINE_ID, "0 AS n", "true AS sourced"
    )
    from_other_run = (
        col("loaded_at").isin(*map(time_literal, other_runs)).eqNullSafe(True)
    )
    combined = staged.union(fact.select(LINE_ID, lit(1), from_other_run))
    line_counts = combined.groupBy(LINE_ID).agg(
        F.sum("n").alias("fact_rows"), F.max("sourced").alias("has_source")
    )
    return line_counts.filter("fact_rows <> 1 OR NOT has_source")


def find_dangling_keys(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return foreign keys, other than -1, with no matching dimension row. Scans the fact table once."""
    calendar = warehouse.calendar.read().select("date_key")
    dimensions = {
        "customer_key": warehouse.customers.read().select("customer_key"),
        "product_key": warehouse.products.read().select("product_key"),
        "location_key": warehouse.locations.read().select("location_key"),
        "shipment_key": warehouse.shipments.read().select("shipment_key"),
        "order_date_key": calendar,
        "shipping_date_key": calendar,
    }
    fact_keys = fact.selectExpr(
        f"posexplode({array_of(dimensions)}) AS (dimension, key)", "false AS known"
    )
    dimension_keys = [
        keys.toDF("key").selectExpr(f"{index} AS dimension", "key", "true AS known")
        for index, keys in enumerate(dimensions.values())
    ]
    return (
        union_all([fact_keys, *dimension_keys])
        .groupBy("dimension", "key")
        .agg(F.max("known").alias("known"))
        .filter(f"NOT known AND NOT key <=> {UNKNOWN_KEY}")
        .selectExpr(
            f"{array_of(map(literal, dimensions))}[dimension] AS column_name", "key"
        )
    )


def validate_warehouse(
    warehouse: Warehouse,
    order_items: DataFrame,
    runs: Collection[datetime] | None = None,
) -> None:
    """Raise unless the entire fact table matches the staged lines one-to-one and has no dangling keys.

    If ``runs`` is given, ``order_items`` covers only those runs, and rows from other logged runs are allowed.
    """
    fact = warehouse.fact.read()
    other_runs = (
        set()
        if runs is None
        else {run_at for run_at, _ in warehouse.log.completed()} - set(runs)
    )
    mismatches = find_line_count_mismatches(order_items, fact, other_runs)
    run_concurrently(
        warehouse.spark,
        lambda: require_no_violations(
            mismatches, "a line is not in the fact exactly once, or has no source"
        ),
        lambda: require_no_violations(
            find_dangling_keys(fact, warehouse), "a fact key has no dimension row"
        ),
    )

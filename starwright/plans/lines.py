"""Views over the staging tables, shared by loads, reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first

from starwright import model
from starwright.functions.times import hours_between, normalise_mixed_dates
from starwright.operators.entities import extract_entity
from starwright.operators.facts import (
    COMPLETE_TIME_COLUMN,
    CREATE_TIME_COLUMN,
    PROCESS_HOURS_COLUMN,
    deduplicate_lines,
    get_latest_completions,
)
from starwright.operators.joins import lookup, translate_values
from starwright.operators.rows import first_per_key, latest_per_key, union_all

LINE_ID = "order_item_id"


def deduplicate_order_items(order_items: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the first row received for each non-null id."""
    return deduplicate_lines(order_items, LINE_ID, ["row_no"])


def add_order_time(orders: DataFrame) -> DataFrame:
    """Add ``order_time``, parsed from any of the three date formats in ``order_date``."""
    return orders.withColumn("order_time", normalise_mixed_dates(col("order_date")))


def get_order_headers(orders: DataFrame) -> DataFrame:
    """Return the order-level columns that fact rows need: the customer id and the order creation time."""
    return add_order_time(orders).selectExpr(
        "order_id", "order_customer_id", f"order_time AS {CREATE_TIME_COLUMN}"
    )


def deduplicate_order_addresses(order_addresses: DataFrame) -> DataFrame:
    """Return the first address received for each order."""
    return extract_entity(order_addresses, model.ORDER_ADDRESSES.columns, ["line_no"])


def translate_places(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Translate countries and regions to English, adding ``country_translated`` and ``region_translated``."""
    for level in ("country", "region"):
        addresses = translate_values(
            addresses, f"order_{level}", places, f"{level}_translated"
        )
    return addresses


def assemble_lines(lines: DataFrame, *order_tables: DataFrame) -> DataFrame:
    """Left join order lines to tables that have one row per ``order_id``.

    Each table is matched independently of the others. They are unioned and grouped by order first, so
    the lines, which are the largest side and may be skewed on ``order_id``, are shuffled only once.
    """
    order_attrs = union_all(order_tables, pad=True)
    if len(order_tables) > 1:
        agg_exprs = [
            first(name, ignorenulls=True).alias(name)
            for name in order_attrs.columns
            if name != "order_id"
        ]
        # No task holds two rows for the same order, so map-side aggregation would not reduce the shuffle.
        order_attrs = (
            order_attrs.repartition("order_id").groupBy("order_id").agg(*agg_exprs)
        )
    return lookup(lines, order_attrs, ["order_id"])


def build_accumulating_lines(
    order_items: DataFrame,
    completion_feed: DataFrame,
    orders: DataFrame,
    *order_tables: DataFrame,
) -> DataFrame:
    """Return order lines with the three accumulating snapshot columns, without writing a fact table.

    Lines are joined to completions first, while both are still partitioned by line id.
    """
    completions = get_latest_completions(completion_feed, LINE_ID).select(
        LINE_ID, COMPLETE_TIME_COLUMN
    )
    lines = deduplicate_order_items(order_items).join(completions, LINE_ID, "left")
    enriched = assemble_lines(lines, get_order_headers(orders), *order_tables)
    return enriched.withColumn(
        PROCESS_HOURS_COLUMN,
        hours_between(col(CREATE_TIME_COLUMN), col(COMPLETE_TIME_COLUMN)),
    )


def build_customer_snapshots(
    customers: DataFrame, customer_addresses: DataFrame
) -> DataFrame:
    """Left join each customer row to its first address received in the same run."""
    join_keys = ["customer_id", "run_at"]
    addresses = first_per_key(customer_addresses, join_keys, ["line_no"])
    return customers.join(
        addresses.select(*join_keys, *model.ADDRESS_COLUMNS), join_keys, "left"
    )


def build_product_snapshots(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join each product row to its category and department columns."""
    return lookup(products, categories, ["category_id"])


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the latest snapshot row for each product."""
    return latest_per_key(products, ["product_card_id"], "run_at")


def get_current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest snapshot row for each customer."""
    return latest_per_key(customers, ["customer_id"], "run_at")

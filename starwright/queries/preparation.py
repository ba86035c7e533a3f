"""Queries that normalize the wide sales extract into cleaned entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.text import name_key, strip
from starwright.operators import entities
from starwright.operators.emails import flag_shared_keys, flag_stratified_sample
from starwright.operators.joins import flatten_hierarchy, lookup, map_by_key
from starwright.plans import preparation
from starwright.plans.lines import get_current_customers
from starwright.session import new_scratch_path
from starwright.sources.parquet import overwrite_tables
from starwright.sources.tables import SourceTables

FILE_ORDER = ["line_no"]

# Attributes known to have conflicting values across rows with the same key.
CONFLICT_CHECK_ATTRIBUTES = {
    "customer_id": ["customer_last_name", "customer_segment", "customer_street"],
    "order_id": ["order_status", "shipping_mode", "sales_amount"],
    "product_card_id": ["product_price", "product_status"],
    "category_id": ["department_id"],
    "department_id": ["store_latitude", "store_longitude"],
}


def _read_wide_extract(spark: SparkSession, folder: str) -> DataFrame:
    return SourceTables(spark, folder)["wide_extract"]


def prepare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw extract files into nine entity datasets and return control totals per entity."""
    landing_df = SourceTables(spark, folder)["landing_files"]
    return preparation.prepare_sources(landing_df, new_scratch_path(spark, "sources"))


def prepare_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer entity, with name-based email addresses for the sampled customers."""
    return preparation.customers(_read_wide_extract(spark, folder), FILE_ORDER)


def prepare_customer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer address entity, with streets split into name and house number."""
    return preparation.customer_addresses(_read_wide_extract(spark, folder), FILE_ORDER)


def prepare_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write products, categories and departments, and return the flattened product hierarchy."""
    entity_names = ["products", "categories", "departments"]
    catalog = preparation.split_entities(
        _read_wide_extract(spark, folder), FILE_ORDER, entity_names
    )
    written_tables = overwrite_tables(catalog, new_scratch_path(spark, "catalog"))
    return flatten_hierarchy(
        written_tables["products"],
        [
            (written_tables["categories"], ["category_id"]),
            (written_tables["departments"], ["department_id"]),
        ],
    )


def prepare_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders, order addresses and invalid order dates, and return orders joined to addresses."""
    extract = _read_wide_extract(spark, folder)
    tables = preparation.split_entities(
        extract, FILE_ORDER, ["orders", "order_addresses"]
    )
    tables["invalid_order_dates"] = preparation.find_invalid_order_dates(
        extract, FILE_ORDER
    )
    written_tables = overwrite_tables(tables, new_scratch_path(spark, "orders"))
    return lookup(
        written_tables["orders"],
        written_tables["order_addresses"],
        ["order_id"],
        null_safe=True,
    )


def prepare_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shipment entity, setting invalid shipping dates to null."""
    return preparation.shipments(_read_wide_extract(spark, folder), FILE_ORDER)


def prepare_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order item entity, with three IDs and seven measures per line, in file order."""
    return preparation.order_items(_read_wide_extract(spark, folder), FILE_ORDER)


def count_prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the nine entities and the customers assigned an email address."""
    return preparation.count_entities(
        preparation.split_entities(_read_wide_extract(spark, folder), FILE_ORDER)
    )


def select_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a deterministic stratified sample of all business customers and 40% of consumers."""
    rows_with_id = _read_wide_extract(spark, folder).filter("customer_id IS NOT NULL")
    customers = entities.extract_entity(
        rows_with_id, ["customer_id", "customer_segment"], FILE_ORDER
    )
    segments = customers.select(
        "customer_id", strip("customer_segment").alias("segment")
    )
    return flag_stratified_sample(segments, "customer_id", "segment")


def shared_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers sharing each customer's name, ignoring case and surrounding whitespace."""
    name_columns = ["customer_first_name", "customer_last_name"]
    customers = entities.extract_entity(
        _read_wide_extract(spark, folder), ["customer_id", *name_columns], FILE_ORDER
    )
    name_keys = customers.select(
        "customer_id", name_key(name_columns, "_").alias("name_key")
    )
    return flag_shared_keys(name_keys, "name_key", "name_count")


def emails_onto_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich orders with the customer's current email address, defaulting to an empty string."""
    sources = SourceTables(spark, folder)
    return map_by_key(
        sources["src_orders"].select("order_id", "order_customer_id"),
        get_current_customers(sources["src_customers"]),
        {"order_customer_id": "customer_id"},
        "customer_email",
    )


def first_row_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count attribute conflicts between later rows and the first row per key kept by deduplication."""
    return entities.count_attribute_conflicts(
        _read_wide_extract(spark, folder), CONFLICT_CHECK_ATTRIBUTES, FILE_ORDER
    )
